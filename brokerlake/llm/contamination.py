"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts become templates: a number, a capitalised word and a unit after a number each leave a typed
placeholder. Windows of five template words of every document are looked up among those of the
benchmark. Where an item's windows are found in line, the words behind the placeholders must map
one to one, as they do when a question is asked again with other values.

Capitals say nothing about names in a text written in capitals, so windows of the words in lower
case are looked up as well. An item is found when either way finds it. What counts is the share of
its words that stand in found windows, so an edited word costs one word and not five windows; of a
word-for-word quote, half an item or a run of ten words is enough. Items of under five words have no
windows and are looked up whole. In scripts without spaces every character counts as a word.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
LEAST_PLAIN = 3  # plain words that a window needs to count
LEAST_QUOTED = 0.5  # share of an item's words that is a quote of it, word for word
QUOTED_RUN = 10  # words in a row that are a quote of any longer item
NAME, NUMBER, UNIT = "~n", "~1", "~u"
UNITS = "mm|cm|m|km|inch|inches|feet|miles|mg|g|kg|pounds|ml|l|s|seconds|min|minutes|h|hours|days|weeks|months|years|percent|dollars|euros|cents"
#: Thai, Lao, Burmese, Khmer, kana and Han characters, which stand without spaces between words.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: Benchmark windows that are broadcast at once (about 100 bytes each); more go in further passes.
WINDOWS_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """The letters and digits of a text, words apart by one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, UNSPACED, " $0 "), r"[^\p{L}\p{N}]+", " "))


def small_words(plain: Column) -> Column:
    """The words of `words` in lower case, the same for all ways to capitalise them."""
    return F.split(F.lower(F.upper(plain)), " ")


def template(plain: Column) -> Column:
    """Typed placeholders for numbers, capitalised words, and units after numbers."""
    numbers = F.regexp_replace(plain, r"(?<![^ ])\p{N}[^ ]*", NUMBER)
    names = F.regexp_replace(numbers, r"(?<![^ ])\p{Lu}[^ ]*", NAME)
    return F.regexp_replace(names, rf"(?<=~1 )(?:{UNITS})(?![^ ])", UNIT)


def windows(texts: DataFrame) -> DataFrame:
    """(id, at, literal, key, raw) of every window of (id, text): its place, hash and original words.

    Each window stands twice: hashed as a template if enough of it is plain, and literal, in lower case.
    """
    plain = texts.select("id", words(F.col("text").cast("string")).alias("plain"))
    split = plain.select("id", F.split("plain", " ").alias("raw"), F.split(template(F.col("plain")), " ").alias("form"), small_words(F.col("plain")).alias("small"))
    starts = F.when(F.size("raw") >= WINDOW, F.sequence(F.lit(0), F.size("raw") - WINDOW))
    placed = split.select("id", "raw", "form", "small", F.explode(starts).alias("at"))
    slots = [F.get("form", F.col("at") + k) for k in range(WINDOW)]
    plain_words = sum((F.when(s.startswith("~"), 0).otherwise(1) for s in slots), F.lit(0))
    small = [F.get("small", F.col("at") + k) for k in range(WINDOW)]
    # the two hashes differ in length, so a template never meets a literal window
    keys = F.array(F.when(plain_words >= LEAST_PLAIN, F.xxhash64(*slots)), F.xxhash64(F.lit("literal"), *small))
    keyed = placed.select("id", "at", "raw", F.posexplode(keys).alias("way", "key")).where("key is not null")
    return keyed.select("id", "at", (F.col("way") == 1).alias("literal"), "key", F.slice("raw", F.col("at") + 1, WINDOW).alias("raw"))


def covered(places: Column) -> Column:
    """How many words stand in the windows that start at these places."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + WINDOW - 1)))))


def has_run(places: Column) -> Column:
    """Whether windows that start at some of these different places cover QUOTED_RUN words in a row."""
    more, ordered = QUOTED_RUN - WINDOW, F.array_sort(places)
    return F.exists(F.zip_with(ordered, F.slice(ordered, more + 1, F.size(ordered)), lambda a, b: F.coalesce(b - a == more, F.lit(False))), lambda x: x)


def looked_up(rows: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """`rows` joined to `items` on `key`; items are broadcast, at most about WINDOWS_AT_ONCE of them at a time."""
    passes = max(1, math.ceil(n_items / WINDOWS_AT_ONCE))
    parts = [items] if passes == 1 else [items.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == k) for k in range(passes)]
    return reduce(DataFrame.unionByName, [rows.join(F.broadcast(part), "key") for part in parts])


def short_items(texts: DataFrame, item_rows: DataFrame) -> DataFrame | None:
    """(id, item) where all words of an item of under WINDOW words stand in a row; None without such items."""
    small = small_words(words(F.col("text").cast("string"))).alias("small")
    short = item_rows.select(F.col("id").alias("item"), small).where((F.size("small") < WINDOW) & (F.col("small")[0] != ""))
    sizes = {r.size: r.n for r in short.groupBy(F.size("small").alias("size")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    placed = texts.select("id", small).select("id", "small", F.posexplode("small").alias("at", "word"))
    runs = [F.when(F.col("at") + n <= F.size("small"), F.array_join(F.slice("small", F.col("at") + 1, n), " ")) for n in sizes]
    phrases = placed.select("id", F.explode(F.array(*runs)).alias("key")).where("key is not null")
    return looked_up(phrases, short.select("item", F.array_join("small", " ").alias("key")), sum(sizes.values())).select("id", "item").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(id_col, item_col, containment, slot_agreement) of documents that hold a benchmark item.

    containment is the share of the item's words that stand in windows found in the document,
    slot_agreement the lowest share of placeholder words that map one to one, 1 where the words are
    the same but for capitals. Both are `least` or more, except that a word-for-word quote counts
    from half of the item or ten words in a row. An item of under five words counts where
    all of them stand in a row. Null texts and ids match nothing, nor do items without a word.
    Rows that repeat an id count as one document.

    Benchmarks are small beside a corpus, so their windows are broadcast, a bounded number at a
    time, and the documents are never shuffled; only matches are.
    """
    item_rows = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("id is not null and text is not null").distinct()
    items = windows(item_rows).select(F.col("id").alias("item"), F.col("at").alias("item_at"), "literal", "key", F.col("raw").alias("item_raw"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    found = looked_up(windows(texts).drop("literal"), items, items.count()).select(
        "id", "item", "literal", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), F.arrays_zip("item_raw", "raw").alias("pairs")
    )
    # a placeholder's two words may differ, a plain word's can't: only the former say anything
    slots = F.filter("pairs", lambda p: ~F.col("literal") & ((p["item_raw"] != p["raw"]) | p["item_raw"].rlike(r"^[\p{N}\p{Lu}]")))
    lines = found.groupBy("id", "item", "literal", "shift").agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    one_way = F.size(F.array_distinct(F.transform("slots", lambda p: p["item_raw"])))
    other_way = F.size(F.array_distinct(F.transform("slots", lambda p: p["raw"])))
    agreement = F.when(F.size("slots") == 0, 1.0).otherwise(F.least(one_way, other_way) / F.size("slots"))
    fitting = lines.withColumn("agreement", agreement).withColumn("run", F.col("literal") & has_run(F.col("places"))).where(F.col("agreement") >= least)
    per_item = fitting.groupBy("id", "item", "literal").agg(covered(F.flatten(F.collect_list("places"))).alias("n"), F.min("agreement").alias("slot_agreement"), F.max("run").alias("run"))
    sizes = items.groupBy("item", "literal").agg(covered(F.collect_set("item_at")).alias("size"))
    enough = F.col("run") | (F.col("containment") >= F.when(F.col("literal"), min(least, LEAST_QUOTED)).otherwise(least))
    held = per_item.join(sizes, ["item", "literal"]).withColumn("containment", F.col("n") / F.col("size")).where(enough).select("id", "item", "containment", "slot_agreement")
    short = short_items(texts, item_rows)
    if short is not None:
        held = held.unionByName(short.select("id", "item", F.lit(1.0).alias("containment"), F.lit(1.0).alias("slot_agreement")))
    best = held.groupBy("id", "item").agg(F.max(F.struct("containment", "slot_agreement")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.containment", "best.slot_agreement")
