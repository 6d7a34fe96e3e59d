"""Benchmark items found in documents, with and without other values."""

from brokerlake.llm.contamination import contaminated

# made up for the tests
ITEM = "Anna has 12 apples and gives 5 of them to Boris who then walks 3 km to the old market where Anna sells 12 pears"
CHANGED = "Clara has 40 apples and gives 7 of them to Denis who then walks 9 miles to the old market where Clara sells 40 pears"
MIXED = "Clara has 40 apples and gives 7 of them to Denis who then walks 9 miles to the old market where Emil sells 13 pears"
OTHER = "an entirely different text about ships and harbours and nothing that anyone would ask in a test of any kind at all"


def test_items_are_found_with_other_values_but_not_in_other_texts(spark):
    docs = [(1, f"Before it. {ITEM}. After it."), (2, f"x {CHANGED} y"), (3, OTHER), (4, None), (5, ""), (6, " ".join(ITEM.split()[:9])), (None, ITEM), (7, MIXED), (8, f"{ITEM} {ITEM}"), (1, OTHER)]
    table = spark.createDataFrame([(*d, "k", 0) for d in docs], "doc_id long, text string, key string, item int")
    items = spark.createDataFrame([(10, ITEM), (11, "too short"), (12, None), (None, OTHER), (10, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated(table, items).collect()}
    assert set(found) == {(1, 10), (2, 10), (8, 10)}
    assert found[1, 10].containment == 1.0 and found[2, 10].slot_agreement == 1.0


def test_capitals_do_not_hide_an_item(spark):
    docs = spark.createDataFrame([(1, f"BEFORE IT {ITEM.upper()}"), (2, ITEM.lower()), (3, OTHER.upper())], "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert {r.doc_id for r in contaminated(docs, items).collect()} == {1, 2}


def test_edited_copies_and_partial_quotes_are_found(spark):
    words = OTHER.split()[:15]
    long = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    docs = {
        1: [*words[:7], "changed", *words[8:]],
        2: words[:7] + words[8:],
        3: words[:11],
        4: words[:6],
        5: ["some", *long[20:30], "more"],
        6: [*long[20:29], "more", *long[40:49]],
    }
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(words)), (11, " ".join(long))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(table, items).collect()} == {(1, 10), (2, 10), (3, 10), (5, 11)}


def test_short_items_and_scripts_without_spaces(spark):
    question = "日本で一番高い山の名前は何ですか"
    texts = {1: "They asked: WHO wrote hamlet?", 2: "who wrote it, hamlet", 3: f"昨日の試験に{question}と書いてあった", 4: "昨日は天気がよかった", 5: "hamlet", 6: "Is it so? Who wrote Hamlet"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, question), (3, "?!"), (4, ""), (5, "so who")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 1), (6, 1), (3, 2), (6, 5)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0


def test_only_dataframe_functions(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    plan = contaminated(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
