"""Silver model: instrument classification, instrument and calendar dimensions, trade and
cash-movement facts.

The instrument dimension is insert-only. A natural key (ISIN, else instrument name) takes its
attributes from its first staged row, and keys are issued in order of first appearance, so a
dimension grown batch by batch equals one built over all rows at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.ids import with_ranks
from brokerlake.functions.text import is_trade, trim_space
from brokerlake.schemas import DIM_INSTRUMENT_COLUMNS, FACT_CASH_COLUMNS, FACT_TRADE_COLUMNS, RULE_ATTRIBUTES

# A word is a maximal run of letters, digits and combining marks.
WORD = r"[\p{L}\p{N}\p{M}]+"


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Rules with complete fields, patterns compared trimmed and upper-cased."""
    return rules.where(
        F.col("attribute").isNotNull() & F.col("priority").isNotNull()
        & F.col("pattern").isNotNull() & F.col("value").isNotNull()
    ).select("attribute", "priority", F.upper(trim_space(F.col("pattern"))).alias("word"), "value")


def classify_names(names: DataFrame, rules: DataFrame, name_col: str = "instrument_name") -> DataFrame:
    """Asset, direction and issuer of each distinct name; the lowest-priority matching word wins.

    The rules table is a small configuration table that does not grow with the data, so it is
    broadcast; names are exploded into words and matched with a hash lookup, never a cross join.
    """
    words = names.select(
        F.col(name_col).alias("_name"),
        F.explode_outer(F.array_distinct(F.regexp_extract_all(F.upper(F.col(name_col)), F.lit(WORD), 0))).alias("word"),
    )
    matched = words.join(F.broadcast(prepared_rules(rules)), "word", "left")
    best = [
        F.min(F.when(F.col("attribute") == a, F.struct("priority", "value"))).getField("value").alias(a)
        for a in RULE_ATTRIBUTES
    ]
    return matched.groupBy("_name").agg(*best).withColumnRenamed("_name", name_col)


def classify_instruments(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct staged instrument name with its rule-derived attributes."""
    names = staged.where(F.col("instrument_name").isNotNull()).select("instrument_name").distinct()
    return classify_names(names, rules).select("instrument_name", *RULE_ATTRIBUTES)


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Patterns that map one word to several values within an attribute, and the value that wins."""
    p = prepared_rules(rules)
    return (
        p.groupBy("attribute", F.col("word").alias("pattern"))
        .agg(
            F.sort_array(F.collect_set("value")).alias("values"),
            F.min(F.struct("priority", "value")).getField("value").alias("winner"),
        )
        .where(F.size("values") > 1)
    )


def natural_key(df: DataFrame) -> Column:
    return F.coalesce(F.col("isin"), F.col("instrument_name"))


def trade_rows(staged: DataFrame) -> DataFrame:
    return staged.where(is_trade(F.col("transaction_type")))


def cash_rows(staged: DataFrame) -> DataFrame:
    return staged.where(~is_trade(F.col("transaction_type")))


def _nulls_last(*names: str) -> Column:
    parts = []
    for n in names:
        parts += [F.col(n).isNull(), F.col(n)]
    return F.struct(*parts)


def first_rows(trades: DataFrame) -> DataFrame:
    """Per natural key, the attributes of its least row by (loaded_at, source_file, name, currency)."""
    keyed = trades.select(
        natural_key(trades).alias("natural_key"), "isin", "instrument_name", "instrument_currency",
        "loaded_at", "source_file",
    ).where(F.col("natural_key").isNotNull())
    first = F.min_by(
        F.struct("isin", "instrument_name", "instrument_currency", "loaded_at", "source_file"),
        _nulls_last("loaded_at", "source_file", "instrument_name", "instrument_currency"),
    )
    return keyed.groupBy("natural_key").agg(first.alias("f")).select("natural_key", "f.*")


def _keyed_dimension(firsts: DataFrame, rules: DataFrame, n_existing: int) -> DataFrame:
    """Number first rows by first appearance after `n_existing` keys and attach their classification.

    The numbered rows are stored, so queries that use the dimension several times build it once.
    """
    order = [*[F.col(c).asc_nulls_last() for c in ("loaded_at", "source_file")], F.col("natural_key").asc()]
    keyed = with_ranks(firsts, "instrument_key", *order, start=n_existing + 1)
    names = keyed.where(F.col("instrument_name").isNotNull()).select("instrument_name").distinct()
    classes = classify_names(names, rules)
    return keyed.join(classes, "instrument_name", "left").select(*DIM_INSTRUMENT_COLUMNS)


def dim_instrument(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """The instrument dimension over all staged trade rows."""
    return _keyed_dimension(first_rows(trade_rows(staged)), rules, 0)


def dim_natural_keys(dim: DataFrame) -> DataFrame:
    return dim.select(natural_key(dim).alias("natural_key"), "instrument_key")


def dim_instrument_upsert(existing: DataFrame, new_staged: DataFrame, rules: DataFrame, n_existing: int) -> DataFrame:
    """Rows to insert for natural keys first seen in `new_staged`; keys continue after `n_existing`.

    Existing rows are never updated, even when new rows show another name or currency for their key.
    """
    firsts = first_rows(trade_rows(new_staged))
    unseen = firsts.join(dim_natural_keys(existing), "natural_key", "left_anti")
    return _keyed_dimension(unseen, rules, n_existing)


def fact_trades(staged: DataFrame, dim: DataFrame, *more: str) -> DataFrame:
    """Buy and sell rows linked to the instrument dimension by natural key, signs as exported.

    `more` names further staged columns to keep.

    A plain equi join: the dimension is small, so adaptive execution broadcasts it at run time,
    and a hot instrument never lands in one sort-merge partition.
    """
    trades = trade_rows(staged).withColumn("natural_key", natural_key(staged))
    linked = trades.join(dim_natural_keys(dim), "natural_key", "left")
    return linked.select(*FACT_TRADE_COLUMNS, *more)


def fact_cash_movements(staged: DataFrame) -> DataFrame:
    """Every staged row that is not a trade, NULL types included."""
    return cash_rows(staged).select(*FACT_CASH_COLUMNS)


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows for every day from `start` to `end` inclusive; its size is fixed by the range."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        F.extract(F.lit("DAYOFWEEK_ISO"), d).cast("int").alias("iso_weekday"),
        (F.extract(F.lit("DAYOFWEEK_ISO"), d) >= 6).alias("is_weekend"),
    )


# Calendar range used when a caller gives none: wide enough for any export history.
DEFAULT_CALENDAR = (dt.date(1990, 1, 1), dt.date(2039, 12, 31))
