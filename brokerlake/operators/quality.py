"""Data-quality reports over bronze: repeated rows, overlapping exports, late rows, reconciliation.

Equal rows are brought together by a hash of their 13 export fields, in one shuffle whatever the
size of the table. What follows is grouped where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.numbers import parse_date, rounded
from brokerlake.functions.text import clean_text, is_trade
from brokerlake.schemas import RAW_COLUMNS


def _row_hash() -> F.Column:
    # xxhash64 skips NULL fields, so (a, NULL) and (NULL, a) hash alike: good enough for candidates.
    return F.xxhash64(*[F.col(c) for c in RAW_COLUMNS])


def _row_key() -> list[F.Column]:
    """128 bits that tell rows apart by their 13 fields, NULL equal to NULL: `_h` and `_g`."""
    return [_row_hash().alias("_h"), F.xxhash64(*[F.col(c).isNull() for c in RAW_COLUMNS], *reversed(RAW_COLUMNS)).alias("_g")]


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """Groups of rows equal in all 13 export fields (NULL equal to NULL) with more than one row.

    Rows move once, by their hash; both groupings keep it as a key, so they find equal rows together.
    """
    rows = bronze.select(_row_hash().alias("_h"), *RAW_COLUMNS, "source_file").repartition("_h")
    per_file = rows.groupBy("_h", *RAW_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    groups = per_file.groupBy("_h", *RAW_COLUMNS).agg(F.sum("n").alias("copies"), F.count("source_file").alias("files"))
    return groups.where(F.col("copies") > 1).drop("_h")


def consolidate_exports(bronze: DataFrame) -> DataFrame:
    """Bronze with each transaction counted once, though overlapping and renamed exports repeat it.

    Equal rows in one file are real repeats; equal rows in different files are one export again. Of
    each group of equal rows, all rows of one file stay: the file with most of them, then the one
    loaded first, then the least name. Rows are told apart by 128-bit hashes, so only those move
    through the grouping; the rows themselves only meet the groups that several files share.
    """
    hashed = bronze.select("*", *_row_key())
    per_file = hashed.groupBy("_h", "_g", "source_file").agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"))
    keeper = F.min_by(F.struct("source_file"), F.struct(-F.col("n"), "first", "source_file")).alias("keeper")
    shared = per_file.groupBy("_h", "_g").agg(F.count(F.lit(1)).alias("files"), keeper).where("files > 1")
    kept = hashed.join(shared.select("_h", "_g", "keeper"), ["_h", "_g"], "left")
    return kept.where(F.col("keeper").isNull() | F.col("source_file").eqNullSafe(F.col("keeper.source_file"))).select(*bronze.columns)


def overlapping_exports(bronze: DataFrame) -> DataFrame:
    """Pairs of files that hold at least one equal row, with the number of distinct shared rows.

    Row values are grouped by the set of files holding them. The set is identified by combinable
    aggregates (its size and two sums of independent file-name hashes), so no list of files is
    ever collected per row. Pairs are then formed once per distinct file set, and every pair
    formed is a pair of the output. Rows are told apart by 128-bit hashes, and only those and the
    file names move, once.
    """
    named = bronze.where(F.col("source_file").isNotNull())
    held = named.select(*_row_key(), "source_file").repartition("_h", "_g").distinct()
    sig = (
        held.groupBy("_h", "_g")
        .agg(
            F.count(F.lit(1)).alias("nf"),
            F.sum(F.xxhash64("source_file").cast("decimal(20,0)")).alias("s1"),
            F.sum(F.hash("source_file").cast("decimal(20,0)")).alias("s2"),
        )
        .where(F.col("nf") > 1)
    )
    set_key = ["nf", "s1", "s2"]
    weights = sig.groupBy(*set_key).agg(F.count(F.lit(1)).alias("n_values"))
    members = held.join(sig, ["_h", "_g"]).select(*set_key, "source_file").distinct()
    a = members.select(*set_key, F.col("source_file").alias("file_a"))
    b = members.select(*set_key, F.col("source_file").alias("file_b"))
    pairs = a.join(b, set_key).where(F.col("file_a") < F.col("file_b"))
    return (
        pairs.join(weights, set_key)
        .groupBy("file_a", "file_b")
        .agg(F.sum("n_values").cast("bigint").alias("shared_rows"))
    )


def late_rows_report(bronze: DataFrame) -> DataFrame:
    """Rows dated before the latest date that strictly earlier loads held for the same account."""
    s = bronze.select(
        "loaded_at", clean_text(F.col("konto")).alias("account"), parse_date(F.col("datum")).alias("d")
    ).where(F.col("account").isNotNull() & F.col("d").isNotNull())
    per_day = s.groupBy("account", "loaded_at", "d").agg(F.count(F.lit(1)).alias("n"))
    loads = per_day.groupBy("account", "loaded_at").agg(F.max("d").alias("load_max"))
    earlier = Window.partitionBy("account").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = loads.withColumn("prior_max", F.max("load_max").over(earlier)).where(F.col("prior_max").isNotNull())
    late = per_day.join(prior.select("account", "loaded_at", "prior_max"), ["account", "loaded_at"]).where(
        F.col("d") < F.col("prior_max")
    )
    return late.groupBy("loaded_at", "account").agg(
        F.sum("n").cast("bigint").alias("late_rows"),
        F.min("d").alias("earliest_date"),
        F.datediff(F.first("prior_max"), F.min("d")).alias("lag_days"),
    )


def load_reconciliation(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Per loaded file: rows in bronze, rows in staging by kind, and values lost in parsing.

    The two tables are counted apart, so rows that never reached staging, or came twice, show.
    """
    lost_date = parse_date(F.col("datum")).isNull() & F.col("datum").isNotNull()
    lost_amount = rounded(F.col("belopp"), 2).isNull() & F.col("belopp").isNotNull()
    raw = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(lost_date).alias("null_dates"),
        F.count_if(lost_amount).alias("null_amounts"),
    )
    trade = is_trade(F.col("transaction_type"))
    typed = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(trade).alias("trade_rows"), F.count_if(~trade).alias("cash_rows")
    )
    counts = ["bronze_rows", "staged_rows", "trade_rows", "cash_rows", "null_dates", "null_amounts"]
    return raw.join(typed, "source_file", "full").select("source_file", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
