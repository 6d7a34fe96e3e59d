"""Incremental bronze load: append the rows of landing files whose names bronze does not hold yet.

A file's identity is its base name, compared exactly. The ledger of loaded names is the `files`
table of committed bronze batches, one row per loaded file, so finding new files never scans the
bronze rows themselves, and files already loaded are never opened. Unreadable files are skipped
whole and reported; they never enter the ledger, so every later run retries them. If some export
column is absent from every readable new file, the load fails before writing anything.

Row ids continue after the rows already committed: a new row's id is the committed row total plus
its rank by (file name, position in file). The rank comes from a running sum over one row per new
file, then each file's rows are numbered by position, so no row-level global sort is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlake.functions.ids import with_dense_ids
from brokerlake.operators.reports import ledger_files as ledger_of
from brokerlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, HEADER_NAMES, RAW_COLUMNS
from brokerlake.sources import landing
from brokerlake.sources.lake import BRONZE, Lake

FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("first_loaded_at", T.TimestampNTZType(), True),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when some required export column is absent from every readable new file."""

    def __init__(self, missing: list[str]):
        super().__init__(f"the new files lack required columns: {missing}")
        self.missing = missing


def read_bronze(lake: Lake, batch_ids: list[int] | None = None) -> DataFrame:
    return lake.read(BRONZE, "transactions", BRONZE_SCHEMA, batch_ids).select(*BRONZE_COLUMNS, "batch_id")


def read_ledger(lake: Lake, batch_ids: list[int] | None = None) -> DataFrame:
    """Loaded file names with their row counts and first load time, one row per load of a file."""
    return lake.read(BRONZE, "files", FILES_SCHEMA, batch_ids).select("source_file", "rows", "first_loaded_at")


def last_row_id(lake: Lake) -> int:
    """The highest row id that bronze ever held; ids of replaced rows aren't issued again."""
    last = 0
    for c in lake.commits(BRONZE):
        last = last + c["rows"] if c["last_row_id"] is None else c["last_row_id"]
    return last


@dataclass
class LoadPlan:
    """Everything a load would do, computed lazily from the landing folder and the ledger."""

    manifest: DataFrame
    new_files: DataFrame
    parsed: landing.ParsedFiles
    first_id: int
    loaded_at: dt.datetime

    def missing_columns(self) -> list[str]:
        return missing_everywhere(self.parsed)

    def rows(self) -> DataFrame:
        """The rows the load appends, with ids, lineage and load time."""
        return numbered_rows(self.parsed, self.first_id, self.loaded_at, "source_file")


def missing_everywhere(parsed: landing.ParsedFiles) -> list[str]:
    """Export columns that no readable file has; none when there is no readable file."""
    found = parsed.readable.agg(F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_set(
        F.array_intersect("header", F.array(*[F.lit(h) for h in HEADER_NAMES]))))).alias("present")).first()
    return [h for h in HEADER_NAMES if found.n and h not in found.present]


def numbered_rows(parsed: landing.ParsedFiles, first_id: int, loaded_at: dt.datetime, order: str, *keep: str) -> DataFrame:
    """Data rows numbered from `first_id` by the files' `order` column, then by place in the file.

    `keep` names further columns of the files.
    """
    readable = parsed.readable
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One short row per new file passes through the window.
    offsets = readable.withColumn("_offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    rows = landing.explode_rows(parsed.with_files(offsets), "_offset", *keep)
    return rows.select(
        (F.lit(first_id) + F.col("_offset") + F.col("row_in_file") - 1).cast("bigint").alias("bronze_raw_id"),
        "source_file", "row_in_file", *RAW_COLUMNS, F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"), *keep,
    )


def plan_load(
    spark: SparkSession, landing_folder: str, lake: Lake, loaded_at: dt.datetime, names: list[str] | None = None,
    manifest: DataFrame | None = None,
) -> LoadPlan:
    """What a load of the landing folder (or of `names` in it) would do, from a given or fresh listing."""
    lake.refresh()
    manifest = manifest if manifest is not None else landing.list_landing(spark, landing_folder)
    if names is not None:
        manifest = manifest.where(F.col("source_file").isin(names))
    new = manifest.join(read_ledger(lake).select("source_file"), "source_file", "left_anti")
    parsed = landing.parse_files(spark, new)
    return LoadPlan(manifest, new, parsed, last_row_id(lake) + 1, loaded_at)


@dataclass
class LoadResult:
    """What a load did; `unreadable` lists skipped files with the reason."""

    batch_id: int | None
    new_files: int
    rejected_files: int
    rows_loaded: int
    appended: DataFrame
    unreadable: DataFrame


def commit_load(lake: Lake, rows: DataFrame, ledger: DataFrame, files: int, n_rows: int, first_id: int, loaded_at: dt.datetime) -> int:
    """Write numbered rows and their files' ledger entries, then commit both as one batch; returns its id."""
    batch_id = lake.next_batch_id(BRONZE)
    lake.begin(BRONZE, batch_id)
    lake.write(BRONZE, "transactions", rows, batch_id)
    n_files = lake.write(BRONZE, "files", ledger, batch_id)
    lake.commit(BRONZE, {
        "batch_id": batch_id, "loaded_at": loaded_at, "files": files, "rows": n_rows, "last_row_id": first_id + n_rows - 1,
        "source_files": n_files, "source_rows": n_rows, "first_loaded_at": loaded_at, "last_loaded_at": loaded_at,
    })
    return batch_id


def append_files(lake: Lake, parsed: landing.ParsedFiles, loaded_at: dt.datetime, order: str) -> LoadResult:
    """Append the data rows of parsed files to bronze as one committed batch, in `order` of the files.

    The files' table stays distributed; only its totals reach the driver.
    """
    readable, with_rows = F.col("reason").isNull(), F.col("reason").isNull() & (F.col("rows") > 0)
    totals = parsed.files.agg(
        F.count("*").alias("files"), F.count_if(~readable).alias("rejected"), F.count_if(with_rows).alias("loaded"),
        F.coalesce(F.sum(F.when(readable, F.col("rows"))), F.lit(0)).alias("rows"),
    ).first()
    missing = missing_everywhere(parsed) if totals.files > totals.rejected else []
    if missing:
        raise MissingColumnsError(missing)
    if not totals.rows:
        # Header-only files add no rows and no ledger entry: nothing to commit.
        nothing = lake.spark.createDataFrame([], BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
        return LoadResult(None, totals.files, totals.rejected, 0, nothing, parsed.unreadable)
    first_id = last_row_id(lake) + 1
    rows = numbered_rows(parsed, first_id, loaded_at, order).drop("row_in_file")
    # A file enters the ledger only with its rows, so a header-only file stays new.
    ledger = parsed.files.where(with_rows).groupBy("source_file").agg(F.sum("rows").alias("rows"))
    ledger = ledger.withColumn("first_loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))
    batch_id = commit_load(lake, rows, ledger, totals.loaded, totals.rows, first_id, loaded_at)
    appended = read_bronze(lake, [batch_id]).select(*BRONZE_COLUMNS)
    return LoadResult(batch_id, totals.files, totals.rejected, totals.rows, appended, parsed.unreadable)


def incremental_bronze_load(
    spark: SparkSession, landing_folder: str, lake: Lake, loaded_at: dt.datetime, names: list[str] | None = None,
    manifest: DataFrame | None = None,
) -> LoadResult:
    """Append new files' rows to bronze as one committed batch; returns what was appended."""
    plan = plan_load(spark, landing_folder, lake, loaded_at, names, manifest)
    return append_files(lake, plan.parsed, loaded_at, "source_file")


def load_listed_files(spark: SparkSession, paths: list[str], lake: Lake, loaded_at: dt.datetime) -> LoadResult:
    """Append the rows of an explicit list of export files, from any folders, in the list's order.

    The list alone decides: names, extensions and the ledger don't matter, and a path listed twice
    is loaded twice. Absent and unreadable files are skipped and reported. Files whose names begin
    with `.` or `_` count as absent, since Spark's readers never open those.
    """
    lake.refresh()
    listed = landing.list_files(spark, paths)
    result = append_files(lake, landing.parse_files(spark, listed.where("path IS NOT NULL")), loaded_at, "place")
    absent = listed.where("path IS NULL").select("source_file", F.lit("absent").alias("reason"))
    n = absent.count()
    return LoadResult(result.batch_id, result.new_files + n, result.rejected_files + n, result.rows_loaded, result.appended,
                      result.unreadable.unionByName(absent))


def adopt_bronze(lake: Lake, bronze: DataFrame) -> int:
    """Bring an existing raw bronze table into the lake as one committed batch; returns its id.

    Rows keep their lineage and load times; rows without ids are numbered after the rows already
    committed, in scan order.
    """
    start = last_row_id(lake) + 1
    rows = bronze if "bronze_raw_id" in bronze.columns else with_dense_ids(bronze, "bronze_raw_id", start)
    batch_id = lake.next_batch_id(BRONZE)
    lake.begin(BRONZE, batch_id)
    lake.write(BRONZE, "transactions", rows.select(*BRONZE_COLUMNS), batch_id)
    written = read_bronze(lake, [batch_id])
    n_files = lake.write(BRONZE, "files", ledger_of(written), batch_id)
    totals = written.agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"),
                         F.max("bronze_raw_id").alias("last_id")).first()
    lake.commit(BRONZE, {
        "batch_id": batch_id, "loaded_at": totals.last, "files": n_files, "rows": totals.rows, "last_row_id": max(start - 1, totals.last_id or 0),
        "source_files": n_files, "source_rows": totals.rows, "first_loaded_at": totals.first, "last_loaded_at": totals.last,
    })
    return batch_id


def load_totals(spark: SparkSession, plan: LoadPlan) -> DataFrame:
    """New candidate names, how many are readable, and the rows a load would append."""
    readable = F.col("reason").isNull()
    v = plan.parsed.files.agg(
        F.count(F.lit(1)).alias("new_files"), F.count_if(readable).alias("readable_files"),
        F.coalesce(F.sum(F.when(readable, F.col("rows"))), F.lit(0)).alias("rows"),
    ).first()
    rows = 0 if plan.missing_columns() else v.rows
    return spark.createDataFrame(
        [(int(v.new_files), int(v.readable_files), int(rows))], "new_files bigint, readable_files bigint, rows bigint"
    )


def batch_preview(plan: LoadPlan, n: int = 5) -> DataFrame:
    """The first rows of the batch a load would append, in file-name and line order."""
    if plan.missing_columns():
        return plan.rows().limit(0).select("source_file", "row_in_file", *RAW_COLUMNS)
    return plan.rows().orderBy("source_file", "row_in_file").limit(n).select("source_file", "row_in_file", *RAW_COLUMNS)


def compare_loaded(spark: SparkSession, landing_folder: str, lake: Lake) -> tuple[landing.ParsedFiles, DataFrame]:
    """Landing files whose names are loaded, parsed, and per readable one whether its content changed.

    The two sides are compared as multisets without a join: rows are tagged with their side,
    grouped on (file, 13 fields) with NULL equal to NULL, and a group whose two counts differ
    marks its file as changed.
    """
    manifest = landing.list_landing(spark, landing_folder)
    parsed = landing.parse_files(spark, manifest.join(read_ledger(lake).select("source_file"), "source_file", "left_semi"))
    file_rows = landing.explode_rows(parsed).drop("row_in_file")
    names = parsed.readable.select("source_file")
    bronze_rows = read_bronze(lake).join(names, "source_file", "left_semi").select("source_file", *RAW_COLUMNS)
    tagged = file_rows.withColumn("_f", F.lit(1)).withColumn("_b", F.lit(0)).unionByName(
        bronze_rows.withColumn("_f", F.lit(0)).withColumn("_b", F.lit(1))
    )
    groups = tagged.groupBy("source_file", *RAW_COLUMNS).agg(F.sum("_f").alias("f"), F.sum("_b").alias("b"))
    per_file = groups.groupBy("source_file").agg(
        F.sum("b").cast("bigint").alias("bronze_rows"),
        F.sum("f").cast("bigint").alias("file_rows"),
        F.bool_or(F.col("f") != F.col("b")).alias("changed"),
    )
    return parsed, names.join(per_file, "source_file", "left").select(
        "source_file",
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"),
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def edited_file_report(spark: SparkSession, landing_folder: str, lake: Lake) -> DataFrame:
    """Readable landing files whose names are loaded, and whether their content changed since."""
    lake.refresh()
    return compare_loaded(spark, landing_folder, lake)[1]
