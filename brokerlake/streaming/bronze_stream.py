"""Streaming views over bronze rows as they arrive.

Bronze arrivals are read with the file stream source: each arrival is one Parquet file of rows
sharing a load time, taken oldest first. State lives in the query's checkpoint, so a stopped
query resumes where it stopped and counts every row once.

* The monthly performance view is a stateful aggregation with no watermark: late rows, dated in
  long-past months, still update their groups and nothing is dropped.
* Running cash balances cannot be a streaming window, because a late row changes every later
  balance. The stream keeps one aggregated row per account, currency and day as state; each
  micro-batch then recomputes the balances from that reduced state with a batch window.
* The instrument dimension grows insert-only: each micro-batch merges its new natural keys into
  the stored dimension under a folder named by the micro-batch id and a fresh attempt id. Readers
  take one complete attempt per micro-batch, so a re-run of a batch after a failure adds a copy
  with the same rows and no key is issued twice.

Views are written as append-only snapshots: each micro-batch writes the whole view into a new
folder, and `read_view` returns the latest complete one. Nothing written earlier is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brokerlake.operators import gold, model
from brokerlake.operators.staging import stage_transactions
from brokerlake.schemas import DIM_INSTRUMENT_COLUMNS, MONEY, RAW_COLUMNS
from brokerlake.sources.snapshots import complete_children, read_latest, write_snapshot

ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)


def bronze_arrivals(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of bronze rows from Parquet arrival files in `folder`, oldest first."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _staged_stream(arrivals: DataFrame) -> DataFrame:
    # Streams carry no stored row ids; the views below do not need them.
    return stage_transactions(arrivals.withColumn("bronze_raw_id", F.lit(0).cast("bigint")))


def _snapshots(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, batch_id)

    return write


def read_view(spark: SparkSession, output: str) -> DataFrame | None:
    """The latest complete snapshot of a streaming view, or None before its first micro-batch."""
    return read_latest(spark, output)


def start_monthly_performance(
    arrivals: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the monthly performance view in `output` (rewritten after every micro-batch)."""
    trades = model.trade_rows(_staged_stream(arrivals))
    view = gold.gold_monthly_performance(trades)
    writer = view.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _snapshots(output)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_cash_balance(
    arrivals: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain daily cash movements and running balances per account and currency in `output`."""
    staged = _staged_stream(arrivals).where(
        F.col("account").isNotNull() & F.col("transaction_currency").isNotNull()
        & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    )
    daily = staged.groupBy("account", "transaction_currency", "transaction_date").agg(
        F.sum("amount").cast(MONEY).alias("day_amount")
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        run = (
            Window.partitionBy("account", "transaction_currency")
            .orderBy("transaction_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        write_snapshot(batch.withColumn("balance", F.sum("day_amount").over(run).cast(MONEY)), output, _batch_id)

    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


DIM_SCHEMA = T.StructType(
    [
        T.StructField("instrument_key", T.LongType(), True),
        T.StructField("isin", T.StringType(), True),
        T.StructField("instrument_name", T.StringType(), True),
        T.StructField("instrument_currency", T.StringType(), True),
        T.StructField("asset", T.StringType(), True),
        T.StructField("direction", T.StringType(), True),
        T.StructField("issuer", T.StringType(), True),
        T.StructField("stream_batch", T.LongType(), True),
    ]
)


def _dim_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """For each micro-batch folder of the stored dimension, its first complete attempt."""
    chosen: dict[int, str] = {}
    for batch_folder in [n for n in _subfolders(spark, path) if n.startswith("stream_batch=")]:
        attempts = complete_children(spark, f"{path}/{batch_folder}")
        if attempts:
            chosen[int(batch_folder.split("=", 1)[1])] = attempts[0].split("=", 1)[1]
    return chosen


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def read_stream_dim(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The stored dimension: one complete attempt per micro-batch, optionally only earlier ones."""
    chosen = {b: a for b, a in _dim_attempts(spark, path).items() if before_batch is None or b < before_batch}
    if not chosen:
        return spark.createDataFrame([], DIM_SCHEMA).select(*DIM_INSTRUMENT_COLUMNS)
    full = T.StructType([*DIM_SCHEMA.fields, T.StructField("attempt", T.StringType(), True)])
    dim = spark.read.schema(full).parquet(path)
    return dim.where(F.col("attempt").isin(list(chosen.values()))).select(*DIM_INSTRUMENT_COLUMNS)


def start_dim_instrument(
    spark: SparkSession, arrivals: DataFrame, rules: DataFrame, output: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Grow the instrument dimension stored at `output` insert-only as bronze rows arrive."""
    staged = _staged_stream(arrivals)

    def merge(batch: DataFrame, batch_id: int) -> None:
        existing = read_stream_dim(spark, output, before_batch=batch_id)
        n = existing.count()
        new = model.dim_instrument_upsert(existing, batch, rules, n)
        new.write.mode("append").parquet(f"{output}/stream_batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
