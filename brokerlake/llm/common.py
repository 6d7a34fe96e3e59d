"""What the text operators share: shared scratch tables, Arrow text batches, bounded memo tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Parquet's writer option for the most rows of a row group; a reader holds a group's rows together.
ROWS_PER_GROUP = "parquet.block.row.count.limit"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share (`spark.checkpoint.dir`); in local mode a fresh one where it is unset."""
    setting = "spark.checkpoint.dir"
    folder = spark.conf.get(setting, None) or spark.sparkContext.getConf().get(setting)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {setting} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(setting, folder)
    return folder.rstrip("/")


def small_batches(spark: SparkSession) -> None:
    """Keep the session's tasks from holding many large values at once, however much text a task gets.

    Texts reach Python in batches of 8 MB. Lists of several megabytes are collected one after the
    other, from sorted rows, once a task has more than four of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4")


def written(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `df` to the shared folder and read it back: cuts lineage, survives lost executors.

    Rows of several megabytes (`large_rows`) are written and read one at a time, not by the hundred.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd")
    (writer.option(ROWS_PER_GROUP, 1) if large_rows else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write `df`, with rows of several megabytes, as a table bucketed by `key` to the shared folder.

    Joins on the key don't move it again. Rows are written and read one at a time.
    """
    spark = df.sparkSession
    name = f"llm_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.option("compression", "zstd").option(ROWS_PER_GROUP, 1).bucketBy(buckets, key)
    writer.option("path", f"{shared_folder(spark)}/{name}").format("parquet").saveAsTable(name)
    return spark.table(name)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        sizes = np.nan_to_num(text.cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy(dtype=float))
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


class Memo(dict):
    """Results by key, computed on first use; emptied by `trim` once it holds `most` entries."""

    def __init__(self, compute: Callable, most: int = 300_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()
