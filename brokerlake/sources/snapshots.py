"""Append-only snapshot folders: writers add a new folder, readers take the latest complete one.

A folder is complete when Spark's job commit has written its `_SUCCESS` marker. Nothing is ever
deleted; superseded snapshots can be expired by the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of `folder` that hold a finished write, in name order."""
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for st in fs.listStatus(root):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(st.getPath().getName())
    return sorted(names)


def new_snapshot_name(order: int | None = None) -> str:
    """A folder name that sorts after earlier ones: the given order number, or the clock."""
    key = order if order is not None else int(time.time() * 1000)
    return f"snapshot-{key:015d}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, folder: str, order: int | None = None) -> str:
    path = f"{folder.rstrip('/')}/{new_snapshot_name(order)}"
    df.write.mode("append").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    names = [n for n in complete_children(spark, folder) if n.startswith("snapshot-")]
    return f"{folder.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    path = latest_snapshot(spark, folder)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
