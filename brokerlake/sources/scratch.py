"""Intermediate tables that all executors share, written to the folder in `spark.checkpoint.dir`.

A step that reads stored rows sees the same rows in the same splits however often it runs, also
after executors were lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder; in local mode a fresh temporary one where none is set."""
    setting = "spark.checkpoint.dir"
    folder = spark.conf.get(setting, None) or spark.sparkContext.getConf().get(setting) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {setting} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(setting, folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back."""
    path = f"{scratch_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
