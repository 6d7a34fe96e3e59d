"""A Spark session configured for these jobs.

Adaptive execution re-plans joins and shuffles at run time: it broadcasts the instrument
dimension once its real size is known, splits skewed join partitions (one account or instrument
may hold a large share of all rows), and coalesces small shuffle partitions. Existing settings of
the cluster are kept; only unset ones are filled in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "brokerlake", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in {**RECOMMENDED, **conf}.items():
        if key in conf or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
