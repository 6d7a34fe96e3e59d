"""Dense row numbering without a single task for all rows.

`row_number()` over an unpartitioned window moves every row into one task. Instead, rows are
tagged with their partition and position right at the scan, the rows of each partition are counted,
and each row's id is its partition's offset plus its position. A file scan splits its input the
same way every time it runs, so the count and the numbered rows see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.sources.scratch import stored


def with_dense_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add `name` = start, start+1, ... in scan order. `df` must be a scan or narrow map of one.

    The offsets are a table with one short row per input partition, which bounds both the window
    over them and their broadcast; the plan's size doesn't depend on their number.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    counts = df.select(F.spark_partition_id().alias("_pid")).groupBy("_pid").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")
    offsets = counts.select("_pid", (before + start).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local).drop("_pid", "_pos", "_offset")


def with_ranks(df: DataFrame, name: str, *order: Column, start: int = 1) -> DataFrame:
    """Add `name` = start, start+1, ... in the given order, which should have no ties.

    Rows are dealt to tasks by ranges of the order, sorted there and stored; a rank is the place in
    the range plus the sizes of the ranges before it, one short row each.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))
    sizes = placed.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")
    offsets = sizes.select("_pid", (before - F.col("_first") + start).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_pos")).drop("_pid", "_pos", "_offset")
