"""The prefix trie of conversations: which opening turns are shared, by how many, and what that saves.

Every sequence of opening turns is a node, from the empty root down. Training or serving can compute
a shared opening once, so each node tells how many conversations pass through it and how many
characters its subtree would save.

Most openings belong to one conversation only. A count-min sketch over the digests of all openings
proves that: it never counts too low, so an estimate of one is a certain one, and such a node is
written where it stands. Only openings that may be shared move through an exact grouping. The
sketch's size is bounded by `most_cells`; over more openings it proves fewer of them alone, which
costs shuffling and never changes a result.

Sums over a subtree need no walk over levels. A node belongs to its smallest conversation, its
owner, and a conversation owns its nodes from some depth on. So the distinct nodes below a node are
counted by adding up, over its conversations, what each owns below it.

Openings are told apart by 128 bits. Rows without a conversation id are left out; a null turn comes
first, a null role or text counts as empty; turns with the same number are ordered by role and text
digest. Repeated rows are repeated turns. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.llm.common import written

NODE = ["opening_a", "opening_b"]
PARENT = ["before_a", "before_b"]


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, depth 0 included: digests of the opening and of the one
    before, `last_chars` of its last turn, `chars_left` from that turn on, and the conversation's `length`."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("said"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"), F.char_length(text).cast("long").alias("chars"),
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    starts = ids.where("conv_id IS NOT NULL").distinct().withColumn("said", F.lit(0))
    rows = said.unionByName(starts, allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "a", "b")
    whole = Window.partitionBy("conv_id")
    step = [F.when(F.col("said") == 1, F.xxhash64("depth", *ab)).otherwise(0) for ab in (("a", "b"), ("b", "a"))]
    placed = rows.withColumn("depth", F.row_number().over(order) - 1).withColumns({"step_a": step[0], "step_b": step[1]})
    chars = F.coalesce("chars", F.lit(0))
    return placed.select(
        "conv_id", "depth", chars.alias("last_chars"),
        *[F.bit_xor(f"step_{x}").over(order).alias(f"opening_{x}") for x in "ab"], "step_a", "step_b",
        (F.sum(chars).over(whole) - F.sum(chars).over(order) + chars).alias("chars_left"),
        (F.count("*").over(whole) - 1).alias("length"),
    ).withColumns({f"before_{x}": F.col(f"opening_{x}").bitwiseXOR(F.col(f"step_{x}")) for x in "ab"}).drop("step_a", "step_b")


def crowded_cells(found: DataFrame, cells: int) -> np.ndarray:
    """The sketch's two rows of `cells` counters, as bits that say whether a counter reached two."""
    # Cells count from one, as positions in Spark's bitmaps do.
    cell = F.explode(F.array(F.pmod("opening_a", F.lit(cells)) + 1, F.pmod("opening_b", F.lit(cells)) + cells + 1))
    twice = found.select(cell.alias("cell")).groupBy("cell").count().where("count > 1")
    bitmaps = twice.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros((2 * cells // 32768, 4096), np.uint8)
    for row in bitmaps.collect():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _maybe_shared(spark, bits: np.ndarray, cells: int):
    """A column function: whether the sketch leaves it open that a second conversation opens alike."""
    sketch = spark.sparkContext.broadcast(bits)

    def crowded(cell: np.ndarray) -> np.ndarray:
        return (sketch.value[cell // 8] >> (cell % 8) & 1).astype(bool)

    @F.pandas_udf("boolean")
    def maybe_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(crowded(a.to_numpy() % cells) & crowded(b.to_numpy() % cells + cells))

    return maybe_shared


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each opening; rows come sorted, one running hash is kept."""
    last, running = None, None

    def result():
        return pa.RecordBatch.from_pydict({"opening_a": [last[0]], "opening_b": [last[1]], "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(c).to_numpy() for c in (*NODE, "conv_id"))
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            joined = ",".join(map(str, ids[start:end].tolist())).encode()
            if last == (a[start], b[start]):
                running.update(b"," + joined)
                continue
            if last is not None:
                yield result()
            last, running = (a[start], b[start]), hashlib.sha256(joined)
    if last is not None:
        yield result()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 25) -> DataFrame:
    """The nodes of the trie over `turns` (conv_id, turn, role, text).

    `conversations` may name further conversations by conv_id, which may have no turns at all.
    Returns per node: conv_id, its smallest conversation; depth; parent_conv_id, null at the root;
    n_convs; n_children; n_leaves; saved_tokens, the characters saved below and at the node when each
    shared turn is kept once; ends_sha256, the hash of the sorted ids of conversations that end here.
    """
    spark = turns.sparkSession
    found = written(openings(turns, conversations))
    size = found.agg(F.count("*").alias("rows"), F.min("conv_id").alias("first")).first()
    cells = min(most_cells, max(32768, 1 << (8 * size.rows).bit_length()))
    maybe_shared = _maybe_shared(spark, crowded_cells(found, cells), cells)
    rows = written(found.withColumns({"shared": maybe_shared(*NODE), "parent_shared": maybe_shared(*PARENT)}))
    alone, shared = rows.where("NOT shared"), rows.where("shared")

    # Exact groups: who owns a node, and whether any of its conversations goes on.
    nodes = shared.groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "chars_left")).alias("owner"), F.first("depth").alias("depth"), F.max("length").alias("longest"),
    )
    owned = nodes.select("owner.*", "depth", (F.col("longest") == F.col("depth")).alias("leaf")).union(
        alone.select("conv_id", "chars_left", "depth", (F.col("length") == F.col("depth")).alias("leaf"))
    )
    owners = owned.groupBy("conv_id").agg(
        F.min(F.struct("depth", "chars_left")).alias("owned"), F.max(F.col("leaf").cast("long")).alias("leaves"),
    )
    own_depth, own_chars = F.coalesce("owned.depth", F.col("length") + 1), F.coalesce("owned.chars_left", F.lit(0))
    below = F.col("depth") + 1
    sums = shared.join(owners, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.first(c).alias(c) for c in (*PARENT, "parent_shared")],
        F.count("*").alias("n_convs"),
        F.sum(((own_depth <= below) & (below <= F.col("length"))).cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        F.sum(F.when(own_depth > F.col("depth"), F.col("chars_left") - own_chars).otherwise(0)).alias("saved_tokens"),
    )
    ends = shared.where("depth = length").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    hashes = ends.mapInArrow(_id_hashes, "opening_a long, opening_b long, ends_sha256 string")
    nothing = F.sha2(F.lit(""), 256)
    grouped = sums.join(hashes, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop(*NODE)
    ended = F.col("depth") == F.col("length")
    single = alone.select(
        "conv_id", "depth", *PARENT, "parent_shared", F.lit(1).cast("long").alias("n_convs"), (~ended).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ended, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    # A parent that no other conversation shares has the same owner, and the root's owner is known.
    far = F.col("parent_shared") & (F.col("depth") > 1)
    parent = F.when(F.col("depth") == 1, F.lit(size.first)).when(F.col("depth") > 1, F.col("conv_id"))
    near = [part.where(~far).withColumn("parent_conv_id", parent) for part in (single, grouped)]
    names = nodes.select(F.col("opening_a").alias("before_a"), F.col("opening_b").alias("before_b"), F.col("owner.conv_id").alias("parent_conv_id"))
    looked_up = single.where(far).unionByName(grouped.where(far)).join(names, PARENT, "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = near[0].unionByName(near[1]).unionByName(looked_up)
    return every.select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("long").alias(c) for c in columns])
