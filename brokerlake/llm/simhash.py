"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two 64-bit fingerprints that differ in d bits or fewer have a value between them that is within
d/2 bits of each. So every distinct fingerprint stands for all values within d/2 bits of it, and
fingerprints that share such a value are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brokerlake.llm.common import slices, small_batches, text_bytes, written
from brokerlake.llm.components import components, spanning_links

HASH_SEED = 42
#: Values that a task expands at once; larger groups are divided by further bits first.
EXPAND_AT_ONCE = 2_000_000


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Bit i is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z only, and white space as in ASCII
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """(id, fp: signed 64-bit) of every row; a null or empty text has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t, words_per_shingle) for t in text_bytes(batch.column("text"))], dtype=np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, fp long")


def flips(low: int, high: int, most: int) -> list[tuple[int, int]]:
    """(mask, bits in it) for every choice of up to `most` bits among positions low to high - 1."""
    return [(sum(1 << i for i in c), n) for n in range(most + 1) for c in combinations(range(low, high), n)]


def meeting_links(fp: np.ndarray, node: np.ndarray, used: np.ndarray, free_bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (node, node) of fingerprints that agree above `free_bits` and share a value within reach.

    fp holds the values after the flips already `used` on the upper bits.
    """
    if len(np.unique(node)) < 2:
        return
    reach = sum(math.comb(free_bits, i) for i in range(radius + 1))
    if len(fp) * reach > EXPAND_AT_ONCE and free_bits > 0:
        step = min(4, free_bits)
        parts = []
        for mask, n in flips(free_bits - step, free_bits, radius):
            able = used + n <= radius
            parts.append((fp[able] ^ np.uint64(mask), node[able], used[able] + n))
        fp, node, used = (np.concatenate(x) for x in zip(*parts, strict=True))
        key = (fp >> np.uint64(free_bits - step)) & np.uint64((1 << step) - 1)
        for k in range(1 << step):
            own = key == k
            yield from meeting_links(fp[own], node[own], used[own], free_bits - step, radius)
        return
    values, owners = [], []
    for left in range(radius + 1):
        own = used == radius - left
        masks = np.array([m for m, _ in flips(0, free_bits, left)], dtype=np.uint64)
        values.append((fp[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(node[own], len(masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    same = np.flatnonzero(value[1:] == value[:-1])
    if len(same):
        # neighbours in a run of equal values: a chain connects the whole run, without its pairs
        yield spanning_links(owner[same], owner[same + 1])


def near_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all `nodes` (fp, node) whose fingerprints differ in max_bits or fewer.

    The values within half of max_bits are formed in two steps: flips of the upper bits before the
    shuffle, which deals by the upper bits, and flips of the lower ones after it. That moves a few
    dozen rows per fingerprint instead of thousands. How many bits count as upper follows the
    number of fingerprints, so groups stay small at any size. Any two members of a group share a
    value within half the distance of each, which bounds their own distance; an odd max_bits is
    checked against the fingerprints themselves.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that its half is a whole number of bits")
    radius = max_bits // 2
    upper = min(32, max(8, math.ceil(math.log2(max(2, nodes.count()))) - 8))
    low = 64 - upper
    masks = F.array(*[F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask"), F.lit(n).cast("byte").alias("used")) for m, n in flips(low, 64, radius)])
    moved = nodes.select("node", "fp", F.explode(masks).alias("m")).select("node", F.col("fp").bitwiseXOR(F.col("m.mask")).alias("fp"), "m.used")
    moved = moved.withColumn("bucket", F.shiftrightunsigned("fp", low)).repartition("bucket").sortWithinPartitions("bucket")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            a, b = spanning_links(*(np.concatenate(x) for x in zip(*found, strict=True)))
            found.clear()
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        rest = None
        for batch in batches:
            now = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("bucket", "fp", "node", "used")]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
            if not len(now[0]):
                continue
            cuts = [0, *(np.flatnonzero(np.diff(now[0])) + 1)]
            rest = [x[cuts[-1] :] for x in now]  # the last bucket may go on in the next batch
            for a, b in zip(cuts, cuts[1:], strict=False):
                found.extend(meeting_links(now[1][a:b].view(np.uint64), now[2][a:b], now[3][a:b].astype(np.int64), low, radius))
            if sum(len(x[0]) for x in found) > 1_000_000:
                yield links()
        if rest is not None:
            found.extend(meeting_links(rest[1].view(np.uint64), rest[2], rest[3].astype(np.int64), low, radius))
        if found:
            yield links()

    return moved.select("bucket", "fp", "node", "used").mapInArrow(expand, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id_col, fingerprint, component_id) of every row of `docs`.

    Documents are linked when their fingerprints differ in max_bits or fewer; component_id is the
    smallest id reachable over links. Texts without words have fingerprint zero and link like any
    other. A row without an id gets the component of its fingerprint, or null if no row with an id
    has that fingerprint; it links nothing itself. Repeated ids keep one row each per input row.
    """
    small_batches(docs.sparkSession)
    prints = written(fingerprints(docs, id_col, text_col, words_per_shingle))
    nodes = written(prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")))
    roots = components(near_links(nodes, max_bits))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(named, "fp", "left").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
