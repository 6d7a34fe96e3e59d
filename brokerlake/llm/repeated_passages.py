"""Passages that stand in an earlier document already, found byte by byte with suffix arrays.

A byte is repeated if a string of fixed length that covers it also starts in a document with a
smaller id. Every such string has a lowest-hashed seed, a shorter string inside it, so two equal
strings have the same seed. Seeds that occur only once are dropped; what surrounds the others meets
by seed, and suffix arrays of those pieces tell which strings are equal and where each stands first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from brokerlake.llm.common import bucketed, slices, small_batches, written
from brokerlake.llm.suffix_array import suffix_array

SEED = 16
TEXT_PER_BLOCK = 4 << 20
LONGEST_PIECE = 64  # strings in a piece
#: Seeds with more occurrences meet by whole strings instead, or one seed would fill a task.
OFTEN = 4000
TEXT_PER_ARRAY = 30_000
#: Seeds of all blocks are counted in parts of about so many.
SEEDS_PER_PART = 1 << 20
#: A piece is known by one number: partition, block in the partition, place in the block.
BLOCK_BITS, PLACE_BITS = 14, 29
APART = b"\xff"  # never part of UTF-8
CUT = "struct<n_bytes:bigint,spans:array<struct<start:int,end:int>>,kept:binary>"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position."""
    now, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < 8:
        now = (now[:-width] << np.uint64(8 * width)) | now[width:]
        width *= 2
    return mixed(mixed(now[:-8]) * np.uint64(0x9E3779B97F4A7C15) + now[8:])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of `width` values from each position."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def seeds_of_strings(data: np.ndarray, length: int) -> np.ndarray:
    """The lowest seed hash in the string from each position, a few hundred kilobytes at a time."""
    found = np.empty(len(data) - length + 1, np.uint64)
    for start in range(0, len(found), 1 << 18):
        own = found[start : start + (1 << 18)]
        own[:] = lowest(seed_hashes(data[start : start + len(own) + length - 1]), length - SEED + 1)
    return found


def pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring strings with one seed: first start, number of strings, seed hash.

    `ends` are the ends of the texts that follow each other in `data`; no string runs over them.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    seeds = seeds_of_strings(data, length)
    last = np.zeros(len(seeds) + 1, bool)  # the last string of its text
    starts = np.concatenate([[0], ends[:-1]])
    sound = ends - starts >= length
    last[ends[sound] - length] = True
    fits = np.zeros(len(seeds) + 1, np.int32)
    np.add.at(fits, starts[sound], 1)
    np.add.at(fits, ends[sound] - length + 1, -1)
    inside = np.cumsum(fits)[:-1] > 0
    new = inside.copy()
    new[1:] &= (seeds[1:] != seeds[:-1]) | last[:-2] | ~inside[:-1]
    first = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    many = stop - first
    # long stretches, as in text that repeats itself, are divided
    parts = -(-many // LONGEST_PIECE)
    offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_PIECE
    first, many = np.repeat(first, parts) + offset, np.minimum(LONGEST_PIECE, np.repeat(many, parts) - offset)
    return first, many, seeds[first].view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def byte_rows(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column: the rows of `data`, from each start to the next, as one value."""
    offsets = (np.append(starts, len(data)) * data.itemsize * math.prod(data.shape[1:])).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def seed_marks(parts: np.ndarray, seeds: list[bytes], times: list[bytes]) -> pa.Array:
    """For every seed of each row a byte: 0 if it stands once, 1 if more often, 2 if very often."""
    sizes = np.array([len(t) // 2 for t in times])
    stops = np.cumsum(sizes)
    wide = np.zeros((stops[-1], 8), np.uint8)
    wide[:, :5] = np.frombuffer(b"".join(seeds), np.uint8).reshape(-1, 5)
    key = wide.view("<u8").ravel() | np.repeat(parts.astype(np.uint64) << np.uint64(40), sizes)
    order = np.argsort(key)
    number = np.frombuffer(b"".join(times), "<i2").astype(np.int64)[order]
    start = run_starts(key[order])
    rows = np.diff(np.append(start, len(key)))
    repeated = (rows > 1) | (np.minimum.reduceat(number, start) < 0)
    often = np.add.reduceat(np.abs(number), start) > OFTEN
    marks = np.empty(len(key), np.uint8)
    marks[order] = np.repeat(np.where(repeated, 1 + often, 0), rows)
    return byte_rows(marks, stops - sizes)


class Block:
    """The rows of a block, with their texts as one array; rows without an id take no part."""

    def __init__(self, payload: bytes, id_at: int, text_at: int):
        self.rows = pa.ipc.open_stream(payload).read_all().combine_chunks().to_batches()[0]
        texts = self.rows.column(text_at).cast(pa.binary()).fill_null(b"").to_pylist()
        ids = self.rows.column(id_at).cast(pa.int64())
        self.has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        self.raw = b"".join(texts)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])

    def pieces(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """pieces(), and the row of each."""
        first, many, seed = pieces(self.data, self.ends, length)
        row = np.searchsorted(self.ends, first, side="right")
        use = self.has_id[row] if len(row) else np.zeros(0, bool)
        return first[use], many[use], seed[use], row[use]


def eights(text: bytes) -> np.ndarray:
    """The eight bytes from each position as one number; zeros follow the text."""
    data = np.append(np.frombuffer(text, np.uint8), np.zeros(8, np.uint8)).astype(np.uint64)
    now = data[:-8].copy()
    for k in range(1, 8):
        now = now << np.uint64(8) | data[k : k - 8]
    return now


def windows(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, list[int]]:
    """The texts joined; the start of every string in them, the text it is in, and how many each has."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    many = np.array([len(t) - length + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), many)
    begin = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + starts[owner]
    return APART.join([*texts, b""]), begin, owner, many.tolist()


def lowest_ids(texts: list[bytes], low: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of each text, the lowest id of all texts that hold it, by one suffix array.

    Most texts share only their seed. Hashes tell which strings can have an equal, and only the
    stretches from the first to the last such string of a text go into the array.
    """
    joined, begin, owner, many = windows(texts, length)
    word = eights(joined)
    at = [*range(0, length - 8, 8), length - 8]
    digest = np.zeros(len(begin), np.uint64)
    for k in at:
        digest = mixed(digest + word[begin + k])
    order = np.argsort(digest)
    same = digest[order][1:] == digest[order][:-1]
    twice = np.zeros(len(begin), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    found = low[owner]
    splits = np.cumsum(many)[:-1]
    hits = np.flatnonzero(twice)
    if len(hits):
        new = np.flatnonzero(np.append(True, owner[hits][1:] != owner[hits][:-1]))
        first, last = hits[new], hits[np.append(new[1:], len(hits)) - 1]
        found_in = equal_strings([joined[a : b + length] for a, b in zip(begin[first], begin[last], strict=True)], low[owner[first]], length)
        for a, b, ids in zip(first, last, found_in, strict=True):
            found[a : b + 1] = ids
    return np.split(found, splits)


def equal_strings(texts: list[bytes], low: np.ndarray, length: int) -> list[np.ndarray]:
    """lowest_ids() of all strings of the texts."""
    joined, begin, owner, many = windows(texts, length)
    own = np.full(len(joined), -1)
    own[begin] = owner
    order = suffix_array(joined)
    order = order[own[order] >= 0]
    # equal strings are neighbours in the order
    eight, same = eights(joined), np.ones(len(order) - 1, bool)
    for at in (*range(0, length - 8, 8), length - 8):
        word = eight[order + at]
        same &= word[1:] == word[:-1]
    runs = np.flatnonzero(np.append(True, ~same))
    found = np.empty(len(joined), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(low[own[order]], runs), np.diff(np.append(runs, len(order))))
    return np.split(found[begin], np.cumsum(many)[:-1])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, result: str = "cut", whole_characters: bool = False) -> DataFrame:
    """All rows and columns of `docs` and a struct `result`: n_bytes, removed spans, kept bytes.

    Texts count as UTF-8 bytes, null as empty. Each byte goes that is covered by a string of
    `length` bytes (32 or more) which also starts in a row with a smaller id; what stands in the
    input decides, not what is left of it. Rows with equal ids don't cut each other, and rows
    without an id neither cut nor are cut. A column named `result` is replaced. With
    `whole_characters`, what is left of a character that was cut in two goes too.

    Rows are held in blocks of a few megabytes. A block sends each of its seeds once, however many
    of its texts hold it, and gets back only the answers to its own pieces.
    """
    small_batches(docs.sparkSession)
    if length < 2 * SEED:
        raise ValueError("length must be at least 32")
    rows = docs.drop(result)
    id_at, text_at = rows.columns.index(id_col), rows.columns.index(text_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << BLOCK_BITS
        for number, batch in enumerate(slices(batches, text_col, TEXT_PER_BLOCK), first):
            if number >> BLOCK_BITS != first >> BLOCK_BITS:
                raise ValueError("a partition holds over 16,384 blocks of text: read the table in smaller partitions")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            yield pa.record_batch([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

    blocks = bucketed(rows.mapInArrow(pack, "block long, rows binary"), "block")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block, dict]]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield batch.column("block")[row].as_py(), Block(batch.column("rows")[row].as_py(), id_at, text_at), {n: batch.column(n)[row] for n in batch.schema.names[2:]}

    # a part holds the seeds whose mixed hash starts with its number
    part_bits = min(24, max(11, math.ceil(math.log2(max(1, blocks.count() * TEXT_PER_BLOCK / 16 / SEEDS_PER_PART)))))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block and part: five bytes of each different seed, and how often it stands there."""
        for number, block, _ in each(batches):
            _, _, seed, row = block.pieces(length)
            if not len(seed):
                continue
            key = mixed(seed.view(np.uint64))
            order = np.argsort(key)
            key, ids = key[order], block.ids[row[order]]
            start = run_starts(key)
            times = np.diff(np.append(start, len(key))).clip(max=np.iinfo(np.int16).max)  # far beyond OFTEN
            # negative where several texts of the block have the seed
            times = np.where(np.minimum.reduceat(ids, start) < np.maximum.reduceat(ids, start), -times, times)
            key = key[start]
            part = (key >> np.uint64(64 - part_bits)).astype(np.int32)
            short = (key << np.uint64(part_bits) >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            first = run_starts(part)
            yield pa.record_batch([pa.array(part[first]), pa.array(np.full(len(first), number)), byte_rows(short, first), byte_rows(times.astype("<i2"), first)], names=["part", "block", "seeds", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by part; whole parts are counted together."""
        rows: list[tuple[int, int, bytes, bytes]] = []
        held = 0

        def told() -> pa.RecordBatch:
            part, block, short, times = zip(*rows, strict=True)
            return pa.record_batch([pa.array(block, pa.int64()), pa.array(part, pa.int32()), seed_marks(np.array(part), short, times)], names=["block", "part", "marks"])

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("part", "block", "seeds", "times")), strict=True):
                if held > SEEDS_PER_PART // 2 and row[0] != rows[-1][0]:
                    yield told()
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3]) // 2
        if rows:
            yield told()

    by_part = blocks.mapInArrow(seeds, "part int, block long, seeds binary, times binary").repartition("part").sortWithinPartitions("part")
    marked = by_part.mapInArrow(count, "block long, part int, marks binary")
    hits = marked.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "marks"))).alias("parts")).select("block", F.col("parts.marks").alias("marks"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block, more in each(batches):
            first, many, seed, row = block.pieces(length)
            marks = np.frombuffer(b"".join(more["marks"].as_py()), np.uint8)
            mark = marks[np.unique(mixed(seed.view(np.uint64)), return_inverse=True)[1]]
            use = mark > 0
            first, many, seed, row, single = first[use], many[use], seed[use], row[use], mark[use] > 1
            times = np.where(single, many, 1)  # pieces of an everyday seed fall apart into strings
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            first, seed, row, single = np.repeat(first, times) + place, np.repeat(seed, times), np.repeat(row, times), np.repeat(single, times)
            many = np.where(single, 1, np.repeat(many, times))
            numbers: dict[bytes, int] = {}
            raw = block.raw
            which = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(first.tolist(), (first + many + length - 1).tolist(), strict=True)], np.int64)
            keys, low, high = np.zeros(len(numbers), np.int64), np.full(len(numbers), np.iinfo(np.int64).max), np.full(len(numbers), np.iinfo(np.int64).min)
            keys[which] = seed
            np.minimum.at(low, which, block.ids[row])
            np.maximum.at(high, which, block.ids[row])
            texts = list(numbers)
            for i in np.unique(which[single]):
                keys[i] = np.uint64(xxh64_intdigest(texts[i])).astype(np.int64)
            keys &= (1 << 48) - 1  # shorter rows; texts that meet by chance are still compared
            values = {"keys": keys, "texts": texts, "low": low, "high": high, "first": first.astype(np.int32), "which": which.astype(np.int32)}
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array([number]), *(pa.array([v], pa.list_(k)) for v, k in zip(values.values(), kinds, strict=True))], names=["block", *values])

    parts = bucketed(blocks.join(hits, "block").mapInArrow(extract, "block long, keys array<long>, texts array<binary>, low array<long>, high array<long>, first array<int>, which array<int>"), "block")
    listed = parts.select("block", F.posexplode(F.arrays_zip("keys", "texts", "low", "high")).alias("at", "p")).select(F.col("p.keys").alias("key"), F.col("p.texts").alias("piece"), (F.shiftleft("block", PLACE_BITS) + F.col("at")).alias("asks"), F.col("p.low").alias("low"), (F.col("p.high") - F.col("p.low")).alias("more"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by key and piece; pieces of a few keys at a time share a suffix array."""
        texts: list[bytes] = []
        lows: list[int] = []
        asked: list[tuple[int, int, int]] = []  # block and place in it, high, text
        held, own_key, own_first = 0, None, 0

        def answers(stop: int) -> pa.RecordBatch:
            alone = [True] * stop
            for i in range(1, stop):
                if keys[i] == keys[i - 1]:
                    alone[i] = alone[i - 1] = False
            together = [i for i in range(stop) if not alone[i]]
            found = dict(zip(together, lowest_ids([texts[i] for i in together], np.array([lows[i] for i in together]), length), strict=True)) if together else {}
            out: tuple[list, list] = ([], [])
            for asks, high, i in asked:
                if i >= stop:
                    break
                first = found.get(i)
                if first is None:
                    if lows[i] < high:
                        for column, value in zip(out, (asks, [lows[i]]), strict=True):
                            column.append(value)
                elif first.min() < high:
                    one = first[:1] if first.min() == first.max() else first  # one answer for the whole piece
                    for column, value in zip(out, (asks, one), strict=True):
                        column.append(value)
            return pa.record_batch([pa.array(out[0], pa.int64()), pa.array(out[1], pa.list_(pa.int64()))], names=["asks", "first"])

        keys: list[int] = []
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("key", "piece", "asks", "low", "more")]
            for key, piece, asks, low, more in zip(*columns, strict=True):
                if key != own_key:
                    if held > TEXT_PER_ARRAY or len(asked) > 100_000:
                        yield answers(len(texts))
                        texts, lows, keys, asked, held = [], [], [], [], 0
                    own_key, own_first = key, len(texts)
                if len(texts) == own_first or texts[-1] != piece:
                    texts.append(piece)
                    lows.append(low)
                    keys.append(key)
                    if len(texts) > own_first + 1:
                        held += len(piece)
                elif low < lows[-1]:
                    lows[-1] = low
                asked.append((asks, low + more, len(texts) - 1))
        if texts:
            yield answers(len(texts))

    told = listed.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(compare, "asks long, first array<long>")
    told = told.select(F.shiftright("asks", PLACE_BITS).alias("block"), F.col("asks").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("at"), "first")
    lists = told.groupBy("block").agg(F.collect_list(F.struct("at", "first")).alias("told"))
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"`{result}` {CUT}").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, more in each(batches):
            edge = np.zeros(len(block.data) + 1, np.int64)
            if more["told"].is_valid:
                mark(edge, block, more)
            yield with_cuts(block, np.cumsum(edge)[:-1] > 0)

    def mark(edge: np.ndarray, block: Block, more: dict) -> None:
        """Add 1 where a repeated string starts and take it off where it ends."""
        told = more["told"].values
        first, which = more["first"].values.to_numpy(), more["which"].values.to_numpy()
        at, lists = told.field("at").to_numpy(), told.field("first")
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
        answer = np.full(int(which.max(initial=-1)) + 1, -1)
        answer[at] = np.arange(len(at))
        use = answer[which] >= 0
        first, which = first[use], which[use]
        own = block.ids[np.searchsorted(block.ends, first, side="right")]
        a, b = offsets[answer[which]], offsets[answer[which] + 1]
        many = more["sizes"].values.to_numpy()[which] - length + 1
        whole = b - a == 1  # one answer for all strings of the piece
        gone = whole & (ids[a] < own)
        np.add.at(edge, first[gone], 1)
        np.add.at(edge, (first + many + length - 1)[gone], -1)
        first, own, a, n = first[~whole], own[~whole], a[~whole], (b - a)[~whole]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = (np.repeat(first, n) + place)[ids[np.repeat(a, n) + place] < np.repeat(own, n)]
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)

    def with_cuts(block: Block, gone: np.ndarray) -> pa.RecordBatch:
        values = []
        for a, b in zip([0, *block.ends[:-1]], block.ends, strict=True):
            own = gone[a:b]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans = [{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()]
            kept = block.data[a:b][~own].tobytes() if spans else block.raw[a:b]
            if whole_characters and spans:
                kept = kept.decode("utf-8", "ignore").encode()
            values.append({"n_bytes": int(b - a), "spans": spans, "kept": kept})
        kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])
        return pa.record_batch([*block.rows.columns, pa.array(values, kind)], names=[*block.rows.schema.names, result])

    sizes = F.transform("texts", F.octet_length)
    return blocks.join(parts.select("block", "first", "which", sizes.alias("sizes")), "block", "left").join(lists, "block", "left").select("block", "rows", "first", "which", "sizes", "told").mapInArrow(cut, schema)
