"""Token ids of a corpus in files that answer access, count and position queries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerlake.llm.common import slices, small_batches, written
from brokerlake.llm.pieces import PartEncoder
from brokerlake.llm.wavelet import WaveletMatrix

#: A file is closed once it holds so many tokens; documents are never divided.
TOKENS_PER_FILE = 1_000_000


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> PartEncoder:
    tokenizer = Tokenizer.from_file(path)
    # Strings of special tokens are found anywhere in a text, also across parts.
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def alone(words: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in encode(words)]

    def together(words: list[str]) -> list[bytes]:
        """Ids of words behind a space, encoded as running text and cut where a token begins with a space."""
        groups = [words[i : i + 256] for i in range(0, len(words), 256)]
        found: list[bytes] = []
        for group, ids in zip(groups, encode([f" {' '.join(g)}" for g in groups]), strict=True):
            starts = np.flatnonzero(spaced[ids])
            if len(starts) == len(group):
                data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                found += [data[a:b] for a, b in pairwise(cuts)]
            else:  # some word has a space of its own
                found += alone([f" {word}" for word in group])
        return found

    return PartEncoder(alone, together, special, 200_000)


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, first, ids, ends, data): one row per file, written to the shared folder.

    Documents follow each other in ascending id order (null ids first, repeated ids next to each
    other), each with `end_id` after it; a null or empty text has only that. `data` is the file, a
    `WaveletMatrix`; `ids` are its documents and `ends` their ends in it. Files are ordered by
    (part, first). The rows are Parquet, so that any store Spark writes to can hold them.
    """
    small_batches(docs.sparkSession)
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = byte_encoder(tokenizer_path), TaskContext.get().partitionId()
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held = files = 0

        def file() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            data = WaveletMatrix.build(np.concatenate(tokens)).to_bytes()
            row = [[part], [files], [ids], [ends], [data]]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()), strict=True)], names=["part", "first", "ids", "ends", "data"])

        for batch in slices(batches, "text"):
            new, ends = encode(batch.column("text"))
            ids += batch.column("id").to_pylist()
            tokens.append(np.insert(new, ends, np.uint32(end_id)))
            sizes.append(np.diff(ends, prepend=0) + 1)
            held += len(tokens[-1])
            if held >= TOKENS_PER_FILE:
                yield file()
                ids, tokens, sizes, held, files = [], [], [], 0, files + 1
        if ids:
            yield file()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return written(ordered.mapInArrow(compute, "part int, first int, ids array<long>, ends array<long>, data binary"))


def token_index(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, n_tokens, ids_crc32) of every document, read from the files.

    start is the number of tokens before the document in the whole corpus. Only one total per
    partition passes through a single task; the files of a partition are summed on their own.
    """
    sizes = files.select("part", "first", F.element_at("ends", -1).alias("size"))
    totals = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = sizes.select("part", "first", (F.sum("size").over(Window.partitionBy("part").orderBy("first")) - F.col("size")).alias("within"))
    starts = within.join(before, "part").select("part", "first", (F.col("within") + F.col("before")).alias("offset"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, ends, data, offset = (batch.column(n)[row] for n in ("ids", "ends", "data", "offset"))
                tokens = WaveletMatrix.from_bytes(data.as_py()).values().astype("<u4")
                stop = ends.values.to_numpy()
                start = np.concatenate([[0], stop[:-1]])
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(start, stop, strict=True)]
                yield pa.record_batch([ids.values.cast(pa.int64()), pa.array(start + offset.as_py()), pa.array(stop - start), pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    found = files.join(starts, ["part", "first"]).select("ids", "ends", "data", "offset")
    return found.mapInArrow(compute, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
