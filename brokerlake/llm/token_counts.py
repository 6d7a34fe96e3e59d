"""Token counts under a unigram vocabulary, without producing the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import Memo, slices
from brokerlake.llm.pieces import PieceModel, parts

UNKNOWN_PENALTY = 10.0
MARK = "▁"  # stands for a space in the pieces


class UnigramCounter:
    """Number of tokens of the best segmentation; scores add up and the best total wins.

    Ties go to the segmentation whose last piece starts earliest, as in unigram tokenizers, which
    replace a path only by a strictly better one. A character that no single piece covers scores
    the lowest piece score minus 10, and counts as its UTF-8 bytes where the vocabulary has byte
    pieces, else neighbouring ones count as one token.
    """

    def __init__(self, model: PieceModel):
        scores = model.visible()
        if any(MARK in p.lstrip(MARK) for p in scores):
            raise ValueError("the vocabulary has pieces that run over a word's end")
        self.lead = MARK if model.dummy_prefix else ""
        self.has_bytes = model.has_bytes
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.memo = Memo(self.count_part)

    def count_part(self, part: str) -> int:
        text = part.replace(" ", MARK)
        found: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.matches.iter(text):
            found[end].append(match)
        best, count, unknown = [0.0], [0], [False]
        for end, matches in enumerate(found):
            top, pieces, strange = None, 0, False
            for length, score in sorted(matches, reverse=True):
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, pieces = total, count[end + 1 - length] + 1
            if not any(length == 1 for length, _ in matches) and (top is None or best[end] + self.unknown > top):
                top, strange = best[end] + self.unknown, True
                pieces = count[end] + (len(text[end].encode()) if self.has_bytes else not unknown[end])
            best.append(top)
            count.append(pieces)
            unknown.append(strange)
        return count[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        first, *rest = parts(text)
        known = self.memo.__getitem__
        return known(self.lead + first) + sum(map(known, [MARK + p for p in rest]))


@lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    return UnigramCounter(PieceModel.read(path))


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens) of every row; a null or empty text has 0 tokens, repeated rows stay."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path)
        for batch in slices(batches, "text"):
            counts = [count(t or "") for t in batch.column("text").to_pylist()]
            count.memo.trim()
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64())], names=["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
