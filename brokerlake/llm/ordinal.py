"""Quality grades by ordinal regression: one weight vector over hashed text, ordered thresholds.

P(grade >= k) = sigmoid(score - threshold k), the thresholds ascending, so the probabilities of the
grades are consistent and a text can be chosen by its expected grade or by the chance of reaching one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from brokerlake.llm.common import slices, small_batches, text_bytes

WEIGHTS = 2048
SHAPES = 64  # of them the last ones are for length and compressibility
SCALE = 20.0


def shape_slots(text: bytes) -> tuple[int, int]:
    """Slots of the text's length and of how well it compresses, the sign of repetition."""
    base = WEIGHTS - SHAPES
    ratio = len(zlib.compress(text, 1)) / (len(text) + 1)
    return base + min(31, len(text).bit_length()), base + 32 + min(31, int(40 * ratio))


def hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all three-byte strings of the texts, each text ending in line ends; where each text starts."""
    data = np.frombuffer(b"".join(t + b"\n\n" for t in texts), np.uint8).astype(np.uint32)
    slots = (data[:-2] * 40503 + data[1:-1] * 30103 + data[2:] * 7919) % (WEIGHTS - SHAPES)
    return slots.astype(np.int32), np.cumsum([0, *(len(t) + 2 for t in texts)])


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        slots, starts = hashed(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        means = (sums[starts[1:] - 2] - sums[starts[:-1]]) / np.maximum(1, np.diff(starts) - 2)
        return SCALE * means + np.array([self.weights[list(shape_slots(t))].sum() for t in texts])

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """P(grade >= k) for k from 1: a row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.scores(texts)[:, None], -50, 50)))


def features(text: bytes) -> np.ndarray:
    slots, _ = hashed([text])
    row = SCALE * np.bincount(slots, minlength=WEIGHTS) / max(1, len(slots))
    row[list(shape_slots(text))] += 1
    return row.astype(np.float32)


def fit(x: np.ndarray, grade: np.ndarray, turns: int = 400, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood of the cumulative-link model, by Adam over all rows."""
    top = max(1, int(grade.max(initial=0)))
    share = [(np.mean(grade >= k) * len(grade) + 1) / (len(grade) + 2) for k in range(1, top + 1)]
    start = -np.log(np.array(share) / (1 - np.array(share)))
    gaps = np.log(np.maximum(1e-2, np.diff(start)))
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], gaps])
    m, v = np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(len(grade))
    for turn in range(1, turns + 1):
        w, first, gap = p[: x.shape[1]], p[x.shape[1]], np.exp(p[x.shape[1] + 1 :])
        thresholds = first + np.concatenate([[0], np.cumsum(gap)])
        tail = 1 / (1 + np.exp(np.clip(thresholds - (x @ w.astype(np.float32))[:, None], -50, 50)))
        edge = np.hstack([np.ones((len(x), 1)), tail, np.zeros((len(x), 1))])
        slope = edge * (1 - edge)
        chance = np.maximum(1e-9, edge[rows, grade] - edge[rows, grade + 1])
        to_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance / len(x)
        by_edge = np.zeros((len(x), top + 2))
        by_edge[rows, grade] -= slope[rows, grade] / chance / len(x)
        by_edge[rows, grade + 1] += slope[rows, grade + 1] / chance / len(x)
        to_threshold = by_edge[:, 1:-1].sum(0)
        down = np.cumsum(to_threshold[::-1])[::-1]  # a threshold moves all above it
        up = np.concatenate([to_score.astype(np.float32) @ x - decay * w, down[:1], down[1:] * gap])
        m, v = 0.9 * m + 0.1 * up, 0.999 * v + 0.001 * up * up
        p = p + 0.05 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    w, gap = p[: x.shape[1]], np.exp(p[x.shape[1] + 1 :])
    return GradeModel(w.astype(np.float32), p[x.shape[1]] + np.concatenate([[0], np.cumsum(gap)]))


def train(docs: DataFrame, grades: DataFrame, most: int = 6000, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit on `most` rated documents at most, chosen by the hash of their id; null ratings don't count.

    The tasks turn the chosen texts into features of fixed size, so the driver holds `most` rows of
    2048 numbers whatever the texts' lengths.
    """
    rated = grades.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [features(t).tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("id").cast(pa.string()), batch.column("grade"), pa.array(rows, pa.binary())], names=["id", "grade", "x"])

    rows = sorted(texts.select("id", "grade", "text").mapInArrow(compute, "id string, grade int, x binary").toArrow().to_pylist(), key=lambda r: (r["id"], r["grade"]))
    if not rows:
        return GradeModel(np.zeros(WEIGHTS, np.float32), np.array([0.0]))
    return fit(np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, WEIGHTS), np.array([r["grade"] for r in rows]))


def graded(docs: DataFrame, model: GradeModel, text_col: str = "text", grade: int = 1, prefix: str = "quality") -> DataFrame:
    """All rows and columns of `docs`, with <prefix>_grade (expected) and <prefix>_chance (of `grade` or better).

    A null text counts as empty. A column of `docs` that has one of the two names is replaced.
    """
    small_batches(docs.sparkSession)
    added = [f"{prefix}_grade", f"{prefix}_chance"]
    rows = docs.drop(*added)
    text_at = rows.columns.index(text_col)
    schema = StructType([*rows.schema.fields, *(StructField(c, DoubleType()) for c in added)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            tails = model.tails(text_bytes(batch.column(text_at)))
            chance = tails[:, min(grade, tails.shape[1]) - 1]
            yield pa.record_batch([*batch.columns, pa.array(tails.sum(1)), pa.array(chance)], names=[*batch.schema.names, *added])

    return rows.mapInArrow(compute, schema)
