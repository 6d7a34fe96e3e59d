"""Quality by weak supervision: rules that vote or abstain, weighed by how they agree.

No rule alone rejects a text. Each votes good, bad or nothing; expectation-maximisation over the
vote patterns of all documents estimates how often each rule says what in good and in bad texts,
and the posterior probability of being good decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import slices, text_bytes, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALLS = bytes(range(97, 123))
MARKS = b"!?"
DIGITS = b"0123456789"
_SHORT = re.compile(rb"(?<![^\x20\x09-\x0d])[^\x00-\x40\x5b-\x60\x7b-\x7f]{1,3}(?![^\x20\x09-\x0d])")

#: Rule: (measure, good at or below, bad above) or, turned round, (measure, good at or above, bad below).
LOW_IS_GOOD = {
    "symbols_per_word": (0.02, 0.15),
    "repeated_line_share": (0.05, 0.3),
    "repeated_word_share": (0.1, 0.3),
    "capital_share": (0.2, 0.5),
    "marks_per_word": (0.05, 0.3),
    "digit_share": (0.1, 0.3),
    "mean_word_length": (9.0, 14.0),
}
HIGH_IS_GOOD = {"short_word_share": (0.15, 0.05)}
RULES = [*LOW_IS_GOOD, *HIGH_IS_GOOD]


def without(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: list[bytes], ids: dict[bytes, int]) -> int:
    """Words covered by three-word windows that occur at least twice, the first time included."""
    if len(words) < 4:
        return 0
    n = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    if n.max() < 1 << 21:
        windows = (n[:-2] << 42) | (n[1:-1] << 21) | n[2:]
    else:  # three numbers don't fit into one: number the pairs first
        pairs = np.unique((n[:-1] << 32) | n[1:], return_inverse=True)[1]
        windows = (pairs[:-1] << 32) | n[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(words), bool)
    hit = np.concatenate([order[1:][same], order[:-1][same]])
    for step in range(3):
        twice[hit + step] = True
    return int(twice.sum())


def measure(text: bytes, ids: dict[bytes, int]) -> tuple[list[int], list[float]]:
    """The counts of a text and the measures that the rules judge."""
    words = text.split()  # ASCII white space, as bytes
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(b"".join(words).decode("utf-8", "replace"))
    counts = [len(words), chars, without(text, SYMBOLS), len(lines) - len(set(lines)), repeated_words(words, ids)]
    n, capitals = max(1, len(words)), without(text, CAPITALS)
    letters = capitals + without(text, SMALLS)
    rates = [counts[2] / n, counts[3] / max(1, len(lines)), counts[4] / n, capitals / max(1, letters), without(text, MARKS) / n, without(text, DIGITS) / max(1, chars), chars / n]
    return counts, [*rates, len(_SHORT.findall(text)) / n]


def votes(rates: np.ndarray) -> np.ndarray:
    """1 good, 2 bad, 0 abstains: a row per text, a column per rule."""
    out = np.zeros(rates.shape, np.int64)
    for i, rule in enumerate(RULES):
        x = rates[:, i]
        good, bad = LOW_IS_GOOD.get(rule) or HIGH_IS_GOOD[rule]
        out[:, i] = np.where((x <= good) if rule in LOW_IS_GOOD else (x >= good), 1, np.where((x > bad) if rule in LOW_IS_GOOD else (x < bad), 2, 0))
    return out


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, the counts, pattern: the votes as a base-3 number) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[bytes, int] = defaultdict(count().__next__)
        for batch in slices(batches, "text"):
            if len(ids) > 500_000:  # bounds memory, and keeps word numbers small enough for the short way
                ids = defaultdict(count().__next__)
            rows = []
            for t in text_bytes(batch.column("text")):
                # a very long text gets word numbers of its own
                rows.append(measure(t, defaultdict(count().__next__) if len(t) > 2 << 20 else ids))
            counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
            pattern = votes(np.array([r[1] for r in rows]).reshape(-1, len(RULES))) @ 3 ** np.arange(len(RULES))
            yield pa.record_batch([batch.column("id"), *map(pa.array, counts.T), pa.array(pattern)], names=["id", *COUNTS, "pattern"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", pattern long")


def learn(patterns: np.ndarray, weights: np.ndarray, turns: int = 100) -> np.ndarray:
    """Posterior probability of good for each vote pattern, by expectation-maximisation.

    Starts from the balance of votes. Each rule's say in good and bad texts is estimated with a few
    imagined votes in the right sense, so a rule that hardly ever speaks can't turn round.
    """
    said = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = 1 / (1 + np.exp(4.0 * (said == 2).sum(1) - 0.5 * (said == 1).sum(1)))
    total = weights.sum()
    prior = np.array([[1.0, 4.0, 0.5], [1.0, 1.0, 3.0]]) * max(1.0, total / 1000)
    for _ in range(turns):
        logs = []
        for cls, share in enumerate((good, 1 - good)):
            w = weights * share
            table = np.stack([((said == v) * w[:, None]).sum(0) for v in range(3)]) + prior[cls][:, None]
            table /= table.sum(0)
            logs.append(np.log((w.sum() + 1) / (total + 2)) + np.log(table[said, np.arange(len(RULES))]).sum(1))
        now = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return good


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """(id_col, counts, good_probability, kept) of every row; null is an empty text, repeated rows stay.

    Votes are summed over all documents by pattern before anything reaches the driver; there are
    3 to the number of rules patterns at most.
    """
    rows = written(measured(docs, id_col, text_col))
    seen = rows.groupBy("pattern").count().toPandas()
    good = learn(seen["pattern"].to_numpy(np.int64), seen["count"].to_numpy(float)) if len(seen) else []
    table = docs.sparkSession.createDataFrame([(int(p), float(g)) for p, g in zip(seen["pattern"], good, strict=True)], "pattern long, good_probability double")
    judged = rows.join(F.broadcast(table), "pattern")
    return judged.select(F.col("id").alias(id_col), *COUNTS, "good_probability", (F.col("good_probability") >= least).alias("kept"))
