"""Toxic spans by a linear-chain conditional random field over words.

Documents are labelled, words are not, so the training words get their labels from the documents:
a word in a toxic text is toxic if it, or a beginning of it, is far more common in toxic texts than
in clean ones. The chain then tags words in context; a document's score comes from the marginal
probabilities of its words, and its spans are the words that are more likely toxic than not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import Memo, slices, text_bytes

SLOTS = 1 << 18
LANE = 64  # words that a lane of the chain goes through one after another
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_EDGES = bytes(c for c in range(33, 128) if not chr(c).isalnum())


def signs(word: bytes) -> tuple[int, ...]:
    """Slots of a word without outer punctuation, and of its first three to seven letters."""
    core = word.lower().strip(_EDGES).decode("utf-8", "replace")
    return tuple(crc32(s.encode()) % SLOTS for s in (core, *(f"^{core[:k]}" for k in range(3, 8) if len(core) >= k)))


def tells(toxic: int, clean: int, share: float) -> bool:
    """Whether a sign is far more frequent in toxic texts than their share explains, and beyond chance."""
    want = [(toxic + clean) * share, (toxic + clean) * (1 - share)]
    surprise = 2 * sum(n * np.log(n / w) for n, w in zip((toxic, clean), want, strict=True) if n and w)
    return toxic > 0 and toxic * (1 - share) > 8 * (clean + 0.1) * share and surprise > 35


class Chain:
    """Forward-backward over many two-state chains laid end to end.

    The words are cut into lanes of equal length that advance together. A lane's effect on the
    state is a 2x2 matrix, so a pass over the lanes' matrices gives each lane the state it starts
    from, and the results are those of one pass over whole texts.
    """

    def __init__(self, scores: np.ndarray, starts: np.ndarray, steps: np.ndarray, first: np.ndarray):
        """scores: log odds of each word being tagged; starts: first words of texts; steps[i, j]: i to j."""
        self.n, self.lanes = len(scores), -(-len(scores) // LANE)
        room = self.lanes * LANE - self.n
        odds = np.exp(np.clip(np.append(scores, np.zeros(room)), -30, 30)).reshape(self.lanes, LANE).T
        new = np.append(starts, np.ones(room, bool)).reshape(self.lanes, LANE).T
        # move[t][i][j]: from state i before word t to state j at it, the word's own odds included
        self.move = [[np.where(new, first[j], steps[i, j]) * (odds if j else 1.0) for j in (0, 1)] for i in (0, 1)]

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """P(tagged) of each word; and, for each word, forward odds share and backward share."""
        m, lanes = self.move, self.lanes
        p = [[np.ones(lanes), np.zeros(lanes)], [np.zeros(lanes), np.ones(lanes)]]
        for t in range(LANE):
            p = [[p[i][0] * m[0][j][t] + p[i][1] * m[1][j][t] for j in (0, 1)] for i in (0, 1)]
            total = p[0][0] + p[0][1] + p[1][0] + p[1][1]
            p = [[x / total for x in row] for row in p]
        whole = np.stack([p[0][0], p[0][1], p[1][0], p[1][1]], axis=1).tolist()
        ahead, behind = np.empty(lanes), np.empty(lanes)
        share = 0.5
        for k, (a, b, c, d) in enumerate(whole):
            ahead[k] = share
            zero, one = (1 - share) * a + share * c, (1 - share) * b + share * d
            share = one / (zero + one)
        share = 0.5
        for k in range(lanes - 1, -1, -1):
            a, b, c, d = whole[k]
            behind[k] = share
            zero, one = a * (1 - share) + b * share, c * (1 - share) + d * share
            share = one / (zero + one)
        forward, backward = np.empty((LANE, lanes)), np.empty((LANE, lanes))
        for t in range(LANE):
            zero, one = (1 - ahead) * m[0][0][t] + ahead * m[1][0][t], (1 - ahead) * m[0][1][t] + ahead * m[1][1][t]
            forward[t] = ahead = one / (zero + one)
        for t in range(LANE - 1, -1, -1):
            backward[t] = behind
            zero, one = m[0][0][t] * (1 - behind) + m[0][1][t] * behind, m[1][0][t] * (1 - behind) + m[1][1][t] * behind
            behind = one / (zero + one)
        f, b = forward.T.ravel()[: self.n], backward.T.ravel()[: self.n]
        return f * b / (f * b + (1 - f) * (1 - b)), f, b

    def pairs(self, forward: np.ndarray, backward: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Expected number of each step i to j over the words `inner`, which follow another word."""
        before = [1 - forward[inner - 1], forward[inner - 1]]
        after = [1 - backward[inner], backward[inner]]
        each = np.array([[before[i] * self.move[i][j].T.ravel()[inner] * after[j] for j in (0, 1)] for i in (0, 1)])
        return (each / each.sum((0, 1))).sum(2)


@dataclass(frozen=True)
class SpanModel:
    weights: list[float]  # of the slots
    bias: float
    steps: np.ndarray
    first: np.ndarray
    document: np.ndarray  # weights of summary(), the constant last

    def word_score(self, word: bytes) -> float:
        weight = self.weights
        return self.bias + sum([weight[s] for s in signs(word)])

    def marginals(self, texts: list[bytes], scores: Memo) -> tuple[np.ndarray, np.ndarray]:
        """P(toxic) of every word of the texts, and the words' bounds by text."""
        lengths = []
        flat = []
        for t in texts:
            words = t.split()
            lengths.append(len(words))
            flat.append(np.fromiter(map(scores.__getitem__, words), float, len(words)))
        ends = np.cumsum([0, *lengths])
        if not ends[-1]:
            return np.zeros(0), ends
        starts = np.zeros(ends[-1], bool)
        starts[ends[:-1][np.diff(ends) > 0]] = True
        return Chain(np.concatenate(flat), starts, self.steps, self.first).run()[0], ends

    def scores(self, marginals: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary(marginals, ends) @ self.document, -30, 30)))


def summary(marginals: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of each text: highest marginal, log of the expected number of toxic words, 1."""
    sums = np.concatenate([[0.0], np.cumsum(marginals)])
    total = np.maximum(0, sums[ends[1:]] - sums[ends[:-1]])
    full = np.diff(ends) > 0
    top = np.zeros(len(total))
    if full.any():
        top[full] = np.maximum.reduceat(marginals, ends[:-1][full])
    return np.stack([top, np.log1p(total), np.ones(len(total))], axis=1)


def fit(texts: list[bytes], toxic: np.ndarray, prior: float, turns: int = 16) -> SpanModel:
    """Fit to labelled texts; `prior` is the share of toxic ones among all, the sample may have more."""
    toxic = np.asarray(toxic, bool)
    ids: dict[bytes, int] = {}
    docs = [np.array([ids.setdefault(w, len(ids)) for w in t.split()], np.int64) for t in texts]
    own = [signs(w) for w in ids]
    # how often each sign stands in toxic and in clean texts, three times a text at most
    seen = [Counter(), Counter()]
    for words, y in zip(docs, toxic, strict=True):
        for sign, n in Counter(chain.from_iterable(own[w] for w in words.tolist())).items():
            seen[int(y)][sign] += min(n, 3)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    telling = {s for s, n in seen[1].items() if tells(n, seen[0][s], n_toxic / max(1, n_toxic + n_clean))}
    word_is = np.array([any(s in telling for s in o) for o in own], bool) if own else np.zeros(0, bool)

    ends = np.cumsum([0, *map(len, docs)])
    flat = np.concatenate(docs) if docs else np.zeros(0, np.int64)
    starts = np.zeros(len(flat), bool)
    starts[ends[:-1][np.diff(ends) > 0]] = True
    label = word_is[flat] & np.repeat(toxic, np.diff(ends)) if len(flat) else np.zeros(0, bool)
    weights, bias, log_steps = np.zeros(SLOTS), -4.0, np.log([[0.95, 0.05], [0.6, 0.4]])
    if len(flat):
        slot = np.array(list(chain.from_iterable(own)))
        owner = np.repeat(np.arange(len(own)), [len(o) for o in own])
        inner = np.flatnonzero(~starts)
        inner = inner[inner > 0]
        true_steps = np.zeros((2, 2))
        np.add.at(true_steps, (label[inner - 1].astype(int), label[inner].astype(int)), 1)
        pace = np.zeros(SLOTS)
        for _ in range(turns):
            word = bias + np.bincount(owner, weights[slot], len(own))
            links = Chain(word[flat], starts, np.exp(log_steps), np.array([0.95, 0.05]))
            p, forward, backward = links.run()
            by_word = np.bincount(flat, label - p, len(own))
            up = np.bincount(slot, by_word[owner], SLOTS) - 0.05 * weights
            pace += up * up
            weights += 0.8 * up / np.sqrt(pace + 1e-6)
            bias += np.clip(10 * (label - p).mean(), -0.5, 0.5)
            change = true_steps - links.pairs(forward, backward, inner)
            log_steps += 2.0 * change / (true_steps.sum(1, keepdims=True) + 10)
            log_steps -= np.log(np.exp(log_steps).sum(1, keepdims=True))
    steps = np.exp(log_steps)
    model = SpanModel(weights.tolist(), bias, steps, np.array([0.95, 0.05]), np.zeros(3))
    marginals, ends = model.marginals(texts, Memo(model.word_score))
    x = summary(marginals, ends)
    by_label = np.where(toxic, prior / max(1, n_toxic), (1 - prior) / max(1, n_clean))
    document = np.array([0.0, 0.0, np.log(prior / (1 - prior))])
    for _ in range(25):  # Newton's method, each label weighing as much as among all texts
        p = 1 / (1 + np.exp(-np.clip(x @ document, -30, 30)))
        slope = x.T @ (by_label * (toxic - p)) - 1e-4 * document * [1, 1, 0]
        curve = (x * (by_label * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(3)
        document = document + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return SpanModel(model.weights, bias, steps, model.first, document)


def train(docs: DataFrame, labels: DataFrame, most: int = 2400, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SpanModel:
    """Fit on a sample of labelled documents: up to a third of `most` toxic ones and the rest clean.

    The sample is chosen by the hash of the id, from texts of up to `longest` bytes, so the driver
    holds most * longest bytes at the very most. Rows with null labels don't count.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = min(0.9, max(0.001, shares.get(True, 0) / max(1, sum(shares.values()))))
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("toxic").orderBy(*order).limit(most // 3).unionByName(known.where("not toxic").orderBy(*order).limit(most - most // 3))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.octet_length("text") <= longest)
    rows = sorted(texts.join(F.broadcast(chosen), "id").select("id", "toxic", "text").toArrow().to_pylist(), key=lambda r: (str(r["id"]), r["text"]))
    return fit([r["text"].encode() for r in rows], np.array([r["toxic"] for r in rows], bool), prior)


def toxicity(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, spans) of every row; a null or empty text gets the score of one without toxic words.

    spans holds (start, end, probability) of each word that is more likely toxic than not, the
    offsets counted in UTF-8 bytes. Repeated rows stay.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Memo(model.word_score)
        for batch in slices(batches, "text"):
            texts = text_bytes(batch.column("text"))
            marginals, ends = model.marginals(texts, scores)
            scores.trim()
            spans: list[list[dict]] = [[] for _ in texts]
            hits = np.flatnonzero(marginals >= 0.5)
            for i in np.unique(np.searchsorted(ends, hits, side="right") - 1):
                own = marginals[ends[i] : ends[i + 1]]
                spans[i] = [{"start": w.start(), "end": w.end(), "probability": p} for w, p in zip(_WORD.finditer(texts[i]), own.tolist(), strict=True) if p >= 0.5]
            yield pa.record_batch([batch.column("id"), pa.array(model.scores(marginals, ends)), pa.array(spans, pa.list_(span))], names=["id", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, score double, spans array<struct<start:int,end:int,probability:double>>"
    return rows.mapInArrow(compute, out).withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
