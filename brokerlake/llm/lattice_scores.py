"""Probability of texts under a lattice of word pieces, summed over all segmentations.

A word's probability mixes three ways to write it: as a whole word counted in the training texts,
as any sequence of pieces of an existing vocabulary, and as a word repeated from earlier in the same
text. The scores of the vocabulary start the piece probabilities, which the training words then
re-estimate by expectation-maximisation.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import slices, small_batches, text_bytes, written
from brokerlake.llm.pieces import PieceModel

MARK = "▁"
END = "\n"  # stands for the end of a text among its words, none of which holds white space
TEXT_PER_BLOCK = 8 << 20
#: Longer words (in characters) are summed one at a time, shorter ones side by side.
LONG_WORD = 60
#: Characters of words that are summed side by side at once.
CHARS_AT_ONCE = 1 << 16
#: How many words of earlier text weigh as much as the corpus.
CORPUS_WEIGHT = 300.0
#: How many words of a sort of text weigh as much as all sorts.
SORT_WEIGHT = 1000.0


def start_scores(model: PieceModel) -> dict[str, float]:
    """Natural-log probabilities of the pieces, and of each byte for what no piece covers.

    A unigram model's scores are such already. Those of a byte-pair model are negative ranks, which
    Zipf's law turns into probabilities.
    """
    scores = {p: s for p, s in model.visible().items() if p.lower() == p}
    if not model.unigram:
        scores = {p: -math.log(rank) for rank, (p, _) in enumerate(sorted(scores.items(), key=lambda x: -x[1]), 10)}
    return normalised(scores | {f"<{b}>": min(scores.values(), default=0.0) for b in range(256)})


def normalised(scores: dict[str, float]) -> dict[str, float]:
    top = max(scores.values())
    total = top + math.log(sum(math.exp(s - top) for s in scores.values()))
    return {p: s - total for p, s in scores.items()}


def log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    top = max(terms)
    return top + math.log(sum([math.exp(t - top) for t in terms]))


def is_byte(piece: str) -> bool:
    return piece.startswith("<") and piece.endswith(">") and piece[1:-1].isdigit()


class PieceTree:
    """Finds all pieces in a text, going one character further from all places at a time.

    A node is the beginning of a piece. Its links are kept in one open hash table of arrays.
    """

    def __init__(self, pieces: dict[str, int]):
        links: dict[int, int] = {}
        numbers = [-1]
        for piece, number in pieces.items():
            node = 0
            for char in piece:
                node = links.setdefault(node << 21 | ord(char), len(numbers))
                if node == len(numbers):
                    numbers.append(-1)
            numbers[node] = number
        self.numbers = np.array(numbers)
        self.bits = max(4, (4 * len(links)).bit_length())
        self.keys, self.nodes = np.full(1 << self.bits, -1), np.zeros(1 << self.bits, np.int64)
        keys, nodes = np.fromiter(links.keys(), np.int64, len(links)), np.fromiter(links.values(), np.int64, len(links))
        slot = self.slots(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            own = self.keys[slot] == keys
            self.nodes[slot[own]] = nodes[own]
            keys, nodes, slot = keys[~own], nodes[~own], self.after(slot[~own])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def after(self, slot: np.ndarray) -> np.ndarray:
        return slot + 1 & (1 << self.bits) - 1

    def follow(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The node that each character leads to, 0 for none."""
        keys = nodes << 21 | chars
        slot = self.slots(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.nodes[slot], 0)
        other = np.flatnonzero((held != keys) & (held >= 0))
        slot = slot[other]
        while len(other):
            slot = self.after(slot)
            held = self.keys[slot]
            hit = held == keys[other]
            found[other[hit]] = self.nodes[slot[hit]]
            more = ~hit & (held >= 0)
            other, slot = other[more], slot[more]
        return found

    def matches(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Last place, length and number of each piece in the text, whose last character is in no piece."""
        at, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        found = []
        while len(at):
            node, length = self.follow(node, chars[at]), length + 1
            on = node > 0
            at, node = at[on], node[on]
            number = self.numbers[node]
            whole = number >= 0
            found.append((at[whole], np.full(np.count_nonzero(whole), length), number[whole]))
            at = at + 1
        ends, lengths, numbers = (np.concatenate(x) for x in zip(*found, strict=True))
        return ends, lengths, numbers


class Lattice:
    """All segmentations of a word into pieces; characters without a piece of their own are also bytes."""

    def __init__(self, scores: dict[str, float]):
        self.names = list(scores)
        number = {p: i for i, p in enumerate(self.names)}
        self.bytes = [(number[f"<{b}>"], scores[f"<{b}>"]) for b in range(256)]
        self.single = {p for p in self.names if len(p) == 1}
        self.scores = np.array(list(scores.values()))
        self.tree = PieceTree({p: i for p, i in number.items() if not is_byte(p) and END not in p})

    @cached_property
    def pieces(self) -> list[tuple[int, float, int]]:
        return [(len(piece), score, i) for i, (piece, score) in enumerate(zip(self.names, self.scores.tolist(), strict=True))]

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds the pieces in one long word."""
        found = ahocorasick.Automaton()
        for i, piece in enumerate(self.names):
            if not is_byte(piece):
                found.add_word(piece, i)
        found.make_automaton()
        return found

    def edges(self, text: str) -> list[list[tuple[int, float, int]]]:
        """For each character, the pieces that end with it: (length, score, number)."""
        found: list[list[tuple[int, float, int]]] = [[] for _ in text]
        for end, match in self.matches.iter(text):
            found[end].append(self.pieces[match])
        for end, char in enumerate(text):
            if char not in self.single:
                own = [self.bytes[b] for b in char.encode()]
                found[end].append((1, sum(s for _, s in own), -1 - end))
        return found

    def forward(self, edges: list[list[tuple[int, float, int]]]) -> list[float]:
        """Log probability of each beginning of the word."""
        reach = [0.0]
        for end, own in enumerate(edges, 1):
            reach.append(log_sum([reach[end - length] + score for length, score, _ in own]))
        return reach

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(MARK + word))[-1]

    def add_expected(self, word: str, weight: float, into: np.ndarray) -> None:
        """Add the expected number of each piece over all segmentations of a word."""
        text = MARK + word
        edges = self.edges(text)
        reach = self.forward(edges)
        rest = [-math.inf] * len(text) + [0.0]
        for end in range(len(text), 0, -1):
            after = rest[end]
            for length, score, piece in edges[end - 1]:
                share = weight * math.exp(reach[end - length] + score + after - reach[-1])
                if piece >= 0:
                    into[piece] += share
                else:
                    for b in text[end - 1].encode():
                        into[self.bytes[b][0]] += share
                before, more = rest[end - length], score + after
                high, low = (before, more) if before > more else (more, before)
                rest[end - length] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high


class Batch:
    """The lattices of many words at once, longest first: the same sums as `Lattice`, a character of every word at a time.

    Chances are kept relative to the likeliest way to each place, so that none gets too small for a number.
    """

    def __init__(self, lattice: Lattice, words: list[str]):
        text = "".join([f"{MARK}{w}{END}" for w in words])  # no piece in a word holds END, so none crosses it
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        stops = np.flatnonzero(chars == ord(END))
        lengths = np.diff(stops, prepend=-1) - 1
        end, length, piece = lattice.tree.matches(chars)
        # characters without a piece of their own, as bytes
        kinds, place = np.unique(chars, return_inverse=True)
        spelt = np.array([0.0 if chr(c) in lattice.single or chr(c) == END else sum(lattice.bytes[b][1] for b in chr(c).encode()) for c in kinds])
        other = np.flatnonzero(spelt[place])
        end, length = np.concatenate([end, other]), np.concatenate([length, np.ones(len(other), np.int64)])
        self.piece = np.concatenate([piece, -1 - chars[other]])
        score = np.concatenate([lattice.scores[piece], spelt[place[other]]])
        # sums are rows of one value per word, a row for each number of characters
        many, self.width = len(words), int(lengths[0])
        word = np.repeat(np.arange(many), lengths + 1)
        depth = np.arange(len(chars)) - np.repeat(stops - lengths, lengths + 1)
        self.shape = (self.width + 1, many)
        self.last = lengths * many + np.arange(many)
        self.word = word[end]
        self.to = (depth[end] + 1) * many + self.word
        self.start = self.to - length * many
        # pieces by length and last character: first characters of all words, then second ones
        self.ends = np.cumsum(np.append(0, many - np.cumsum(np.bincount(lengths))[:-1]))
        at = (length - 1, self.ends[depth[end]] + self.word)
        self.steps = np.full((int(length.max()), self.ends[-1]), -np.inf)
        self.steps[at] = score
        best = np.zeros(self.shape)
        for now, before, steps in self.each(best):
            (steps + before).max(0, out=now)
        self.best = best.ravel()
        self.chance = np.exp(score + self.best[self.start] - self.best[self.to])
        self.steps.fill(0.0)
        self.steps[at] = self.chance

    def each(self, sums: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of characters: its sums, those that pieces lead from, nearest first, and these pieces."""
        for n in range(1, self.width + 1):
            a, b = self.ends[n - 1], self.ends[n]
            far = min(n, len(self.steps))
            yield sums[n, : b - a], sums[n - far : n, : b - a][::-1], self.steps[:far, a:b]

    def forward(self) -> np.ndarray:
        reach = np.ones(self.shape)
        for now, before, steps in self.each(reach):
            np.einsum("ij,ij->j", steps, before, out=now)
        return reach.ravel()

    def log_probabilities(self) -> np.ndarray:
        return self.best[self.last] + np.log(self.forward()[self.last])

    def add_expected(self, lattice: Lattice, into: np.ndarray) -> None:
        """Add the expected number of each piece, every word counting once."""
        reach, rest = self.forward(), np.zeros(self.shape)
        rest.ravel()[self.last] = 1 / reach[self.last]
        for now, before, steps in reversed(list(self.each(rest))):
            before += steps * now
        share = reach[self.start] * self.chance * rest.ravel()[self.to]
        whole = self.piece >= 0
        into += np.bincount(self.piece[whole], share[whole], len(into))
        chars, place = np.unique(-1 - self.piece[~whole], return_inverse=True)
        for char, n in zip(chars, np.bincount(place, share[~whole], len(chars)), strict=True):
            for b in chr(char).encode():
                into[lattice.bytes[b][0]] += n


def side_by_side(words: list[str]) -> Iterator[list[int]]:
    """Places of the words that are short enough to be summed together, in bounded lots of like length, longest first."""
    lot, chars = [], 0
    for at in sorted((i for i, w in enumerate(words) if len(w) <= LONG_WORD), key=lambda i: -len(words[i])):
        lot.append(at)
        chars += len(words[at]) + 2
        if chars >= CHARS_AT_ONCE:
            yield lot
            lot, chars = [], 0
    if lot:
        yield lot


def log_probabilities(lattice: Lattice, words: list[str]) -> np.ndarray:
    found = np.array([lattice.log_probability(w) if len(w) > LONG_WORD else 0.0 for w in words])
    for lot in side_by_side(words):
        found[lot] = Batch(lattice, [words[i] for i in lot]).log_probabilities()
    return found


def add_expected(lattice: Lattice, words: list[str], into: np.ndarray) -> None:
    """Add the expected number of each piece over all segmentations of the words, each counting once."""
    for word in words:
        if len(word) > LONG_WORD:
            lattice.add_expected(word, 1.0, into)
    for lot in side_by_side(words):
        Batch(lattice, [words[i] for i in lot]).add_expected(lattice, into)


def word_blocks(docs: DataFrame, id_col: str, text_col: str, kind: Column, kinds: int) -> DataFrame:
    """Texts as numbers into a word list per block, with how often the block's training texts use each word.

    `kind` numbers the sorts of training text from 0; null marks a text that isn't learnt from.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_PER_BLOCK):
            numbers: dict[bytes, int] = defaultdict(count().__next__)
            codes = []
            for text in text_bytes(batch.column("text")):
                words = text.lower().split()  # on bytes: A-Z only, and ASCII white space
                words.append(END.encode())
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            lengths = [len(c) for c in codes]
            every = np.concatenate(codes)
            own = np.repeat(batch.column("kind").fill_null(kinds).to_numpy(), lengths)
            counts = np.bincount(own * len(numbers) + every, minlength=(kinds + 1) * len(numbers)).reshape(kinds + 1, -1)
            row = {
                "block": ([uuid.uuid4().int >> 65], pa.int64()),
                "ids": ([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                "held_out": ([batch.column("kind").is_null().to_pylist()], pa.list_(pa.bool_())),
                "ends": ([np.cumsum(lengths)], pa.list_(pa.int64())),
                "codes": ([every.astype(np.uint32).tobytes()], pa.binary()),
                "words": ([[w.decode() for w in numbers]], pa.list_(pa.string())),
                **{f"n{k}": ([counts[k]], pa.list_(pa.int64())) for k in range(kinds)},
            }
            yield pa.record_batch([pa.array(v, t) for v, t in row.values()], names=list(row))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), kind.cast("int").alias("kind"))
    schema = "block long, ids array<long>, held_out array<boolean>, ends array<long>, codes binary, words array<string>"
    return written(rows.mapInArrow(compute, schema + "".join(f", n{k} array<long>" for k in range(kinds))), large_rows=True)


_COUNT = np.dtype([("kind", "u1"), ("n", "<i8")])


def packed_counts(counts: np.ndarray) -> pa.Array:
    """The counts above 0 of each row (a word) with their column (a sort of text), as one binary value per row."""
    rows, kinds = np.nonzero(counts)
    found = np.empty(len(rows), _COUNT)
    found["kind"], found["n"] = kinds, counts[rows, kinds]
    ends = np.cumsum(np.bincount(rows, minlength=len(counts))) * _COUNT.itemsize
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(found.tobytes())])


def unpacked_counts(packed: pa.Array, kinds: int) -> np.ndarray:
    """The counts of `packed_counts`, one row per sort of text."""
    values = packed.to_pylist()
    found = np.frombuffer(b"".join(values), _COUNT)
    counts = np.zeros((kinds, len(values)))
    counts[found["kind"], np.repeat(np.arange(len(values)), [len(v) // _COUNT.itemsize for v in values])] = found["n"]
    return counts


def learn_pieces(totals: DataFrame, scores: dict[str, float], turns: int) -> dict[str, float]:
    """Piece probabilities that make the different training words likeliest, from a start.

    Each different word counts once: the pieces stand in for rare and new words. A turn reads every
    training word; a task returns one sum per piece.
    """
    names = list(scores)
    for _ in range(turns):

        def expect(batches: Iterator[pa.RecordBatch], scores: dict[str, float] = scores) -> Iterator[pa.RecordBatch]:
            lattice, sums = Lattice(scores), np.zeros(len(scores))
            for batch in batches:
                add_expected(lattice, batch.column("word").to_pylist(), sums)
            used = np.flatnonzero(sums)
            yield pa.record_batch([pa.array(used), pa.array(sums[used])], names=["piece", "n"])

        words = totals.where((F.col("n") > 0) & (F.col("word") != END)).select("word")
        sums = words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(names), 0.01)
        expected[sums["piece"].to_numpy(int)] += sums["n"].to_numpy()
        scores = normalised(dict(zip(names, np.log(expected).tolist(), strict=True)))
    return scores


def sorts_of_text(docs: DataFrame, training: Column, column: str | None, most: int = 8) -> tuple[Column, int]:
    """Number of each training row's sort, null for other rows; and how many sorts there are.

    The commonest values of `column` are sorts of their own, all others share the last one.
    """
    learns = F.coalesce(training, F.lit(False))
    if column is None:
        return F.when(learns, 0), 1
    seen = docs.where(learns).groupBy(column).count().orderBy(F.desc("count"), column).limit(most - 1).collect()
    number = F.lit(len(seen))
    for k, row in enumerate(seen):
        number = F.when(F.col(column).eqNullSafe(F.lit(row[0])), k).otherwise(number)
    return F.when(learns, number), len(seen) + 1


def lattice_scores(docs: DataFrame, training: Column, model_path: str, id_col: str = "doc_id", text_col: str = "text", sort_col: str | None = None, turns: int = 4) -> DataFrame:
    """Log10 probabilities of all texts under the lattice and under smoothed word counts.

    `training` marks the rows to learn from; null counts as false. `sort_col` may name a column,
    such as the language, whose commonest values get word counts of their own; a text is scored
    without it, as the sum over all sorts. Texts are words between ASCII white space with A-Z in
    lower case, and one end each; a null or empty text is only an end.
    Returns (id_col, held_out, n_tokens, n_known, train_tokens, base_score, score, lattice_score):
    n_known tokens stand in the training texts, which have train_tokens; base_score adds one to every
    count; lattice_score is that of the words in pieces alone, without word counts, repeats and ends.
    Repeated rows stay, and each counts.

    Words are counted per block of texts first, so a shuffle gets a word once per block, and each
    block gets back the counts and probabilities of its own words alone.
    """
    small_batches(docs.sparkSession)
    kind, kinds = sorts_of_text(docs, training, sort_col)
    each = [f"n{k}" for k in range(kinds)]
    blocks = word_blocks(docs, id_col, text_col, kind, kinds)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", *each)).alias("at", "w")).select("block", "at", F.col("w.words").alias("word"), *(F.col(f"w.{c}").alias(c) for c in each))
    totals = written(listed.groupBy("word").agg(*(F.sum(c).alias(c) for c in each)).withColumn("n", sum((F.col(c) for c in each), F.lit(0))))
    end = F.col("word") == END
    state = totals.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), *(F.sum(F.when(~end, F.col(c))) for c in each), *(F.sum(F.when(end, F.col(c))) for c in each)).first()
    tokens, known, once, twice, *rest = (int(x or 0) for x in state)
    words, texts = np.array(rest[:kinds], float), np.array(rest[kinds:], float)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    running = max(1.0, words.sum())
    new = min(1.0, discount * (known - 1) / running) if known > 1 else 1.0  # chance of a word to be written in pieces
    stop = (texts.sum() + 1) / (tokens + 2)
    prior = np.log((texts + 1) / (texts.sum() + kinds))
    scores = learn_pieces(totals, start_scores(PieceModel.read(model_path)), turns if known > 1 else 0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores)
        for batch in batches:
            own = batch.column("word").to_pylist()
            pieces = log_probabilities(lattice, ["" if w == END else w for w in own])
            pieces[[i for i, w in enumerate(own) if w == END]] = 0.0
            yield pa.record_batch([batch.column("word"), pa.array(pieces.astype(np.float32)), packed_counts(np.stack([batch.column(c).to_numpy() for c in each], 1))], names=["word", "pieces", "counts"])

    judged = totals.mapInArrow(judge, "word string, pieces float, counts binary")
    back = listed.select("block", "at", "word").join(judged, "word")
    lists = back.groupBy("block").agg(F.collect_list(F.struct("at", "pieces", "counts")).alias("own"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column("own")[i].values
                at = own.field("at").to_numpy()
                pieces, by_kind = np.zeros(len(at)), np.zeros((kinds, len(at)))
                pieces[at] = own.field("pieces").to_numpy()
                by_kind[:, at] = unpacked_counts(own.field("counts"), kinds)
                n = by_kind.sum(0)
                # words of a sort, then of all sorts, then pieces; each step gets what the one before leaves
                overall = np.logaddexp(np.log(np.maximum(n - discount, 1e-300) / running), math.log(new) + pieces)
                logs = np.logaddexp(np.log(np.maximum(by_kind, 1e-300) / (words + SORT_WEIGHT)[:, None]), np.log(SORT_WEIGHT / (words + SORT_WEIGHT))[:, None] + overall)
                codes = np.frombuffer(batch.column("codes")[i].as_py(), np.uint32).astype(np.int64)
                ends = batch.column("ends")[i].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                base = np.log10((n + 1) / (tokens + known + 1))[codes]
                used, place = earlier_uses(codes, starts, ends)
                by_sort = []
                for log, first in zip(logs, prior, strict=True):
                    # a word of the corpus, or one of the text so far
                    chance = np.logaddexp(log[codes] + math.log(CORPUS_WEIGHT), np.log(np.maximum(used, 1e-300))) - np.log(place + CORPUS_WEIGHT) + math.log1p(-stop)
                    chance[ends - 1] = math.log(stop)
                    by_sort.append(first + np.add.reduceat(chance, starts))
                columns = {
                    "id": batch.column("ids")[i].values,
                    "held_out": batch.column("held_out")[i].values,
                    "n_tokens": pa.array(ends - starts),
                    "n_known": pa.array(np.add.reduceat((n > 0)[codes].astype(np.int64), starts)),
                    "train_tokens": pa.array(np.full(len(ends), tokens)),
                    "base_score": pa.array(np.add.reduceat(base, starts)),
                    "score": pa.array(np.logaddexp.reduce(by_sort) / math.log(10)),
                    "lattice_score": pa.array(np.add.reduceat(pieces[codes], starts) / math.log(10)),
                }
                yield pa.record_batch(list(columns.values()), names=list(columns))

    found = blocks.select("block", "ids", "held_out", "ends", "codes").join(lists, "block")
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double"
    return found.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def earlier_uses(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: how often it stands earlier in its own text, and how many words do."""
    text = np.repeat(np.arange(len(ends)), ends - starts)
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], np.diff(keys[order]) != 0])
    used = np.empty(len(keys))
    used[order] = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return used, np.arange(len(codes)) - starts[text]
