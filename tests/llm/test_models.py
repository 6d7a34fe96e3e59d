"""Likelihoods, toxic spans, grades and rule votes: against enumeration, and on rows held out of training."""

import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brokerlake.llm import lattice_scores as lattice
from brokerlake.llm import ordinal, toxic_spans
from brokerlake.llm.pieces import PieceModel
from brokerlake.llm.quality_rules import measure, quality_verdicts

# made up for the tests
ODD = [(1, None), (2, ""), (3, " \n "), (4, "One one"), (5, "one"), (5, "one"), (None, "né " * 30), (6, "x" * 3000), (7, "a b c a b c\na b c\n#*")]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(*r, 1, "s") for r in ODD], "doc_id long, text string, score int, kept string")


def test_lattice_sums_over_all_segmentations():
    scores = lattice.normalised({p: -1.0 * len(p) for p in ("▁", "▁a", "a", "b", "ab", "ba", "aba")} | {f"<{b}>": -9.0 for b in range(256)})
    own = lattice.Lattice(scores)
    for word in ("abab", "b", "aabba", "abc"):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
            parts = [text[a:b] for a, b in itertools.pairwise(at)]
            total += math.prod(math.exp(scores[p if p in scores else f"<{ord(p)}>"]) if p in scores or p == "c" else 0.0 for p in parts)
        assert math.isclose(own.log_probability(word), math.log(total), rel_tol=1e-9)


def test_words_side_by_side_sum_to_the_same():
    scores = lattice.normalised({p: -1.0 * len(p) for p in ("▁", "▁a", "a", "b", "ab", "ba", "aba")} | {f"<{b}>": -9.0 for b in range(256)})
    own, words = lattice.Lattice(scores), ["abab", "", "b", "né", "aabba", "語😀a", "ab" * 50, "c" * 60, "a"]
    assert np.allclose(lattice.log_probabilities(own, words), [own.log_probability(w) for w in words], rtol=1e-12)
    together, alone = np.zeros(len(scores)), np.zeros(len(scores))
    lattice.add_expected(own, words, together)
    for word in words:
        own.add_expected(word, 1.0, alone)
    assert np.allclose(together, alone, rtol=1e-9) and lattice.log_probabilities(own, []).size == 0


def test_pieces_are_found_at_all_places_at_once():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("abé😀", k=rng.randrange(1, 7))) for _ in range(900)}
    numbers = {p: i for i, p in enumerate(sorted(pieces))}
    text = "".join(rng.choices("abé😀x", k=3000)) + "\n"
    found = lattice.PieceTree(numbers).matches(np.array([ord(c) for c in text]))
    naive = {(end - 1, n, numbers[text[end - n : end]]) for end in range(1, len(text)) for n in range(1, 7) if text[max(0, end - n) : end] in numbers and end >= n}
    assert len(found[0]) == len(naive) and set(zip(*(x.tolist() for x in found), strict=True)) == naive


def test_estimation_goes_on_after_the_first_turn(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = ["qua", "zel", "mib", "tor"]
    seen = " ".join(a + b for a in parts for b in parts)
    docs = spark.createDataFrame([(1, seen), (2, "torquazel")], "doc_id long, text string")
    once, default = (lattice.lattice_scores(docs, F.col("doc_id") == 1, path, **more).where("held_out").first().score for more in ({"turns": 1}, {}))
    assert default > once + 0.1


def test_counts_and_base_scores(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = lattice.lattice_scores(odd, F.col("doc_id") != 4, path).collect()
    words = {i: [*(t or "").lower().split(), "\n"] for i, t in ODD}
    learn = [w for i, t in ODD if i not in (None, 4) for w in [*(t or "").lower().split(), "\n"]]
    assert len(rows) == len(ODD)
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((learn.count(w) + 1) / (len(learn) + len(set(learn)) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in (None, 4), len(own), len(learn))
        assert r.n_known == sum(w in learn for w in own) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    pieces = lattice.Lattice(lattice.start_scores(PieceModel.read(path)))
    for r in lattice.lattice_scores(odd, F.col("doc_id") != 4, path, turns=0).collect():
        alone = sum(pieces.log_probability(w) for w in words[r.doc_id][:-1]) / math.log(10)
        assert math.isclose(r.lattice_score, alone, rel_tol=1e-6)
    assert lattice.lattice_scores(odd.limit(0), F.lit(True), path).count() == 0


def test_chain_equals_enumeration():
    rng = np.random.default_rng(0)
    steps, first = np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([0.8, 0.2])
    for n in (1, 3, 9):
        scores, starts = rng.normal(size=n) * 2, np.zeros(n, bool)
        starts[[0, n // 2]] = True
        total, sums = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            weight = math.prod((first[y] if starts[t] else steps[tags[t - 1], y]) * math.exp(scores[t] * y) for t, y in enumerate(tags))
            total, sums = total + weight, sums + weight * np.array(tags)
        assert np.allclose(toxic_spans.Chain(scores, starts, steps, first).run()[0], sums / total)


def labelled(spark, n=500):
    """Texts of made-up words, of which some hold insults (toxic) or symbols (poor)."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(20, 90))]
        toxic, poor = i % 5 == 0, i % 7 == 0
        for at in rng.sample(range(len(words)), 3 if toxic else 0):
            words[at] = rng.choice(["blockhead", "Twit,", "numbskull"])
        docs.append((i, " ".join(f"{w}***" for w in words) if poor else " ".join(words)))
        labels.append((i, int(toxic), 0 if poor else 1))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int, grade int")


def test_toxicity_of_held_out_texts(spark, odd):
    docs, labels = labelled(spark)
    model = toxic_spans.train(docs, labels.where("doc_id % 4 != 1"))
    rows = toxic_spans.toxicity(docs.where("doc_id % 4 = 1"), model).join(labels, "doc_id").join(docs, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in rows]) > 0.95
    found = {r.text.encode()[s.start : s.end].strip(b"*,").lower() for r in rows for s in r.spans}
    assert {b"blockhead", b"twit", b"numbskull"} <= found
    assert all(0 <= r.score <= 1 for r in toxic_spans.toxicity(odd, model).collect())
    assert toxic_spans.toxicity(odd, toxic_spans.train(docs, labels.limit(0))).count() == len(ODD)


def test_grades_of_held_out_texts(spark, odd):
    docs, labels = labelled(spark)
    model = ordinal.train(docs, labels.where("doc_id % 4 != 1"))
    rows = ordinal.graded(docs.where("doc_id % 4 = 1"), model).join(labels, "doc_id").collect()
    assert np.mean([(r.quality_chance >= 0.5) == (r.grade == 1) for r in rows]) > 0.95
    assert ordinal.graded(odd, model).columns == [*odd.columns, "quality_grade", "quality_chance"]
    assert ordinal.graded(odd, ordinal.train(docs, labels.limit(0))).count() == len(ODD)


def test_rule_counts_and_verdicts(spark, odd):
    rows = {r.doc_id: r for r in quality_verdicts(odd).collect()}
    assert [rows[7][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 11, 2, 0, 9]
    assert rows[None].word_chars == 60 and rows[None].n_repeat_words == 30
    assert quality_verdicts(odd.limit(0)).count() == 0
    docs, labels = labelled(spark)
    judged = quality_verdicts(docs).join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.grade == 1) for r in judged]) > 0.9


def test_repeated_words_of_texts_with_millions_of_different_words():
    words = [b"%x" % i for i in range(2_200_000)]
    for text, repeated in ((words, 0), ([*words, *words[-5:]], 10), ([*words, *words], 2 * len(words))):
        ids = defaultdict(itertools.count().__next__)
        assert measure(b" ".join(text), ids)[0][4] == repeated


def test_a_long_list_of_ids_repeats_nothing(spark):
    ids = " ".join(f"{i:x}" for i in range(1_500_000))
    docs = spark.createDataFrame([(1, ids)], "doc_id long, text string")
    assert quality_verdicts(docs).first().n_repeat_words == 0


def test_blocks_of_text_are_stored_one_to_a_row_group(spark, monkeypatch):
    """A reader holds a row group's rows together, which are several megabytes each here."""
    monkeypatch.setattr(lattice, "TEXT_PER_BLOCK", 10)
    docs = spark.createDataFrame([(i, "one two three") for i in range(20)], "doc_id long, text string").coalesce(1)
    blocks = lattice.word_blocks(docs, "doc_id", "text", F.lit(0), 1)
    groups = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in blocks.inputFiles()]
    assert sum(g.num_rows for g in groups) == sum(g.num_row_groups for g in groups) > 1
