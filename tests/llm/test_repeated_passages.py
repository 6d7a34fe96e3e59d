"""Suffix arrays against sorting, and removed passages against a byte-by-byte reading."""

import random

import pyarrow.parquet as pq
import pytest

from brokerlake.llm import repeated_passages
from brokerlake.llm.common import bucketed
from brokerlake.llm.repeated_passages import cut_repeats
from brokerlake.llm.suffix_array import suffix_array


@pytest.mark.parametrize("letters", ["a", "ab", "abcd", "\x00\x01é"])
def test_suffix_array(letters):
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choices(letters, k=rng.randrange(60))).encode()
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def slow_cut(texts: dict[int, bytes], length: int) -> dict[int, list[bool]]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][a : a + length], i)
    gone = {i: [False] * len(t) for i, t in texts.items()}
    for i, t in texts.items():
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[i][a : a + length] = [True] * length
    return gone


@pytest.mark.parametrize("often", [4000, 3])
def test_removed_bytes_equal_a_plain_reading(spark, monkeypatch, often):
    monkeypatch.setattr(repeated_passages, "OFTEN", often)
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    texts = ["", prose(3), "x" * 49, "x" * 50, "x" * 300, "xy" * 200, "y" + "xy" * 90]
    for _ in range(40):
        cut = rng.choice(shared)
        texts.append(prose(rng.randrange(12)) + cut[rng.randrange(40) : rng.randrange(60, 200)] + prose(rng.randrange(12)))
    texts += texts[10:14]
    ids = rng.sample(range(1000), len(texts))
    rows = [(t, i, "z", 1) for t, i in zip(texts, ids, strict=True)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, cut string, block int").repartition(3)
    want = slow_cut({i: t.encode() for t, i, *_ in rows}, 50)
    got = cut_repeats(docs).collect()
    assert len(got) == len(rows) and got[0].block == 1
    for r in got:
        gone = want[r.doc_id]
        spans = [any(s.start <= k < s.end for s in r.cut.spans) for k in range(len(gone))]
        assert spans == gone, r
        assert bytes(r.cut.kept) == bytes(b for b, g in zip(r.text.encode(), gone, strict=True) if not g)


def test_odd_rows(spark):
    text = "a passage that is long enough to be seen when it comes again in a later text"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, None), (8, text)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, len(r.cut.kept)) for r in cut_repeats(docs).collect())
    assert kept == [(0, len(text)), (5, len(text)), (5, len(text)), (7, 0), (8, 0)]
    assert cut_repeats(docs.limit(0)).count() == 0


def test_large_rows_are_stored_one_to_a_row_group(spark):
    """A reader holds a row group's rows together, which are several megabytes each here."""
    stored = bucketed(spark.range(40).coalesce(1).selectExpr("id % 2 AS block", "repeat('a', 50) AS rows"), "block")
    groups = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in stored.inputFiles()]
    assert sum(g.num_rows for g in groups) == sum(g.num_row_groups for g in groups) == 40


def test_texts_of_many_blocks_in_one_task(spark, monkeypatch):
    """A task that gets more blocks than it may hold lists of gives the same result."""
    monkeypatch.setattr(repeated_passages, "TEXT_PER_BLOCK", 200)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    texts = {i: f"{i:04d} the same sixty characters stand in every one of these texts. {i:04d}" for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        found = {r.doc_id: r.cut.kept for r in cut_repeats(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    gone = slow_cut({i: t.encode() for i, t in texts.items()}, 50)
    assert found == {i: bytes(b for b, g in zip(t.encode(), gone[i], strict=True) if not g) for i, t in texts.items()}
