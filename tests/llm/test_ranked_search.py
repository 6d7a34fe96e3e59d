"""Ranked search against scoring every pair of an item and a document."""

import math
import random
import re
from collections import Counter

import numpy as np

from brokerlake.llm.ranked_search import Best, DocumentTree, best_documents, item_tree, search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id string"


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(items, documents, k):
    """Every item against every document, one score at a time."""
    counts = {doc: Counter(plain_terms(text)) for doc, text in documents if doc is not None}
    counts = {doc: c for doc, c in counts.items() if c}
    n, length = len(counts), sum(c.total() for c in counts.values())
    rows = []
    for item in dict.fromkeys(i for i, _ in items):
        asked = {t for i, text in items if i == item for t in plain_terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts.values()) + 1))) for t in asked}
        scored = []
        for doc, c in counts.items():
            m = 100 - 50 + 50 * c.total() * n // length
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked)
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_terms():
    for text in ["", "A-b c9_É·x\n\x00z", "ﬁ İI" * 9, "no" * 700_000 + " more " * 400_000]:
        assert [t.decode() for some in terms(text.encode()) for t in some] == plain_terms(text)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopé"]
    texts = [" ".join(rng.choices(words, weights=range(1, 57), k=rng.choice([1, 5, 40, 300]))) for _ in range(400)]
    documents = [(i, t, "clash") for i, t in enumerate(texts + texts[:60])]  # many ties
    documents += [(None, "ak bk", "x"), (900, None, None), (901, "", None), (902, "!?", None), (903, "ak " * 5000, None)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(40)] + [(40, None), (41, "unknown"), (42, "AK ak"), (3, "hk hl"), (None, "bk")]
    for k, block_bytes in [(7, 1 << 22), (7, 500), (1000, 1 << 22)]:
        found = best_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(documents, SCHEMA), k, block_bytes)
        expected = plain_ranking(items, [d[:2] for d in documents], k)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_bounds_skip_documents():
    """Documents that use every term less than the best ones are never scored, and results stay exact."""
    rng = np.random.default_rng(1)
    strong, weak = rng.integers(50, 90, (640, 40)), rng.integers(0, 40, (4096, 40))
    items = [np.sort(rng.choice(40, 9, replace=False)) for _ in range(30)]
    root, best, scored = item_tree(items, np.arange(1, 41)), Best(30, 5), []
    add = best.add
    best.add = lambda item, ids, scores: (scored.append(len(ids)), add(item, ids, scores))
    search(root, DocumentTree(np.arange(640), strong.astype(np.float32)), best)
    first = sum(scored)
    search(root, DocumentTree(np.arange(640, 4736), weak.astype(np.float32)), best)
    assert first > 0 and sum(scored) == first
    for item, found in enumerate(items):
        scores = strong[:, found] @ (found + 1)
        assert best.ids[item].tolist() == np.lexsort((np.arange(640), -scores))[:5].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", "7")], SCHEMA)
    assert best_documents(none, some).collect() == best_documents(some, none).collect() == []
