"""Fingerprints and near-duplicate groups against a plain pairwise reading."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from brokerlake.llm.components import components, spanning_links
from brokerlake.llm.simhash import fingerprint, near_duplicate_groups, near_links


def slow_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], most: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most:
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c", "A b\tc  D e f", "ÉtÉ  x y z w", "x " * 500])
def test_fingerprint(text):
    assert fingerprint(text.encode(), 4) == slow_fingerprint(text)


def test_groups_equal_pairwise_reading(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghij", k=60)) for _ in range(6)]
    texts = [None, "", "one", "one", *base, *base[:2]]
    for t in base:
        for _ in range(4):
            words = t.split()
            words[rng.randrange(60)] = "zz"
            texts.append(" ".join(words))
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, node int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t or "") for i, t, *_ in rows}
    want = slow_components(prints, 4)
    assert got == {i: (prints[i], want[i]) for i in prints}


def test_links_of_close_and_distant_values(spark, monkeypatch):
    rng = random.Random(5)
    values = []
    for _ in range(12):
        v = rng.getrandbits(64)
        values += [v] + [v ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 3, 4, 5, 6)]
    prints = dict(enumerate(values))
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()], "node long, fp long")
    found = {r.node: r.root for r in components(near_links(nodes, 4)).collect()}
    assert {i: found.get(i, i) for i in prints} == slow_components(prints, 4)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "q r s t u v w")], "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]


def test_components_of_a_chain(spark):
    n = 300
    order = random.Random(1).sample(range(n), n)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, n)}
    a, b = spanning_links(np.array(order[:-1]), np.array(order[1:]))
    assert len(a) == n - 1 and set(b) == {0}
