"""The conversation trie against a plain construction over nested tuples."""

import hashlib
from collections import Counter, defaultdict

import pytest

from brokerlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}, by visiting every opening of each."""
    members = defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1]) if opening else 0
    rows = set()
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        rows.add((min(convs), len(opening), parent, len(convs), children[opening], leaves[opening], saved[opening],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Invented chat turns.
CHATS = {
    5: [("system", "help"), ("user", "hi"), ("assistant", "hello")],
    2: [("system", "help"), ("user", "hi"), ("assistant", "good day"), ("user", "thanks")],
    9: [("system", "help"), ("user", "hi")],
    11: [("system", "help"), ("user", "hi")],
    7: [("user", "hi")],
    8: [("", "hi")],
    12: [("user", "")],
    13: [("user", "å" * 50_000), ("user", "å" * 50_000)],
    -3: [("userh", "i")],
}


@pytest.mark.parametrize("most_cells", [32768, 1 << 25])
def test_equals_plain_trie(spark, most_cells):
    rows = [(c, turn, role or None, text or None, "clash") for c, said in CHATS.items() for turn, (role, text) in enumerate(said)]
    rows = [(c, turn or None, *rest) for c, turn, *rest in rows] + [(None, 1, "user", "nobody's", None)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(40,), (5,), (None,)], "conv_id long"), most_cells).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(CHATS | {40: []})


def test_crowded_sketch_changes_nothing(spark):
    """With far more openings than counters, nearly all are grouped exactly."""
    chats = {c: [("user", str(c % 7)), ("user", str(c))] + [("user", "end")] * (c % 3) for c in range(20_000)}
    rows = [(c, turn, role, text, None) for c, said in chats.items() for turn, (role, text) in enumerate(said)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), most_cells=1 << 15)
    assert {tuple(r) for r in found.collect()} == plain_trie(chats)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
