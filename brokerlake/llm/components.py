"""Connected components of a large link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import written


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as a-b with one link per node at most: (node, smallest)."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = codes[: len(a)], codes[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        for end in (root[x], root[y], x, y):
            np.minimum.at(root, end, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: long) but the roots; root is the smallest reachable.

    Each turn points the larger neighbours of a node at its smallest neighbour, then each node and
    its smaller neighbours at the smallest of them. Turns grow with the logarithm of the longest
    chain, no node's neighbours are ever gathered in one row, and each turn's links are written to
    the shared folder.
    """
    clean = links.where("a is not null and b is not null and a != b")
    now = written(clean.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # every node keeps a link to its own smallest neighbour, or a largest node would be left alone
        large = large.unionByName(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = written(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
