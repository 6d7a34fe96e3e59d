"""The best documents for every search item, by term weights, found with two trees of upper bounds.

A document scores the sum, over an item's terms, of the term's weight times how strongly the document
uses it. Both factors are whole numbers, so scores are exact and ties are real.

Items form a tree: similar ones share a node, which keeps the largest weight per term. The documents
of a batch form another, whose nodes keep the largest use per term. The product of two nodes bounds
every score between them. Once it is below the weakest of the kth best scores that the node's items
have, no pair below can change a result, and all of them are skipped.

One pass over the texts keeps only the terms that some item asks for; document counts, lengths and
the search read that small table. Each task keeps the best k per item, and the lists meet by item.
Items are searched in blocks of about `block_bytes` of text, so what each task holds is bounded.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lowered.
A null text has no terms. Documents without an id are left out. Items that share an id count as one
with the terms of all. An item without terms, or whose terms no document has, gets no row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from brokerlake.llm.common import text_bytes, written

# Every byte as it stands in a term; bytes that stand in none become spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_STRETCH = 1 << 20
_LEAF, _FAN = 32, 8
_ITEMS = 12
_CELLS = 1 << 23


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists for about a megabyte each."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + _STRETCH)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_uses(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document with a term: doc_id, n_terms, and which terms of the vocabulary it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found, uses = [], [], []
            for text in text_bytes(batch.column("text")):
                length, counts = 0, {}
                for some in terms(text):
                    length += len(some)
                    for i in map(number, some):
                        counts[i] = counts.get(i, 0) + 1
                counts.pop(None, None)
                lengths.append(length)
                found.append(list(counts))
                uses.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))],
                names=["doc_id", "n_terms", "terms", "uses"],
            )

    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, uses array<long>").where("n_terms > 0")


@dataclass
class ItemNode:
    """Items that lie together: their terms and weights, and either smaller nodes or the items."""

    terms: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    children: list[ItemNode] = field(default_factory=list)
    by_item: np.ndarray | None = None


def item_tree(items: list[np.ndarray], weights: np.ndarray, numbers: np.ndarray | None = None) -> ItemNode:
    """A tree over items given as sorted term numbers; common terms have small numbers.

    Items are cut in two by the term that splits them most evenly, so texts of a language or a
    subject stay together.
    """
    numbers = np.arange(len(items)) if numbers is None else numbers
    used, counts = np.unique(np.concatenate([items[i] for i in numbers]), return_counts=True)
    node = ItemNode(used, weights[used].astype(float), numbers)
    if len(numbers) <= _ITEMS:
        node.by_item = np.zeros((len(used), len(numbers)))
        for column, i in enumerate(numbers):
            at = np.searchsorted(used, items[i])
            node.by_item[at, column] = weights[items[i]]
        return node
    half = used[np.argmin(np.abs(2 * counts - len(numbers)))]
    holds = np.array([half in items[i] for i in numbers])
    if holds.all() or not holds.any():
        holds = np.arange(len(numbers)) < len(numbers) // 2
    node.children = [item_tree(items, weights, numbers[side]) for side in (holds, ~holds)]
    return node


class Best:
    """The k best documents of each item: higher scores first, then smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k, self.kth = k, np.zeros(n_items)
        self.ids = [np.empty(0, np.int64)] * n_items
        self.scores = [np.empty(0)] * n_items

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.kth[item])
        if not good.any():
            return
        ids, scores = np.append(self.ids[item], ids[good]), np.append(self.scores[item], scores[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[item], self.scores[item] = ids[order], scores[order]
        if len(order) == self.k:
            self.kth[item] = self.scores[item][-1]


class DocumentTree:
    """Documents as rows of term uses, with the largest use per term of each 32, 256 and 2,048 rows."""

    def __init__(self, ids: np.ndarray, uses: np.ndarray):
        self.ids, self.levels = ids, [uses]
        for size in (_LEAF, _FAN, _FAN):
            rows = self.levels[0]
            self.levels.insert(0, np.maximum.reduceat(rows, np.arange(0, len(rows), size)))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level down; the last level holds the documents."""
        size = _LEAF if level == len(self.levels) - 2 else _FAN
        down = (nodes[:, None] * size + np.arange(size)).ravel()
        return down[down < len(self.levels[level + 1])]


def search(node: ItemNode, tree: DocumentTree, best: Best, level: int = 0, nodes: np.ndarray | None = None) -> None:
    """Add to `best` every document below `nodes` that can be among the best of an item of `node`."""
    nodes = np.arange(len(tree.levels[0])) if nodes is None else nodes
    uses = tree.levels[level][np.ix_(nodes, node.terms)].astype(float)
    if level == len(tree.levels) - 1:
        scores = uses @ node.by_item
        for column, item in enumerate(node.items):
            best.add(item, tree.ids[nodes], scores[:, column])
        return
    if node.by_item is None:
        bounds, weakest = uses @ node.weights, best.kth[node.items].min()
    else:
        bounds, weakest = uses @ node.by_item, best.kth[node.items]
    open_still = (bounds > 0) & (bounds >= weakest)
    nodes = nodes[open_still if node.by_item is None else open_still.any(1)]
    if not len(nodes):
        return
    if node.children:
        # Items are told apart first; documents are opened once their node is worth it.
        deeper = (level, nodes) if level == len(tree.levels) - 2 else (level + 1, tree.below(level, nodes))
        for child in node.children:
            search(child, tree, best, *deeper)
        return
    search(node, tree, best, level + 1, tree.below(level, nodes))


def _best_documents(items: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """The k best documents of the items of one block, as item_id, doc_id, score."""
    spark, id_type = documents.sparkSession, items.schema["item_id"].dataType
    asked: dict = {}
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).collect():
        asked.setdefault(row.item_id, set()).update(*terms(bytes(row.text or b"")))
    vocabulary = sorted(set().union(*asked.values()))
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    uses = written(term_uses(documents, vocabulary))
    total = uses.agg(F.count("*").alias("n"), F.sum("n_terms").alias("length")).first()
    if not total.n or not vocabulary:
        return spark.createDataFrame([], schema)
    holders = np.zeros(len(vocabulary), np.int64)
    for row in uses.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * d + 1))) for d in holders.tolist()])
    number = {t: i for i, t in enumerate(vocabulary)}
    names = [name for name, found in asked.items() if found]
    root = item_tree([np.array(sorted(number[t] for t in asked[name])) for name in names], weights)
    shared = spark.sparkContext.broadcast(root)
    arrow_type = to_arrow_type(id_type)
    at_once = max(_LEAF, _CELLS // len(vocabulary))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(names), k)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                some = batch.slice(start, at_once)
                found, counts = some.column("terms"), some.column("uses").flatten().to_numpy()
                sizes = found.value_lengths().to_numpy()
                rows, used = np.repeat(np.arange(len(sizes)), sizes), found.flatten().to_numpy()
                length = 50 + 50 * some.column("n_terms").to_numpy() * total.n // total.length
                # Neighbours in the tree should use the same terms: put together by most used term.
                first = np.full(len(sizes), -1)
                order = np.argsort(counts * weights[used], kind="stable")
                first[rows[order]] = used[order]
                place = np.empty(len(sizes), np.int64)
                sorted_rows = np.lexsort((length, first))
                place[sorted_rows] = np.arange(len(sizes))
                table = np.zeros((len(sizes), len(vocabulary)), np.float32)
                table[place[rows], used] = 1_000_000_000 * counts // (1000 * counts + 20 * length[rows])
                search(shared.value, DocumentTree(some.column("doc_id").to_numpy()[sorted_rows], table), best)
        for i, name in enumerate(names):
            if len(best.ids[i]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(best.ids[i]), arrow_type), pa.array(best.ids[i]), pa.array(best.scores[i].astype(np.int64))],
                    names=["item_id", "doc_id", "score"],
                )

    return uses.mapInArrow(find, schema)


def best_documents(items: DataFrame, documents: DataFrame, k: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """Rank `documents` (doc_id, text) for each of `items` (item_id, text): item_id, rank, doc_id, score.

    Only the k best with a score above 0 are returned; equal scores rank by smaller doc_id.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = _best_documents(items.where(block == 0), documents, k)
    for number in range(1, blocks):
        found = found.union(_best_documents(items.where(block == number), documents, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
