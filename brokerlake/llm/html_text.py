"""The main text of web pages: the article without menus, adverts, notices, forms and comments.

A page becomes a tree of block elements and runs of text. Boosted trees give each of them the chance
that it holds main text, from the tags and attribute words of it and its ancestors, its depth, the
text and links below it, and how it compares with its siblings. Choices must agree: nothing is kept
inside a dropped element. The likeliest choice for the whole page under that rule comes from one
pass up the tree and one pass down.

The model is trained on invented pages of known main text (`training_pages`), `N_PAGES` of them.

Broken markup is read as browsers do in the common cases: end tags may be missing, stray ones are
ignored, an open comment or script runs to the end. Character references are decoded. White space in
a block becomes one space, blocks are joined by line breaks. Null or empty pages, and pages without
text, give an empty text. No text is cut.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from brokerlake.llm.boosting import Trees, boost
from brokerlake.llm.common import slices
from brokerlake.llm.training_pages import MARK, training_pages

N_PAGES = 1000
N_NAMES = 150
N_STEPS = 16

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|[^>]*>|\Z)""", re.S)
_NAMING = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z0-9]+")
# Elements whose content is no page text.
_SILENT = frozenset("script style template textarea title iframe noscript svg math object select".split())
_SILENT_END = {tag: re.compile(f"</{tag}(?=[\\s/>])[^>]*(?:>|\\Z)", re.I) for tag in _SILENT}
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html ins legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_ALONE = frozenset({"hr"})
# An open element that ends when one of these begins, unless a list or table in between holds it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "body": {"head"}}
_HOLDS = frozenset({"ul", "ol", "menu", "dl", "table"})


@dataclass
class Nodes:
    """Elements and texts of some pages in page order; each knows its parent and where its subtree ends."""

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    names: list[list[str]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    links: list[int] = field(default_factory=list)

    def add(self, parent: int, names: list[str], text: str | None = None, links: int = 0) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.ends) + 1)
        self.names.append(names)
        self.texts.append(text)
        self.links.append(links)
        return len(self.ends) - 1

    def read(self, page: str) -> None:
        """Add a page: its root node, then everything on it."""
        stack, tags = [self.add(-1, ["page"])], ["page"]
        pieces: list[str] = []
        link, link_chars, at = False, 0, 0

        def say(text: str) -> None:
            nonlocal link_chars
            pieces.append(html.unescape(text) if "&" in text else text)
            link_chars += len(text) if link else 0

        def end_text() -> None:
            nonlocal link_chars
            text = " ".join("".join(pieces).split())
            if text:
                self.add(stack[-1], ["text"], text, min(link_chars, len(text)))
            pieces.clear()
            link_chars = 0

        def close(level: int) -> None:
            while len(stack) > level:
                self.ends[stack.pop()] = len(self.ends)
                tags.pop()

        while found := _TAG.search(page, at):
            if found.start() > at:
                say(page[at : found.start()])
            at = found.end()
            slash, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _SILENT:
                if not slash:
                    end = _SILENT_END[tag].search(page, at)
                    at = end.end() if end else len(page)
            elif tag in _BLOCKS:
                end_text()
                if slash:
                    link = False
                    if tag in tags:
                        close(len(tags) - 1 - tags[::-1].index(tag))
                    continue
                if tags[-1] == "p":
                    close(len(tags) - 1)
                for level in range(len(tags) - 1, 0, -1):
                    if tags[level] in _ENDS.get(tag, ()):
                        close(level)
                    elif tags[level] in _HOLDS:
                        break
                names = [tag]
                for values in _NAMING.findall(attributes):
                    names += _WORD.findall("".join(values).lower())
                node = self.add(stack[-1], names)
                if tag not in _ALONE:
                    stack.append(node)
                    tags.append(tag)
            elif tag == "a":
                link = not slash
            elif tag in ("br", "img"):
                pieces.append(" ")
        say(page[at:])
        end_text()
        close(0)


def measures(nodes: Nodes, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Per node its numbers, and which of the known names it and its ancestors have."""
    parents, ends, here = np.array(nodes.parents), np.array(nodes.ends), np.arange(len(nodes.ends))
    up = np.where(parents < 0, here, parents)
    is_text = np.array([t is not None for t in nodes.texts])

    def below(values) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return (sums[ends] - sums[here]).astype(float)

    texts = [t or "" for t in nodes.texts]
    sizes = np.array([len(t) for t in texts])
    chars, links, runs, marks = below(sizes), below(nodes.links), below(is_text), below([t.count(".") + t.count(",") for t in texts])
    depth, root = np.zeros(len(here), np.int64), here.copy()
    names = np.zeros((len(here), 2 * len(known)), bool)
    for node, found in enumerate(nodes.names):
        for name in found:
            if name in known:
                names[node, known[name]] = names[node, len(known) + known[name]] = True
    for level in _levels(parents):
        depth[level], root[level] = depth[parents[level]] + 1, root[parents[level]]
        names[level, len(known) :] |= names[parents[level], len(known) :]
    before = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(float)
    siblings = np.bincount(up, minlength=len(here))[up]
    some = np.maximum(chars, 1)
    numbers = np.stack([
        depth, np.log1p(chars), links / some, np.log1p(runs), chars / np.maximum(runs, 1), marks / some, chars / np.maximum(chars[root], 1),
        chars / np.maximum(chars[up], 1), (before - before[root]) / np.maximum(chars[root], 1), siblings, links[up] / np.maximum(chars[up], 1),
        chars[up] / np.maximum(runs[up], 1), is_text,
    ], 1)
    return numbers, names


def _levels(parents: np.ndarray) -> list[np.ndarray]:
    """The nodes below the roots, by depth."""
    depth: list[int] = []
    for parent in parents.tolist():
        depth.append(depth[parent] + 1 if parent >= 0 else 0)
    order, depths = np.argsort(depth, kind="stable"), np.sort(depth)
    return np.split(order, np.flatnonzero(np.diff(depths)) + 1)[1:]


@dataclass
class Model:
    """Known names, the steps at which numbers are tested, and the boosted trees."""

    known: dict[str, int]
    steps: np.ndarray
    trees: Trees | None = None

    def tests(self, nodes: Nodes) -> np.ndarray:
        numbers, names = measures(nodes, self.known)
        over = numbers[:, :, None] > self.steps[None]
        return np.concatenate([over.reshape(len(numbers), -1), names], 1)


@lru_cache
def train(pages: int = N_PAGES, names: int = N_NAMES) -> Model:
    """A model of main text, learnt from `pages` invented pages and their `names` commonest names."""
    nodes = Nodes()
    for page in training_pages(pages):
        nodes.read(page)
    marked = np.array([t is not None and t.startswith(MARK) for t in nodes.texts])
    nodes.texts = [t and t.lstrip(MARK) for t in nodes.texts]
    holds = np.concatenate([[0], np.cumsum(marked)])
    common = Counter(name for found in nodes.names for name in set(found)).most_common(names)
    model = Model({name: i for i, (name, _) in enumerate(common)}, np.empty((0, 0)))
    numbers, _ = measures(nodes, model.known)
    model.steps = np.quantile(numbers, np.arange(1, N_STEPS + 1) / (N_STEPS + 1), axis=0).T
    model.trees = boost(model.tests(nodes), (holds[nodes.ends] > holds[:-1]).astype(float))
    return model


def kept(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes in which every node's parent is there too; parents come first."""
    yes, no = np.log(np.clip(chances, 1e-9, 1)).tolist(), np.log(np.clip(1 - chances, 1e-9, 1)).tolist()
    for node in range(len(parents) - 1, -1, -1):
        parent = parents[node]
        if parent >= 0:
            yes[parent] += max(yes[node], no[node])
            no[parent] += no[node]
    stays: list[bool] = []
    for node, parent in enumerate(parents):
        stays.append(yes[node] > no[node] and (parent < 0 or stays[parent]))
    return np.array(stays, bool)


def extract(pages: list[str], model: Model) -> list[str]:
    """The main text of each page."""
    nodes, starts = Nodes(), []
    for page in pages:
        starts.append(len(nodes.ends))
        nodes.read(page)
    if not pages:
        return []
    stays = kept(nodes.parents, model.trees.chances(model.tests(nodes)))
    lines = [text if stay and text else None for text, stay in zip(nodes.texts, stays.tolist(), strict=True)]
    return ["\n".join(filter(None, lines[start : nodes.ends[start]])) for start in starts]


def main_text(pages: DataFrame, model: Model | None = None, html_column: str = "html", result: str = "text") -> DataFrame:
    """Add the main text of every page as column `result`, which replaces one of that name."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train())
    kept_columns = [c for c in pages.columns if c not in (result, html_column)]
    schema = T.StructType([*[pages.schema[c] for c in kept_columns], T.StructField(result, T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column, 2 << 20):
            texts = extract([p or "" for p in batch.column(html_column).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept_columns], pa.array(texts, pa.string())], names=[*kept_columns, result])

    return pages.select(*kept_columns, html_column).mapInArrow(read, schema)
