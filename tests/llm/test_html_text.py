"""Main text of web pages: markup cases, held-out accuracy, and the choice of nodes by brute force."""

from itertools import product

import numpy as np
import pytest

from brokerlake.llm.boosting import boost
from brokerlake.llm.html_text import Nodes, extract, kept, main_text, train
from brokerlake.llm.training_pages import MARK, training_pages

# Invented pages.
LONG = "One two three, four five six. " * 5
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'


def texts(page):
    nodes = Nodes()
    nodes.read(page)
    assert all(start < end <= len(nodes.ends) for start, end in enumerate(nodes.ends))
    return [t for t in nodes.texts if t]


@pytest.mark.parametrize(("page", "blocks"), [
    ("", []), ("a  b\n&amp;&nbsp;&lt;c", ["a b & <c"]), ("<p>x<p>y</p></p>z", ["x", "y", "z"]), ("<p>a<b>b</b>c<br>d</p>", ["abc d"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]), ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
    ('<script>var t="</p>";</script>a<style>b</style><!-- c --><!-- <p>d', ["a"]), ("<SCRIPT>x</script >a<script>b", ["a"]),
    ('<p title="a>b">c</p><p class="open>d</p>', ["c", "d"]), ("1 < 2 <3", ["1 < 2 <3"]), ("</div></p>a</html>b", ["a", "b"]), ("<p>" * 3000 + "a", ["a"]),
])
def test_blocks(page, blocks):
    assert texts(page) == blocks


def test_deep_page():
    assert extract(["<div>" * 5000 + f"<p>{LONG}"], train()) in ([""], [LONG.strip()])


def test_keeps_article_only():
    comments = f'<section class="comments"><div class="comment"><p>{LONG}</p></div></section>'
    page = f'{MENU}<div class="ad">{LONG}</div><article><h1>Title</h1><p>{LONG}</p><p>Yes.</p>{comments}</article><aside>{LONG}</aside><footer>&copy; me</footer>'
    named = page.replace("<article>", '<div class="post-content">').replace("</article>", "</div>")
    assert extract([page, "", named], train()) == [f"Title\n{LONG.strip()}\nYes.", "", f"Title\n{LONG.strip()}\nYes."]


def test_held_out_pages():
    """Of characters on unseen pages, nearly all kept ones are main text, and nearly all main text is kept."""
    pages = training_pages(200, seed=99)
    found = extract([page.replace(MARK, "") for page in pages], train())
    expected = [[t[1:] for t in texts(page) if t.startswith(MARK)] for page in pages]
    hits = sum(len(line) for lines, text in zip(expected, found, strict=True) for line in set(lines) & set(text.split("\n")))
    assert hits > 0.95 * sum(len(line) for lines in expected for line in set(lines))
    assert hits > 0.95 * sum(len(line) for text in found for line in set(text.split("\n")))


def test_kept_is_likeliest_consistent_choice():
    rng = np.random.default_rng(4)
    for _ in range(30):
        parents = [-1] + [int(rng.integers(0, i)) for i in range(1, 9)]
        chances = rng.uniform(0.02, 0.98, 9)
        fits = [c for c in product((False, True), repeat=9) if all(not c[i] or p < 0 or c[p] for i, p in enumerate(parents))]
        best = max(fits, key=lambda c: np.log(np.where(c, chances, 1 - chances)).sum())
        assert tuple(kept(parents, chances).tolist()) == best


def test_trees_learn_a_rule():
    tests = np.random.default_rng(2).random((2000, 12)) > 0.5
    rule = (tests[:, 3] ^ tests[:, 7]) | tests[:, 1]
    model = boost(tests[:1500], rule[:1500].astype(float))
    assert ((model.chances(tests[1500:]) > 0.5) == rule[1500:]).mean() > 0.98


def test_tables(spark):
    rows = [(1, f"<article><p>{LONG}</p></article>{MENU}", "old", 5), (1, f"<article><p>{LONG}</p></article>{MENU}", None, 5), (None, None, "x", None), (3, "", None, 1)]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string, known int")
    found = main_text(frame).collect()
    assert [(r.page_id, r.text, r.known) for r in found] == [(1, LONG.strip(), 5), (1, LONG.strip(), 5), (None, "", None), (3, "", 1)]
    assert main_text(frame.limit(0)).collect() == []
