"""Invented web pages whose main text is known, to train the extraction of main text.

Pages are dealt from common building blocks: the tags and attribute words that sites use for
articles, menus, adverts, notices, forms and comments. Some pages use meaningless names, so that a
model also learns from shape. Main text starts with `MARK`.
"""

from __future__ import annotations

import random
from itertools import product

MARK = "\ue000"

# Attribute words of containers, by what they hold.
MAIN = ["article", "post", "entry", "content", "story", "main", "article-body", "post-content", "entry-content", "story-text", "page-content", "text"]
MENU = ["nav", "menu", "navbar", "navigation", "breadcrumbs", "topbar", "links", "tabs", "toc", "pagination", "pager"]
EDGE = ["header", "footer", "masthead", "copyright", "site-header", "site-footer", "legal", "bottom", "logo"]
SIDE = ["sidebar", "widget", "related", "aside", "recommended", "popular", "more-stories", "share", "social", "tags", "author-box", "teaser"]
NOTICE = ["cookie", "notice", "banner", "alert", "consent", "popup", "modal", "newsletter", "message", "overlay", "disclaimer", "gdpr"]
ADVERT = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "adsbygoogle", "banner-ad", "commercial"]
FORM = ["form", "search", "login", "subscribe", "signup", "contact-form", "searchbox"]
COMMENT = ["comments", "comment", "comment-list", "respond", "discussion", "replies", "reader-comments", "disqus"]

# Invented words of one to three syllables, some of which end a sentence or a clause.
WORDS = ["".join(word) + end for word in product(("ka", "tor", "li"), ("", "en", "su", "é"), ("", "the", "in")) for end in ("", "", "", "", ",", ".")]


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng, self.plain = rng, rng.random() < 0.2

    def words(self, least: int, most: int) -> str:
        return " ".join(self.rng.choices(WORDS, k=self.rng.randint(least, most))) + self.rng.choice((".", ".", ""))

    def length(self) -> tuple[int, int]:
        return self.rng.choice([(1, 3), (5, 20), (20, 90), (40, 200)])

    def box(self, names: list[str], tags: list[str], inside: str) -> str:
        """A container named by one of `names`, by a tag that says the same, or by both."""
        tag, name = self.rng.choice([*tags, "div", "section"]), self.rng.choice(names)
        if self.plain and tag not in tags:
            name = f"x{self.rng.randint(0, 9999)}"
        if tag in tags and self.rng.random() < 0.5:
            return f"<{tag}>{inside}</{tag}>"
        return f'<{tag} {self.rng.choice(["class", "id"])}="{name}">{inside}</{tag}>'

    def main_text(self) -> str:
        parts = [f"<{self.rng.choice(['h1', 'h1', 'h2'])}>{MARK}{self.words(3, 15)}</h1>"] if self.rng.random() < 0.8 else []
        for _ in range(self.rng.choice([1, 2, 4, 8, 15])):
            text, kind = MARK + self.words(*self.length()), self.rng.random()
            if kind < 0.75:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.85:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.words(2, 20)}</li>" for _ in range(4)) + "</ul>")
            else:
                tag = self.rng.choice(["h2", "h3", "blockquote", "pre", "div", "td"])
                parts.append(f"<{tag}>{text}</{tag}>")
        if self.rng.random() < 0.4:
            parts.insert(self.rng.randint(0, len(parts)), self.other(inside=True))
        return "".join(parts)

    def other(self, inside: bool = False) -> str:
        """Something that isn't main text."""
        links = "".join(f'<li><a href="/">{self.words(1, 4)}</a></li>' for _ in range(self.rng.randint(2, 12)))
        prose = self.words(*self.length())
        prose = self.rng.choice([prose, f"<p>{prose}</p>", f"<h3>{self.words(1, 4)}</h3><p>{prose}</p>"])
        makers = [
            lambda: self.box(ADVERT, ["ins"], prose), lambda: self.box(SIDE, ["aside"], self.rng.choice([prose, f"<ul>{links}</ul>"])),
            lambda: self.box(COMMENT, [], "".join(f"<div class=comment><p>{self.words(*self.length())}</p></div>" for _ in range(self.rng.randint(1, 6)))),
            lambda: self.box(NOTICE, ["dialog"], prose), lambda: self.box(FORM, ["form"], f"<label>{self.words(1, 3)}</label><button>{self.words(1, 2)}</button>"),
            lambda: self.box(MENU, ["nav"], f"<ul>{links}</ul>"), lambda: self.box(EDGE, ["header", "footer"], self.rng.choice([prose, f"<ul>{links}</ul>"])),
        ]
        return self.rng.choice(makers[:5] if inside else makers)()

    def page(self) -> str:
        main = self.box(MAIN, ["article", "main"], self.main_text())
        for _ in range(self.rng.randint(0, 2)):
            main = f'<div class="{self.rng.choice(["wrapper", "container", "row", "page", "site", "col"])}">{main}{self.other() if self.rng.random() < 0.5 else ""}</div>'
        before, after = ("".join(self.other() for _ in range(self.rng.randint(0, 3))) for _ in "ab")
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{before}{main}{after}</body></html>"


def training_pages(count: int, seed: int = 7) -> list[str]:
    """`count` pages, the same ones for the same seed."""
    rng = random.Random(seed)
    return [_Writer(rng).page() for _ in range(count)]
