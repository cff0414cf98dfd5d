"""The main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of text blocks. Each is described by its own word count and link density, those of
its two neighbours, and by what encloses it: an article, or an element made for something else
(navigation, footers, forms) or named for it (adverts, comments, notices). A decision tree trained on a small
labelled table decides which blocks are main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as text of the page.
SKIPPED = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea", "audio", "video", "canvas", "map"}
#: Elements that run on within a line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "input"}
VOID = {"br", "img", "input", "hr", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
#: Elements made for things around the text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
#: Elements whose class names tell about the whole page or the article's topic, not what the element is for.
_WHOLE = {"html", "body", *ARTICLE}
#: Words in class, id and role names that tell what an element is for.
_ASIDE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|widget\w*|footer|header|masthead|topbar|comments?|commentlist|replies|reply|respond|disqus\w*|discussion|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe\w*|signup|login|share|sharing|social\w*|related|recommend\w*|copyright|legal|disclaimer|search\w*|pagination|pager|tags|toolbar|complementary|contentinfo|navigation)(?=$|[\s_-])", re.I)
#: Names of a state or a category: "has-sidebar", "category-legal".
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|is|not|category|tag|topic|layout|theme|template)[-_]\S*", re.I)
_COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies)(?=$|[\s_-])", re.I)
_ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:article\w*|post|entry|story|content|body|main|text)(?=$|[\s_-])", re.I)
_SPACES = re.compile(r"\s+")

#: Marks what lies in a form and in nothing else that isn't text.
IN_FORM = 2

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_aside")


@dataclass
class Block:
    """One stretch of text between two block elements."""

    parts: list[str] = field(default_factory=list)
    link_parts: list[str] = field(default_factory=list)
    in_article: int = 0
    in_aside: int = 0
    text: str = ""


class BlockParser(HTMLParser):
    """Cuts a page into blocks. End tags may be missing and may close more than one element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[tuple[str, int, int]] = []
        self.skipped = self.links = 0

    def _cut(self) -> None:
        _, article, aside = self.open[-1] if self.open else ("", 0, 0)
        if self.blocks[-1].parts:
            self.blocks.append(Block())
        self.blocks[-1].in_article, self.blocks[-1].in_aside = article, aside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.skipped = 0  # ends a head that nothing closed
        if tag in SKIPPED:
            self.skipped += 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag in VOID or tag in SKIPPED:
            if tag not in INLINE:
                self._cut()
            return
        if tag in {"p", "li"} and self.open and self.open[-1][0] == tag:
            self.open.pop()
        _, article, aside = self.open[-1] if self.open else ("", 0, 0)
        names = " ".join(v for k, v in attrs if v and k in {"class", "id", "role"})
        is_article = tag in ARTICLE or bool(_ARTICLE_NAME.search(names))
        if tag in ARTICLE and aside == IN_FORM:
            aside = 0  # some pages are one large form
        named = (_COMMENT_NAME if tag in _WHOLE else _ASIDE_NAME).search(_STATE_NAME.sub("", names)) if names else None
        if tag in ASIDE - {"form"} or (tag == "header" and not article) or named:
            aside = 1
        elif tag == "form" and not aside:
            aside = IN_FORM
        self.links = 0
        self.open.append((tag, int(article or is_article), aside))
        self._cut()

    def handle_endtag(self, tag: str) -> None:
        if tag in SKIPPED:
            self.skipped = max(0, self.skipped - 1)
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID:
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break
            self._cut()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].link_parts.append(data)


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that hold any text, white space within them as single blanks."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    for block in parser.blocks:
        block.text = _SPACES.sub(" ", "".join(block.parts)).strip()
    return [b for b in parser.blocks if b.text]


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of :data:`FEATURES` for each block; beyond the page's ends there are 0 words."""
    words = np.array([b.text.count(" ") + 1 for b in blocks], dtype=float)
    linked = np.array([len("".join(b.link_parts).split()) for b in blocks], dtype=float)
    links = np.minimum(linked / np.maximum(words, 1), 1.0)
    around = [np.concatenate(([0.0], x[:-1])) if d < 0 else np.concatenate((x[1:], [0.0])) for d in (-1, 1) for x in (words, links)] if blocks else [words] * 4
    return np.column_stack([words, links, *around, [b.in_article for b in blocks], [b.in_aside > 0 for b in blocks]])


@dataclass(frozen=True)
class Tree:
    """A node of a decision tree: a leaf with an answer, or a test and what follows either way."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(rows), self.answer)
        return np.where(rows[:, self.feature] <= self.limit, self.below.decide(rows), self.above.decide(rows))


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8, least: int = 2) -> Tree:
    """A classification tree by Gini impurity, at most ``depth`` tests deep, ``least`` rows in a leaf."""
    answer = bool(labels.mean() > 0.5)
    if depth == 0 or len(rows) < 2 * least or labels.all() or not labels.any():
        return Tree(answer)
    best = (len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9, -1, 0.0)
    for f in range(rows.shape[1]):
        for limit in np.unique(rows[:, f])[:-1]:
            low = rows[:, f] <= limit
            if least <= low.sum() <= len(rows) - least:
                impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                best = min(best, (impurity, f, float(limit)))
    if best[1] < 0:
        return Tree(answer)
    low = rows[:, best[1]] <= best[2]
    return Tree(answer, best[1], best[2], grow_tree(rows[low], labels[low], depth - 1, least), grow_tree(rows[~low], labels[~low], depth - 1, least))


def _sentence(words: int, start: int) -> str:
    return " ".join(f"w{(start * 7 + i * 3) % 50}" for i in range(words))


def labelled_pages() -> list[tuple[str, list[bool]]]:
    """The labelled table, made by rule: small pages and, block by block, what is main text.

    Covers pages with and without an article element, short and long paragraphs, links within the text, and all
    kinds of surroundings, long ones too, before, inside and after the article.
    """
    frames = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post-content">', "</div>"), ("<div>", "</div>")]
    links = "".join(f'<li><a href="/{i}">{_sentence((1, 2, 3, 6)[i], i)}</a></li>' for i in range(4))
    around = [
        (f"<nav><ul>{links}</ul></nav>", 4), (f'<div class="ad">{_sentence(12, 1)}</div>', 1), (f"<aside><p>{_sentence(30, 2)}</p></aside>", 1),
        (f"<footer>{_sentence(9, 3)}</footer>", 1), (f'<div id="comments"><p>{_sentence(25, 4)}</p><p>{_sentence(3, 5)}</p></div>', 2),
        (f'<div class="cookie-notice">{_sentence(18, 6)}</div>', 1), (f"<form><p>{_sentence(4, 7)}</p></form>", 1), (f"<header><p>{_sentence(5, 8)}</p></header>", 1),
        (f"<ul>{links}</ul>", 4), (f'<nav><a href="/">{_sentence(1, 9)}</a></nav>', 1), ("", 0), ("", 0),
    ]
    pages = []
    for i, ((begin, end), lengths, k) in enumerate(product(frames, [(1, 40, 2), (60, 15), (8,), (120, 3, 30, 1)], range(len(around)))):
        hinted = begin != "<div>"
        texts = [f"<p>{_sentence(n if hinted else n + 12, i)}</p>" for n in lengths]  # without a hint, only longer texts stand out
        texts.append(f'<p><a href="/x">{_sentence(2, i)}</a> {_sentence(14, i)}</p>')
        if hinted:
            texts = [f"<h1>{_sentence(1 + i % 4, i)}</h1>", *texts, f'<p><a href="/y">{_sentence(3, i)}</a></p>']
        (before, n), (within, m), (after, o) = (around[(k + step) % len(around)] for step in (0, 1 + i % 3, 4))
        if within.startswith("<ul>"):
            within, m = "", 0  # a list of links within an article belongs to it
        pages.append((f"<body>{before}{begin}{''.join(texts)}{within}{end}{after}</body>", [False] * n + [True] * len(texts) + [False] * (m + o)))
    return pages


@cache
def trained_tree() -> Tree:
    """The tree for :func:`labelled_pages`, trained once in each process; training has no random part."""
    pages = labelled_pages()
    rows = np.concatenate([block_features(text_blocks(html)) for html, _ in pages])
    return grow_tree(rows, np.concatenate([labels for _, labels in pages]))


def main_text(html: str | None) -> str:
    """Main text of one page, a line for each block; empty if it has none, and for null."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, trained_tree().decide(block_features(blocks)), strict=True) if main)


def extract_text(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)
