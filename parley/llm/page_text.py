"""Main text of web pages from flat text blocks.

A page is cut at its block tags into a flat list of text blocks. A decision tree
sorts them into article text and the rest by the words and link density of a
block and of its neighbours, and by what kind of section encloses it. The tree
is learned from the small table of labelled blocks below. Where tags or names say
what a section is, that decides; elsewhere words and links do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An attribute's quotes count after "=" only, so a stray one can't swallow the text behind the tag.
_ATTRIBUTES = r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe)\b{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Tags that begin a new block; all others, formulas included, stand inside a line of text.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_SECTIONS = set("html body main article section div nav header footer aside form ul ol dl table dialog menu search fieldset details figure".split())
_REST = set("nav footer aside dialog menu search".split())
# Elements whose text isn't part of the page's text.
_UNREAD = set("annotation audio button canvas datalist noscript object select svg template video".split())
# Words in class, id and role that name what isn't the article.
_REST_WORDS = set(
    "ad ads adsbygoogle advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion disqus footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar".split()
)
# Words that follow the one that names a section, as in "comment-list"; in "related-work", "work" names it.
_FRAME_WORDS = set(
    "area articles bar block bottom box buttons col column container form group holder icons inner item items left links list module outer panel posts "
    "region right row section slot stories thread top wrap wrapper".split()
)
# Words that make a name say how a page is laid out, such as "has-sidebar" or "comments-open".
_STATE_WORDS = set("has with without no open closed enabled disabled".split())
_TEXT_WORDS = set("article body content entry main post story text".split())

# Kinds of sections. An article inside a form is still one, as some sites wrap whole pages in a form.
UNREAD, FORM, REST, PLAIN, ARTICLE = -3, -2, -1, 0, 1


class Block(NamedTuple):
    """A text block: words, words in links, and whether its section is ``ARTICLE``, ``REST`` or ``PLAIN``."""

    text: str
    words: int
    linked: int
    section: int


def _named(name: str, outer: int) -> int:
    """What one class, id or role says about a section."""
    parts = [part.lower() for part in _PART.findall(name)]
    if _STATE_WORDS.intersection(parts):
        return PLAIN
    while parts and parts[-1] in _FRAME_WORDS:
        parts.pop()
    kind = ARTICLE if parts and parts[-1] in _TEXT_WORDS else PLAIN
    while parts and parts[-1] in _FRAME_WORDS | _TEXT_WORDS:
        parts.pop()
    if not parts or parts[-1] not in _REST_WORDS:
        return kind
    # The header of an article holds its title.
    titles = parts[-1] == "header" and (outer == ARTICLE or {"article", "entry", "post", "story"}.intersection(parts))
    return kind if titles else REST


def _section(tag: str, attributes: str, outer: int) -> int:
    if outer == UNREAD or tag in ("html", "body"):  # their names describe the whole page
        return outer
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if tag in _UNREAD or "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", ""), re.IGNORECASE):
        return UNREAD
    if tag in _REST or (tag == "header" and outer != ARTICLE):
        return REST
    names = [name for key in ("class", "id", "role") for name in values.get(key, "").split()]
    if tag == "main":
        return ARTICLE
    if tag == "article":  # its names also list its topics and tags, so only a whole name such as "comment" speaks against it
        return REST if outer == REST or _REST_WORDS.intersection(name.lower() for name in names) else ARTICLE
    kinds = {_named(name, outer) for name in names}
    if REST in kinds:
        return REST
    if tag in ("form", "fieldset"):
        return min(outer, FORM) if outer != REST else REST
    return ARTICLE if outer == PLAIN and ARTICLE in kinds else outer


def find_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space folded, character references decoded."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = [("", PLAIN)]
    opened: Counter[str] = Counter()
    linked = in_link = end = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(text, text.count(" ") + 1, linked, max(stack[-1][1], REST)))
            parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text and stack[-1][1] != UNREAD:
            text = unescape(text)
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    for token in _TOKEN.finditer(html):
        read(html[end : token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            in_link = 0
        if tag in _SECTIONS or tag in _UNREAD:
            if token[2]:
                while opened[tag]:
                    name, _ = stack.pop()
                    opened[name] -= 1
                    if name == tag:
                        break
            elif tag in _SECTIONS or not token[4].endswith("/"):
                stack.append((tag, _section(tag, token[4], stack[-1][1])))
                opened[tag] += 1
    read(html[end:])
    close()
    return blocks


# Labelled blocks: words, link density, words and link density of the block before, of the block after, section, and 1 for article text.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0), (3, 1.0, 2, 1.0, 9, 0.0, 0, 0),
    (4, 0.5, 6, 1.0, 2, 1.0, 0, 0), (12, 0.9, 8, 1.0, 10, 0.8, 0, 0), (25, 0.7, 3, 1.0, 4, 1.0, 0, 0), (40, 0.6, 35, 0.6, 20, 0.7, 0, 0),
    (6, 0.0, 2, 1.0, 1, 1.0, 0, 0), (8, 0.0, 4, 1.0, 5, 1.0, 0, 0), (5, 0.2, 0, 0.0, 3, 1.0, 0, 0), (9, 0.1, 3, 1.0, 0, 0.0, 0, 0),
    (3, 0.0, 1, 0.0, 2, 0.0, 0, 0), (4, 0.0, 2, 0.0, 0, 0.0, 0, 0), (7, 0.0, 5, 0.5, 6, 0.4, 0, 0), (10, 0.4, 60, 0.0, 2, 1.0, 0, 0),
    (45, 0.0, 30, 0.0, 50, 0.0, 0, 1), (80, 0.02, 6, 0.0, 70, 0.0, 0, 1), (120, 0.1, 90, 0.0, 3, 1.0, 0, 1), (28, 0.0, 75, 0.0, 40, 0.05, 0, 1),
    (22, 0.0, 3, 1.0, 64, 0.0, 0, 1), (35, 0.15, 50, 0.1, 4, 0.0, 0, 1), (9, 0.0, 60, 0.0, 85, 0.0, 0, 1), (5, 0.0, 44, 0.0, 52, 0.0, 0, 1),
    (7, 0.0, 2, 1.0, 66, 0.0, 0, 1), (60, 0.0, 1, 1.0, 2, 1.0, 0, 1), (200, 0.05, 0, 0.0, 0, 0.0, 0, 1), (18, 0.1, 90, 0.0, 33, 0.0, 0, 1),
    (1, 0.0, 40, 0.0, 30, 0.0, 1, 1), (6, 0.0, 8, 0.0, 70, 0.0, 1, 1), (90, 0.0, 6, 0.0, 2, 0.0, 1, 1), (2, 0.0, 1, 0.0, 1, 0.0, 1, 1),
    (12, 0.9, 40, 0.0, 50, 0.0, 1, 1), (3, 1.0, 80, 0.0, 60, 0.0, 1, 1), (55, 0.3, 20, 0.0, 9, 1.0, 1, 1), (4, 0.0, 9, 0.0, 3, 0.0, 1, 1),
    (30, 0.0, 70, 0.0, 45, 0.0, 0, 1), (52, 0.0, 33, 0.0, 0, 0.0, 0, 1), (65, 0.1, 80, 0.0, 12, 0.9, 0, 1), (41, 0.0, 5, 1.0, 38, 0.0, 0, 1),
    (8, 0.0, 70, 0.0, 0, 0.0, 0, 0), (12, 0.1, 55, 0.0, 0, 0.0, 0, 0), (6, 0.5, 80, 0.0, 0, 0.0, 0, 0), (15, 0.8, 60, 0.0, 9, 0.0, 0, 0),
    (40, 0.0, 40, 0.0, 1, 1.0, 0, 1), (75, 0.1, 35, 0.0, 2, 0.5, 0, 1), (55, 0.8, 4, 1.0, 3, 1.0, 0, 0), (34, 0.9, 12, 0.5, 8, 0.0, 0, 0),
    (1, 1.0, 1, 1.0, 40, 0.0, 0, 0), (2, 1.0, 1, 1.0, 65, 0.0, 0, 0), (3, 1.0, 2, 1.0, 90, 0.0, 0, 0), (2, 1.0, 50, 0.0, 55, 0.0, 0, 0),
    (25, 0.0, 0, 0.0, 0, 0.0, 1, 1), (7, 1.0, 0, 0.0, 0, 0.0, 1, 1), (2, 1.0, 2, 1.0, 2, 1.0, 1, 1), (300, 0.0, 4, 1.0, 1, 0.0, 1, 1),
    (60, 0.9, 5, 0.0, 3, 0.0, 1, 1), (45, 0.8, 60, 0.0, 2, 1.0, 1, 1), (90, 1.0, 0, 0.0, 0, 0.0, 1, 1), (38, 1.0, 36, 1.0, 40, 1.0, 1, 1),
    (1, 1.0, 1, 1.0, 45, 0.0, 1, 1), (2, 1.0, 40, 0.0, 70, 0.0, 1, 1), (50, 0.6, 8, 0.0, 90, 0.0, 1, 1), (3, 1.0, 2, 1.0, 50, 0.5, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (9, 0.0, 5, 1.0, 12, 0.0, -1, 0), (60, 0.0, 9, 0.0, 45, 0.0, -1, 0), (25, 0.0, 30, 0.0, 0, 0.0, -1, 0),
    (110, 0.05, 70, 0.0, 80, 0.0, -1, 0), (14, 0.1, 90, 0.0, 0, 0.0, -1, 0), (3, 0.0, 50, 0.0, 60, 0.0, -1, 0), (33, 0.0, 3, 0.0, 28, 0.0, -1, 0),
    (40, 0.0, 90, 0.0, 0, 0.0, -1, 0), (45, 0.0, 2, 0.0, 1, 1.0, -1, 0), (70, 0.0, 60, 0.0, 2, 0.0, -1, 0), (150, 0.0, 3, 1.0, 4, 0.0, -1, 0),
    (38, 0.1, 40, 0.0, 42, 0.0, -1, 0), (55, 0.0, 0, 0.0, 65, 0.0, -1, 0), (42, 0.2, 75, 0.0, 6, 1.0, -1, 0), (240, 0.0, 0, 0.0, 0, 0.0, -1, 0),
    (36, 0.0, 12, 0.0, 20, 0.0, -1, 0), (48, 0.1, 2, 1.0, 0, 0.0, -1, 0), (80, 0.0, 36, 0.0, 41, 0.0, -1, 0), (95, 0.0, 4, 0.0, 7, 0.0, -1, 0),
    (35, 0.3, 110, 0.0, 5, 0.5, -1, 0), (62, 0.0, 1, 1.0, 58, 0.0, -1, 0), (130, 0.0, 85, 0.0, 0, 0.0, -1, 0), (44, 0.0, 60, 0.0, 50, 0.0, -1, 0),
]


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree by least Gini impurity: (feature, limit, tree up to it, tree above it) or a label."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = (2.0, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(side.sum() * 2 * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low)) / len(labels)
            best = min(best, (impurity, feature, limit))
    if best[0] > 1:
        return int(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@cache
def tree() -> tuple | int:
    """The tree learned from ``LABELLED``."""
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def is_article(row: tuple[float, ...]) -> bool:
    """What the tree says of a block with these features, in the order of ``LABELLED``."""
    node = tree()
    while isinstance(node, tuple):
        node = node[2] if row[node[0]] <= node[1] else node[3]
    return bool(node)


def main_text(html: str | None) -> str:
    """The article text of a page, its blocks joined by an empty line."""
    blocks = find_blocks(html or "")
    sizes = [(0, 0.0), *((b.words, min(b.linked / b.words, 1.0)) for b in blocks), (0, 0.0)]
    kept = [
        block.text
        for place, block in enumerate(blocks, 1)
        if is_article((*sizes[place], *sizes[place - 1], *sizes[place + 1], block.section))
    ]
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = pa.array([main_text(html) for html in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), texts], ["id", "url", "text"])


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The article text of every page: the key, the url, ``text`` and ``n_chars``.

    One row per row of ``pages``. Null and empty pages, and pages without article text, have an empty text. Repeated
    rows are read alike; other columns are ignored. Pages of any length are read whole.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    found = rows.mapInArrow(_extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
