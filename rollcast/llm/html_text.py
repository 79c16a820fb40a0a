"""Main text of web pages by the distribution of text over lines.

Markup is stripped and every block of a page becomes one line.  Each line weighs as much as its text outside links;
lines of menus, adverts and other furniture weigh nothing, and lines of a marked article weigh more.  Weights are summed
over a sliding window of lines: a stretch of the article begins where the sum rises from nothing and ends where it dives to
nothing again, and it is text of the article if the sum surges in it.

Elements that are only named like furniture may wrap the whole page.  They count as such where nothing outside them could
be the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcast.llm.text import bound_batches, map_batches

WINDOW = 3
SURGE = 80

# A tag that is never closed ends at the next one, so that no part of a page is read more than once or twice.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
                     r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is raw text and no markup.
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "xmp"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements that stay inside a line; every other tag ends one.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr"))
# Page furniture by element, and by the words of a class, id or role.
FURNITURE = frozenset(("nav", "footer", "aside", "button", "select", "head", "template", "svg", "dialog", "menu"))
FURNITURE_WORDS = frozenset((
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "reply",
    "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"))
MAIN = frozenset(("article", "main"))
ROOTS = frozenset(("html", "body"))


class Line(NamedTuple):
    text: str
    weight: int  # letters outside links
    main: bool  # held by a main element
    named: int  # number of the outermost element that holds it and is a form or named like furniture, or 0


def page_lines(page: str) -> list[Line]:
    """Each line outside elements that are page furniture by their type."""
    lines: list[Line] = []
    parts: list[str] = []
    open_tags: list[str] = []
    opened: Counter[str] = Counter()
    # hidden, main, named, paragraph: stack depth at which furniture, a main element, an element named like furniture or
    # the innermost block, if it is a paragraph, began.
    hidden = main = named = paragraph = links = weight = number = 0
    at = 0

    def end_line() -> None:
        nonlocal weight
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, weight, main > 0, number if named else 0))
        parts.clear()
        weight = 0

    def close(depth: int) -> None:
        """Leave every element opened at ``depth`` or deeper."""
        nonlocal hidden, main, named, paragraph, links
        left = open_tags[depth:]
        links -= left.count("a")
        opened.subtract(left)
        del open_tags[depth:]
        hidden, main, named, paragraph = (0 if depth < began else began for began in (hidden, main, named, paragraph))

    def add(text: str) -> None:
        nonlocal weight
        if text and not hidden:
            parts.append(text)
            weight += 0 if links else len(text.strip())

    for tag in _MARKUP.finditer(page):
        if tag.start() < at:
            continue  # inside a raw element
        add(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            add(" ")
        if name not in INLINE:
            end_line()
        if tag[1]:
            if opened[name]:
                close(len(open_tags) - 1 - open_tags[::-1].index(name))
            continue
        if name not in INLINE:
            # The start of a block ends an open paragraph.
            if paragraph:
                close(paragraph - 1)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        open_tags.append(name)
        opened[name] += 1
        links += name == "a"
        if name not in INLINE:
            paragraph = len(open_tags) if name == "p" else 0
        if not hidden:
            words = {w for m in _NAMES.finditer(tag[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            if name in FURNITURE or name == "header" and not main:
                hidden = len(open_tags)
            elif not named and name not in ROOTS and (name == "form" or words & FURNITURE_WORDS):
                named = len(open_tags)
                number += 1
            if not main and (name in MAIN or "main" in words and "role" in tag[3].lower()):
                main = len(open_tags)
    add(page[at:])
    end_line()
    return lines


def outside_furniture(lines: list[Line]) -> list[Line]:
    """The lines without those of elements named like furniture, unless such an element holds all that could be the
    article: all marked text, or on a page without any, all but a few letters."""
    marked = any(line.main and line.weight for line in lines)
    held: Counter[int] = Counter()
    for line in lines:
        held[line.named] += line.weight if line.main or not marked else 0
    least = 1 if marked else SURGE
    wrappers = {n for n, weight in held.items() if n and weight >= SURGE and held.total() - weight < least}
    return [line for line in lines if not line.named or line.named in wrappers]


def main_text(page: str | None) -> str:
    """Lines of every stretch in which the window sums surge, joined by line breaks; empty if there are none."""
    lines = outside_furniture(page_lines(page or ""))
    if not lines:
        return ""
    weights = np.array([line.weight for line in lines])
    marked = np.array([line.main for line in lines])
    if marked.any():
        # Any line of a marked article is a surge; beside one that is no mere teaser, nothing else weighs anything.
        beside = np.where(weights >= SURGE, weights, 0) if weights[marked].sum() < SURGE else 0
        weights = np.where(marked, weights + SURGE, beside)
    # Sum of each line and those after it: it dives to nothing right after the last line with weight.
    sums = np.convolve(weights, np.ones(WINDOW, int))[WINDOW - 1:]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    kept: list[str] = []
    before = len(lines)
    for start, end in zip(edges[::2], edges[1::2]):
        start += np.flatnonzero(weights[start:end])[0]  # the window reaches ahead of the text
        # Links between paragraphs cut a stretch in two; a closing sentence soon after them still belongs to the text.
        closing = 0 < start - before <= 2 * WINDOW and lines[end - 1].text.endswith((".", "!", "?", "…", "\"", "”"))
        if sums[start:end].max() >= min(SURGE, sums.max()) or closing:
            kept += [line.text for line in lines[start:end]]
            before = end
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, one row per input row.

    A NULL or empty page, or one that is all furniture, gives an empty text.  White space inside a line becomes one
    space; nothing of the article is left out.
    """
    bound_batches(pages.sparkSession)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                           pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select("page_id", "url", F.col(html_col).alias("html")), run,
                       "page_id long, url string, text string, n_chars long")
