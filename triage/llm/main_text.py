"""Main text of HTML pages, as the part of the page around the best-scoring run of blocks."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from triage.llm.columns import text_or_empty

# Comments, elements whose content is not HTML, and single tags with quoted attributes.
# What is never closed reaches to the end of the page, so that no part is searched again and again.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|template|textarea|iframe|svg)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

BLOCKS = frozenset((
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements that are no part of an article, by tag and by the words of their class, id and role.
SKIPPED_TAGS = frozenset(("aside", "button", "footer", "form", "head", "nav", "noscript", "select", "title"))
SKIPPED_NAMES = frozenset((
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "form", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "replies", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"))
WHOLE_PAGE = frozenset(("html", "body", "main"))
MARKED_CONTENT = frozenset(("article", "main"))
# Elements that hold a page's parts, as opposed to a paragraph, list or table of its text.
SECTIONS = frozenset(("article", "body", "center", "details", "div", "html", "main", "section"))
# Words that may precede those in a name, as in site-footer.
WHERE = frozenset(("site", "global", "main", "top", "bottom"))
COMMENTS = frozenset(("comment", "comments", "replies"))

# Elements that a start tag ends if their end tag was left out, and those that keep them open from inside.
_TABLE, _NOTHING = frozenset(("table",)), frozenset()
_ITEM_SCOPE = BLOCKS - {"address", "div", "p"}
_ENDS_TEXT = [(frozenset(("head",)), _NOTHING), (frozenset(("p",)), frozenset(("button", "caption", "object", "table", "td", "th")))]
_CELL, _ROW = (frozenset(("td", "th")), _TABLE), (frozenset(("tr",)), _TABLE)
ENDED_BY = dict.fromkeys((BLOCKS | {"aside", "menu"}) - {"html", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}, _ENDS_TEXT) | {
    "body": _ENDS_TEXT[:1],
    "li": [(frozenset(("li",)), _ITEM_SCOPE), *_ENDS_TEXT],
    **dict.fromkeys(("dd", "dt"), [(frozenset(("dd", "dt")), _ITEM_SCOPE), *_ENDS_TEXT]),
    **dict.fromkeys(("td", "th"), [_CELL]),
    "tr": [_CELL, _ROW],
    **dict.fromkeys(("tbody", "tfoot", "thead"), [_CELL, _ROW, (frozenset(("tbody", "tfoot", "thead")), _TABLE)]),
}

# Scores before any page was seen: running text counts for, link text against.
DEFAULT_WORD, DEFAULT_LINK = 1.0, -1.0
STRONGEST = 3.0
# Kept small against a word, so that a one-word paragraph in bold still counts.
TAG = -0.1


@dataclass
class Block:
    """A stretch of text between block tags, with what the scores depend on.

    ``marked`` numbers the outermost article or main element around it; 0 is none.
    ``section`` is the innermost element around it that holds a part of the page.
    """

    tag: str
    marked: int
    section: Element
    pieces: list[str] = field(default_factory=list)
    words: int = 0
    link_words: int = 0
    tags: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page, with what decides whether its text is skipped.

    Elements are numbered in page order, so those inside it have the numbers up to ``last``.
    """

    tag: str
    parent: Element | None = None
    number: int = 0
    last: int = 0
    marked: int = 0
    aside: bool = False
    comment: bool = False
    holds_content: bool = False
    skipped: bool = False
    section: Element | None = None

    def __post_init__(self) -> None:
        self.section = self if self.parent is None or self.tag in SECTIONS else self.parent.section


def blocks_of(page: str) -> list[Block]:
    """The page's non-empty blocks in order, without menus, forms, adverts and the like.

    What holds the page's article is never skipped. End tags close whatever is
    open inside their element; those without a start are ignored. Paragraphs,
    list items and table cells also end where the next one starts.
    """
    open_elements = [Element("")]
    is_open = Counter()
    elements: list[Element] = []
    found = [Block("body", 0, open_elements[0])]
    texts: list[tuple[int, int, Element, Block, bool]] = []
    at = 0

    def close(depth: int) -> None:
        is_open.subtract(e.tag for e in open_elements[depth:])
        for e in open_elements[depth:]:
            e.last = len(elements)
        del open_elements[depth:]

    def read(upto: int) -> None:
        if upto > at:
            texts.append((at, upto, open_elements[-1], found[-1], is_open["a"] > 0))

    for tag in MARKUP.finditer(page):
        read(tag.start())
        if not tag[0].startswith("<!--") and (">" not in tag[0] or (tag[3] and not tag[0].endswith(">"))):
            # A tag that never ends is text, with all that follows it.
            at = tag.start()
            break
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            texts.append((at, at, open_elements[-1], found[-1], False))
        elif tag[2]:
            if is_open[name] > 0:
                close(next(k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].tag == name))
        else:
            for ended, scope in ENDED_BY.get(name, ()):
                if any(is_open[t] > 0 for t in ended):
                    last = next(k for k in range(len(open_elements) - 1, -1, -1)
                                if k == 0 or open_elements[k].tag in ended or open_elements[k].tag in scope)
                    if open_elements[last].tag in ended:
                        close(last)
            if name not in EMPTY:
                elements.append(_element(name, tag[4], open_elements[-1], len(elements) + 1))
                open_elements.append(elements[-1])
                is_open[name] += 1
        if name in BLOCKS:
            inside = next((e.tag for e in reversed(open_elements) if e.tag in BLOCKS), "body")
            found.append(Block(inside, open_elements[-1].marked, open_elements[-1].section))
        else:
            found[-1].tags += 1
    read(len(page))
    close(0)
    _skip_asides(elements)
    for start, end, inside, block, linked in texts:
        if not inside.skipped:
            piece = html.unescape(page[start:end]) if end > start else " "
            n = len(piece.split())
            block.pieces.append(piece)
            block.words += n
            block.link_words += n if linked else 0
    return [b for b in found if b.words]


def _element(tag: str, attributes: str, parent: Element, number: int) -> Element:
    names = [[part for part in re.split(r"[_-]+", name) if part] for m in NAMES.finditer(attributes)
             for name in (m[1] or m[2] or m[3] or "").lower().split()]
    aside = tag in SKIPPED_TAGS or (tag == "header" and not parent.marked) or (
        tag not in WHOLE_PAGE and any(_is_aside_name(parts, parent.marked) for parts in names))
    comment = parent.comment or (tag not in WHOLE_PAGE and any(not COMMENTS.isdisjoint(parts) for parts in names))
    return Element(tag, parent, number, number, parent.marked or (number if tag in MARKED_CONTENT else 0), aside, comment)


def _is_aside_name(parts: list[str], marked: bool) -> bool:
    """True if the whole name says so: cookie-notice and site-footer do, has-sidebar and no-ads do not."""
    if len(parts) > 1 and parts[0] in WHERE:
        parts = parts[1:]
    return bool(parts) and all(part in SKIPPED_NAMES or (part == "header" and not marked) for part in parts)


def _skip_asides(elements: list[Element]) -> None:
    """Mark what is skipped: asides and all in them, unless they hold an article or the main element.

    Comments are often articles too. They count only on a page without another.
    """
    content = [e for e in elements if e.tag in MARKED_CONTENT]
    for e in ([e for e in content if not e.comment and not (e.aside and e.parent.marked)] or content):
        while e is not None and not e.holds_content:
            e.holds_content = True
            e = e.parent
    for e in elements:
        e.skipped = e.parent.skipped or (e.aside and not e.holds_content)


def _whole_section(blocks: list[Block], start: int, end: int) -> list[Block]:
    """The blocks of a run, with all others in the innermost section around it.

    If that is the page itself, blocks in sections of their own stay out.
    """
    numbers = [b.section.number for b in blocks[start:end]]
    around = next(b.section for b in blocks[start:end] if b.section.number == min(numbers))
    while around.last < max(numbers):
        around = around.parent
    last = around.number if around.tag in ("", "html", "body") else around.last
    return [b for i, b in enumerate(blocks) if start <= i < end or around.number <= b.section.number <= last]


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the contiguous run with the highest total score, with an empty line between them.

    Words score by the kind of block they stand in, or as link text; tags
    inside a block score against it. One pass finds the best run: it starts
    anew wherever the total so far has fallen below zero. If the run lies in an
    article or main element, all of that element's blocks are kept, low-scoring
    lists of links included; else all blocks of the section around the run are.
    If no block scores, all blocks so marked are kept.
    """
    blocks = blocks_of(page)
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(blocks):
        if total < 0:
            total, start = 0.0, i
        total += ((block.words - block.link_words) * weights.get(block.tag, DEFAULT_WORD)
                  + block.link_words * weights.get("a", DEFAULT_LINK) + block.tags * TAG)
        if total > best:
            best, best_run = total, (start, i + 1)
    content = {b.marked for b in blocks[slice(*best_run)] or blocks if b.marked}
    if content:
        chosen = [b for b in blocks if b.marked in content]
    else:
        chosen = _whole_section(blocks, *best_run) if best > 0 else []
    return "\n\n".join(b.text for b in chosen)


def learn_weights(pages: DataFrame, sample: int = 2000, key: str = "page_id", page: str = "html") -> dict[str, float]:
    """Word scores by kind of block, from pages whose authors marked the main text.

    A page is labelled if it has an ``article`` or ``main`` element: words
    inside are content, words outside are not. The score is the log ratio of
    the two, at most 3 either way. ``sample`` bounds the pages read, chosen by a
    hash of the key; block kinds are a fixed list, so the result is small.
    """
    chosen = pages.select(F.col(key).alias("__key")).distinct().orderBy(F.xxhash64("__key")).limit(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for text in batch["page"]:
                blocks = blocks_of(text)
                if any(b.marked for b in blocks):
                    for b in blocks:
                        side = inside if b.marked else outside
                        side[b.tag] += b.words - b.link_words
                        side["a"] += b.link_words
            yield pd.DataFrame([(k, inside[k], outside[k]) for k in inside | outside], columns=["kind", "inside", "outside"])

    counts = (pages.join(F.broadcast(chosen), F.col(key) == F.col("__key"), "left_semi")
              .select(text_or_empty(page).alias("page"))
              .mapInPandas(count, "kind string, inside bigint, outside bigint")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    default = {"a": DEFAULT_LINK}
    return {r["kind"]: max(-STRONGEST, min(STRONGEST, default.get(r["kind"], DEFAULT_WORD)
                                           + math.log((r["inside"] + 1) / (r["outside"] + 1)))) for r in counts}


def extract_main_text(pages: DataFrame, weights: dict[str, float], page: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, each page's main text; empty for null and empty pages and those without content."""
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(p, weights) for p in batch], dtype=object)

    return pages.withColumn(out, F.pandas_udf(extract, "string")(text_or_empty(page)))
