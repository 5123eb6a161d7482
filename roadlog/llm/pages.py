"""Main text of web pages by a maximum-scoring subsequence.

A page is read as a row of words and tags. Every word scores 1 and every tag
has a cost, so text runs score high and markup-heavy parts low; one scan finds
the contiguous stretch with the greatest sum, which is the content region.
Costs are learned from pages that mark their article themselves: a tag that
occurs mostly outside marked articles is dear, one that occurs inside is nearly
free. Elements that never belong to the text, such as menus, forms, adverts
and reader comments, add their tag's cost but no words, and are left out of the
region's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>",
    re.I | re.S,
)
#: Elements that hold no article text.
ASIDE_TAGS = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
_NEVER_TEXT = r"ads?|advert[a-z]*|comments?|consent|cookies?|disqus"
_NAMES = (
    rf"(?:{_NEVER_TEXT}|banner|breadcrumbs?|complementary|contentinfo|footer|login|menu|modal|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo|recommended|related|search|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)"
)
_PLACES = (
    r"(?:\d+|area|articles|bar|block|blog|bottom|box|buttons?|container|form|global|icons?|inner|items?|left|links?|list|main|page|posts?"
    r"|primary|right|secondary|section|site|sticky|stories|text|top|wrap|wrapper)"
)
#: Whole classes, ids and roles that mark such elements: one of the names, alone
#: or joined to others and to words for its place, as in ``site-footer``.
ASIDE_NAMES = re.compile(rf"(?:{_PLACES}[-_]+)*{_NAMES}(?:[-_]+(?:{_NAMES}|{_PLACES}))*", re.I)
_NEVER_TEXT_NAMES = re.compile(rf"(?:.*[-_])?(?:{_NEVER_TEXT})(?:[-_].*)?", re.I)
_MARKS = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Tags within a line of text; any other starts a new block.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE_TAGS = {"article", "main"}

#: Open elements that a start tag ends, and the elements beyond which it ends
#: none. Any tag that starts a block ends an open paragraph.
_CELLS, _ROWS, _GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    **dict.fromkeys(_CELLS, (_CELLS, {"table", "tr"})), **dict.fromkeys(_ROWS, (_CELLS | _ROWS, {"table"})),
    **dict.fromkeys(_GROUPS, (_CELLS | _ROWS | _GROUPS, {"table"})),
}
_HEAD_TAGS = {"head", "base", "link", "meta", "title", "style", "script", "noscript", "template"}

#: Open elements at a time; as in browsers, a deeper one takes the place of the last.
MAX_DEPTH = 512

LEAST_COST, UNSEEN_COST = 0.02, 0.3


class Token(NamedTuple):
    """A tag or a stretch of text between tags, with its number of words."""

    tag: str | None
    text: str
    words: int
    aside: bool
    marked: bool


class _Aside:
    """An element that may hold no article text: its first and last token, and
    the words of the page before each."""

    def __init__(self, wrapper: bool, start: int, words: int):
        self.wrapper, self.start, self.end, self.before, self.after = wrapper, start, None, words, None


def tokens(html: str) -> list[Token]:
    """Tags and texts of a page in order. ``aside``: inside an element without
    article text; ``marked``: inside an article element. A tag that opens an
    aside is not itself inside it.

    Elements without their end tag end where HTML ends them. A form or an
    element that only its name makes an aside counts as text if it holds most
    of the page's words, a main element or the first article.
    """
    at, words, marked = 0, 0, 0
    row, asides, articles = [], [], []
    open_tags: list[tuple[str, _Aside | None]] = []

    def close(i: int, end: int) -> None:
        for _, aside in open_tags[i:]:
            if aside:
                aside.end, aside.after = end, words
        del open_tags[i:]

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text = html[at : m.start()]
            n = len(text.split())
            row.append((None, text, n, marked > 0))
            words += n
        at = m.end()
        name = m["name"].lower() if m["name"] else None
        if not name:
            continue
        if m["end"]:
            i = _opened(open_tags, name)
            if i is not None:
                close(i + 1, len(row))
                close(i, len(row) + 1)
        else:
            i = _ended_by(open_tags, name)
            if i is not None:
                close(i, len(row))
        row.append((name, "", 0, marked > 0))
        if name in ARTICLE_TAGS:
            if not m["end"] and (name == "main" or not articles):
                articles.append(len(row))
            marked = max(0, marked + (-1 if m["end"] else 1))
        if not m["end"] and name not in VOID_TAGS:
            kind = _aside_kind(name, m["attrs"], marked > 0)
            aside = None if kind is None else _Aside(kind == "wrapper", len(row), words)
            if aside:
                asides.append(aside)
            close(MAX_DEPTH - 1, len(row))
            open_tags.append((name, aside))
    if at < len(html):
        n = len(html[at:].split())
        row.append((None, html[at:], n, marked > 0))
        words += n
    close(0, len(row))
    hidden, last = bytearray(len(row)), 0
    for a in asides:
        holds_article = a.wrapper and (2 * (a.after - a.before) > words or any(a.start < i <= a.end for i in articles))
        if a.end > last and not holds_article:
            hidden[a.start : a.end] = b"\1" * (a.end - a.start)
            last = a.end
    return [Token(tag, text, n, h > 0, inside) for (tag, text, n, inside), h in zip(row, hidden)]


def _opened(open_tags: list, name: str) -> int | None:
    """Place of the open element that an end tag closes. Tags within a line
    close nothing outside their block, and others nothing outside their cell."""
    for i in range(len(open_tags) - 1, -1, -1):
        tag = open_tags[i][0]
        if tag == name:
            return i
        if tag not in INLINE_TAGS and (name in INLINE_TAGS or name == "p") or tag == "table" or tag in _CELLS and name not in ("table", "tr", *_GROUPS):
            return None
    return None


def _ended_by(open_tags: list, name: str) -> int | None:
    """Place of the outermost open element that a start tag ends."""
    if name in INLINE_TAGS or not open_tags:
        return None
    if open_tags[-1][0] == "head" and name not in _HEAD_TAGS:
        return len(open_tags) - 1
    found, (ends, within) = None, _ENDED_BY.get(name, ((), ()))
    in_line = True
    for i in range(len(open_tags) - 1, -1, -1):
        tag = open_tags[i][0]
        if tag in ends or in_line and tag == "p":
            found = i
        elif tag in within:
            break
        in_line = in_line and tag in INLINE_TAGS
        if not in_line and not ends:
            break
    return found


def _aside_kind(name: str, attrs: str, marked: bool) -> str | None:
    """"aside" for an element without article text, "wrapper" if it could also
    stand around the article."""
    if name in ASIDE_TAGS:
        return "aside"
    if name in ARTICLE_TAGS or name in ("html", "body"):
        return None
    marks = [v for value in _MARKS.findall(attrs) for v in value.strip("\"'").split() if ASIDE_NAMES.fullmatch(v)] if attrs else []
    if any(map(_NEVER_TEXT_NAMES.fullmatch, marks)):
        return "aside"
    return "wrapper" if marks or name == "form" or name == "header" and not marked else None


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """Text of the best region, its blocks joined by an empty line; empty for a
    null page or one without text. Of equal regions the first is taken."""
    row = tokens(html or "")
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, t in enumerate(row):
        if t.tag is None:
            total += 0 if t.aside else t.words
        elif not t.aside:
            total -= costs.get(t.tag, UNSEEN_COST)
        if total > best:
            best, best_span = total, (start, i + 1)
        if total < 0:
            total, start = 0.0, i + 1
    blocks, line = [], []
    for t in row[slice(*best_span)]:
        if t.tag is None:
            if not t.aside:
                line.append(t.text)
        elif t.tag == "br":
            line.append(" ")
        elif t.tag not in INLINE_TAGS:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return "\n\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def learn_costs(pages: DataFrame, html_col: str = "html", max_pages: int = 2000) -> dict[str, float]:
    """Tag costs from about ``max_pages`` of the pages that mark their article,
    chosen by a hash of the page. Empty if there are none, so that every tag
    has the cost of an unseen one."""
    marked = pages.where(F.lower(html_col).rlike("<(article|main)[ >]")).select(F.col(html_col).alias("html"))
    share = min(1.0, max_pages / max(1, marked.count()))

    def count(batches):
        for batch in batches:
            seen = Counter((t.tag, t.marked) for html in batch.html for t in tokens(html) if t.tag and not t.aside)
            yield pd.DataFrame([(tag, inside, n) for (tag, inside), n in seen.items()], columns=["tag", "inside", "n"])

    chosen = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = chosen.mapInPandas(count, "tag string, inside boolean, n bigint").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    common = counts.orderBy(F.desc("n"), "tag").limit(1000).collect()
    return {r.tag: max(LEAST_COST, log((r.n - r.inside + 1) / (r.inside + 1))) for r in common}


def extract(pages: DataFrame, costs: dict[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its markup. Null,
    empty and textless pages give an empty text; all rows and other columns
    are kept, but for an earlier column of the new name."""

    @F.pandas_udf("string")
    def of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, costs) for h in html], dtype=object)

    return pages.withColumn(text_col, of(F.col(html_col))).drop(*{html_col} - {text_col})
