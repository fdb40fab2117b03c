"""The main text of web pages, by comparing each page with the ones next to it on its site.

A site's pages share a template. Pages are put in order of their URL's path
within each host, each page's text lines are aligned with those of its neighbours
by longest common subsequence, and lines that both have are deleted. Markup
settles the rest: elements that hold menus, adverts or comments never count,
and inside an element marked as the article, repeated sentences are content.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanscope.llm.storage import saved
from loanscope.llm.text import slices

# Elements without an end tag, elements inside a line of text, elements that a new block ends, and those of a page's head.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr audio b bdi bdo big button canvas cite code data del dfn em font i iframe ins kbd label mark math "
                   "noscript object q s samp script select small span strong style sub sup svg template textarea time tt u "
                   "var video".split())
ENDED_BY_NEXT = frozenset("p li dt dd td th tr option".split())
HEAD = frozenset("head title script style template noscript".split())
# Elements and roles that never hold main text, and words in class names and ids that say the same. Words for
# comments hold for articles inside too; a word for the layout makes the element a wrapper of the whole page.
ASIDE = frozenset("head title script style template noscript svg math object iframe canvas audio video nav footer aside "
                  "form button select textarea dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
COMMENT_NAMES = frozenset("comment comments disqus related respond".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar "
    "navigation newsletter notice popup promo share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
LAYOUT_NAMES = frozenset("has layout no page with".split())
TELLING = frozenset("class id role itemprop hidden".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PLAIN, MAIN, ARTICLE = 0, 1, 2
SHOWN, NAMED_ASIDE, NEVER = 0, 1, 2


@lru_cache(maxsize=4096)
def _place(tag: str, attributes: tuple[tuple[str, str], ...], level: int, aside: int) -> tuple[int, int]:
    """Level of an element inside one with ``level`` and ``aside``, and whether its text counts."""
    known = dict(attributes)
    role = known.get("role", "").lower()
    names = {w.lower() for w in _NAME.findall(known.get("class", "") + " " + known.get("id", ""))}
    is_article = tag == "article" or role == "article" or known.get("itemprop", "").lower() == "articlebody"
    if is_article or tag == "main" or role == "main":
        shown = aside != NEVER and not names & COMMENT_NAMES
        return ARTICLE if is_article else max(level, MAIN), SHOWN if shown else NEVER
    if tag in ASIDE or role in ASIDE_ROLES or "hidden" in known or tag == "header" and level == PLAIN:
        return level, NEVER
    if tag not in ("html", "body") and not names & LAYOUT_NAMES:
        if names & COMMENT_NAMES:
            return level, NEVER
        if names & ASIDE_NAMES or "header" in names and level == PLAIN:
            return level, max(aside, NAMED_ASIDE)
    return level, aside


class _Lines(HTMLParser):
    """Collects (text, level) for every block of text outside elements that never count."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._open: list[tuple[str, int, int]] = [("", PLAIN, SHOWN)]
        self._counts: dict[str, int] = {}
        self._text: list[str] = []

    def _end_line(self):
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((line, self._open[-1][1]))
        self._text = []

    def _close(self, tag: str):
        while self._open[-1][0] != tag:
            self._counts[self._open.pop()[0]] -= 1
        self._counts[self._open.pop()[0]] -= 1

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if self._counts.get("head") and tag not in HEAD:
            self._close("head")
        if tag not in INLINE:
            self._end_line()
            if self._counts.get("p"):
                self._close("p")
            if tag in ENDED_BY_NEXT and self._open[-1][0] == tag:
                self._close(tag)
        told = tuple((k, v or "") for k, v in attrs if k in TELLING) if attrs else ()
        self._open.append((tag, *_place(tag, told, *self._open[-1][1:])))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        if self._counts.get(tag):
            self._close(tag)

    def handle_data(self, data):
        if self._open[-1][2] == SHOWN:
            self._text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Blocks of text in page order, each with its level (0 anywhere, 1 in the main part, 2 in the article).

    White space inside a block becomes one space. A null page has no lines, and a
    tag that the page breaks off in is no text.
    """
    html, parser = html or "", _Lines()
    last = html.rfind("<")
    cut_off = last >= 0 and html.find(">", last) < 0 and re.match("[A-Za-z/!?]", html[last + 1:last + 2])
    parser.feed(html[:last] if cut_off else html)
    parser.close()
    parser._end_line()
    return parser.lines


def _lengths(a: list, b: list) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and each prefix of ``b``, one bit per line of ``b``."""
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = open_ = (1 << len(b)) - 1
    for line in a:
        met = open_ & where.get(line, 0)
        open_ = (open_ + met | open_ - met) & full
    bits = np.frombuffer(open_.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, count=len(b), bitorder="little").astype(np.int64)))


def common_lines(a: list, b: list) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of the two, in memory that grows with their lengths only."""
    there, found, parts = set(b), [], [(0, len(a), 0, len(b))]
    if there.isdisjoint(a):
        return []
    while parts:
        first, last, low, high = parts.pop()
        if first == last or low == high:
            continue
        if a[first:last] == b[low:high]:
            found += range(first, last)
        elif last - first == 1:
            found += [first] if a[first] in b[low:high] else []
        else:
            half, other = (first + last) // 2, b[low:high]
            ends = _lengths(a[half:last][::-1], other[::-1])[::-1]
            cut = low + int((_lengths(a[first:half], other) + ends).argmax())
            parts += [(first, half, low, cut), (half, last, cut, high)]
    return sorted(found)


def main_lines(lines: list[tuple[str, int]], hashes: list[int], neighbours: list[list[int]],
               copy_share: float = 0.8) -> tuple[list[str], int]:
    """The lines of a page's main text, and how many lines its neighbours' template took away.

    Only lines of the highest level on the page count. Lines shared with a neighbour
    are deleted, except in an element marked as the article. A neighbour that shares
    ``copy_share`` of the page's characters or more is a copy, not a sibling, and deletes nothing.
    """
    level = max((at for _, at in lines), default=PLAIN)
    gone: set[int] = set()
    for other in neighbours:
        shared = common_lines(hashes, other)
        if sum(len(lines[i][0]) for i in shared) < copy_share * sum(len(line) for line, _ in lines):
            gone.update(i for i in shared if lines[i][1] < ARTICLE)
    return [line for i, (line, at) in enumerate(lines) if at == level and i not in gone], len(gone)


def _hashes(lines: list[tuple[str, int]]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) for line, _ in lines], np.uint64)


def _outlines(pages: DataFrame) -> DataFrame:
    """Each page's line hashes, and one hash of them all."""

    def scan(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                found = [_hashes(page_lines(html)).tobytes() for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["key"], part["host"], part["path"], pa.array(found, pa.binary())],
                                                 ["key", "host", "path", "lines"])

    return pages.mapInArrow(scan, "key bigint, host string, path string, lines binary")


def _neighbours(outlines: DataFrame) -> DataFrame:
    """For every page with a URL, the lines of the pages before and after it on its host.

    Pages with equal lines take one place, so that a page's neighbours differ from it.
    Places are ordered in ranges; what a range misses at its ends comes from a table
    of the ranges' first and last pages.
    """
    content = F.xxhash64("lines").alias("content")
    known = outlines.filter("host is not null").select("key", "host", "path", "lines", content)
    places = known.groupBy("host", "content").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    order = ["path", "content"]
    ranges = saved(places.repartitionByRange("host", *order).withColumn("range", F.spark_partition_id()), "ranges")
    ends = ranges.groupBy("host", "range").agg(F.min_by("lines", F.struct(*order)).alias("first"),
                                               F.max_by("lines", F.struct(*order)).alias("last"))
    by_range, inside = W.partitionBy("host").orderBy("range"), W.partitionBy("host", "range").orderBy(*order)
    ends = ends.select("host", "range", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias("after"))
    placed = (ranges.withColumn("previous", F.lag("lines").over(inside)).withColumn("next", F.lead("lines").over(inside))
              .join(ends, ["host", "range"])
              .select("host", "content", F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next")))
    return known.select("key", "host", "content").join(placed, ["host", "content"]).select("key", "previous", "next")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``), whole.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, joined by a blank; empty if
    there is none) and ``n_template``, the number of lines that neighbours' pages took away.
    Character references are decoded. A null page is empty. Pages without a URL have no
    neighbours and are judged by their markup. Every row is judged on its own, also where ids,
    URLs or whole rows repeat.
    """
    url = F.col("url").cast("string")
    own = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                       F.xxhash64("page_id", "url", "html").alias("key"),
                       F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
                       F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1).alias("path"))
    near = saved(_neighbours(saved(_outlines(own), "outlines")).dropDuplicates(["key"]), "neighbours")

    def extract(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                texts, template = [], []
                for html, *others in zip(*(part[c].to_pylist() for c in ("html", "previous", "next"))):
                    lines = page_lines(html)
                    others = [np.frombuffer(o, np.uint64).tolist() for o in others if o]
                    kept, gone = main_lines(lines, _hashes(lines).tolist() if others else [], others)
                    texts.append(" ".join(kept))
                    template.append(gone)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(template, pa.int64())],
                                                 ["page_id", "url", "text", "n_template"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return (own.select("page_id", "url", "html", "key").join(near, "key", "left").select("page_id", "url", "html", "previous", "next")
            .mapInArrow(extract, f"{kinds}, text string, n_template bigint"))
