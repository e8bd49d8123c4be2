"""The main text of web pages.

Markup says most of it: scripts, menus, forms and the like are dropped, and where a page
marks its article, the article is the main text.  The remaining pages are compared with their
neighbours: within each host, pages are sorted by URL path, the text lines of neighbouring pages are aligned
by their longest common subsequence, and lines that both pages share are deleted as boilerplate.

Lines inside a marked article are never compared, because articles also share sentences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.shared import stored, table

_ARTICLE = {"article", "main"}
_DROPPED = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_NAME = r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)"
# A whole name: "site-footer" and "cookie-banner" say what the block is, "with-sidebar" only what stands in it.
_BOILERPLATE = re.compile(rf"(?:^|\s)(?:(?:global|page|site)[_-])?{_NAME}(?:[_-]{_NAME})*(?:[_-](?:area|bar|box|buttons|links|list|section|slot|widget))?(?:$|\s)", re.IGNORECASE)
# Elements whose end tag may be missing, with the start tags that end them.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "p": {
        "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
        "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
    },
}
_LISTS = {"dl", "menu", "ol", "table", "ul"}


class _Page(HTMLParser):
    """Collects the text blocks of a page with their place: 0 outside articles, 1 inside, and below 0 the number of an article in a dropped block."""

    def __init__(self, dropped: set[str]):
        super().__init__(convert_charrefs=True)
        self.boilerplate, self.blocks, self.text = dropped, [], []
        self.marked = self.has_article = False
        self.open: list[str] = []  # articles around the current place
        self.dropped: list[str] = []  # the dropped block around it and the blocks open inside
        self.wrapper: list[str] | None = None  # the dropped block around the current article
        self.level = self.found = 0
        self.may_wrap = False

    def end_block(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.blocks.append((int(bool(self.open)) if self.wrapper is None else -self.found, line))
        self.text.clear()

    def end_implied(self, tag: str) -> None:
        """End the blocks inside a dropped one, or the dropped one itself, that a start tag ends."""
        for at in reversed(range(len(self.dropped))):
            if tag in _ENDED_BY.get(self.dropped[at], ()):
                del self.dropped[at:]
                return
            if self.dropped[at] in _LISTS:
                return

    def start_article(self, tag: str) -> None:
        if self.wrapper is None:
            self.marked = True
            self.has_article |= tag == "article"
        self.open.append(tag)

    def unwrap(self, tag: str) -> None:
        """Read an article although a dropped block holds it."""
        self.wrapper, self.dropped, self.level = self.dropped, [], len(self.open)
        self.found += 1
        self.start_article(tag)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.dropped:
            self.end_implied(tag)
        if self.dropped:
            if self.dropped[0] == "form" and ("name", "__VIEWSTATE") in attributes:  # ASP.NET puts the whole page into this form
                self.dropped = []
            elif tag in _ARTICLE and self.may_wrap:
                self.unwrap(tag)
            elif tag not in _INLINE and tag not in _VOID:
                self.dropped.append(tag)
            return
        if tag == "br":
            self.text.append(" ")
        if tag in _INLINE or tag == "br":
            return
        self.end_block()
        if tag in _VOID or tag in ("html", "body"):
            return
        named = any(value and name in ("class", "id", "role") and _BOILERPLATE.search(value) for name, value in attributes)
        if tag in self.boilerplate or named or (tag == "header" and not self.open) or any(name == "hidden" for name, _ in attributes):
            self.may_wrap = self.wrapper is None and "article" not in self.open and (tag == "form" or tag not in self.boilerplate)
            if tag in _ARTICLE and self.may_wrap:
                self.unwrap(tag)
            else:
                self.dropped = [tag]
        elif tag in _ARTICLE:
            self.start_article(tag)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            if tag in self.dropped:
                while self.dropped.pop() != tag:
                    pass
                return
            parent = self.dropped[0] in _ENDED_BY and tag not in _INLINE and tag not in _ENDED_BY and tag not in _VOID
            if not (parent or tag == "body" or (tag in _ARTICLE and self.open)):
                return
            self.dropped = []
        if tag not in _INLINE:
            self.end_block()
        if tag in _ARTICLE and self.open:
            self.open.pop()
            if self.wrapper is not None and len(self.open) == self.level:
                self.dropped, self.wrapper, self.may_wrap = self.wrapper, None, True

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)

    def main_blocks(self) -> tuple[bool, list[str]]:
        """Whether the page marks its article, and the blocks of the article or else of the whole page.

        An article in a dropped block is the page's article when no other is marked, or when the page's ``main`` part holds less text without it.
        """
        sizes = Counter()
        for place, line in self.blocks:
            sizes[place] += len(line)
        wrapped = max((size for place, size in sizes.items() if place < 0), default=0)
        if wrapped and not self.has_article and (not self.marked or wrapped > sizes[1]):
            return True, [line for place, line in self.blocks if place]
        return self.marked, [line for place, line in self.blocks if place == 1 or (place == 0 and not self.marked)]


def page_lines(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the text blocks of the article or else of the whole page.

    Forms are dropped, unless the page has no text outside them.
    """
    for dropped in (_DROPPED, _DROPPED - {"form"}):
        page = _Page(dropped)
        page.feed(html or "")
        page.close()
        page.end_block()
        marked, lines = page.main_blocks()
        if lines or "<form" not in (html or "").lower():
            break
    return marked, lines


def shared_lines(lines: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for at, line in enumerate(other):
        places[line].append(at)
    ends, chains = [], []
    for at, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            rank = bisect_left(ends, place)
            chain = (at, chains[rank - 1] if rank else None)
            ends[rank : rank + 1], chains[rank : rank + 1] = [place], [chain]
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array([m for m, _ in pages]), pa.array([x for _, x in pages], pa.list_(pa.string()))],
            ["page_id", "url", "marked", "lines"])


def _differenced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete from each page the lines that it shares with the page before or after it, in ranges sorted by host and path.

    Pages that are only ``compared`` come from the adjoining ranges and are left out.
    """

    def rows() -> Iterator[dict | None]:
        for batch in batches:
            yield from batch.to_pylist()
        yield None

    before, page, done = None, None, []
    for after in rows():
        if page and not page["compared"]:
            near = [p for p in (before, after) if p and (p["range"], p["host"]) == (page["range"], page["host"])]
            shared = set().union(*(shared_lines(page["lines"], p["lines"]) for p in near))
            done.append({"page_id": page["page_id"], "url": page["url"], "lines": [line for at, line in enumerate(page["lines"]) if at not in shared]})
        before, page = page, after
        if done and (len(done) >= 1000 or after is None):
            yield pa.RecordBatch.from_pylist(done, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("lines", pa.list_(pa.string()))]))
            done = []


def with_neighbours(pages: DataFrame) -> DataFrame:
    """Sorted ranges of pages, each with the last page of the range before it and the first of the range after it.

    Adds ``range`` and ``compared``, which is true for the pages taken from other ranges.
    """
    order = ["host", "path", "page_id", "url", "lines"]
    ranges = stored(pages.select(order).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    ends = ranges.groupBy("range").agg(F.min(F.struct(order)).alias("first"), F.max(F.struct(order)).alias("last"))
    by_range = Window.orderBy("range")
    ends = ends.select("first", "last", F.lag("range").over(by_range).alias("before"), F.lead("range").over(by_range).alias("after"))
    borrowed = ends.select("first.*", F.col("before").alias("range")).union(ends.select("last.*", F.col("after").alias("range"))).where("range is not null")
    return (
        ranges.withColumn("compared", F.lit(False)).union(borrowed.withColumn("compared", F.lit(True)))
        .repartition("range").sortWithinPartitions("range", *order)
    )


def main_text(pages: DataFrame) -> DataFrame:
    """Per page row: ``page_id``, ``url`` and ``text``, the blocks of the main text joined by line breaks (empty if none).

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.  A null html counts as
    empty.  Pages without a marked article are compared with their neighbours in the order of host and path;
    a page that is alone on its host keeps all lines.  Of two equal neighbours nothing is left, so repeated
    pages are compared once and share the result.
    """
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(_parsed, "page_id long, url string, marked boolean, lines array<string>"), "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1), F.lit(""))
    plain = parsed.where("not marked").withColumns({"host": host, "path": path})
    text = F.array_join("lines", "\n").alias("text")
    marked = parsed.where("marked").select("page_id", "url", text)
    if plain.isEmpty():
        return marked
    one = plain.groupBy("host", "lines").agg(F.min(F.struct("path", "page_id", "url")).alias("first")).select("host", "lines", "first.*")
    cleaned = (
        with_neighbours(one)
        .mapInArrow(_differenced, "page_id long, url string, lines array<string>").select(F.col("page_id").alias("_page"), F.col("url").alias("_url"), text)
    )
    first = plain.join(one.select("host", "lines", F.col("page_id").alias("_page"), F.col("url").alias("_url")), ["host", "lines"])
    same = F.col("a._page").eqNullSafe(F.col("b._page")) & F.col("a._url").eqNullSafe(F.col("b._url"))
    return marked.union(first.alias("a").join(cleaned.alias("b"), same).select("a.page_id", "a.url", "b.text"))


def build_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
