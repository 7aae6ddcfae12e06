"""Main text of web pages by comparing each page with its neighbour on the same host.

Pages of a host share a frame: menus, notices and closing lines.  Sorted by
URL, the nearest page usually comes from the same section and has the same
frame, so the lines that a longest common subsequence finds in both pages are
frame and go.  Markup that names its purpose has the last word: text inside a
declared article stays even where two articles share a line, and menus,
footers, adverts, forms and comments go even where their wording is unique.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import prepare_workers
from tidings.llm.urls import ADDRESS, host_name
from tidings.sources.tables import read_table

ARTICLE, OPEN, FRAME = "article", "open", "frame"

#: Elements whose content a browser doesn't show as text.
UNSEEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas", "audio", "video"}
#: Elements that are never part of an article.
AROUND = {"nav", "footer", "aside", "form", "dialog", "button", "select", "textarea", "menu"}
#: Elements that run on inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "meta", "link", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in a class or id, or the value of a role, that name a part around the article.
AROUND_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social",
                "sponsored", "subscribe", "toolbar"}
#: Words that turn such a name into a remark on the page's layout, as in ``has-sidebar``.
LAYOUT_WORDS = {"has", "no", "with", "without"}


class Line(NamedTuple):
    text: str
    place: str


class PageLines(HTMLParser):
    """Collects the visible lines of a page, each with where its markup puts it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.inside: list[tuple[str, str | None]] = []

    def place(self) -> str | None:
        return self.inside[-1][1] if self.inside else OPEN

    def finish_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            self.lines.append(Line(text, self.place()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish_line()
            if self.inside and self.inside[-1][0] == "p":
                self.inside.pop()
        place = self.place_of(tag, {name: value or "" for name, value in attrs})
        if tag not in VOID and (tag not in INLINE or place != self.place()):
            self.finish_line()
            self.inside.append((tag, place))

    def place_of(self, tag: str, given: dict[str, str]) -> str | None:
        """Where the text inside an element belongs; None if it is never shown."""
        outer = self.place()
        if outer is None or tag in UNSEEN or "hidden" in given:
            return None
        if outer == FRAME or tag in AROUND or tag == "header" and outer != ARTICLE:
            return FRAME
        if tag not in ("html", "body"):
            names = set(re.findall("[a-z]+", f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".lower()))
            if names & AROUND_NAMES and not names & LAYOUT_WORDS:
                return FRAME
        if tag in ("article", "main") or given.get("role") in ("article", "main") or given.get("itemprop") == "articleBody":
            return ARTICLE
        return outer

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_line()
        for n in range(len(self.inside) - 1, -1, -1):
            if self.inside[n][0] == tag:
                if tag in INLINE:
                    self.finish_line()
                del self.inside[n:]
                break
            if self.inside[n][0] in ("article", "main", "body") and tag not in ("article", "main", "body", "html"):
                break

    def handle_data(self, data: str) -> None:
        if self.place() is not None:
            self.pieces.append(data)


def page_lines(html: str | None) -> list[Line]:
    """The visible lines of a page, character references decoded and white space as single spaces."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.finish_line()
    return parser.lines


def prefix_lengths(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with every beginning of ``b``.

    A row of the table is held as the bits of one integer: a zero marks where the length grows.
    """
    places: dict[str, int] = {}
    for n, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << n
    full = (1 << len(b)) - 1
    row = full
    for line in a:
        matched = row & places.get(line, 0)
        row = (row + matched | row - matched) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(1 - bits[:len(b)].astype(np.int64)))


def aligned(a: Sequence[str], b: Sequence[str]) -> set[int]:
    """Positions of ``a`` on a longest common subsequence with ``b``, in memory proportional to both."""
    if not a or not b:
        return set()
    if len(a) == 1:
        return {0} if a[0] in b else set()
    middle = len(a) // 2
    before = prefix_lengths(a[:middle], b)
    after = prefix_lengths(a[:middle - 1:-1], b[::-1])[::-1]
    cut = int(np.argmax(before + after))
    return aligned(a[:middle], b[:cut]) | {middle + n for n in aligned(a[middle:], b[cut:])}


def shared_lines(page: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions of the lines that ``page`` has in common with ``other``, in the same order."""
    start, most = 0, min(len(page), len(other))
    while start < most and page[start] == other[start]:
        start += 1
    end = 0
    while end < most - start and page[-1 - end] == other[-1 - end]:
        end += 1
    known, own = set(other[start:len(other) - end]), set(page[start:len(page) - end])
    left = [n for n in range(start, len(page) - end) if page[n] in known]
    right = [line for line in other[start:len(other) - end] if line in own]
    found = aligned([page[n] for n in left], right)
    return {*range(start), *range(len(page) - end, len(page)), *(left[n] for n in found)}


def common_start(a: str, b: str) -> int:
    """How many characters two paths share at the beginning."""
    most = min(len(a), len(b))
    return next((n for n in range(most) if a[n] != b[n]), most)


class Page(NamedTuple):
    page_id: object
    url: str | None
    host: str
    path: str
    lines: list[Line]

    def texts(self) -> list[str]:
        return [line.text for line in self.lines]


def main_text(page: Page, others: list[Page]) -> tuple[str, int]:
    """The page's main text and how many of its lines the nearest of the ``others`` shares."""
    own = page.texts()
    nearest = max((o for o in others if o.host == page.host != "" and o.texts() != own),
                  key=lambda o: common_start(o.path, page.path), default=None)
    shared = shared_lines(own, nearest.texts()) if nearest else set()
    declared = any(line.place == ARTICLE for line in page.lines)
    kept = [line.text for n, line in enumerate(page.lines)
            if line.place == ARTICLE or line.place == OPEN and not declared and n not in shared]
    return " ".join(kept), len(shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_shared``, the
    number of lines that the nearest page of the host has too; one row per
    input row, repeated rows included.  Null or empty pages have an empty text.
    Pages without a host, and pages alone on theirs, are judged by their markup
    only; a copy of the page itself tells nothing and is passed over.  Pages are
    laid out by URL over all tasks, so a large host is split, and a task holds
    three parsed pages at a time however long they are.  Two neighbours at the
    border between tasks don't see each other; each then has the neighbour on
    its other side.  Other columns are not read.
    """
    prepare_workers(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = current = None
        for batch in batches:
            found, id_type = [], batch.column("page_id").type
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "host", "path", "html"))):
                *address, html = (value.as_py() for value in row)
                after = Page(*address, page_lines(html))
                if current:
                    found.append((current, *main_text(current, [p for p in (before, after) if p])))
                    if current.texts() != after.texts():
                        before = current
                current = after
            yield as_batch(found, id_type)
        if current:
            yield as_batch([(current, *main_text(current, [before] if before else []))], id_type)

    def as_batch(found: list[tuple[Page, str, int]], id_type: pa.DataType) -> pa.RecordBatch:
        texts = [text for _, text, _ in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([page.page_id for page, *_ in found], id_type),
             pa.array([page.url for page, *_ in found], pa.string()), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64()), pa.array([n for *_, n in found], pa.int64())],
            names=["page_id", "url", "text", "n_chars", "n_shared"])

    kind = pages.schema["page_id"].dataType.simpleString()
    url = F.coalesce("url", F.lit(""))
    return (pages.select("page_id", "url", "html", host_name(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
                         F.regexp_extract(url, ADDRESS, 2).alias("path"))
            .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long, n_shared long"))


def landed_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every landed page."""
    return extract_text(read_table(spark, data_dir, "pages"))
