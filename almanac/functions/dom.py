"""Landed HTML bodies as one row per page: its text and an array of elements.

Every selector the extractors need ("the first h1", "the div after the
div saying Frequency:", "anchors inside a pagination list") becomes an array
expression over a page's elements, so the extraction rules run as ordinary
Spark projections and no page is ever shuffled.  The only Python is the
tokenizer; it runs inside ``mapInArrow`` on the executors, a few pages at a
time.

Elements carry:

``pos``        1-based document order of the element's start tag
``tag``        lower-cased tag name
``classes``    the class attribute split on white space
``href``       the href attribute, entities decoded
``parent``     ``pos`` of the parent element, 0 at the top level
``last``       ``pos`` of the last element inside it, its own when it holds none
``own_text``   the element's direct text
``start``      1-based place in the page's text where all text inside it starts
``length``     characters of that text

The page's text has tags removed and entities decoded; it is kept once and
elements point into it.  All texts have white-space runs collapsed to one
space and are trimmed.  Comments, scripts and styles contribute neither
elements nor text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_FIELDS = [
    T.StructField("page_text", T.StringType()),
    T.StructField("elements", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("href", T.StringType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("last", T.IntegerType()),
        T.StructField("own_text", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
    ]))),
]
ELEMENTS_TYPE = pa.list_(pa.struct([
    ("pos", pa.int32()), ("tag", pa.string()), ("classes", pa.list_(pa.string())), ("href", pa.string()),
    ("parent", pa.int32()), ("last", pa.int32()), ("own_text", pa.string()), ("start", pa.int32()),
    ("length", pa.int32())]))

# Pages whose elements a task holds at once.
PAGES_PER_BATCH = 64

# Elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Elements whose content is not page text.
SKIPPED_TAGS = {"script", "style"}
# An open element of the key's kind is closed by a new start tag of a listed kind.
IMPLIED_END = {"li": {"li"}, "p": {"p", "div", "ul", "ol", "table", "h1", "h2", "h3"},
               "option": {"option"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
               "tr": {"tr"}}

_WS = re.compile(r"\s+")


def collapse(text: str) -> str:
    """Collapse white-space runs to one space and trim."""
    return _WS.sub(" ", text).strip()


class Element(NamedTuple):
    pos: int
    tag: str
    classes: list[str]
    href: str | None
    parent: int
    last: int
    own_text: str
    start: int
    length: int


class _Tree(HTMLParser):
    """Builds the elements of one page; tolerant of unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[dict] = []
        self.stack: list[dict] = []         # open elements
        self.texts: list[str] = []          # the page's text, white space collapsed
        self.size = 0
        self.skip_depth = 0

    def _open(self, tag: str, attrs) -> dict:
        a = dict(attrs)
        row = {"pos": len(self.rows) + 1, "tag": tag, "classes": (a.get("class") or "").split(),
               "href": a.get("href"), "parent": self.stack[-1]["pos"] if self.stack else 0,
               "own": [], "start": self.size}
        self.rows.append(row)
        return row

    def _close(self, row: dict) -> None:
        row["last"], row["end"] = len(self.rows), self.size

    def handle_starttag(self, tag, attrs):
        if self.skip_depth:
            if tag in SKIPPED_TAGS:
                self.skip_depth += 1
            return
        if tag in SKIPPED_TAGS:
            self.skip_depth = 1
            return
        while self.stack and tag in IMPLIED_END.get(self.stack[-1]["tag"], ()):
            self._close(self.stack.pop())
        row = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close(row)
        else:
            self.stack.append(row)

    def handle_startendtag(self, tag, attrs):
        if not self.skip_depth and tag not in SKIPPED_TAGS:
            self._close(self._open(tag, attrs))

    def handle_endtag(self, tag):
        if self.skip_depth:
            if tag in SKIPPED_TAGS:
                self.skip_depth -= 1
            return
        if not any(row["tag"] == tag for row in self.stack):
            return
        while True:
            row = self.stack.pop()
            self._close(row)
            if row["tag"] == tag:
                break

    def handle_data(self, data):
        if self.skip_depth:
            return
        if self.stack:
            self.stack[-1]["own"].append(data)
        data = _WS.sub(" ", data)
        if data.startswith(" ") and (not self.texts or self.texts[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.texts.append(data)
            self.size += len(data)

    def finish(self) -> tuple[str, list[Element]]:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        text, out = "".join(self.texts), []
        for row in self.rows:
            start, end = row["start"], row["end"]
            if start < end and text[start] == " ":
                start += 1
            if start < end and text[end - 1] == " ":
                end -= 1
            out.append(Element(row["pos"], row["tag"], row["classes"], row["href"], row["parent"], row["last"],
                               collapse("".join(row["own"])), start + 1, end - start))
        return text, out


def parse_page(body: str) -> tuple[str, list[Element]]:
    """The text of one HTML body and its elements in document order."""
    tree = _Tree()
    tree.feed(body)
    return tree.finish()


def text_of(element: Column) -> Column:
    """All text inside an element of a parsed page."""
    return F.when(element["last"] == element["pos"], element["own_text"]).otherwise(
        F.substr(F.col("page_text"), element["start"], element["length"]))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``page_text`` and ``elements`` in place of ``body``, which must not be null.

    All other columns pass through Python unchanged, so callers select the
    few they need.
    """
    kept = [c for c in pages.columns if c != "body"]
    names = [*kept, *(f.name for f in PARSED_FIELDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PAGES_PER_BATCH):
                part = batch.slice(first, PAGES_PER_BATCH)
                parsed = [parse_page(body) for body in part.column("body").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array([text for text, _ in parsed], pa.string()),
                     pa.array([elements for _, elements in parsed], ELEMENTS_TYPE)], names=names)

    return pages.mapInArrow(run, T.StructType([*(pages.schema[c] for c in kept), *PARSED_FIELDS]))
