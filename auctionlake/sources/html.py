"""Raw extraction from fetched website pages, one Arrow batch at a time.

Spark has no HTML parser, so this is the one place where Python runs per
row: a lenient stdlib html.parser pass that emits only the raw pieces the
jobs need (title text nodes, price text nodes, table rows with their cells,
and listing links). Cleaning, pivoting and validation happen afterwards in
Spark expressions.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Paths of the listing website: the lot index, and lot detail pages below it.
LOT_INDEX_PATH = "/lot-lelang"
LOT_DETAIL_PREFIX = "/lot-lelang/detail/"
# Element id and classes the website uses for listing blocks.
LOT_CONTAINER_ID = "container-lot-lelang"

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}

RAW_DDL = ("page_id bigint, url string, fetched_at timestamp_ntz, has_essential boolean, "
           "title_pieces array<string>, "
           "price_texts array<string>, "
           "rows array<struct<row:int,in_table:boolean,cells:array<string>>>, "
           "links array<struct<kind:string,target:string>>")


class _Element:
    __slots__ = ("tag", "classes", "id", "cell", "row")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        d = dict(attrs)
        self.classes = set((d.get("class") or "").split())
        self.id = d.get("id")
        self.cell: list[str] | None = None
        self.row: dict | None = None


class PageParser(HTMLParser):
    """Collects the pieces of one page; tolerant of unclosed tags and truncation."""

    def __init__(self, url: str):
        super().__init__(convert_charrefs=True)
        self.url = url
        self.text: list[str] = []
        self.stack: list[_Element] = []
        self.essential: _Element | None = None
        self.essential_done = False
        self.name: _Element | None = None
        self.name_done = False
        self.title_pieces: list[str] | None = None
        self.price_texts: list[str] = []
        self.rows: list[dict] = []
        self.tr_count = 0
        self.links: list[tuple[str, str]] = []
        self.next_seen = False

    # -- structure
    def _in_essential(self) -> bool:
        return self.essential is not None and not self.essential_done

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            self._finish(self.stack.pop())

    def _finish(self, el: _Element) -> None:
        if el.cell is not None:
            row = self._open_row()
            if row is not None:
                row["cells"].append("".join(el.cell))
        if el is self.essential:
            self.essential_done = True
        if el is self.name:
            self.name_done = True

    def _open_row(self) -> dict | None:
        for el in reversed(self.stack):
            if el.row is not None:
                return el.row
        return None

    def _last_index(self, tags: set[str], stop: set[str]) -> int | None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if tag == "tr":
            i = self._last_index({"tr"}, {"table"})
            if i is not None:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = self._last_index({"td", "th"}, {"tr", "table"})
            if i is not None:
                self._close_to(i)
        elif tag == "li":
            i = self._last_index({"li"}, {"ul", "ol"})
            if i is not None:
                self._close_to(i)
        elif tag == "p":
            i = self._last_index({"p"}, {"div", "td", "li", "table"})
            if i is not None:
                self._close_to(i)
        el = _Element(tag, attrs)
        if tag == "a":
            self._anchor(dict(attrs).get("href"))
        if tag in VOID:
            return
        if self.essential is None and "product-essential" in el.classes:
            self.essential = el
        if self._in_essential():
            if self.name is None and "product-name" in el.classes:
                self.name = el
                self.title_pieces = []
            if tag == "tr":
                self.tr_count += 1
                inside = self.stack[self.stack.index(self.essential) + 1:]
                in_table = any(e.tag == "table" and "table" in e.classes for e in inside)
                el.row = {"row": self.tr_count, "in_table": in_table, "cells": []}
                self.rows.append(el.row)
            if tag == "td" and self._open_row() is not None:
                el.cell = []
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        if tag == "a":
            self._anchor(dict(attrs).get("href"))

    def handle_endtag(self, tag):
        self._end_text()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_comment(self, data):
        self._end_text()

    def handle_data(self, data):
        self.text.append(data)

    def _end_text(self):
        """Takes the text since the last tag as one node; the parser delivers it in pieces around a bare '<'."""
        if self.text:
            data, self.text = "".join(self.text), []
            self._text_node(data)

    def _text_node(self, data):
        if not self._in_essential() or not self.stack:
            return
        for el in reversed(self.stack):
            if el.cell is not None:
                el.cell.append(data)
                break
        top = self.stack[-1]
        if "product-price" in top.classes:
            self.price_texts.append(data)
        if self.name is not None and not self.name_done and top is not self.name:
            self.title_pieces.append(data)

    # -- links
    def _anchor(self, href: str | None) -> None:
        if href is None:
            return
        container = product = name = False
        for el in self.stack:
            if not container:
                container = el.id == LOT_CONTAINER_ID
            elif not product:
                product = "product" in el.classes
            elif not name:
                name = "product-name" in el.classes
        if name:
            self._keep("lot", href)
        if not self.next_seen:
            li = pag = False
            for el in self.stack:
                if not pag:
                    pag = "pagination" in el.classes
                elif not li:
                    li = el.tag == "li" and "next" in el.classes
            if li:
                self.next_seen = True
                self._keep("next", href)

    def _keep(self, kind: str, href: str) -> None:
        try:
            target = urljoin(self.url, href.strip())
            parts, base = urlsplit(target), urlsplit(self.url)
        except ValueError:
            return
        if parts.scheme in ("http", "https") and parts.hostname and base.hostname \
                and parts.hostname.lower() == base.hostname.lower():
            self.links.append((kind, target))

    def result(self) -> dict:
        self._end_text()
        self._close_to(0)
        return {"has_essential": self.essential is not None, "title_pieces": self.title_pieces,
                "price_texts": self.price_texts, "rows": self.rows,
                "links": [{"kind": k, "target": t} for k, t in self.links]}


def parse_page(url: str, html: str) -> dict:
    parser = PageParser(url or "")
    try:
        parser.feed(html or "")
        parser.close()
    except (AssertionError, ValueError):
        pass
    return parser.result()


def _raw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        cols = batch.to_pydict()
        out = {name: [] for name in ("page_id", "url", "fetched_at", "has_essential", "title_pieces",
                                     "price_texts", "rows", "links")}
        for page_id, url, html, fetched_at in zip(cols["page_id"], cols["url"], cols["html"],
                                                  cols["fetched_at"]):
            r = parse_page(url, html)
            out["page_id"].append(page_id)
            out["url"].append(url)
            out["fetched_at"].append(fetched_at)
            for k in ("has_essential", "title_pieces", "price_texts", "rows", "links"):
                out[k].append(r[k])
        if schema is None:
            schema = _arrow_schema()
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _arrow_schema() -> pa.Schema:
    row = pa.struct([("row", pa.int32()), ("in_table", pa.bool_()), ("cells", pa.list_(pa.string()))])
    link = pa.struct([("kind", pa.string()), ("target", pa.string())])
    return pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                      ("fetched_at", pa.timestamp("us")), ("has_essential", pa.bool_()),
                      ("title_pieces", pa.list_(pa.string())), ("price_texts", pa.list_(pa.string())),
                      ("rows", pa.list_(row)), ("links", pa.list_(link))])


_SHIPPED: set[int] = set()


def ship_package(spark) -> None:
    """On a local master, make this package importable by the Python workers.

    Cluster deployments ship the package with spark-submit --py-files.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    fd, archive = tempfile.mkstemp(prefix="auctionlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(os.path.join(root, "auctionlake")):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def url_path(url_col="url"):
    """The path of an absolute URL, whatever characters it holds; '' without one."""
    return F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def page_kinds(pages: DataFrame) -> DataFrame:
    """Adds page_kind: 'detail' below the lot detail path, 'index' on the lot index path."""
    path = url_path()
    kind = (F.when(path.startswith(LOT_DETAIL_PREFIX), F.lit("detail"))
            .when(path == LOT_INDEX_PATH, F.lit("index")))
    return pages.withColumn("page_kind", kind)


def extract_raw(pages: DataFrame) -> DataFrame:
    """Raw pieces of every detail and index page (page_id, has_essential, ..., links)."""
    spark = pages.sparkSession
    ship_package(spark)
    wanted = page_kinds(pages).filter(F.col("page_kind").isNotNull()).select(
        "page_id", "url", "html", "fetched_at")
    return wanted.mapInArrow(_raw_batches, RAW_DDL)
