"""Listing rows of one HTML page, read the way a browser builds its table tree.

The standard library's ``html.parser`` only tokenises, so this module adds the
few tree-building rules of HTML5 tables that listing pages depend on:

* a ``<tr>`` or cell directly inside ``<table>`` opens an implied ``<tbody>``;
* a new cell closes the open one, a new row closes the open row;
* ``<table>`` inside a cell nests, ``<table>`` elsewhere in a table ends it;
* text and elements inside a table but outside any cell do not belong to a cell;
* a cell's text is all its descendant text, entities decoded.

Matched rows are the ``<tr>`` children of a ``<tbody>`` child of a
``<table>`` whose class list has the wanted token, numbered across the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa

from filinglens.functions.cells import WHITE_SPACE

LISTING_CLASS = "styled-table-new"
CELLS_PER_ROW = 10
LINK_CELL = 10
PAGES_AT_ONCE = 32

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                           "link", "meta", "param", "source", "track", "wbr"})
SECTIONS = frozenset({"thead", "tbody", "tfoot"})
CELLS = frozenset({"td", "th"})
# ASCII white space that separates tokens of a class attribute.
CLASS_SEPARATORS = "\t\n\x0c\r "
TAG_NAME = re.compile(r"<[^\s/>]*")
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']*))?""")
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+;?)=?")


def _decode_reference(found: re.Match) -> str:
    """One character reference of an attribute value.

    A name without a semicolon stands for itself where '=' or a letter or
    digit follows, so that query strings such as ?a=1&copy=2 stay whole.
    """
    text = found[0]
    name = text.rstrip("=")
    if name.startswith("&#") or (name[1:] in html5 and (name.endswith(";") or name == text)):
        return unescape(name) + text[len(name):]
    return text


def attribute(tag_text: str, name: str) -> str:
    """Value of a start tag's first attribute of that name, decoded; '' without one."""
    for found in ATTRIBUTE.finditer(tag_text, TAG_NAME.match(tag_text).end()):
        if found[1].lower() == name:
            value = found[2] or ""
            return REFERENCE.sub(_decode_reference, value[1:-1] if value[:1] in ("'", '"') else value)
    return ""


class _Cell:
    __slots__ = ("tag", "parts", "open_elements", "href")

    def __init__(self, tag: str):
        self.tag = tag
        self.parts: list[str] = []
        self.open_elements: list[str] = []
        self.href: str | None = None


class _Table:
    __slots__ = ("listing", "section", "row", "cell", "place")

    def __init__(self, listing: bool):
        self.listing = listing
        self.section: str | None = None
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None
        self.place = 0  # of the open row among the page's matched rows


class ListingRowParser(HTMLParser):
    """Collects (cells, href) for every matched row of a page, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.rows: list[tuple[list[str], str]] = []

    # ------------------------------------------------------------ structure
    def _close_cell(self, table: _Table) -> None:
        if table.cell is not None:
            table.row.append(table.cell)
            table.cell = None

    def _close_row(self, table: _Table) -> None:
        self._close_cell(table)
        if table.row is not None:
            if table.listing and table.section == "tbody":
                self.rows[table.place] = self._row_values(table.row)
            table.row = None

    def _close_table(self) -> None:
        table = self.tables.pop()
        self._close_row(table)

    def _open_row(self, table: _Table) -> None:
        self._close_row(table)
        if table.section is None:
            table.section = "tbody"
        table.row = []
        if table.listing and table.section == "tbody":
            # A listing inside one of this row's cells comes after the row.
            table.place = len(self.rows)
            self.rows.append(([], ""))

    @staticmethod
    def _row_values(row: list[_Cell]) -> tuple[list[str], str]:
        cells = []
        for position in range(CELLS_PER_ROW):
            child = row[position] if position < len(row) else None
            if child is not None and child.tag == "td":
                cells.append("".join(child.parts).strip(WHITE_SPACE))
            else:
                cells.append("")
        link_cell = row[LINK_CELL - 1] if len(row) >= LINK_CELL else None
        href = ""
        if link_cell is not None and link_cell.tag == "td" and link_cell.href:
            href = link_cell.href.strip(WHITE_SPACE)
        return cells, href

    # ------------------------------------------------------------ tokens
    def handle_starttag(self, tag, attrs):
        table = self.tables[-1] if self.tables else None
        if tag == "table":
            if table is not None and table.cell is None:
                self._close_table()
            classes = attribute(self.get_starttag_text(), "class")
            for sep in CLASS_SEPARATORS:
                classes = classes.replace(sep, " ")
            self.tables.append(_Table(LISTING_CLASS in classes.split(" ")))
            return
        if table is None:
            return
        if table.cell is not None and tag not in SECTIONS and tag not in CELLS and tag != "tr":
            cell = table.cell
            if tag == "a" and not cell.open_elements and cell.href is None:
                cell.href = attribute(self.get_starttag_text(), "href")
            if tag not in VOID_ELEMENTS:
                cell.open_elements.append(tag)
            return
        if tag in SECTIONS:
            self._close_row(table)
            table.section = tag
        elif tag == "tr":
            self._open_row(table)
        elif tag in CELLS:
            if table.row is None:
                self._open_row(table)
            self._close_cell(table)
            table.cell = _Cell(tag)
        # anything else directly in a table is moved out of it by a browser

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on non-void HTML elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.tables:
            return
        table = self.tables[-1]
        if tag == "table":
            self._close_table()
        elif tag in CELLS:
            self._close_cell(table)
        elif tag == "tr":
            self._close_row(table)
        elif tag in SECTIONS:
            self._close_row(table)
            table.section = None
        elif table.cell is not None:
            stack = table.cell.open_elements
            if tag in stack:
                del stack[len(stack) - 1 - stack[::-1].index(tag):]

    def handle_data(self, data):
        # Text belongs to every open cell that encloses it (nested tables too).
        for table in self.tables:
            if table.cell is not None:
                table.cell.parts.append(data)

    def close(self):
        super().close()
        while self.tables:
            self._close_table()


def listing_rows(html: str) -> list[tuple[list[str], str]]:
    """The matched rows of a page: ten cell texts and the filing link of each."""
    parser = ListingRowParser()
    parser.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    parser.close()
    return parser.rows


ROW_ARROW = pa.schema([
    ("row_idx", pa.int32()),
    ("cells", pa.list_(pa.string())),
    ("href", pa.string()),
])


def rows_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages (html and any other columns) -> their raw rows, each with its page's other columns.

    Only PAGES_AT_ONCE pages and their rows are held as Python objects, however large a batch is.
    """
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), PAGES_AT_ONCE):
            yield _rows_of_batch(batch.slice(start, PAGES_AT_ONCE))


def _rows_of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    page, found = [], {name: [] for name in ROW_ARROW.names}
    for number, html in enumerate(batch.column("html").to_pylist()):
        for row_idx, (cells, href) in enumerate(listing_rows(html) if html is not None else ()):
            page.append(number)
            found["row_idx"].append(row_idx)
            found["cells"].append(cells)
            found["href"].append(href)
    kept = batch.select([name for name in batch.schema.names if name != "html"]).take(pa.array(page, pa.int32()))
    rows = pa.RecordBatch.from_pydict(found, schema=ROW_ARROW)
    return pa.RecordBatch.from_arrays([*kept.columns, *rows.columns], names=[*kept.schema.names, *ROW_ARROW.names])
