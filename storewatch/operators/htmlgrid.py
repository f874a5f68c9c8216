"""Per-page grid reader: the one piece of per-row Python in the pipeline.

`read_grid(html, grid_id)` returns the rows of the first <table> whose id is
exactly `grid_id`, as lists of raw cell texts, or None when there is no such
table. It follows the reading rules of the report pages:

* every descendant <tr> of the grid is a row, in document order, so rows of a
  table nested inside the grid (the pager) are rows of their own;
* a row's cells are all its descendant <td> elements in document order, nested
  ones included; <th> cells are not cells (header rows come out empty);
* a cell's text is all text under it with tags removed (<br> adds nothing) and
  entities decoded (&nbsp; becomes U+00A0); with `strip` (the default) white
  space is then stripped from both ends (str.strip: Unicode white space,
  U+001C-U+001F included), inner white space kept;
* an unclosed <td>, <th> or <tr> is closed by the next sibling start tag, as a
  browser does.

Parsing stops as soon as the grid's table closes. Only the standard library is
used, so executors need nothing beyond this package.

Two tokenizers drive the same reader. The fast one is a single compiled
regular expression over tags, comments, declarations and text; it handles
well-formed pages, which is nearly all of them, about five times faster. Any
page holding markup it does not cover exactly (a stray '<', an unterminated
comment or tag, raw-text elements such as <script> holding markup) is read
by the standard library's `html.parser` instead, so both give the same rows.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa


class _GridDone(Exception):
    pass


class _GridReader(HTMLParser):
    def __init__(self, grid_id: str):
        super().__init__(convert_charrefs=True)
        self.grid_id = grid_id
        self.rows: list[list[list[str]]] | None = None
        self.headers: list[list[str]] = []
        # Open elements inside the grid: (tag, payload). Payload is the row's
        # cell list for 'tr', the text buffer for 'td' and 'th', None otherwise.
        self.stack: list[tuple[str, object]] = []
        self.open_cells: list[list[str]] = []

    # -- helpers -------------------------------------------------------------
    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            tag, payload = self.stack.pop()
            if tag in ("td", "th"):
                self.open_cells.pop()

    def _find_open(self, tags: tuple[str, ...], barrier: tuple[str, ...]) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in tags:
                return i
            if tag in barrier:
                return -1
        return -1

    # -- parser callbacks ----------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self.rows is None:
            if tag == "table":
                for name, value in attrs:
                    if name == "id" and value == self.grid_id:
                        self.rows = []
                        self.stack.append(("table", None))
                        break
            return
        if tag == "table":
            self.stack.append(("table", None))
        elif tag == "tr":
            i = self._find_open(("tr",), ("table",))
            if i >= 0:
                self._pop_to(i)
            cells: list[list[str]] = []
            self.rows.append(cells)
            self.stack.append(("tr", cells))
        elif tag == "td" or tag == "th":
            i = self._find_open(("td", "th"), ("tr", "table"))
            if i >= 0:
                self._pop_to(i)
            buf: list[str] = []
            if tag == "td":
                for t, payload in self.stack:
                    if t == "tr":
                        payload.append(buf)
            else:
                self.headers.append(buf)
            self.stack.append((tag, buf))
            self.open_cells.append(buf)

    def handle_startendtag(self, tag, attrs):
        # <br/>, <td/> and the like: a self-closed element holds no text.
        self.handle_starttag(tag, attrs)
        if tag in ("td", "th", "tr", "table"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.rows is None:
            return
        if tag == "table":
            i = self._find_open(("table",), ())
            if i >= 0:
                self._pop_to(i)
            if not self.stack:
                raise _GridDone()
        elif tag in ("tr", "td", "th"):
            barrier = ("table",) if tag == "tr" else ("tr", "table")
            i = self._find_open((tag,), barrier)
            if i >= 0:
                self._pop_to(i)

    def handle_data(self, data):
        for buf in self.open_cells:
            buf.append(data)


_TOKEN = re.compile(
    r"(<!--.*?-->)"                                          # 1 comment
    r"|(<![^-\[>][^>]*>|<\?[^>]*>)"                        # 2 declaration, PI
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"  # 3-5 tag
    r"|([^<]+)",                                             # 6 text
    re.S)
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Attribute lists whose quotes all open or close a quoted value.
_STRICT_ATTRS = re.compile(
    r"""(?:\s+[^\s/>"'=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"'`=]+))?)*\s*/?""")
_RAW_TEXT = re.compile(
    r"<(script|style|textarea|title|xmp|iframe|noembed|noframes|noscript|plaintext)\b",
    re.I)


_RAW_CLOSE = {name: re.compile("</" + name, re.I) for name in (
    "script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript")}


class _Unsupported(Exception):
    pass


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(text):
        value = m.group(2)
        if value is not None:
            if value[:1] in "\"'" and value[-1:] == value[:1] and len(value) >= 2:
                value = value[1:-1]
            value = unescape(value)
        out.append((m.group(1).lower(), value))
    return out


def _check_raw_text(html: str) -> None:
    """Raw-text elements are read as plain text by `html.parser`; the fast
    tokenizer agrees only when their content holds no '<'."""
    for m in _RAW_TEXT.finditer(html):
        name = m.group(1).lower()
        if name == "plaintext":
            raise _Unsupported()
        open_end = html.find(">", m.end())
        close = _RAW_CLOSE[name].search(html, open_end + 1) if open_end >= 0 else None
        if close is None or "<" in html[open_end + 1:close.start()]:
            raise _Unsupported()


# A whole grid row in its simplest form: <td>/<th> cells holding only text and
# inline tags, attribute values without '<', '>' or quotes inside them. Such a
# row is read in one match; any other row goes through the token path.
_ATTRS = r"""(?:\s+[^\s>"'/=<]+(?:\s*=\s*(?:"[^"<>]*"|'[^'<>]*'|[^\s>"'/=<`]+))?)*\s*"""
_INLINE = r"(?:/?(?:b|i|u|em|strong|span|font|small|big)" + _ATTRS + r"|br" + _ATTRS + r"/?)"
_CELL = (r"<t(?P<kind>[dh])" + _ATTRS + r">(?P<text>[^<]*(?:<" + _INLINE + r">[^<]*)*)"
         r"</t(?P=kind)>")
_SIMPLE_ROW = re.compile(r"<tr" + _ATTRS + r">(?P<cells>(?:\s*" + _CELL + r")*)\s*</tr>")
_SIMPLE_CELL = re.compile(r"\s*" + _CELL)
_INLINE_TAG = re.compile(r"<" + _INLINE + r">")


def _cell_text(content: str) -> str:
    if "<" not in content:
        return unescape(content) if "&" in content else content
    return "".join(unescape(piece) for piece in _INLINE_TAG.split(content))


def _fast_feed(reader: _GridReader, html: str) -> None:
    _check_raw_text(html)
    pos, end = 0, len(html)
    token, simple_row = _TOKEN.match, _SIMPLE_ROW.match
    while pos < end:
        if reader.rows is not None and len(reader.stack) == 1:
            row = simple_row(html, pos)
            if row is not None:
                cells: list[list[str]] = []
                for kind, text in _SIMPLE_CELL.findall(row.group("cells")):
                    (cells if kind == "d" else reader.headers).append([_cell_text(text)])
                reader.rows.append(cells)
                pos = row.end()
                continue
        m = token(html, pos)
        if m is None:
            raise _Unsupported()
        pos = m.end()
        text = m.group(6)
        if text is not None:
            if reader.open_cells:
                reader.handle_data(unescape(text))
            continue
        name = m.group(4)
        if name is None:
            continue
        name = name.lower()
        rest = m.group(5)
        if ("'" in rest or '"' in rest) and _STRICT_ATTRS.fullmatch(rest) is None:
            raise _Unsupported()
        if m.group(3):
            reader.handle_endtag(name)
            continue
        attrs = _attrs(rest) if name == "table" and reader.rows is None else []
        reader.handle_starttag(name, attrs)
        if rest.endswith("/") and name in ("td", "th", "tr", "table"):
            reader.handle_endtag(name)


class _PagedReader(_GridReader):
    """Also tells which rows hold or lie in a nested table, and keeps that table's cells."""

    def __init__(self, grid_id: str):
        super().__init__(grid_id)
        self.nested_rows: list[list] = []
        self.nested_cells: list[list[str]] = []
        self.holds_table = False

    def handle_starttag(self, tag, attrs):
        inside = self.rows is not None
        super().handle_starttag(tag, attrs)
        if not inside:
            return
        if tag == "table":
            self.holds_table = True
            self.nested_rows += [row for t, row in self.stack if t == "tr"]
        elif tag in ("tr", "td") and sum(t == "table" for t, _ in self.stack) > 1:
            if tag == "tr":
                self.nested_rows.append(self.rows[-1])
            else:
                self.nested_cells.append(self.open_cells[-1])


def page_extent(html: str | None, grid_id: str | None, fast: bool = True) -> tuple[int, int] | None:
    """(data rows shown, pages of the whole list) of the page's grid; None without a grid or any row.

    The portal shows one page of a long list and ends it with a row that holds a
    table of page numbers. Rows that hold or lie in a nested table show no data.
    """
    reader = _read(_PagedReader, html, grid_id, fast)
    if reader is None or not reader.rows:
        return None
    nested = {id(row) for row in reader.nested_rows}
    numbers = ("".join(cell).strip() for cell in reader.nested_cells)
    return (sum(1 for row in reader.rows if row and id(row) not in nested),
            max((int(n) for n in numbers if re.fullmatch("[0-9]{1,9}", n)), default=1))


# Comments and elements whose text is not markup are skipped on the way to the title.
_TITLE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1|\Z)|<title(?:\s[^>]*)?>(.*?)(?:</title|\Z)", re.I | re.S)


def page_title(html: str | None) -> str:
    """Text of the page's first title element without outer white space; empty if there is none."""
    found = (m.group(2) for m in _TITLE.finditer(html or "") if m.group(2) is not None)
    return unescape(next(found, "")).strip()


def page_details(html: str | None, grid_id: str | None, fast: bool = True) -> dict:
    """The page's grid (as `read_grid`), its header texts, and whether it holds a nested table.

    The portal ends a long list with a table of page numbers, so a grid with a
    nested table shows only part of its list. A page without a grid has a title.
    """
    reader = _read(_PagedReader, html, grid_id, fast)
    if reader is None or reader.rows is None:
        return {"grid": None, "header": None, "partial": None, "title": page_title(html)}
    return {"grid": [["".join(cell).strip() for cell in row] for row in reader.rows],
            "header": ["".join(cell).strip() for cell in reader.headers], "partial": reader.holds_table, "title": None}


def read_grid(html: str | None, grid_id: str | None, strip: bool = True,
              fast: bool = True) -> list[list[str]] | None:
    """Rows of cell texts of the page's grid, or None when it has none."""
    reader = _read(_GridReader, html, grid_id, fast)
    if reader is None or reader.rows is None:
        return None
    if strip:
        return [["".join(cell).strip() for cell in row] for row in reader.rows]
    return [["".join(cell) for cell in row] for row in reader.rows]


def _read(kind: type[_GridReader], html: str | None, grid_id: str | None, fast: bool) -> _GridReader | None:
    """A reader of the given kind after it has read the page."""
    if html is None or grid_id is None:
        return None
    reader = None
    if fast:
        reader = kind(grid_id)
        try:
            _fast_feed(reader, html)
        except _GridDone:
            pass
        except _Unsupported:
            reader = None
    if reader is None:
        reader = kind(grid_id)
        try:
            reader.feed(html)
            reader.close()
        except _GridDone:
            pass
    return reader


# Columns copied unchanged from input to output batches by `parse_arrow_batches`.
PASS_THROUGH = ["capture_id", "report", "region", "cut_off", "captured_at",
                "dialog_text", "error", "html_chars"]
GRID_ARROW_TYPE = pa.list_(pa.list_(pa.string()))
# Pages read at a time. Cells as Python strings take many times the memory of their page.
SLICE_PAGES = 64


def _slices(batches):
    """The rows of `batches`, a few pages at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_PAGES):
            yield batch.slice(at, SLICE_PAGES)


def parse_arrow_batches(batches, pass_through=PASS_THROUGH, strip=True):
    """mapInArrow body: add each page's raw grid, drop the html and grid_id columns."""
    names = list(pass_through)
    for batch in _slices(batches):
        htmls = batch.column("html").to_pylist()
        grid_ids = batch.column("grid_id").to_pylist()
        grids = [read_grid(h, g, strip) for h, g in zip(htmls, grid_ids)]
        cols = [batch.column(name) for name in names]
        cols.append(pa.array(grids, type=GRID_ARROW_TYPE))
        yield pa.RecordBatch.from_arrays(cols, names=names + ["grid"])


def extent_batches(batches):
    """mapInArrow body: rows shown and pages of each page's grid, for pages that have one."""
    names = ["capture_id", "report", "region", "captured_at"]
    for batch in _slices(batches):
        found = [page_extent(h, g) for h, g in zip(batch.column("html").to_pylist(), batch.column("grid_id").to_pylist())]
        rows = pa.array([i for i, extent in enumerate(found) if extent], pa.int64())
        shown, pages = (pa.array([e[i] for e in found if e], pa.int32()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*[batch.column(n).take(rows) for n in names], shown, pages],
                                         names=[*names, "shown_rows", "pages"])


def detail_batches(batches):
    """mapInArrow body: add each page's details, drop the html and grid_id columns."""
    kinds = {"grid": GRID_ARROW_TYPE, "header": pa.list_(pa.string()), "partial": pa.bool_(), "title": pa.string()}
    for batch in _slices(batches):
        details = [page_details(h, g) for h, g in zip(batch.column("html").to_pylist(), batch.column("grid_id").to_pylist())]
        kept = [n for n in batch.schema.names if n not in ("html", "grid_id")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in kept] + [pa.array([d[n] for d in details], kind) for n, kind in kinds.items()],
            names=kept + list(kinds))
