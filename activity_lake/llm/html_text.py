"""Text of web pages as a reader sees them.

A page is parsed into a tree with the tags that HTML lets authors leave out, what
a browser hides is dropped, and the rest is laid out: a line per block, an empty
line around paragraphs and headings, markers and indents for lists, and white space
as written in preformatted text. The cells of a table are laid out in the same way,
each on its own, and stand side by side in their columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.text_arrays import text_slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg math datalist".split())
#: Tags that can stand in a head; any other tag, or text, ends an open one.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
FOREIGN = frozenset(("svg", "math"))
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header hr "
    "li main nav section summary tr caption".split()
)

#: Open tags that a new tag ends, and the tags beyond which it ends none.
IMPLIED_ENDS = {
    "li": ("li", "ul ol"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tbody": ("thead tbody tr td th", "table"),
    "tfoot": ("thead tbody tr td th", "table"),
    "option": ("option", "select"),
    "body": ("head", "html"),
    **{tag: ("p", "td th li div table button") for tag in BLOCKS - {"li", "dt", "dd", "tr", "body", "html"}},
}
ENDS = {tag: (frozenset(ended.split()), frozenset(stop.split())) for tag, (ended, stop) in IMPLIED_ENDS.items()}
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

#: Columns of a table are aligned up to this width; longer text moves the rest of its line.
WIDEST_COLUMN = 80
#: The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


@dataclass
class Node:
    tag: str
    hidden: bool = False
    start: int = 1
    marker: str = ""
    children: list[Node | str] = field(default_factory=list)
    visible: bool = True  # its own text; parts of an invisible element can be visible again
    closed: bool = False  # shows only its summary
    spans: tuple[int, int] = (1, 1)  # columns and rows of a cell
    lines: list[str] = field(default_factory=list)  # of a table, once laid out


def _number(text: str | None, default: int = 1) -> int:
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 10 else default


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; ``root`` is its top, ``tables`` holds outer tables before inner ones."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.tables: list[Node] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        ended, stop = ENDS.get(tag, (frozenset(), frozenset()))
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].tag
            if name in stop:
                break
            if name in ended:
                del self.open[depth:]
        values, parent = dict(attrs), self.open[-1]
        style = values.get("style") or ""
        closed = tag in ("details", "dialog") and "open" not in values
        hidden = tag in HIDDEN or "hidden" in values or bool(NOT_SHOWN.search(style)) or (closed and tag == "dialog")
        node = Node(tag, hidden or (parent.closed and tag != "summary"), _number(values.get("start")), closed=closed)
        said = VISIBILITY.findall(style)
        node.visible = said[-1].lower() == "visible" if said else parent.visible
        if tag in ("td", "th"):
            columns, rows = _number(values.get("colspan")) or 1, _number(values.get("rowspan")) or MOST_ROWS
            node.spans = min(columns, MOST_COLUMNS), min(rows, MOST_ROWS)
        if tag == "table":
            self.tables.append(node)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only void tags and those of drawings and formulas end themselves.
        if tag not in VOID and any(node.tag in FOREIGN for node in self.open):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self.open.pop()
        if self.open[-1].visible and not self.open[-1].closed:
            self.open[-1].children.append(data)


class Page:
    """Lines of laid-out text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # an empty line is due before the next text
        self.indent = self.marker = ""
        self.preformatted = 0

    def text(self, text: str) -> None:
        if self.preformatted:
            first, *rest = text.split("\n")
            self.line.append(first)
            for part in rest:
                self.end_line(keep=True)
                self.line.append(part)
        else:
            self.line.append(SPACE.sub(" ", text))

    def end_line(self, keep: bool = False) -> None:
        text = "".join(self.line)
        text = text.rstrip() if self.preformatted else SPACE.sub(" ", text).strip(" ")
        self.line = []
        if not text and not keep:
            return
        if self.gap and self.lines:
            self.lines.append("")
        self.lines.append((self.indent + self.marker + text).rstrip())
        self.gap, self.marker = False, " " * len(self.marker)

    def render(self, root: Node) -> str:
        """Walks the tree with a stack, as pages nest deeper than Python calls may."""
        stack: list[tuple[Node | str, str]] = [(root, "enter")]
        items: list[tuple[str, str]] = []  # indent and marker outside each open list item
        while stack:
            node, step = stack.pop()
            if isinstance(node, str):
                self.text(node)
                continue
            if node.hidden:
                continue
            tag = node.tag
            if step == "leave":
                self.end_line()
                self.gap = self.gap or tag in SPACED and not items
                self.preformatted -= tag == "pre"
                if tag == "li":
                    self.indent, self.marker = items.pop()
                continue
            if tag == "br":
                self.end_line(keep=True)
                continue
            if tag == "table":
                self.end_line()
                self.gap = True
                self.preformatted += 1
                for line in node.lines:
                    self.line.append(line)
                    self.end_line(keep=True)
                self.preformatted -= 1
                self.gap = True
                continue
            if tag in BLOCKS:
                self.end_line()
                self.gap = self.gap or tag in SPACED and not items
                stack.append((node, "leave"))
            if tag == "li":
                items.append((self.indent, self.marker))
                self.indent, self.marker = self.indent + " " * len(self.marker), node.marker
            self.preformatted += tag == "pre"
            if tag in ("ol", "ul"):
                number = node.start
                for child in node.children:
                    if isinstance(child, Node) and child.tag == "li":
                        child.marker = f"{number}. " if tag == "ol" else "- "
                        number += 1
            stack.extend((child, "enter") for child in reversed(node.children))
        self.end_line()
        return "\n".join(self.lines)


def table_lines(table: Node) -> list[str]:
    """Rows of a table with its cells in columns; text outside cells comes first.

    Tables within its cells must have their ``lines`` already.
    """
    rows: list[list[Node]] = []
    outside: list[str] = []
    # Nodes with the row they are in; forms and the like may stand between a row and its cells.
    stack: list[tuple[Node | str, list[Node] | None]] = [(child, None) for child in reversed(table.children)]
    while stack:
        node, row = stack.pop()
        if isinstance(node, str):
            outside.extend(node.split())
        elif node.hidden:
            continue
        elif node.tag in ("td", "th") and row is not None:
            row.append(node)
        elif node.tag == "caption":
            outside.append(plain_text(node))
        else:
            if node.tag == "tr":
                row = []
                rows.append(row)
            stack.extend((child, row) for child in reversed(node.children))
    lines = [" ".join(outside)] if outside else []
    return lines + side_by_side([[(cell.spans, cell_lines(cell)) for cell in row] for row in rows])


def cell_lines(cell: Node) -> list[str]:
    """The text of a cell, laid out like a page of its own."""
    text = Page().render(Node("div", children=cell.children))
    return text.split("\n") if text else []


def side_by_side(rows: list[list[tuple[tuple[int, int], list[str]]]]) -> list[str]:
    """Lines of rows of cells, each given as ((columns, rows) that it spans, lines).

    A cell that spans rows keeps its columns free in the later ones; its lines stand
    in the first. Columns that no cell starts in take no room.
    """
    placed: list[list[tuple[int, int, list[str]]]] = []  # first column, end and lines of each cell
    held: list[tuple[int, int, int]] = []  # first column, end and last row of cells from rows above
    for number, row in enumerate(rows):
        held = sorted(cell for cell in held if cell[2] >= number)
        column, above, cells = 0, iter([*held, (1 << 60, 0, 0)]), []
        taken = next(above)
        for (columns, n_rows), lines in row:
            while taken[0] <= column:
                column, taken = max(column, taken[1]), next(above)
            cells.append((column, column + columns, lines))
            if n_rows > 1:
                held.append((column, column + columns, number + n_rows - 1))
            column += columns
        placed.append(cells)

    starts = sorted({first for cells in placed for first, _, _ in cells})
    widths = [0] * len(starts)
    spans = [
        (bisect_left(starts, end), bisect_left(starts, first), min(max(map(len, lines)), WIDEST_COLUMN))
        for cells in placed
        for first, end, lines in cells
        if lines
    ]
    for end, first, width in sorted(spans, key=lambda span: span[0] - span[1]):
        room = sum(w + 2 for w in widths[first:end] if w) - 2
        widths[end - 1] += max(0, width - max(room, 0))
    offsets = dict(zip(starts, accumulate((w + 2 if w else 0 for w in widths), initial=0), strict=False))

    laid_out = []
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for first, _, lines in cells:
                if i < len(lines) and lines[i]:
                    gap = max(offsets[first] - len(line), 2 if line else 0)
                    line += " " * gap + lines[i]
            laid_out.append(line)
    return laid_out


def plain_text(node: Node) -> str:
    """Visible text below ``node`` on one line."""
    parts, stack = [], [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            parts.append(part)
        elif not part.hidden:
            parts.append(" " if part.tag in BLOCKS or part.tag in ("br", "td", "th") else "")
            stack.extend(reversed(part.children))
    return " ".join("".join(parts).split())


def visible_text(html: str) -> str:
    """Laid-out text of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in reversed(builder.tables):
        table.lines = table_lines(table)
    return Page().render(builder.root)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text``, all that a reader of the page sees.

    A null page has null text, an empty or wholly hidden one empty text. Broken
    markup is read as a browser would: missing end tags are implied, stray ones
    ignored. The markup column is left out, and a column of ``pages`` named
    ``text`` is replaced.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [None if html is None else visible_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    others = [c for c in pages.columns if c.lower() not in (html_column.lower(), "text")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("_"))
    packed = pages.select(row.alias("row"), F.col(f"`{html_column}`").cast("string").alias("html"))
    kind = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(of, f"row {kind}, text string").select(*[F.col(f"row.`{c}`") for c in others], "text")
