"""Visible text of web pages, laid out as a browser would show it.

Tags open and close elements on a stack, with the end tags that HTML lets authors leave
out.  Blocks start new lines, paragraphs and headings stand apart by an empty line, list
items carry their marks and indents, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments and tags.  One that never ends takes the rest of the page with it, as in browsers.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
       |<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template iframe noembed noframes object audio video canvas datalist".split())
#: Elements that a head can hold; any other ends it, as text does.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements on lines of their own, and those that an empty line sets apart too.
BLOCKS = set(
    "address article aside body caption center dd details dialog div dt fieldset footer form header "
    "hgroup html legend li main nav option search section summary tr tbody thead tfoot".split()
)
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split())
LISTS = {"ul", "ol", "menu"}
CELLS = {"td", "th"}
#: What the start of an element ends, and the elements that such an end never crosses.
ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}),
    "th": (CELLS, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = (BLOCKS | SPACED) - {"option", "caption", "tr", "tbody", "thead", "tfoot", "html", "body"}
CLOSED_IN = CELLS | {"caption", "table"}  # most end tags act within these only
TABLE_PARTS = CLOSED_IN | {"tr", "thead", "tbody", "tfoot"}
#: A longer cell doesn't widen its column, so that one long cell can't pad all rows.
WIDEST = 60
MOST_SPANNED = 100


@dataclass
class Canvas:
    """Lines of text under construction."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    blank: bool = False  # an empty line comes before the next text
    space: bool = False  # a space comes before the next text on this line
    indents: list[str] = field(default_factory=list)
    mark: str = ""

    def write(self, text: str) -> None:
        if not self.line:
            if self.blank and self.lines:
                self.lines.append("")
            indent = "".join(self.indents)
            self.line.append(indent[: len(indent) - len(self.mark)] + self.mark if self.mark else indent)
            self.blank, self.mark, self.space = False, "", False
        elif self.space:
            self.line.append(" ")
        self.line.append(text)
        self.space = False

    def flow(self, text: str) -> None:
        """Text in which any white space counts as one space."""
        words = SPACES.sub(" ", text)
        if words == " ":
            self.space = True
        elif words:
            self.space |= words[0] == " "
            self.write(words.strip(" "))
            self.space = words[-1] == " "

    def end_line(self) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        self.blank |= spaced

    def keep_lines(self, text: str) -> None:
        """Preformatted text."""
        first, *others = text.split("\n")
        if first:
            self.write(first)
        for line in others:
            if self.line:
                self.end_line()
            else:
                self.lines.append("")
            if line:
                self.write(line)

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Element:
    name: str
    hidden: bool
    preformatted: bool
    number: int = 1  # of the next item, in a numbered list
    rows: list[list[list[str]]] = field(default_factory=list)  # of a table: lines of each cell
    held: dict[int, int] = field(default_factory=dict)  # of a table: rows that a cell above still takes
    span: tuple[int, int] = (1, 1)


def attributes(text: str) -> dict[str, str]:
    return {name.lower(): unescape(value.strip("\"'")) for name, value in ATTRIBUTE.findall(text)}


def whole_number(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,9}", text) else otherwise


class Page:
    """Open elements of a page, and the canvases they write on."""

    def __init__(self):
        self.open = [Element("", False, False)]
        self.counts: Counter[str] = Counter()
        self.canvases = [Canvas()]

    def start(self, name: str, given: dict[str, str]) -> None:
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self.finish()
        if name in ENDS_PARAGRAPH:
            self.end_nearest({"p"}, CLOSED_IN)
        if name in ENDS:
            self.end_nearest(*ENDS[name])
        above = self.open[-1]
        hidden = above.hidden or name in UNSEEN or "hidden" in given or bool(HIDING_STYLE.search(given.get("style", "")))
        if not hidden:
            self.begin(name, given)
        if name not in VOID:
            element = Element(name, hidden, above.preformatted or name in ("pre", "textarea"))
            element.number = whole_number(given.get("start"), 1)
            spans = (whole_number(given.get(k), 1) for k in ("colspan", "rowspan"))
            element.span = tuple(min(max(1, n), MOST_SPANNED) for n in spans)
            self.open.append(element)
            self.counts[name] += 1

    def begin(self, name: str, given: dict[str, str]) -> None:
        canvas = self.canvases[-1]
        if name == "br":
            canvas.keep_lines("\n")
        elif name in BLOCKS or name in SPACED:
            canvas.end_block(name in SPACED and not (name in LISTS and self.counts["li"]))
        if name == "li":
            holder = next((x for x in reversed(self.open) if x.name in LISTS), self.open[0])
            mark = "- "
            if holder.name == "ol":
                holder.number = whole_number(given.get("value"), holder.number)
                mark, holder.number = f"{holder.number}. ", holder.number + 1
            canvas.indents.append(" " * len(mark))
            canvas.mark = mark
        elif name in ("dd", "blockquote"):
            canvas.indents.append("    ")
        elif name in CELLS:
            self.canvases.append(Canvas())
        elif name == "tr" and self.counts["table"]:
            next(x for x in reversed(self.open) if x.name == "table").rows.append([])

    def finish(self) -> None:
        """End the innermost element."""
        element = self.open.pop()
        name = element.name
        self.counts[name] -= 1
        if element.hidden:
            return
        canvas = self.canvases[-1]
        if name in CELLS:
            self.canvases.pop()
            self.add_cell(element, canvas.finished())
            return
        if name in BLOCKS or name in SPACED:
            canvas.end_block(name in SPACED and not (name in LISTS and self.counts["li"]))
        if name in ("li", "dd", "blockquote"):
            canvas.indents.pop()
            canvas.mark = ""
        elif name == "table":
            for line in aligned(element.rows):
                if line:
                    canvas.write(line)
                    canvas.end_line()
            canvas.blank = True

    def add_cell(self, cell: Element, lines: list[str]) -> None:
        table = next((x for x in reversed(self.open) if x.name == "table"), None)
        if table is None:  # a stray cell is plain text
            for line in lines:
                self.canvases[-1].write(line)
                self.canvases[-1].end_line()
            return
        if not table.rows:
            table.rows.append([])
        row = table.rows[-1]
        while table.held.get(len(row), 0) > len(table.rows) - 1:
            row.append([])
        columns, rows = cell.span
        for k in range(columns):
            if rows > 1:
                table.held[len(row)] = len(table.rows) - 1 + rows
            row.append([] if k else lines)

    def end_nearest(self, names: set[str], within: set[str]) -> None:
        """End the innermost element of these names, with all in it, unless one of ``within`` holds it off."""
        if not any(self.counts[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in names:
                while len(self.open) > depth:
                    self.finish()
                return
            if self.open[depth].name in within:
                return

    def text(self, text: str) -> None:
        if self.open[-1].name == "head" and SPACES.sub("", text):
            self.finish()
        element = self.open[-1]
        if text and not element.hidden:
            (self.canvases[-1].keep_lines if element.preformatted else self.canvases[-1].flow)(unescape(text))

    def read(self, html: str) -> str:
        at = 0
        while at < len(html):
            token = TOKEN.search(html, at)
            if token is None:
                self.text(html[at:])
                break
            self.text(html[at : token.start()])
            at = token.end()
            if not token["name"]:
                continue
            name = token["name"].lower()
            if token["end"]:
                self.end_nearest({name}, set() if name in TABLE_PARTS else CLOSED_IN)
                continue
            self.start(name, attributes(token["attributes"]) if token["attributes"] else {})
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                self.text(html[at : close.start() if close else len(html)])
                at = close.end() if close else len(html)
                self.finish()
        while len(self.open) > 1:
            self.finish()
        return "\n".join(self.canvases[0].finished()).strip("\n")


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table whose cells start at the same column in all rows."""
    widths: dict[int, int] = {}
    for row in rows:
        for k, cell in enumerate(row[:-1]):
            widths[k] = max([widths.get(k, 0), *(len(x) for x in cell if len(x) <= WIDEST)])
    lines = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            cells = [cell[n] if n < len(cell) else "" for cell in row]
            padded = [text.ljust(widths[k]) for k, text in enumerate(cells[:-1])]
            lines.append("  ".join([*padded, cells[-1]]).rstrip(" "))
    return lines


def visible_text(html: Column) -> Column:
    """The text that a page shows; NULL for NULL, and '' for a page that shows none."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: None if page is None else Page().read(page))

    return rendered(html)
