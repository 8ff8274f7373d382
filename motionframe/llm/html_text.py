"""The visible text of web pages, laid out as a reader sees it.

Pages are parsed into a tree, with the end tags that HTML lets authors leave
out.  Hidden parts go.  Blocks start new lines, paragraphs keep a blank line
between them, list items keep their marks and depth, preformatted text its
spaces, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motionframe.llm.arrays import pieces
from motionframe.llm.tables import read_table

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that browsers do not show.
UNSEEN = set("head title script style template noscript noframes rp datalist iframe object audio video canvas annotation annotation-xml".split())
#: Elements set apart by a blank line, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset".split())
BLOCKS = SPACED | set("address article aside body caption center dd details div dt fieldset figcaption footer form header hr html legend li main menu nav section summary tr".split())
#: Start tag: the open elements that it ends, and the elements beyond which it ends none.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
}
#: Parts of a drawing that are not shown where they stand.
UNDRAWN = set("defs symbol desc metadata clippath mask pattern marker".split())
#: Elements of drawings and formulas that hold ordinary HTML.
HOLDS_HTML = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
#: HTML elements that end an open drawing or formula.
ENDS_FOREIGN = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Start tag of a table part: the elements it stands in, besides a table.  All that is open within them ends.
SECTIONS = {"thead", "tbody", "tfoot"}
PARTS = {"td": {"tr"}, "th": {"tr"}, "tr": SECTIONS, "col": {"colgroup"}, **dict.fromkeys(("caption", "colgroup", *SECTIONS), set())}
#: Elements that hold nothing but table parts.
FRAMES = SECTIONS | {"table", "tr", "colgroup"}
#: What may stand in a head; anything else ends it.
HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: An end tag closes nothing beyond the cell or table it stands in.
CELLS = {"td", "th", "caption", "table"}
#: Tables nested deeper than this are laid out as plain blocks.
NESTED = 20
#: A longer line in a cell does not widen its column, as one article would pad every row beside it.
WIDE = 60
#: A table is aligned while that makes it no longer than this many times its text, and a little.
STRETCH = 4

_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_BLANK = " \t\n\r\f"
_SPACE = re.compile(f"[{_BLANK}]+")


class Element:
    __slots__ = ("tag", "attributes", "children", "foreign")

    def __init__(self, tag: str, attributes: dict[str, str | None], foreign: bool = False):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.foreign = foreign or tag in {"svg", "math"}  # part of a drawing or formula

    @property
    def holds_foreign(self) -> bool:
        return self.foreign and self.tag not in HOLDS_HTML

    @property
    def hidden(self) -> bool:
        return self.tag in UNSEEN or "hidden" in self.attributes or self.tag == "dialog" and "open" not in self.attributes or bool(_HIDING.search(self.attributes.get("style") or ""))

    def shown(self) -> list[Element | str]:
        """The children as a reader sees them: of closed details the summary, of a drawing its texts, and fractions with a slash."""
        if self.tag == "mfrac":
            above, *below = [c for c in self.children if isinstance(c, Element)] or [""]
            return [above, *(x for c in below for x in ("/", c))]
        if self.tag == "details" and "open" not in self.attributes:
            return [c for c in self.children if isinstance(c, Element) and c.tag == "summary"][:1]
        if self.tag != "svg":
            return self.children
        found, todo = [], self.children[::-1]
        while todo:
            child = todo.pop()
            if isinstance(child, str) or child.hidden or child.tag in UNDRAWN or child.attributes.get("display") == "none":
                continue
            if child.tag in {"text", "foreignobject"}:
                found += [" ", child, " "]
            else:
                todo += reversed(child.children)
        return found

    def number(self, name: str, most: int) -> int:
        value = self.attributes.get(name) or ""
        return max(1, min(int(value[:6]), most)) if value.isascii() and value.isdigit() else 1


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # of the open elements below the root, by tag

    def _push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.open))
        self.open.append(element)

    def _cut(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element with one of ``tags``; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _close(self, tags: set[str], beyond: set[str]) -> None:
        if (place := self._innermost(tags)) and place >= self._innermost(beyond):
            self._cut(place)

    def _leave_table(self) -> None:
        """What stands between the parts of a table goes before it, as browsers show it, in a block of its own."""
        if self.open[-1].tag in FRAMES and (k := self._innermost({"table"})):
            block = Element("div", {})
            self.open[k - 1].children.insert(-1, block)
            self._push(block)

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._cut(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        while tag in ENDS_FOREIGN and self.open[-1].holds_foreign:
            self._cut(len(self.open) - 1)
        if tag == "body":
            self._close({"head"}, set())
        elif tag not in HEAD:
            self._end_head()
        if tag == "table":
            self._close({"table"}, {"td", "th", "caption", "template"})
        if tag in PARTS and (k := self._innermost(PARTS[tag] | {"table", "template"})):
            self._cut(k + 1)
            if tag in {"td", "th"} and self.open[k].tag in FRAMES - {"tr"}:
                self.handle_starttag("tr", [])
        elif tag in IMPLIED:
            self._close(*IMPLIED[tag])
        elif tag in BLOCKS:
            self._close({"p"}, CELLS | {"button"})
        if tag not in PARTS:
            self._leave_table()
        element = Element(tag, dict(attrs), self.open[-1].holds_foreign)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self._push(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].foreign:
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag not in VOID:
            self._close({tag}, CELLS - {tag} if tag not in {"table", "tr", "thead", "tbody", "tfoot"} else {"table"} - {tag})

    def handle_data(self, data):
        if data.strip(_BLANK):
            self._end_head()
            self._leave_table()
        self.open[-1].children.append(data)


class _Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart = False
        self.lists: list[int | None] = []  # the last number of each open list, None for bullets
        self.mark = ""
        self.exact = 0

    def write(self, text: str) -> None:
        if self.exact:
            first, *others = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for other in others:
                self.end_line(keep=True)
                self.line.append(other)
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, keep: bool = False) -> None:
        text = "".join(self.line)
        self.line.clear()
        text = text if self.exact else text.strip(" ")
        if text.strip() or keep:
            self.add(text)

    def add(self, text: str) -> None:
        if self.apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.apart = False
        depth = len(self.lists)
        self.lines.append(("  " * (depth - 1) + (self.mark or "  ") if depth else "") + text)
        self.mark = ""


def _table(table: Element, nested: int) -> Iterator[str]:
    """Rows with their cells padded to the width of the column; cells may span rows and columns."""
    rows, todo = [], list(reversed(table.children))
    while todo:
        child = todo.pop()
        if isinstance(child, str) or child.hidden:
            continue
        if child.tag in SECTIONS:
            todo += reversed(child.children)
        elif child.tag == "tr":
            rows.append([c for c in child.children if isinstance(c, Element) and c.tag in {"td", "th"} and not c.hidden])
        elif child.tag not in {"colgroup", "col"}:
            yield from render(child, nested + 1)
    spans = [cell.number("colspan", 1000) for row in rows for cell in row]
    span = 1000 if sum(spans) <= 10_000 + 10 * len(spans) else 1  # senseless ones would cost more than the page
    taken: dict[int, int] = {}  # by column, the first row in which it is free
    placed = []
    for at, row in enumerate(rows):
        column, cells = 0, {}
        for cell in row:
            while taken.get(column, 0) > at:
                column += 1
            cells[column] = render(cell, nested + 1)
            for k in range(column, column := column + cell.number("colspan", span)):
                taken[k] = at + cell.number("rowspan", 65534)
        placed.append(cells)
    widths: dict[int, int] = {}
    for cells in placed:
        for k, lines in cells.items():
            if any(lines):
                widths[k] = max([widths.get(k, 0), *(len(line) for line in lines if len(line) <= WIDE)])
    used = sorted(widths)
    height = [max(map(len, cells.values()), default=0) for cells in placed]
    text = sum(len(line) + 2 for cells in placed for lines in cells.values() for line in lines)
    if sum(height) * (sum(widths.values()) + 2 * len(used)) > STRETCH * text + 10_000:
        for cells, lines in zip(placed, height):
            own = [cells[k] for k in sorted(cells)]
            yield from ("  ".join(c[n] for c in own if n < len(c) and c[n]) for n in range(lines))
        return
    for cells, lines in zip(placed, height):
        for n in range(lines):
            yield "  ".join((cells[k][n] if k in cells and n < len(cells[k]) else "").ljust(widths[k]) for k in used).rstrip()


def render(root: Element, nested: int = 0) -> list[str]:
    """The visible lines of an element."""
    page, todo = _Page(), [(root, False)]
    while todo:
        node, ends = todo.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        if node.hidden:
            continue
        tag = node.tag
        if tag == "br":
            page.end_line(keep=True)
            continue
        if tag in BLOCKS and not (tag == "tr" and ends):
            page.end_line()
            page.apart |= tag in SPACED and not page.lists
        if ends:
            if tag in {"ul", "ol", "menu"}:
                page.lists.pop()
                page.apart |= not page.lists
            page.exact -= tag == "pre"
            page.mark = "" if tag == "li" else page.mark
            continue
        if tag == "table" and nested < NESTED:
            for line in _table(node, nested):
                page.add(line)
            page.apart = True
            continue
        if (tag in {"td", "th", "mtd"} or tag == "tspan" and "x" in node.attributes) and page.line:
            page.write(" ")
        if tag in {"ul", "ol", "menu"}:
            page.lists.append(node.number("start", 999_999) - 1 if tag == "ol" else None)
        elif tag == "li" and page.lists:
            if page.lists[-1] is not None:
                page.lists[-1] += 1
            page.mark = "- " if page.lists[-1] is None else f"{page.lists[-1]}. "
        page.exact += tag == "pre"
        todo.append((node, True))
        todo += ((child, False) for child in reversed(node.shown()))
    page.end_line()
    while page.lines and not page.lines[-1].strip():
        page.lines.pop()
    return page.lines


def visible_text(html: str | None) -> str | None:
    """Text of one page; null stays null."""
    if html is None:
        return None
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return "\n".join(line.rstrip() for line in render(tree.root)).strip("\n")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        texts = [visible_text(h.as_py()) for h in piece.column("html")]
        yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible ``text`` of each page.

    A null page has null text, an empty one or one without visible text has an
    empty text.  Rows are independent: repeated pages give repeated results,
    and other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every stored page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
