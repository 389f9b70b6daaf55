"""Visible text of web pages, laid out as a reader sees it.

Markup becomes a tree first: end tags that HTML lets authors leave out are
implied by what follows, and unmatched ones are ignored.  Then the tree is
rendered.  Elements that browsers do not show (scripts, styles, hidden ones)
are left out, everything else is kept.  Blocks start on their own line, with a
blank line around paragraphs and headings; list items get a bullet or number
and the indent of their depth; the cells of a table are aligned in columns.

A null or empty page has an empty text.  Broken markup never fails.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object canvas audio video datalist title".split())
BLOCKS = frozenset(
    "address article aside body dd details dialog div dl dt fieldset figcaption figure footer form header html "
    "legend li main nav ol option p pre section summary table tr ul h1 h2 h3 h4 h5 h6 blockquote caption hr".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
# A start tag on the left ends open elements on the right, up to the barriers.
ENDS = {
    "li": ("li", ("ul", "ol")),
    "dt": ("dt dd", ("dl",)),
    "dd": ("dt dd", ("dl",)),
    "option": ("option", ("select",)),
    "tr": ("tr td th caption", ("table",)),
    "td": ("td th", ("tr", "table")),
    "th": ("td th", ("tr", "table")),
    "tbody": ("tbody thead tfoot tr td th caption", ("table",)),
    "thead": ("tbody thead tfoot tr td th caption", ("table",)),
    "tfoot": ("tbody thead tfoot tr td th caption", ("table",)),
    "body": ("head", ()),
}
SECTIONS = ("tbody", "thead", "tfoot")
# What can stand in a head; anything else ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# Parts of a drawing that are not shown where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker metadata desc".split())
# Start tags that end an open drawing.
NOT_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
# Elements nested deeper than this are read as siblings, as browsers do.
DEPTH = 400


class Node:
    __slots__ = ("tag", "hidden", "start", "children", "drawing")

    def __init__(self, tag: str, hidden: bool = False, start: str | None = None, drawing: bool = False):
        self.tag, self.hidden, self.start, self.children = tag, hidden, start, []
        self.drawing = drawing  # inside svg, but not in one of its texts


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]

    def handle_starttag(self, tag, attributes):
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "form" and self.open[-1].tag in ("table", "tr", *SECTIONS):
            return  # it cannot hold rows or cells, which stay in the table
        if tag in NOT_DRAWN:
            while self.open[-1].drawing:
                self.open.pop()
        if tag in BLOCKS and tag not in ("body", "html"):
            self._close(("p",), ("td", "th", "li", "div", "table", "button"))
        if tag in ENDS:
            closing, barriers = ENDS[tag]
            self._close(closing.split(), barriers)
            if tag in ("tr", "td", "th", *SECTIONS):
                self._back_to_table(tag)
        found = dict(attributes)
        hidden = tag in UNSEEN or "hidden" in found or bool(_HIDDEN.search(found.get("style") or "")) or tag == "input"
        drawn = self.open[-1].drawing
        if drawn:
            hidden = (hidden or tag in UNDRAWN or found.get("display") == "none"
                      or found.get("visibility") in ("hidden", "collapse"))
        drawing = tag == "svg" or drawn and tag not in ("text", "foreignobject")
        node = Node(tag, hidden, found.get("start"), drawing)
        self.open[-1].children.append(node)
        if tag not in VOID and len(self.open) < DEPTH:
            self.open.append(node)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        # "/>" ends elements of a drawing only; in HTML it has no meaning.
        if not self.open[-1].children and (tag == "svg" or len(self.open) > 1 and self.open[-2].drawing):
            self.open.pop()

    def handle_endtag(self, tag):
        self._close((tag,), ("td", "th", "table") if tag not in ("table", "tr", "td", "th", "tbody", "thead", "tfoot", "body", "html") else ())

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)

    # Pages arrive whole, so markup that is still open at the end never closes.
    # As in browsers it hides what follows, and it is read only once.

    def parse_starttag(self, start):
        return self._or_end(super().parse_starttag(start))

    def parse_endtag(self, start):
        return self._or_end(super().parse_endtag(start))

    def parse_pi(self, start):
        return self._after(">", start)

    def parse_comment(self, start, report=True):
        return self._after("-->", start + 2)

    def parse_html_declaration(self, start):
        """Declarations and marked sections end at the next ``>``."""
        return self._after(">", start)

    def _after(self, mark, start):
        found = self.rawdata.find(mark, start)
        return self._or_end(found if found < 0 else found + len(mark))

    def _or_end(self, place):
        return len(self.rawdata) if place < 0 else place

    def _back_to_table(self, tag):
        """Ends what stands loosely in a table before a section, row or cell;
        a cell outside of rows starts a row."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in ("table", "tr", *SECTIONS):
                del self.open[place + 1:]
                if tag in ("td", "th") and self.open[place].tag != "tr" and len(self.open) < DEPTH:
                    row = Node("tr")
                    self.open[place].children.append(row)
                    self.open.append(row)
                return

    def _end_head(self):
        while self.open[-1].tag == "head":
            self.open.pop()

    def _close(self, tags, barriers):
        """Closes the outermost open element of ``tags`` inside the barriers."""
        found = None
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place].tag
            if tag in tags:
                found = place
            elif tag in barriers:
                break
            if found is not None and len(tags) == 1:
                break
        if found is not None:
            del self.open[found:]


class Layout:
    """Lines of text, with white space collapsed as in a browser."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0  # blank lines wanted before the next text
        self.indent = ""
        self.mark = ""  # bullet or number of a list item without text yet

    def text(self, data: str, exact: bool = False):
        if exact:
            first, *more = data.split("\n")
            self._add(first)
            for part in more:
                self._flush(keep=True)
                self._add(part)
            return
        data = _SPACE.sub(" ", data)
        if not self.line or self.line.endswith(" "):
            data = data.lstrip(" ")
        self._add(data)

    def _add(self, data: str):
        if data and not self.line:
            if self.gap and self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            data = self.indent + self.mark + data
            self.mark = ""
        self.line += data

    def _flush(self, keep: bool = False):
        if self.line.strip() or keep:
            self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, spaced: bool):
        self._flush()
        self.gap = max(self.gap, int(spaced))

    def result(self) -> str:
        self._flush()
        return "\n".join(self.lines).strip("\n")


def render(node: Node, out: Layout, depth: int = 0, exact: bool = False):
    number = int(node.start) if node.tag == "ol" and re.fullmatch(r"-?\d{1,9}", node.start or "") else 1
    for child in node.children:
        if isinstance(child, str):
            if not node.drawing:
                out.text(child, exact)
            continue
        tag = child.tag
        if child.hidden:
            continue
        if tag == "br":
            out._flush(keep=bool(out.line))
            continue
        if tag == "table":
            out.block(True)
            table(child, out)
            out.block(True)
            continue
        # Each text of a drawing has a place of its own.
        block = tag in BLOCKS or node.drawing and not child.drawing
        spaced = tag in SPACED and not (tag in ("ul", "ol") and depth)
        if block:
            out.block(spaced)
        if tag == "li":
            indent, out.indent = out.indent, "  " * max(depth - 1, 0)
            out.mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            render(child, out, depth, exact)
            out._flush()
            out.indent, out.mark = indent, ""
        else:
            render(child, out, depth + (tag in ("ul", "ol")), exact or tag in ("pre", "textarea"))
        if block:
            out.block(spaced)


def _rows(node: Node):
    for child in node.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag in SECTIONS:
                yield from _rows(child)
            elif child.tag == "tr":
                yield child


def _loose(node: Node):
    """What stands in a table or its sections outside of rows."""
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif not child.hidden:
            if child.tag in SECTIONS:
                yield from _loose(child)
            elif child.tag != "tr":
                yield child


def _cell(node: Node) -> list[str]:
    inner = Layout()
    render(node, inner)
    return [line for line in inner.result().split("\n") if line.strip()] or [""]


def table(node: Node, out: Layout):
    """Cells side by side, padded to the width of their column; text outside
    of rows comes first."""
    for child in _loose(node):
        outer = Node("")
        outer.children.append(child)
        render(outer, out)
    rows = [[_cell(c) for c in row.children if isinstance(c, Node) and not c.hidden or isinstance(c, str) and c.strip()]
            for row in _wrapped(node)]
    widths: list[int] = []
    for row in rows:
        for place, cell in enumerate(row[:-1]):
            width = max(map(len, cell))
            if place == len(widths):
                widths.append(0)
            widths[place] = max(widths[place], min(width, 40))
    for row in rows:
        for line in range(max(map(len, row), default=0)):
            parts = [cell[line] if line < len(cell) else "" for cell in row]
            padded = [p.ljust(widths[i]) for i, p in enumerate(parts[:-1])] + parts[-1:]
            out.block(False)
            out.text(" | ".join(padded), exact=True)
    out._flush()


def _wrapped(node: Node):
    """Rows whose stray text is wrapped into cells."""
    for row in _rows(node):
        for place, child in enumerate(row.children):
            if isinstance(child, str) and child.strip():
                cell = Node("td")
                cell.children.append(child)
                row.children[place] = cell
        yield row


def visible_text(html: str | None) -> str:
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    out = Layout()
    render(builder.open[0], out)
    return out.result()


def page_text(html: Column) -> Column:
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page) for page in pages.to_pylist()], pa.string())

    return text(html.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``url`` of every page with its visible ``text``."""
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
