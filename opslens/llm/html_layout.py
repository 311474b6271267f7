"""Visible text of HTML pages, laid out as a reader would see it.

A page is first built into a tree, with the end tags that HTML lets authors leave out.  The
tree is then laid out from its leaves up: paragraphs and headings get blank lines around them,
list items their bullets or numbers, and table cells are padded into columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.texts import derive

#: One comment, declaration, tag or stray "<".  Quoted attribute values may hold ">".
MARKUP = re.compile(
    r"<!--(?:.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACE = re.compile(r"[ \t\n\r\f]+")
CONTROLS = re.compile(r"[\0-\x08\x0b\x0e-\x1f]")
INVISIBLE_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
UNSEEN = frozenset(
    "head title script style template noscript iframe noembed noframes datalist audio video canvas object "
    "annotation annotation-xml".split()
)
#: What may stand in a head; anything else ends it.
HEAD = frozenset("head title script style template noscript noframes base basefont bgsound link meta".split())
#: In a drawing, text shows only inside of the first and never inside of the second.
DRAWN, UNDRAWN = frozenset(("text", "foreignobject")), frozenset("defs symbol clippath mask pattern marker metadata desc".split())
#: Their children stand apart from each other, without a space between them in the source.
APART = frozenset("svg g mfrac mtable mtr".split())
#: Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre xmp figure fieldset hr".split())
PLAIN = frozenset(
    "html body div section article aside header footer nav main address form center details summary dialog hgroup search "
    "li dt dd tr td th thead tbody tfoot caption figcaption legend option optgroup".split()
)
BLOCKS = SPACED | PLAIN
CELLS, GROUPS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
#: Start tags that end elements left open: tag -> (what they end, what shields it).
LISTS = frozenset(("ul", "ol", "menu"))
TABLE = frozenset(("table",))
ENDS = {
    "li": (frozenset(("li",)), LISTS), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))), "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))), "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
    "td": (CELLS, TABLE), "th": (CELLS, TABLE), "tr": (frozenset(("tr", "caption")), TABLE),
    "body": (frozenset(("head",)), frozenset()),
} | dict.fromkeys(GROUPS, (GROUPS | {"tr", "caption"}, TABLE))
PARAGRAPH, SHIELDS = frozenset(("p",)), CELLS | {"table", "button", "caption"}
#: Elements nested deeper become siblings, as in browsers.
MOST_DEPTH = 512
#: Cells longer than this do not widen their column.
MOST_WIDTH = 40
#: Stand for a forced line end, a space and a tab that must stay; the text itself holds no control characters.
BREAK, KEPT_SPACE, KEPT_TAB = "\0", "\1", "\2"


class Node:
    """An element; ``children`` are nodes and strings."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None

    def number(self, name: str, most: int) -> int:
        value = (self.attribute(name) or "").strip()
        return min(max(int(value[:9]), 1), most) if value.isascii() and value.isdigit() else 1

    def visible(self) -> bool:
        if self.tag in UNSEEN:
            return False
        if not self.attributes:
            return True
        low = self.attributes.lower()
        return not (
            "hidden" in low and self.attribute("hidden") is not None
            or "style" in low and INVISIBLE_STYLE.search(self.attribute("style") or "")
        )


class Box(NamedTuple):
    """Laid-out lines of a block and the blank lines it wants around it."""

    tag: str
    lines: list[str]
    margin: int
    cells: list  # of a row: (lines, columns, rows)


def build(source: str) -> list[Node]:
    """The elements of a page in the order of their start tags; the first is the root."""
    root = Node("html")
    nodes, stack = [root], [root]
    opened: Counter[str] = Counter()  # of the elements on the stack

    def cut(i: int) -> None:
        opened.subtract(x.tag for x in stack[i:])
        del stack[i:]

    def close(targets: frozenset[str], shields: frozenset[str]) -> None:
        if not any(map(opened.__getitem__, targets)):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in targets:
                cut(i)
                return
            if stack[i].tag in shields:
                return

    def drawing() -> list[str] | None:
        """Tags of the open elements in the innermost drawing; None outside of drawings."""
        if not opened["svg"]:
            return None
        tags = [x.tag for x in stack]
        return tags[len(tags) - tags[::-1].index("svg") :]

    def write(text: str) -> None:
        if opened["head"] and text.strip(" \t\n\r\f"):
            end_head()
        if (inside := drawing()) is None or not DRAWN.isdisjoint(inside) and UNDRAWN.isdisjoint(inside):
            stack[-1].children.append(text)

    def end_head() -> None:
        while stack[-1].tag == "head":
            cut(-1)

    position, size = 0, len(source)
    while position < size:
        found = MARKUP.search(source, position)
        start = found.start() if found else size
        if start > position:
            write(html.unescape(source[position:start]))
        if not found:
            break
        position, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            if found[0] == "<":
                write("<")
        elif found["end"]:
            between = False
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[i].tag == tag:
                    if between and tag not in BLOCKS:
                        opened[stack.pop(i).tag] -= 1  # a misnested <b> or <a> ends without the blocks inside it
                    else:
                        cut(i)
                    break
                if stack[i].tag in CELLS and tag not in TABLE | GROUPS | {"tr"}:
                    break
                between |= stack[i].tag in BLOCKS
        else:
            if tag not in HEAD:
                end_head()
            if tag in BLOCKS and (inside := drawing()) is not None and "foreignobject" not in inside:
                close(frozenset(("svg",)), frozenset())  # a drawing left open ends at the next block of the page
            if tag in BLOCKS and len(stack) > 1:
                close(PARAGRAPH, SHIELDS)
            if tag in ENDS:
                close(*ENDS[tag])
            node = Node(tag, found["attributes"])
            stack[-1].children.append(node)
            nodes.append(node)
            if found["attributes"].endswith("/") and (tag in ("svg", "math") or opened["svg"] or opened["math"]):
                continue  # only drawings and formulas have elements that end themselves
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(source, position)
                text = source[position : end.start() if end else size]
                node.children.append(html.unescape(text) if tag in ("title", "textarea") else text)
                position = end.start() if end else size
            elif tag not in VOID:
                if len(stack) >= MOST_DEPTH:
                    cut(-1)
                stack.append(node)
                opened[tag] += 1
    return nodes


def flow(parts: list[str | Box]) -> list[str]:
    """Lines of inline text and boxes that follow one another; neighbours share the larger margin."""
    lines: list[str] = []
    text: list[str] = []
    margin = 0

    def put(new: list[str], before: int) -> None:
        if lines:
            lines.extend([""] * max(margin, before))
        lines.extend(new)

    for part in [*parts, Box("", [], 0, [])]:
        if isinstance(part, str):
            text.append(part)
            continue
        if text:
            rows = [x.strip(" ") for x in SPACE.sub(" ", "".join(text)).split(BREAK)]
            if rows[-1] == "":
                rows.pop()
            if any(rows):
                put(rows, 0)
                margin = 0
            text = []
        if part.lines:
            put(part.lines, part.margin)
            margin = part.margin
        else:
            margin = max(margin, part.margin)
    return lines


def table(parts: list[str | Box]) -> list[str]:
    """Rows with their cells in columns; what stands outside of rows comes first."""
    rows = [x for x in parts if isinstance(x, Box) and x.tag == "tr"]
    outside = [x for x in parts if not (isinstance(x, Box) and x.tag == "tr")]
    placed: list[list[tuple[int, list[str]]]] = []
    taken: dict[int, int] = {}  # columns that a cell from above still fills, and for how many rows
    widths: dict[int, int] = {}
    for row in rows:
        column, cells, fresh = 0, [], {}
        for lines, columns, deep in row.cells:
            while taken.get(column):
                column += 1
            cells.append((column, lines))
            width = max(map(len, lines), default=0)
            if columns == 1 and width <= MOST_WIDTH:
                widths[column] = max(widths.get(column, 0), width)
            if deep > 1:
                fresh |= dict.fromkeys(range(column, column + columns), deep)
            column += columns
        taken = {k: n - 1 for k, n in (taken | fresh).items() if n > 1}
        placed.append(cells)
    ends, total = {}, 0
    for column in range(max((c for cells in placed for c, _ in cells), default=-1) + 1):
        ends[column] = total
        total += widths.get(column, 0) + 2 * (widths.get(column, 0) > 0)
    lines = flow(outside)
    for cells in placed:
        for pieces in zip_longest(*(x for _, x in cells), fillvalue=""):
            line = ""
            for (column, _), piece in zip(cells, pieces, strict=True):
                if piece:
                    line = (line + "  " * bool(line)).ljust(ends[column]) + piece
            lines.append(line)
    return lines


def lay_out(node: Node, done: dict[int, list[str | Box]]) -> list[str | Box]:
    """What an element gives to its parent, once its children are ``done``."""
    tag = node.tag
    if not node.visible():
        return []
    if tag == "br":
        return [BREAK]
    parts: list[str | Box] = []
    for child in node.children:
        if isinstance(child, str):
            parts.append(CONTROLS.sub("", child))
        else:
            inner = done.pop(id(child))
            parts += [" ", *inner, " "] if inner and tag in APART else inner
    if tag in ("pre", "xmp", "textarea"):
        keep = lambda x: x.replace("\r\n", "\n").replace("\n", BREAK).replace(" ", KEPT_SPACE).replace("\t", KEPT_TAB)
        parts = [keep(x) if isinstance(x, str) else x for x in parts]
        if parts and isinstance(parts[0], str):
            parts[0] = parts[0].removeprefix(BREAK)
    if tag not in BLOCKS:
        return parts
    if tag in GROUPS:
        return parts
    if tag == "tr":
        cells = [x for x in parts if isinstance(x, Box) and x.tag in CELLS]
        others = flow([x for x in parts if not (isinstance(x, Box) and x.tag in CELLS)])
        return [*([Box("", others, 0, [])] if others else []), Box("tr", [" ".join(y for x in cells for y in x.lines)], 0, [x.cells for x in cells])]
    if tag in CELLS:
        lines = flow(parts)
        return [Box(tag, lines, 0, (lines, node.number("colspan", 1000), node.number("rowspan", 65534)))]
    if tag == "table":
        lines = table(parts)
    elif tag in LISTS:
        number, marked = node.number("start", 10**9), []
        for part in parts:
            if isinstance(part, Box) and part.tag == "li":
                mark = f"{number}. " if tag == "ol" else "- "
                number += 1
                inner = [" " * len(mark) + x if x else x for x in part.lines] or [mark]
                part = Box("", [(mark + inner[0][len(mark) :]).rstrip(), *inner[1:]], 0, [])
            elif isinstance(part, Box):
                part = Box("", ["  " + x if x else x for x in part.lines], 0, [])
            marked.append(part)
        lines = flow(marked)
    else:
        if tag == "li":
            parts = [x._replace(margin=0) if isinstance(x, Box) and x.tag in LISTS else x for x in parts]
        lines = flow(parts)
        if tag == "dd":
            lines = ["  " + x if x else x for x in lines]
    return [Box(tag, lines, int(tag in SPACED), [])]


def visible_text(source: str | None) -> str:
    """The text a reader of the page sees, with line ends between blocks; empty for a null page."""
    if not source:
        return ""
    nodes = build(source)
    done: dict[int, list[str | Box]] = {}
    for node in reversed(nodes):  # children come after their parents
        done[id(node)] = lay_out(node, done)
    text = "\n".join(x.rstrip() for x in flow(done[id(nodes[0])]))
    return text.replace(KEPT_SPACE, " ").replace(KEPT_TAB, "\t").replace("\xa0", " ").strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text``, the visible text of every page.

    Hidden are the head, scripts, embedded media, drawings but for their text, and elements with ``hidden``, ``display:none``
    or ``visibility:hidden``; text that a reader can unfold is kept.  A null, empty or textless
    page gives an empty text, repeated rows give repeated results, a null id stays null, and an
    empty table gives an empty result.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return derive(rows, lambda sources: [(visible_text(x),) for x in sources], "text string", "html")
