"""Visible text of web pages, laid out as a reader sees it.

Tags are read in one pass with the open elements on a stack.  End tags that HTML lets
authors leave out are implied by what follows (a paragraph ends where a block starts, a
cell where the next one does, the page head at the first thing that can't stand in it).  Scripts, styles, page heads and elements that are hidden by
attribute or inline style emit nothing.  Everything else is kept: blocks stand on lines of
their own, paragraphs have space around them, list items carry markers and indentation,
and table cells are padded to columns, of which one cell may span several.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)""", re.I)
_STYLE = re.compile(r"""style\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
_SPAN = re.compile(r"""(?:^|\s)colspan\s*=\s*["']?\s*(\d+)""", re.I)
WIDEST_SPAN = 1000  # as in the HTML standard
_SPACE = re.compile(r"[ \t\n\r\f]+")

RAW = frozenset(("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "noembed", "noframes"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
SPACED = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "blockquote", "pre", "table", "figure"))
# Elements of the page head; anything else begins the body.
HEAD = frozenset(("head", "html", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script",
                  "template"))
BLOCKS = SPACED | frozenset((
    "address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "option", "search", "section", "summary"))
# What a start tag closes, looking no further up than the elements in the second part.
IMPLIED = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)), "tbody": (("thead", "tbody", "tfoot"), ("table",)),
    "thead": (("thead", "tbody", "tfoot"), ("table",)), "tfoot": (("thead", "tbody", "tfoot"), ("table",)),
    "option": (("option",), ("select",)), "optgroup": (("optgroup", "option"), ("select",)), "body": (("head",), ()),
}
_P_SCOPE = ("td", "th", "table", "button", "li", "caption")


class Box:
    """Lines of one block container; inline text gathers until a line ends.

    A table's rows are laid out when it closes, cells elsewhere as soon as something follows.
    """

    def __init__(self, table: bool = False) -> None:
        self.table = table
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False
        self.rows: list[list[tuple[list[str], int]]] = []
        self.items = 0
        self.mark = ""

    def end_rows(self) -> None:
        if self.rows and not self.table:
            rows, self.rows = self.rows, []
            self.add(_aligned(rows))

    def text(self, data: str, keep: bool) -> None:
        if self.rows and not data.isspace():
            self.end_rows()
        if keep:
            first, *rest = data.split("\n")
            self.inline.append(first)
            for line in rest:
                self.end_line(keep=True)
                self.inline.append(line)
        else:
            self.inline.append(_SPACE.sub(" ", data))

    def end_line(self, keep: bool = False) -> None:
        self.end_rows()
        line = "".join(self.inline)
        self.inline.clear()
        if not keep:
            line = re.sub(" {2,}", " ", line).strip(" ")
        if line or keep:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        if lines:
            self.gap = False
            self.lines += lines

    def space(self) -> None:
        self.end_line()
        self.gap = True


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of cells, each a list of lines and how many columns it spans, with columns padded to equal width."""
    placed, ending = [], defaultdict(list)
    for row in rows:
        column = 0
        placed.append([])
        for lines, span in row:
            placed[-1].append((column, lines))
            ending[column + span].append((column, max(map(len, lines), default=0)))
            column += span
    # A column starts behind every cell that ends there; a wide cell that spans several widens the last.
    begins, last = {0: 0}, 0
    for column in sorted(ending.keys() | {c for row in placed for c, _ in row} - {0}):
        last = begins[column] = max([last, *(begins[c] + width + 2 for c, width in ending[column])])
    out = []
    for row in placed:
        for n in range(max((len(lines) for _, lines in row), default=0)):
            parts, length = [], 0
            for column, lines in row:
                if n < len(lines) and lines[n]:
                    parts += [" " * (begins[column] - length), lines[n]]
                    length = begins[column] + len(lines[n])
            out.append("".join(parts).rstrip())
    return out


def visible_text(page: str | None) -> str | None:
    """Text of an HTML page as laid out; NULL stays NULL and a page without text is empty."""
    if page is None:
        return None
    open_: list[tuple[str, bool, Box | None, int]] = []  # tag, hidden from here on, own box, columns spanned
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
    boxes, hidden, pre = [Box()], False, 0

    def close(until: int) -> None:
        nonlocal hidden, pre
        while len(open_) > until:
            tag, was_hidden, own, span = open_.pop()
            places[tag].pop()
            if tag == "pre" and boxes[-1].inline:
                boxes[-1].end_line(keep=True)
            if own is not None:
                own.end_line()
                boxes.pop()
                into = boxes[-1]
                if tag in ("td", "th"):
                    (into.rows or into.rows.append([]) or into.rows)[-1].append((own.lines, span))
                elif tag == "table":
                    into.add([*own.lines, *_aligned(own.rows)])
                elif tag == "li":
                    mark = own.mark
                    into.add([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(own.lines)])
                else:
                    into.add(["  " + line if line and tag in ("dd", "blockquote") else line for line in own.lines])
            pre -= tag == "pre"
            hidden = was_hidden
            if tag in SPACED and not hidden:
                boxes[-1].space()
            elif tag in BLOCKS and not hidden:
                boxes[-1].end_line()

    def innermost(tags: tuple[str, ...], barrier: tuple[str, ...] = ()) -> int | None:
        at, stop = (max((places[t][-1] for t in names if places[t]), default=-1) for names in (tags, barrier))
        return at if at > stop else None

    def open_tag(tag: str, was_hidden: bool, own: Box | None = None, span: int = 1) -> None:
        places[tag].append(len(open_))
        open_.append((tag, was_hidden, own, span))

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        data = page[at:token.start() if token else len(page)]
        if hidden and open_[-1][0] == "head" and data.strip(" \t\n\r\f"):
            close(len(open_) - 1)
        if data and not hidden:
            boxes[-1].text(unescape(data), pre > 0)
        if not token:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag, attributes = token[2].lower(), token[3]
        if token[1]:
            found = innermost((tag,), () if tag in ("table", "body", "html") else ("td", "th", "table") if tag not in (
                "td", "th", "tr", "tbody", "thead", "tfoot") else ("table",))
            if found is not None:
                close(found)
            continue
        if hidden and open_[-1][0] == "head":
            if tag not in HEAD:
                close(len(open_) - 1)
            elif tag in ("head", "html"):
                continue
        if tag in IMPLIED:
            found = innermost(*IMPLIED[tag])
            if found is not None:
                close(found)
        elif tag in BLOCKS:
            found = innermost(("p",), _P_SCOPE)
            if found is not None:
                close(found)
        if tag in RAW:  # their content is no markup and never shown
            if tag == "svg" and attributes.endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if hidden:
            if tag not in VOID:
                open_tag(tag, True)
            continue
        box = boxes[-1]
        if tag == "br":
            box.end_line(keep=bool("".join(box.inline).strip() == "" and box.lines))
            continue
        if tag in SPACED:
            box.space()
        elif tag in BLOCKS:
            box.end_line()
        if tag in VOID:
            continue
        style = _STYLE.search(attributes) if attributes else None
        hides = tag == "head" or bool(attributes and (_HIDDEN_ATTRIBUTE.search(re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes))
                                                      or style and _HIDDEN_STYLE.search(style[1])))
        own, span = None, 1
        if not hides and tag in ("td", "th", "table", "li", "dd", "blockquote"):
            own = Box(tag == "table")
            if tag in ("td", "th") and "".join(box.inline).strip():
                box.end_line()
            if tag in ("td", "th") and attributes and (wide := _SPAN.search(attributes)):
                span = min(max(int(wide[1][:9]), 1), WIDEST_SPAN)
            if tag == "li":
                around = innermost(("ul", "ol", "menu"))
                box.items = box.items + 1 if around is not None and open_[around][0] == "ol" else 0
                own.mark = f"{box.items}. " if box.items else "- "
            boxes.append(own)
        elif tag == "tr":
            box.rows.append([])
        elif tag == "ol":
            box.items = 0
        open_tag(tag, False, own, span)
        hidden, pre = hides, pre + (tag == "pre")
    close(0)
    boxes[0].end_line()
    return "\n".join(boxes[0].lines).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text``: the visible text of every whole page.

    NULL pages give NULL and empty ones an empty text; text without markup is kept;
    repeated rows give repeated results.  Markup cut off at the end counts as text.  No pages
    give no rows, and further columns are left out.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(p.as_py()) for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return rows.mapInArrow(render, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string")
