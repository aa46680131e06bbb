"""Visible text of web pages, laid out as a browser would.

Tags are read into a stack of open elements that supplies the end tags and
table rows HTML lets authors leave out.  Every open block, list item and
table cell collects its own text; closing it sets that text into the block
around it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scanvox.llm.batches import map_text
from scanvox.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_NAME = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)", re.I)
QUOTED = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')")
STYLE = re.compile(r"(?:^|\s)style\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.I)
SPAN = re.compile(r"(?:^|\s)colspan\s*=\s*[\"']?(\d+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
NEVER_SHOWN = frozenset("head script style title template noscript iframe datalist object audio video canvas svg".split())
#: Blocks, with the empty lines around them.
BLOCKS = dict.fromkeys("address article aside body div dd dt fieldset figcaption figure footer form header html "
                       "legend li main nav option section summary details caption tr center dialog".split(), 0)
BLOCKS |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre table ul menu hr xmp".split(), 1)
#: Open elements that a start tag ends, and the elements at which the search for them stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tr": ({"tr"}, {"table"}), "body": ({"head"}, set())}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr"}, {"table"}))

#: A wider cell does not widen its whole column.
COLUMN_CHARS = 60


class Flow:
    """Text laid out so far in one block."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.blank = False

    def write(self, text: str, keep_blanks: bool = False) -> None:
        if not keep_blanks:
            words = text.split()
            if not words:
                self.blank = True
                return
            blank, text_ = text[0].isspace() or self.blank, " ".join(words)
        else:
            blank, text_ = self.blank, text
        if self.parts:
            if self.breaks:
                self.parts.append("\n" * self.breaks)
            elif blank:
                self.parts.append(" ")
        self.parts.append(text_)
        self.breaks, self.blank = 0, not keep_blanks and text[-1].isspace()

    def end_line(self, empty: int = 0) -> None:
        self.breaks, self.blank = max(self.breaks, 1 + empty), False

    def text(self) -> str:
        return "".join(self.parts)


class Element:
    """An open element; ``flow`` is where its text goes."""

    __slots__ = ("name", "flow", "shown", "items", "span")

    def __init__(self, name: str, flow: Flow, shown: bool):
        self.name, self.flow, self.shown = name, flow, shown
        self.items: list | int = [] if name in ("table", "tr") else 0
        self.span = 1


def lay_out_table(rows: list[list[str]]) -> str:
    """Rows as lines whose cells begin in the same places."""
    lines = [[cell.split("\n") for cell in row] for row in rows]
    widths = [min(COLUMN_CHARS, max(len(line) for row in lines if len(row) > k for line in row[k]))
              for k in range(max(map(len, rows)))]
    return "\n".join("  ".join((cell[n] if n < len(cell) else "").ljust(w) for cell, w in zip(row, widths, strict=False)).rstrip()
                     for row in lines for n in range(max(map(len, row), default=0)))


class Page:
    """Renders one page."""

    def __init__(self):
        self.flow = Flow()
        self.open = [Element("", self.flow, True)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name

    def innermost(self, *names: str) -> int:
        """Place of the innermost open element with one of ``names``, 0 if there is none."""
        return max((places[-1] for name in names if (places := self.places.get(name))), default=0)

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS and name not in ("body", "html", "tr", "caption", "option"):
            self.close({"p"}, {"td", "th", "table", "li", "div", "blockquote", "section", "article"})
        if name in ENDS:
            self.close(*ENDS[name])
        if name in ("td", "th") and self.open[-1].name != "tr" and self.innermost("table"):
            self.start("tr", "")
        top = self.open[-1]
        flow, shown = top.flow, top.shown and name not in NEVER_SHOWN
        if shown and attributes:
            style = STYLE.search(attributes)
            shown = not (style and HIDDEN_STYLE.search(style[0])) and not HIDDEN_NAME.search(QUOTED.sub("=", attributes))
        if name == "br":
            flow.breaks += 1
            flow.blank = False
        elif name in BLOCKS:
            flow.end_line(BLOCKS[name])
        if name in VOID:
            return
        element = Element(name, Flow() if shown and name in ("li", "td", "th", "table") else flow, shown)
        if name in ("td", "th") and (span := SPAN.search(attributes)):
            element.span = min(int(span[1][:4]), 1000)
        self.places[name].append(len(self.open))
        self.open.append(element)

    def close(self, names: set[str], stop: set[str]) -> None:
        """Close the innermost open element among ``names``, looking no further than ``stop``."""
        place = self.innermost(*names)
        if place and place >= self.innermost(*stop):
            while len(self.open) > place:
                self.end()

    def end(self) -> None:
        """Close the innermost element and set its text into the block around it."""
        done = self.open.pop()
        self.places[done.name].pop()
        around = self.open[-1]
        if done.shown and done.flow is not around.flow:
            text = done.flow.text()
            if done.name == "li":
                mark = "- "
                if list_at := self.innermost("ul", "ol", "menu"):
                    holder = self.open[list_at]
                    holder.items += 1
                    mark = f"{holder.items}. " if holder.name == "ol" else mark
                text = text and mark + text.replace("\n", "\n" + " " * len(mark))
            elif done.name in ("td", "th") and around.name == "tr":
                around.items += [text] + [""] * (done.span - 1)
                text = ""
            elif done.name == "table" and done.items:
                around.flow.end_line(1)
                if text:
                    around.flow.write(text, True)
                    around.flow.end_line()
                text = lay_out_table(done.items)
            if text:
                around.flow.write(text, True)
        elif done.name == "tr" and done.shown and any(done.items):
            if table_at := self.innermost("table"):
                self.open[table_at].items.append(done.items)
            else:
                around.flow.write(lay_out_table([done.items]), True)
        if done.name in BLOCKS:
            around.flow.end_line(BLOCKS[done.name])

    def write(self, text: str) -> None:
        if self.open[-1].shown and text:
            self.open[-1].flow.write(html.unescape(text), self.innermost("pre") > 0)


def visible_text(page: str) -> str:
    """Text that a reader of the page sees, with its line structure."""
    view, at = Page(), 0
    while tag := TAG.search(page, at):
        view.write(page[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            view.close({name}, {"td", "th", "table"} - {name} if name not in ("table", "tr", "tbody", "thead", "tfoot") else
                       {"table"} - {name})
            continue
        view.start(name, tag[3].rstrip("/"))
        if name in RAW:
            end = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
            if name == "textarea":
                view.write(page[at:end.start() if end else len(page)])
            elif name == "xmp" and view.open[-1].shown and (source := page[at:end.start() if end else len(page)].strip("\r\n")):
                view.open[-1].flow.write(source, True)
            view.close({name}, set())
            at = end.end() if end else len(page)
    view.write(page[at:])
    while len(view.open) > 1:
        view.end()
    return "\n".join(line.rstrip() for line in view.flow.text().split("\n")).strip("\n")


def render_pages(df: DataFrame, page: str = "html", result: str = "text") -> DataFrame:
    """Add the visible text of each page as ``result``, replacing such a column if there is one.

    Blocks stand on lines of their own, paragraphs between empty lines; list
    items carry a dash or number, and the cells of a table are aligned.  Null
    and empty pages give an empty text.  Broken markup is read as far as it goes.
    """

    def start():
        return lambda pages: [pa.array([visible_text(p) if p else "" for p in pages.to_pylist()], pa.string())]

    return map_text(df, page, [T.StructField(result, T.StringType())], start)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page of the ``pages`` table."""
    return render_pages(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
