"""Render the visible text of web pages, keeping their layout.

A small tree builder closes elements that HTML lets authors leave open; the
renderer then leaves out what a browser would not show, puts blocks on lines of
their own, marks list items and aligns the cells of tables.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, declarations, tags, tags with a stray quote or no end, text.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                   r"|</?[a-zA-Z][^>]*>?|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
HIDING = re.compile("hidden|style", re.I)
SPAN = re.compile(r"""(?:^|\s)colspan\s*=\s*["']?\s*(\d{1,4})""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "svg", "math", "object", "datalist",
          "select", "textarea", "audio", "video", "canvas"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCK = SPACED | {"html", "body", "div", "section", "article", "header", "footer", "nav", "main", "aside", "address",
                  "li", "dt", "dd", "form", "fieldset", "figcaption", "details", "summary", "hr", "tr", "caption"}
# An opening tag ends the nearest of these, unless one of the second set is nearer.
CELLS, ROWS = {"td", "th"}, {"tr", "td", "th"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": (ROWS, {"table"}),
    "tbody": (ROWS | {"tbody", "thead", "tfoot"}, {"table"}), "thead": (ROWS | {"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": (ROWS | {"tbody", "thead", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
WIDEST_INDENT = 120  # columns; lists nested deeper go no further to the right


class Element:
    __slots__ = ("tag", "shown", "children", "span")

    def __init__(self, tag: str, shown: bool, span: int = 1):
        self.tag, self.shown, self.children, self.span = tag, shown, [], span


def hidden(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    if not HIDING.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape(value.strip("\"'")))  # the first of a name counts
    rules = [rule.lower().partition(":") for rule in values.get("style", "").split(";")]
    # The last rule of a name counts, an important one before others.
    style = {name.strip(): value.split("!")[0].strip() for name, _, value in sorted(rules, key=lambda r: "!" in r[2])}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


class OpenElements:
    """The elements that are open, innermost last, with the places of each tag among them."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], defaultdict(list)

    def add(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def close(self, ended: set[str], limits: set[str], nearest: bool = False) -> None:
        """End the outermost, or the nearest, of ``ended`` that no element of ``limits`` encloses more closely."""
        found = [self.places[tag] for tag in ended if self.places.get(tag)]
        if not found:
            return
        limit = max((self.places[tag][-1] for tag in limits if self.places.get(tag)), default=0)
        inside = [at[-1] if nearest else at[bisect_right(at, limit)] for at in found if at[-1] > limit]
        if inside:
            cut = max(inside) if nearest else min(inside)
            while len(self.stack) > cut:
                self.places[self.stack.pop().tag].pop()


def build(page: str) -> Element:
    root = Element("html", True)
    opened, at = OpenElements(root), 0
    while at < len(page):
        found = TOKEN.match(page, at)
        at = found.end()
        tag, inner = (found[2] or "").lower(), opened.stack[-1]
        if not tag:
            if found[0][0] != "<" or found[0] == "<":
                inner.children.append(html.unescape(found[0]))
        elif found[1]:
            opened.close({tag}, {"table"} if tag in BLOCK - {"table"} and tag != "body" else set(), nearest=True)
        elif tag not in ("html", "body") or tag == "body" and inner.tag == "head":
            if tag in IMPLIED:
                opened.close(*IMPLIED[tag])
            if tag in BLOCK and tag not in ROWS:
                opened.close({"p"}, BLOCK - {"p"} | {"td", "th", "button"})
            span = SPAN.search(found[3]) if tag in CELLS else None
            element = Element(tag, tag not in UNSEEN and not hidden(found[3]), max(1, int(span[1])) if span else 1)
            opened.stack[-1].children.append(element)
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag not in VOID:
                opened.add(element)
    return root


class Page:
    """Lines of text; the gap before the next text is kept until there is one."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space, self.indent = 0, False, ""
        self.fresh = True  # nothing stands on the page, or after the mark of a list item

    def text(self, text: str, kept: bool = False) -> None:
        words = text if kept else " ".join(text.split())
        if not words:
            self.space = self.space or bool(text)
            return
        if not self.fresh:
            self.parts.append(("\n" + self.indent) * self.gap or " " * (self.space or not kept and text[0].isspace()))
        self.parts.append(words.replace("\n", "\n" + self.indent))
        self.gap, self.space, self.fresh = 0, not kept and text[-1].isspace(), False

    def line(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False


Step = Generator["Step", str | None, str | None]


def finished(step: Step) -> str | None:
    """Run a step and those it asks for, however deep: each yields the next one and gets its result."""
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as done:
            steps.pop()
            result = done.value
    return result


def render(element: Element, page: Page, kept: bool = False) -> Step:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            page.text(child, kept)
        elif child.tag == "br":
            page.gap += 1
        elif child.tag == "table" and child.shown:
            page.line(2)
            page.text((yield table(child)), kept=True)
            page.line(2)
        elif child.shown:
            lines = 2 if child.tag in SPACED and element.tag != "li" else int(child.tag in BLOCK)
            page.line(lines) if lines else None
            if child.tag == "li":
                number += 1
                mark, outer = f"{number}. " if element.tag == "ol" else "- ", page.indent
                page.text(mark, kept=True)
                page.fresh, page.indent = True, (outer + " " * len(mark))[:WIDEST_INDENT]
                yield render(child, page)
                page.fresh, page.indent, page.gap, page.space = False, outer, 0, False
            else:
                yield render(child, page, kept or child.tag == "pre")
            page.line(lines) if lines else None


def table(element: Element) -> Step:
    """Rows as lines, cells padded to the width of the columns they span."""
    rows, loose, todo = [], Page(), list(reversed(element.children))
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            loose.text(child)
        elif child.tag in ("tbody", "thead", "tfoot") and child.shown:
            todo += reversed(child.children)
        elif child.tag == "tr" and child.shown:
            rows.append([])
            column = 0
            for cell in child.children:
                inner = Page()
                holder = Element("div", True)
                holder.children = [cell]
                yield render(holder, inner)
                if not isinstance(cell, str) or inner.parts:
                    span = 1 if isinstance(cell, str) else cell.span
                    rows[-1].append((column, column + span, " ".join("".join(inner.parts).split())))
                    column += span
        elif child.shown:
            yield render(child, loose)
            loose.line(1)
    lines = aligned(rows)
    return "\n".join(["".join(loose.parts)] * bool(loose.parts) + [x for x in lines if x])


def aligned(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines of cells (first column, column after the last, text); narrow cells set the widths first."""
    begins = sorted({first for row in rows for first, _, _ in row})
    cells = [[(bisect_left(begins, first), bisect_left(begins, end), text) for first, end, text in row] for row in rows]
    at = [0] * (len(begins) + 1)  # where each column begins
    for end, first, size in sorted({(end, first, len(text)) for row in cells for first, end, text in row}):
        at[end] = max(at[end], at[end - 1], at[first] + size + 2)
    lines = []
    for row in cells:
        line, length = [], 0
        for first, _, text in row:
            line += [" " * (at[first] - length), text]
            length = at[first] + len(text)
        lines.append("".join(line).rstrip())
    return lines


def page_text(page: str | None) -> str | None:
    if page is None:
        return None
    out = Page()
    finished(render(build(page), out))
    return "".join(out.parts)


def visible_text(page: Column | str) -> Column:
    """The visible text of an HTML column; null stays null, a page without any gives ''."""
    return F.arrow_udf(lambda pages: pa.array([page_text(p) for p in pages.to_pylist()], pa.string()), "string")(page)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", visible_text("html").alias("text"))
