"""Extract visible text from HTML with text-browser layout: separated blocks, list markers and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.corpus import map_texts
from caseflow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    build_tree,
)

# Elements surrounded by blank lines, and elements surrounded only by line breaks.
BLANK_LINE_TAGS = HEADING_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre"}
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}
INDENTED_TAGS = frozenset({"blockquote", "dd"})

INDENT, BULLET, CELL_GAP = "  ", "* ", 2

# Limits on table padding. Wider cells and additional columns are rendered in full, but not aligned.
MAX_COLUMN_WIDTH = 80
MAX_COLUMNS = 64

COLLAPSIBLE_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
LINE_END = re.compile(r"\r\n?|\n")
LEADING_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``title`` (null if missing) and all the visible ``text`` of its ``html``.

    Navigation and footers are visible, so they are kept. Any string is accepted as HTML; a null or empty page yields
    an empty string. This is a narrow transformation and requires no shuffle.
    """
    page = map_texts("html", _render_pages, "title string, text string").alias("page")
    return pages.select("page_id", page).select("page_id", "page.*")


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    tree = build_tree(html)
    return tree.title, "\n".join(_render_lines(tree.root, in_list=False))


def _render_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(render, pages.to_pylist()),
        pa.struct({"title": pa.string(), "text": pa.string()}),
    )


class _LineBuffer:
    """Accumulates text into lines. Breaks are deferred until more text arrives, so consecutive ones collapse."""

    def __init__(self, in_list: bool) -> None:
        self.in_list = in_list
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._blank_wanted = False

    def add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, element.preformatted)
            else:
                self._add_element(child)

    def end_line(self, blank: bool = False) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(), []
        self._add_lines([line] if line else [])
        self._blank_wanted |= blank

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (
                self._blank_wanted and bool(self.lines) and bool(self.lines[-1])
            ) + lines
            self._blank_wanted = False

    def _add_block(self, lines: list[str], spaced: bool) -> None:
        self.end_line(spaced)
        self._add_lines(lines)
        self.end_line(spaced)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = LINE_END.split(text)
            for line in complete_lines:
                if self._pieces or line.strip():
                    self._pieces.append(line)
                    self.end_line()
                elif self.lines and not self._blank_wanted:
                    self.lines.append("")
        else:
            text = COLLAPSIBLE_SPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            self.end_line(blank=not self._pieces)
        elif tag == "table":
            self._add_block(_render_table(element), spaced=True)
        elif tag in LIST_TAGS:
            self._add_block(_render_list(element), spaced=not self.in_list)
        elif tag == "li":
            marker = BULLET if element.number is None else f"{element.number}. "
            self._add_block(
                _apply_hanging_indent(marker, _render_lines(element, in_list=True)),
                spaced=False,
            )
        elif tag in INDENTED_TAGS:
            self._add_block(
                _apply_hanging_indent(INDENT, _render_lines(element, self.in_list)),
                tag in BLANK_LINE_TAGS,
            )
        elif tag in LINE_BREAK_TAGS:
            self.end_line(tag in BLANK_LINE_TAGS)
            self.add_children(element)
            self.end_line(tag in BLANK_LINE_TAGS)
        else:
            self.add_children(element)


def _render_lines(element: Element, in_list: bool) -> list[str]:
    buffer = _LineBuffer(in_list)
    buffer.add_children(element)
    buffer.end_line()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _render_list(element: Element) -> list[str]:
    if element.tag == "ol":
        items = [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "li"
        ]
        step = -1 if "reversed" in element.attributes else 1
        number = _number(element, "start", 1 if step > 0 else len(items))
        for item in items:
            item.number = _number(item, "value", number)
            number = item.number + step
    return _render_lines(element, in_list=True)


def _render_table(table: Element) -> list[str]:
    """Render the caption and other non-cell content first, as browsers do, followed by the aligned rows."""
    non_cell_content = Element("div", {})
    rows = list(_layout_cells(_rows(table, non_cell_content)))
    widths = [0] * MAX_COLUMNS
    for column, span, lines in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell[1]
    ):
        if column < MAX_COLUMNS and lines:
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + CELL_GAP
            )
            widths[column + span - 1] += max(
                0, required_width - sum(widths[column : column + span])
            )
    column_offsets = [0, *accumulate(widths)]

    result = _render_lines(non_cell_content, in_list=False)
    for row in rows:
        height = max((len(lines) for _, _, lines in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, _, lines in row:
            for index, line in enumerate(lines):
                padding = max(
                    column_offsets[column] - line_widths[index],
                    CELL_GAP if line_widths[index] else 0,
                )
                line_parts[index].append(" " * padding + line)
                line_widths[index] += padding + _display_width(line)
        result += ["".join(line).rstrip() for line in line_parts]
    return result


def _rows(element: Element, non_cell_content: Element) -> list[list[Element]]:
    """Return the cells of each row under ``element``, with header rows first and footer rows last."""
    groups: dict[str, list[list[Element]]] = {"thead": [], "tbody": [], "tfoot": []}
    cells = []
    for child in element.children:
        tag = child.tag if isinstance(child, Element) else None
        if tag in CELL_TAGS:
            cells.append(child)
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            groups[tag if tag in groups else "tbody"] += _rows(child, non_cell_content)
        else:
            non_cell_content.children.append(child)
    return [
        row for rows in ([cells] if cells else [], *groups.values()) for row in rows
    ]


def _layout_cells(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, column span, rendered lines) tuples."""
    next_free_row = [0] * MAX_COLUMNS
    for row_index, cells in enumerate(rows):
        column, row_layout = 0, []
        for cell in cells:
            while column < MAX_COLUMNS and next_free_row[column] > row_index:
                column += 1
            span = min(max(_number(cell, "colspan", 1), 1), MAX_COLUMNS - column)
            next_free_row[column : column + span] = [
                row_index + _number(cell, "rowspan", 1)
            ] * span
            row_layout.append((column, span, _render_lines(cell, in_list=False)))
            column += span
        yield row_layout


def _number(element: Element, attribute: str, default: int) -> int:
    match = LEADING_NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
