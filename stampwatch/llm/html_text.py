"""Extract visible text from web pages, preserving paragraph, list and table layout."""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stampwatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from stampwatch.llm.tasks import make_text_udf

# Blocks surrounded by blank lines, and elements whose whitespace is preserved.
BLANK_LINE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
}
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}

INDENTS = {"blockquote": "> ", "dd": "  "}
COLUMN_SEPARATOR = " | "

# Cap cell padding and the last column a span can reach, to bound output size relative to the input.
MAX_PADDED_WIDTH = 80
MAX_COLSPAN = 64

WHITE_SPACE = re.compile(r"[ \t\n\f]+")


def extract_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with each page's text from `render`, without a shuffle. Null HTML yields ""."""
    return pages.withColumn(
        output, make_text_udf(pages.sparkSession, _render_all, "string")(html)
    )


def render(html: str) -> str:
    """Render all visible content as plain text, including navigation and footers.

    Blocks start on a new line; paragraphs, headings, lists and tables are separated by blank lines.
    List items are prefixed with "- " or their number, and blockquotes with "> ". Table cells are
    padded into aligned columns. A table containing another table is treated as page layout, and its
    cells are rendered as blocks. Whitespace is collapsed outside `pre`. Scripts, styles, titles and
    comments are omitted, as are elements hidden by an attribute, an inline style or a plain
    selector in an embedded stylesheet. Malformed markup never raises.
    """
    return "\n".join(_Flow().add_children(parse(html)).lines())


def _render_all(pages: list[str]) -> pa.Array:
    return pa.array(map(render, pages), pa.string())


class _Flow:
    """Accumulates rendered lines of text in document order."""

    def __init__(self, in_list: bool = False):
        self._lines: list[str] = []
        self._words: list[str] = []
        self._gap = False
        self._in_list = in_list
        self._next_number: int | None = None

    def lines(self) -> list[str]:
        self._end_line()
        return self._lines

    def add_children(self, parent: Element) -> "_Flow":
        for child in parent.children:
            self._add(child)
        return self

    def _add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._words.append(node)
        elif node.tag == "br":
            self._gap = not self._end_line()
        elif node.tag in BLOCK_TAGS or node.tag in ("option", "textarea"):
            needs_blank_line = node.tag in BLANK_LINE_TAGS or (
                node.tag in LIST_TAGS and not self._in_list
            )
            self._end_line()
            self._gap |= needs_blank_line
            self._add_block(node)
            self._end_line()
            self._gap |= needs_blank_line
        else:
            self.add_children(node)

    def _add_block(self, block: Element) -> None:
        if block.tag in PREFORMATTED_TAGS:
            text = "".join(_iter_preformatted_text(block)).lstrip("\n").rstrip()
            self._emit(text.split("\n") if text else [])
        elif block.tag in LIST_TAGS:
            outer_number = self._next_number
            self._next_number = (
                _get_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            self.add_children(block)
            self._next_number = outer_number
        elif block.tag == "li":
            marker = "- "
            if self._next_number is not None:
                number = _get_int_attribute(block, "value", self._next_number)
                marker, self._next_number = f"{number}. ", number + 1
            lines = _Flow(in_list=True).add_children(block).lines()
            self._emit(_indent_lines(lines, marker, " " * len(marker)))
        elif block.tag in INDENTS:
            indent = INDENTS[block.tag]
            self._emit(
                _indent_lines(_Flow().add_children(block).lines(), indent, indent)
            )
        elif block.tag == "table" and not _has_table(block):
            self._emit(_format_aligned_rows(self._rows(block)))
        else:
            self.add_children(block)

    def _rows(self, element: Element) -> list[list[Element]]:
        """Return cells by row. Like a browser, emit captions and non-cell content before the table."""
        rows = [[]] if element.tag == "tr" else []
        for child in element.children:
            tag = "" if isinstance(child, str) else child.tag
            if tag in CELL_TAGS and element.tag == "tr":
                rows[0].append(child)
            elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
                rows += self._rows(child)
            else:
                self._add(child)
        self._end_line()
        return rows

    def _end_line(self) -> bool:
        """Flush the buffered text as a line and return whether it was non-empty."""
        line = "".join(self._words)
        self._words.clear()
        if "  " in line or not line.isprintable():
            line = WHITE_SPACE.sub(" ", line).replace("\xa0", " ")
        if line := line.strip():
            self._emit([line])
        return bool(line)

    def _emit(self, lines: list[str]) -> None:
        if lines:
            self._lines += ["", *lines] if self._gap and self._lines else lines
            self._gap = False


def _iter_preformatted_text(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str):
            yield child
        else:
            yield from _iter_preformatted_text(child)
            yield "\n" if child.tag == "br" or child.tag in BLOCK_TAGS else ""


def _has_table(element: Element) -> bool:
    child_elements = (child for child in element.children if isinstance(child, Element))
    return any(child.tag == "table" or _has_table(child) for child in child_elements)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _indent_lines(
    lines: list[str], initial_indent: str, subsequent_indent: str
) -> list[str]:
    return [
        ((subsequent_indent if i else initial_indent) + line).rstrip()
        for i, line in enumerate(lines)
    ]


def _layout_table_cells(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, exclusive end column, rendered lines)."""
    occupied_until: dict[int, int] = {}
    for row_idx, cells in enumerate(rows):
        row_layout, column = [], 0
        for cell in cells:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            end = max(
                min(column + _get_int_attribute(cell, "colspan", 1), MAX_COLSPAN),
                column + 1,
            )
            spanned_columns = range(column, min(end, MAX_COLSPAN))
            occupied_until.update(
                dict.fromkeys(
                    spanned_columns, row_idx + _get_int_attribute(cell, "rowspan", 1)
                )
            )
            row_layout.append((column, end, _Flow().add_children(cell).lines()))
            column = end
        yield row_layout


def _format_aligned_rows(rows: list[list[Element]]) -> list[str]:
    """Format each row as one line with aligned columns, joining multi-line cells with spaces."""
    grid = [
        [(a, b, " ".join(filter(None, lines))) for a, b, lines in row]
        for row in _layout_table_cells(rows)
    ]
    cells = sorted(
        (end, column, _display_width(text)) for row in grid for column, end, text in row
    )
    offsets = [0]
    for end, column, width in cells:
        while len(offsets) <= end:
            offsets.append(offsets[-1] + len(COLUMN_SEPARATOR))
        min_offset = (
            offsets[column] + min(width, MAX_PADDED_WIDTH) + len(COLUMN_SEPARATOR)
        )
        offsets[end] = max(offsets[end], min_offset)
    lines = []
    for row in grid:
        padded_cells, next_column = [], 0
        for column, end, text in row:
            empty_cells = [
                (skipped, skipped + 1, "") for skipped in range(next_column, column)
            ]
            for span_start, span_end, content in [*empty_cells, (column, end, text)]:
                cell_width = (
                    offsets[span_end] - offsets[span_start] - len(COLUMN_SEPARATOR)
                )
                padded_cells.append(
                    content + " " * (cell_width - _display_width(content))
                )
            next_column = end
        if any(text for _, _, text in row):
            lines.append(COLUMN_SEPARATOR.join(padded_cells).rstrip())
    return lines


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_chars
    )
