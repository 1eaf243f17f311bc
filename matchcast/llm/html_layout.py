"""Render an HTML element tree as plain text, with a layout similar to a text browser's."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import zip_longest

from matchcast.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    unescape,
)

COLUMN_WIDTH = 60
NESTED_BOXES = 64
COLUMN_GAP = 2

# Default styles, from the rendering section of the HTML standard.
_UNRENDERED = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_INDENTED = frozenset({"blockquote", "dd"})
_PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
_INPUTS_WITHOUT_TEXT = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_MAX_SPAN = 1000

_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
# Maps each CSS white-space value to the characters it preserves.
_PRESERVED_WHITESPACE = {
    "normal": "",
    "nowrap": "",
    "pre-line": "\n",
    "pre": " \n",
    "pre-wrap": " \n",
    "break-spaces": " \n",
}

_COLLAPSIBLE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# Layout is trampolined: each generator yields one generator per child element, which finishes before it resumes.
_Work = Iterator["_Work"]
_Grid = list[list[tuple[int, int, list[str]]]]


def render_text(
    root: Element, column_width: int = COLUMN_WIDTH, nested_boxes: int = NESTED_BOXES
) -> str:
    """Render the visible text of a tree of any depth. See :func:`.html_text.extract_text` for the limits."""
    page = _LayoutBox(column_width, nested_boxes)
    stack = [page.fill([root])]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return "\n".join(page.lines).replace("\xa0", " ").strip("\n")


class _LayoutBox:
    """Rendered lines and inherited styles for one box, such as the page, a list item or a table cell."""

    def __init__(
        self,
        column_width: int,
        boxes_left: int,
        visible: bool = True,
        preserved: str = "",
        in_item: bool = False,
    ):
        self.column_width = column_width
        self.boxes_left = boxes_left
        self.visible = visible
        self.preserved = preserved
        self.in_item = in_item
        self.lines: list[str] = []
        self.pending: list[str] = []
        self.wants_gap = False
        # (next item number, step) inside an ordered list, otherwise None.
        self.numbering: tuple[int, int] | None = None

    def fill(self, children: list[Element | str]) -> _Work:
        yield from self._add_all(children)
        self._end_line()

    def _box(self, visible: bool, in_item: bool = False) -> _LayoutBox:
        return _LayoutBox(
            self.column_width, self.boxes_left - 1, visible, self.preserved, in_item
        )

    def _add_all(self, children: list[Element | str]) -> _Work:
        for child in children:
            if not isinstance(child, str):
                yield self._add_element(child)
            elif self.visible and self.preserved:
                # Use non-breaking spaces so that preserved whitespace is not collapsed.
                *full_lines, remainder = (
                    child.expandtabs().replace(" ", "\xa0")
                    if " " in self.preserved
                    else child
                ).split("\n")
                for line in full_lines:
                    self.pending.append(line)
                    self._end_line(forced=True)
                self.pending.append(remainder)
            elif self.visible:
                self.pending.append(child)

    def _add_element(self, element: Element) -> _Work:
        if not _is_rendered(element):
            return
        tag = element.tag
        style = element.style
        inherited = (self.visible, self.preserved)
        self.visible = _is_visible(element, self.visible)
        white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED else "inherit"
        )
        self.preserved = _PRESERVED_WHITESPACE.get(white_space, self.preserved)
        display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
        if tag == "br":
            self._end_line(forced=True)
        elif tag == "input":
            if element.attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT:
                yield from self._add_all(
                    [" ", unescape(element.attributes.get("value", "")), " "]
                )
        elif display.startswith(("inline", "contents")) and tag != "table":
            yield from self._add_all(element.children)
        else:
            needs_blank_line = tag in _BLANK_LINE_TAGS and not (
                self.in_item and tag in LISTS
            )
            self._end_block(needs_blank_line)
            yield from self._add_block(element)
            self._end_block(needs_blank_line)
        self.visible, self.preserved = inherited

    def _add_block(self, element: Element) -> _Work:
        if element.tag in LISTS:
            outer_numbering, self.numbering = self.numbering, (
                _list_start_and_step(element) if element.tag == "ol" else None
            )
            yield from self._add_all(element.children)
            self.numbering = outer_numbering
        elif element.tag == "details" and "open" not in element.attributes:
            yield from self._add_all(
                _split_children_by_tag(element, {"summary"})[0][:1]
            )
        elif self.boxes_left and element.tag == "table":
            yield from self._add_table(element)
        elif self.boxes_left and element.tag == "li":
            yield from self._add_hanging(self._marker(element), element)
        elif self.boxes_left and element.tag in _INDENTED:
            yield from self._add_hanging("  ", element)
        else:
            yield from self._add_all(element.children)

    def _marker(self, item: Element) -> str:
        if self.numbering is None:
            return "- "
        next_number, step = self.numbering
        number = _int_attribute(item, "value", next_number)
        self.numbering = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element) -> _Work:
        """Lay out the cells on a grid. Captions and other content outside cells are rendered before the table."""
        grid, next_free_row = [], defaultdict(int)
        for cells, other_children, row_visible in _rows(table, self.visible):
            yield from self._add_all(other_children)
            if cells is None:
                continue
            grid_row, column = [], 0
            for cell in cells:
                while next_free_row[column] > len(grid):
                    column += 1
                end_col = column + min(
                    max(_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN
                )
                box = self._box(row_visible)
                if (rowspan := _int_attribute(cell, "rowspan", 1)) > 1:
                    next_free_row.update(
                        dict.fromkeys(range(column, end_col), len(grid) + rowspan)
                    )
                yield box.fill([cell])
                grid_row.append((column, end_col, box.lines))
                column = end_col
            grid.append(grid_row)
        self._end_line()
        self._add_lines(_align_columns(grid, self.column_width))

    def _add_hanging(self, marker: str, element: Element) -> _Work:
        box = self._box(self.visible, in_item=element.tag == "li")
        indent = " " * len(marker)
        yield box.fill(element.children)
        self._add_lines(
            [marker + line for line in box.lines[:1]]
            + [line and indent + line for line in box.lines[1:]]
        )

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self.wants_gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.wants_gap = False

    def _end_line(self, forced: bool = False) -> None:
        line = (
            _COLLAPSIBLE.sub(" ", "".join(self.pending)).lstrip(" ").rstrip(" \xa0")
            if self.pending
            else ""
        )
        self.pending.clear()
        if line or (forced and self.lines and not self.wants_gap):
            self._add_lines([line])

    def _end_block(self, needs_blank_line: bool) -> None:
        self._end_line()
        self.wants_gap |= needs_blank_line


def _rows(
    parent: Element, visible: bool
) -> Iterator[tuple[list[Element] | None, list[Element | str], bool]]:
    """Yield ``(cells, other_children, visible)`` for each row, with headers first and footers last.

    The table and each row group also yield an entry for their other children, with ``cells`` set to ``None``.
    """
    parts, other_children = _split_children_by_tag(parent, ROW_GROUPS | {"tr"})
    yield None, other_children, visible
    for part in sorted(parts, key=lambda part: _ROW_GROUP_ORDER.get(part.tag, 0)):
        part_visible = _is_visible(part, visible)
        yield from (
            [(*_split_children_by_tag(part, CELLS), part_visible)]
            if part.tag == "tr"
            else _rows(part, part_visible)
        )


def _align_columns(grid: _Grid, column_width: int) -> list[str]:
    """Render rows of ``(start_col, end_col, lines)`` cells as column-aligned lines. ``end_col`` is exclusive."""
    width_constraints = defaultdict(list)
    for row in grid:
        for start_col, end_col, lines in row:
            width_constraints.setdefault(start_col, [])
            if lines:
                width_constraints[end_col].append(
                    (
                        start_col,
                        min(max(map(_display_width, lines)), column_width) + COLUMN_GAP,
                    )
                )
    offsets, offset = {}, 0
    for column in sorted(width_constraints):
        offsets[column] = offset = max(
            [
                offset,
                *(
                    offsets[start_col] + width
                    for start_col, width in width_constraints[column]
                ),
            ]
        )

    result = []
    for row in grid:
        for texts in zip_longest(*(lines for _, _, lines in row)):
            parts, line_width = [], 0
            for (start_col, _, _), text in zip(row, texts):
                if text:
                    parts.append(
                        " "
                        * max(
                            offsets[start_col] - line_width, COLUMN_GAP if parts else 0
                        )
                        + text
                    )
                    line_width += _display_width(parts[-1])
            result.append("".join(parts))
    return result


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _list_start_and_step(ordered_list: Element) -> tuple[int, int]:
    if "reversed" in ordered_list.attributes:
        return (
            _int_attribute(
                ordered_list,
                "start",
                len(_split_children_by_tag(ordered_list, {"li"})[0]),
            ),
            -1,
        )
    return _int_attribute(ordered_list, "start", 1), 1


def _is_visible(element: Element, parent_visible: bool) -> bool:
    return _VISIBILITY.get(element.style.get("visibility"), parent_visible)


def _is_rendered(element: Element) -> bool:
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    is_hidden = "hidden" in element.attributes or element.style.get("display") == "none"
    return not (element.tag in _UNRENDERED or is_hidden or is_closed_dialog)


def _split_children_by_tag(
    parent: Element, tags: frozenset[str] | set[str]
) -> tuple[list[Element], list[Element | str]]:
    """Split children into those that match ``tags`` and the rest, dropping matches that are not rendered."""
    matched, unmatched = [], []
    for child in parent.children:
        if isinstance(child, str) or child.tag not in tags:
            unmatched.append(child)
        elif _is_rendered(child):
            matched.append(child)
    return matched, unmatched


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
