"""Extract the visible text from HTML pages, with a layout similar to a text browser's.

Boilerplate is not filtered here: menus and footers are left for line deduplication to remove.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.frames import batched_text_udf, sanitize_text
from matchlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    TreeBuilder,
)

# Wider cells overflow their column so that the remaining rows are not padded to match.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 1000
COLUMN_GAP = 2

# Default browser rendering by tag.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
_LIST_TAGS = frozenset("dir menu ol ul".split())
_SPACED_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_INDENTED_TAGS = frozenset("blockquote dd".split())

# CSS specificity by selector prefix. Tag selectors have specificity 0, and inline styles the highest.
_SPECIFICITY = {".": 1, "#": 2}
_INLINE_SPECIFICITY = 3

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``.

    Blocks get their own lines, with blank lines around paragraphs, headings, lists and tables. List items
    get bullets or numbers, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Content hidden by browser defaults, the ``hidden`` attribute, an inline style or a single tag, class or
    id selector is omitted. Conflicting rules are resolved by ``!important``, specificity, then source order.
    Null, empty and textless pages yield an empty string, and truncated pages yield the available text.
    """
    render_udf = batched_text_udf(
        lambda batch: pa.array(map(render, batch.to_pylist()), pa.string()), "string"
    )
    return pages.withColumn("text", render_udf(sanitize_text("html")))


def render(html: str) -> str:
    """Return the visible text of one HTML page."""
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    tree = TreeBuilder(html.replace("\r\n", "\n").replace("\r", "\n"))
    return "\n".join(
        _render_lines(tree.body, _RenderContext(_parse_style_sheets(tree.style_sheets)))
    )


class _Declaration(NamedTuple):
    """A CSS declaration. If several set the same property on an element, the last in sort order applies."""

    important: bool
    specificity: int
    offset: int
    name: str
    value: str


_Rules = dict[str, list[_Declaration]]


class _RenderContext(NamedTuple):
    """Inherited rendering state. ``numbering`` holds the next item number if the current list is ordered."""

    rules: _Rules
    visible: bool = True
    verbatim: bool = False
    numbering: list[int] | None = None


class _LineBuffer:
    """Tracks the completed lines, the current line, and whether a blank line is pending before it."""

    def __init__(self):
        self.lines = []
        self._pieces = []
        self._gap = False

    def write(self, text: str, verbatim: bool) -> None:
        if verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            if any(whitespace in text for whitespace in ("  ", "\n", "\t", "\f")):
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).rstrip().replace("\xa0", " "), []
        self.add([line] if line or self.lines and not self._gap else [])

    def end_block(self, gap: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._gap |= gap

    def add(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * bool(
                self._gap and self.lines and self.lines[-1]
            ) + lines
            self._gap = False


def _render_lines(element: Element, context: _RenderContext) -> list[str]:
    buffer = _LineBuffer()
    _write_children(element, context, buffer)
    buffer.end_block()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _write_children(
    parent: Element, context: _RenderContext, buffer: _LineBuffer
) -> None:
    for child, style, child_context in _iter_rendered_children(parent, context):
        if isinstance(child, str):
            buffer.write(child if context.visible else " ", context.verbatim)
        elif child.tag == "br":
            buffer.break_line()
        elif (
            style["display"].startswith(("inline", "contents")) and child.tag != "table"
        ):
            _write_children(child, child_context, buffer)
        else:
            gap = child.tag in _SPACED_TAGS and not (
                child.tag in _LIST_TAGS and context.numbering is not None
            )
            buffer.end_block(gap)
            _write_block(child, child_context, buffer)
            buffer.end_block(gap)


def _write_block(block: Element, context: _RenderContext, buffer: _LineBuffer) -> None:
    if block.tag == "table":
        buffer.add(_render_table(block, context))
    elif block.tag == "li" or block.tag in _INDENTED_TAGS:
        marker = "* " if block.tag == "li" else "  "
        if block.tag == "li" and context.numbering:
            number = _parse_int_attribute(block, "value", context.numbering[0])
            marker, context.numbering[0] = f"{number}. ", number + 1
        lines = enumerate(_render_lines(block, context))
        buffer.add(
            [line and (" " * len(marker) if i else marker) + line for i, line in lines]
        )
    else:
        if block.tag in _LIST_TAGS:
            context = context._replace(
                numbering=(
                    [_parse_int_attribute(block, "start", 1)]
                    if block.tag == "ol"
                    else []
                )
            )
        _write_children(block, context, buffer)


def _iter_rendered_children(
    parent: Element, context: _RenderContext
) -> Iterator[tuple[Element | str, dict, _RenderContext]]:
    """Yield each child that affects layout, with its computed style and the context its children inherit."""
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    for child in parent.children:
        if is_collapsed and getattr(child, "tag", None) != "summary":
            continue
        if isinstance(child, str):
            yield child, {}, context
        elif (style := _compute_style(child, context.rules))["display"] != "none":
            child_context = context
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                child_context = child_context._replace(
                    visible=style["visibility"] == "visible"
                )
            if "white-space" in style or child.tag in _PREFORMATTED_TAGS:
                child_context = child_context._replace(
                    verbatim=style.get("white-space", "pre").startswith("pre")
                )
            yield child, style, child_context


def _compute_style(element: Element, rules: _Rules) -> dict[str, str]:
    tag, attributes = element.tag, element.attributes
    if tag in _HIDDEN_TAGS:
        return {"display": "none"}
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    style = {
        "display": (
            "none" if is_hidden else "block" if tag in _LINE_BREAKING_TAGS else "inline"
        )
    }
    declarations = (
        _parse_declarations(attributes["style"], _INLINE_SPECIFICITY)
        if "style" in attributes
        else []
    )
    if rules:
        classes = (f".{name}" for name in attributes.get("class", "").split())
        for selector in (tag, *classes, f"#{attributes.get('id', '')}"):
            declarations += rules.get(selector, ())
    for declaration in sorted(declarations):
        style[declaration.name] = declaration.value
    return style


def _parse_declarations(
    css: str, specificity: int, offset: int = 0
) -> list[_Declaration]:
    return _resolve_cascade(
        _Declaration(
            bool(match[3]), specificity, offset + match.start(), match[1], match[2]
        )
        for match in _DECLARATION.finditer(css.lower())
    )


def _resolve_cascade(declarations: Iterable[_Declaration]) -> list[_Declaration]:
    return list(
        {declaration.name: declaration for declaration in sorted(declarations)}.values()
    )


def _parse_style_sheets(sheets: list[str]) -> _Rules:
    """Return the supported declarations by selector, skipping conditional rules such as ``@media print``."""
    rules, depth, selectors = {}, 0, ""
    for match in re.finditer(
        r"([^{}]*+)([{}]|\Z)", _CSS_COMMENT.sub("", "\n".join(sheets))
    ):
        text, brace = match.groups()
        if brace == "{":
            selectors = "" if depth else text.rpartition(";")[2]
            depth = depth + 1
            continue
        if depth == 1 and (declarations := _parse_declarations(text, 0, match.start())):
            for selector in map(str.strip, selectors.split(",")):
                specificity = _SPECIFICITY.get(selector[:1], 0)
                key = selector if specificity else selector.lower()
                with_specificity = [
                    declaration._replace(specificity=specificity)
                    for declaration in declarations
                ]
                rules[key] = _resolve_cascade(rules.get(key, []) + with_specificity)
        depth = max(0, depth - 1)
    return rules


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]
    alignment: str


def _render_table(table: Element, context: _RenderContext) -> list[str]:
    """Render the caption and any other content outside cells, followed by the rows with aligned columns."""
    non_cell_content, rows = Element("div"), []
    _collect_rows(table, context, rows, non_cell_content, {})
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.end - cell.first
    )
    widths = [0] * max((cell.end for cell in cells), default=0)
    for cell in cells:
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[cell.end - 1] += max(
            0, required_width - sum(widths[cell.first : cell.end])
        )
    offsets = [0, *accumulate(widths)]
    lines = _render_lines(non_cell_content, context)
    for row in rows:
        row_lines = [
            [] for _ in range(max((len(cell.lines) for cell in row), default=0))
        ]
        line_ends = [-COLUMN_GAP] * len(row_lines)
        for cell in row:
            for i, text in enumerate(cell.lines):
                padding = max(
                    0,
                    offsets[cell.end]
                    - offsets[cell.first]
                    - COLUMN_GAP
                    - _display_width(text),
                )
                start = offsets[cell.first] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.alignment, 0)
                start = max(start, line_ends[i] + COLUMN_GAP)
                row_lines[i] += [" " * (start - max(0, line_ends[i])), text]
                line_ends[i] = start + _display_width(text)
        lines += ["".join(fragments).rstrip() for fragments in row_lines]
    return lines


def _collect_rows(
    parent: Element,
    context: _RenderContext,
    rows: list[list[_Cell]],
    non_cell_content: Element,
    rowspan_ends: dict[int, int],
) -> None:
    """Collect the cells of a table, row group or row, skipping columns occupied by an earlier ``rowspan``."""
    column = 0
    for child, style, child_context in _iter_rendered_children(parent, context):
        tag = getattr(child, "tag", None)
        if tag in ROW_GROUP_TAGS:
            _collect_rows(child, child_context, rows, non_cell_content, {})
        elif tag == "tr":
            rows.append([])
            _collect_rows(child, child_context, rows, non_cell_content, rowspan_ends)
        elif tag in CELL_TAGS and parent.tag == "tr":
            while rowspan_ends.get(column, 0) > len(rows):
                column += 1
            end = column + min(
                max(_parse_int_attribute(child, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            if (rowspan := _parse_int_attribute(child, "rowspan", 1)) > 1:
                rowspan_ends.update(
                    dict.fromkeys(range(column, end), len(rows) + rowspan)
                )
            if lines := _render_lines(child, child_context):
                alignment = style.get(
                    "text-align", child.attributes.get("align", "").lower()
                )
                rows[-1].append(_Cell(column, end, lines, alignment))
            column = end
        elif context.visible:
            non_cell_content.children.append(child)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )
