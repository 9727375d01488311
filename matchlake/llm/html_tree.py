"""Lenient HTML parser that builds an element tree from real-world pages, inferring omitted tags."""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 128

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li listing main menu nav ol p pre search section summary table ul
    xmp""".split()
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_BOUNDARIES = CELL_TAGS | {"caption", "object", "table", "template"}
_ITEM_SCOPE_BOUNDARIES = _SCOPE_BOUNDARIES | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE_BOUNDARIES),
    "a": ({"a"}, _SCOPE_BOUNDARIES | BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_BOUNDARIES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}

_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and its child text nodes and elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class TreeBuilder:
    """Parses a page into ``body`` and collects its ``style_sheets``. Never raises on malformed markup."""

    def __init__(self, html: str):
        self.body, self.style_sheets = Element("body"), []
        self._open, pos = [self.body], 0
        while match := _MARKUP.search(html, pos):
            self._add_text(html[pos : match.start()])
            tag = (match["tag"] or "").lower()
            pos = match.end()
            # No need to track the head: its elements are not rendered, and any other content starts the body.
            if tag in ("", "html", "head", "body"):
                continue
            if match["end"]:
                self._end(tag)
                continue
            self._start(tag, match["rest"])
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                pos = self._read_raw_text(html, pos, tag)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text))

    def _read_raw_text(self, html: str, start: int, tag: str) -> int:
        end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, start)
        text = html[start : end_tag.start() if end_tag else None]
        if tag == "style" and self._open[-1].attributes.get("media", "") in (
            "",
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        self._open[-1].children.append(
            _decode_entities(text) if tag == "textarea" else text
        )
        return start + len(text)

    def _start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_BOUNDARIES)
        if (
            tag in HEADING_TAGS
            and self._open[-1].tag in HEADING_TAGS
            or len(self._open) > MAX_DEPTH
        ):
            self._open.pop()
        attrs = reversed(_ATTRIBUTE.findall(raw_attrs)) if raw_attrs else ()
        element = Element(
            tag,
            {name.lower(): _decode_entities("".join(value)) for name, *value in attrs},
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and self._find({"math", "svg"}, BLOCK_TAGS)
        ):
            self._open.pop()

    def _make_room_in_table(self, tag: str) -> bool:
        """Close open elements up to a valid table parent for ``tag``, and return whether one was found.

        A cell outside a row gets an implicit ``tr``.
        """
        parents = {"table"} | (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else set()
        )
        depth = self._find(parents, {"template"})
        if depth:
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._start("tr")
        return bool(depth)

    def _end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find({"p"}, _SCOPE_BOUNDARIES):
            self._start(tag)
        if tag in TABLE_PART_TAGS or tag in ("table", "template"):
            self._close({tag}, () if tag == "template" else {"table", "template"})
        elif tag in BLOCK_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_BOUNDARIES
            )
        elif depth := self._find({tag}, _SCOPE_BOUNDARIES):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Close an inline element.

        An unclosed child block moves up to the parent, with its content wrapped in a copy of the inline element.
        """
        inline, *descendants = self._open[depth:]
        del self._open[depth:]
        if (
            descendants
            and descendants[0].tag in BLOCK_TAGS
            and descendants[0].tag != "table"
        ):
            block = inline.children.pop()
            block.children = [Element(inline.tag, inline.attributes, block.children)]
            self._open[-1].children.append(block)
            self._open.append(block)

    def _find(self, tags: Container[str], boundaries: Container[str]) -> int:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundaries:
                break
        return 0

    def _close(self, tags: Container[str], boundaries: Container[str]) -> None:
        if depth := self._find(tags, boundaries):
            del self._open[depth:]


def _decode_entities(text: str) -> str:
    # Truncate numeric character references: Python rejects integers with thousands of digits, and eight
    # digits are already outside the Unicode range.
    return unescape(_OVERLONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text
