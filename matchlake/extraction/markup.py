"""HTML parsing and element lookup for a single page, used per row by ``selectors.extract``."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from html import unescape

# HTML elements that cannot have child nodes.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
WHOLE_PAGE = -1

_MARKUP = re.compile(
    r"""<(?:
        (((?i:script|style))(?=[\s/>]) | /?[A-Za-z][^\s/>]*+)      # a tag's name,
        ([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>        # its attributes,
        (?(2).*?(?=</(?i:\2)[\s/>]|\Z))                            # and all of a script or style;
      | !--.*?(?:-->|\Z)                                           # or a comment;
      | [!?/A-Za-z][^>]*+>?                                        # or a declaration or cut-off tag
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Numeric entities this long are not valid code points, and decoding thousands of digits would raise.
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")


@dataclass(frozen=True, eq=False)
class Selector:
    """A selector for HTML elements that meet all of the given conditions.

    ``css_class`` must be one of the element's classes, and ``class_pattern`` is a regex searched for in
    the full class attribute. ``attributes`` maps names to required values, or to ``None`` for any value.
    ``inside`` must match an ancestor.
    """

    tag: str | None = None
    css_class: str | None = None
    class_pattern: str | None = None
    attributes: Mapping[str, str | None] = field(default_factory=dict)
    inside: "Selector | None" = None

    def accepts(self, attrs: Mapping[str, str]) -> bool:
        """Return whether an element's ``attrs`` satisfy the attribute and class conditions."""
        for name, value in self.attributes.items():
            if name not in attrs or value not in (None, attrs[name]):
                return False
        if "class" not in attrs:
            return not (self.css_class or self.class_pattern)
        if self.css_class and self.css_class not in attrs["class"].split():
            return False
        return not self.class_pattern or bool(
            re.search(self.class_pattern, attrs["class"])
        )


class Page:
    """An HTML page as a flat sequence of tags and text nodes. Elements are identified by start tag index.

    An end tag closes the nearest open element with the same name and all its descendants. Unmatched end
    tags are ignored, and unclosed elements extend to the end of the page. Malformed input never raises.
    """

    def __init__(self, html: str | None):
        tokens = _MARKUP.split(
            _OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html or "")
        )
        self._texts = tokens[::4]
        self._names = tokens[1::4]
        self._raw_attributes = tokens[3::4]
        self._ends = [len(self._names)] * (len(self._names) + 1)
        self._by_tag = defaultdict(list)
        self._parsed_attributes, self._matches = {}, {}
        open_tags, open_counts = [], defaultdict(int)
        for at, name in enumerate(self._names):
            if name is None:
                continue
            name = name.lower()
            if name[0] != "/":
                self._by_tag[name].append(at)
                if name in VOID_ELEMENTS or _is_self_closing(self._raw_attributes[at]):
                    self._ends[at] = at
                else:
                    open_tags.append((name, at))
                    open_counts[name] += 1
            elif open_counts[name := name[1:]]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag, start = open_tags.pop()
                    open_counts[closed_tag] -= 1
                    self._ends[start] = at

    def find(self, selector: Selector, within: int = WHOLE_PAGE) -> list[int]:
        """Return the descendants of ``within`` that match ``selector``, in document order."""
        if selector not in self._matches:
            self._matches[selector] = self._search(selector)
        matches = self._matches[selector]
        return matches[
            bisect_left(matches, within + 1) : bisect_left(matches, self._ends[within])
        ]

    def tag(self, at: int) -> str:
        """Return an element's lowercase tag name."""
        return self._names[at].lower()

    def attributes(self, at: int) -> dict[str, str]:
        """Return an element's attributes, with lowercase names and unescaped values."""
        raw_attrs = self._raw_attributes[at]
        if raw_attrs not in self._parsed_attributes:
            self._parsed_attributes[raw_attrs] = {
                name.lower(): unescape(double_quoted or single_quoted or unquoted)
                for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                    raw_attrs
                )
            }
        return self._parsed_attributes[raw_attrs]

    def text(self, at: int) -> str:
        """Return an element's text nodes, each unescaped and stripped, joined without a separator."""
        nodes = self._texts[at + 1 : self._ends[at] + 1]
        return "".join([unescape(node).strip() for node in nodes if node])

    def is_blank(self) -> bool:
        """Return whether the page has no text other than whitespace."""
        return not any(unescape(node).strip() for node in self._texts if node)

    def leading_text(self, at: int) -> str | None:
        """Return an element's first child node, stripped, or ``None`` if it is not a text node."""
        node = self._texts[at + 1] if self._ends[at] > at else ""
        return unescape(node).strip() if node else None

    def _search(self, selector: Selector) -> list[int]:
        if selector.tag:
            candidates = self._by_tag.get(selector.tag.lower(), [])
        else:
            candidates = sorted(at for starts in self._by_tag.values() for at in starts)
        if selector.inside and candidates:
            descendants, end = [], 0
            for ancestor in self.find(selector.inside):
                start = bisect_left(candidates, ancestor + 1, end)
                end = bisect_left(candidates, self._ends[ancestor], start)
                descendants += candidates[start:end]
            candidates = descendants
        raw_attrs = self._raw_attributes
        element_by_attrs = {raw_attrs[at]: at for at in candidates}
        matching_attrs = {
            attrs
            for attrs, at in element_by_attrs.items()
            if selector.accepts(self.attributes(at))
        }
        return [at for at in candidates if raw_attrs[at] in matching_attrs]


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes == "/" or raw_attributes.endswith(('"/', "'/", " /"))
