"""A simple, unoptimised DOM built on ``html.parser``, used as the reference in extraction tests."""

from html.parser import HTMLParser

from matchlake.extraction.markup import VOID_ELEMENTS


class Node:
    def __init__(self, tag=None, attrs=()):
        self.tag = tag
        self.attrs = {name: value or "" for name, value in attrs}
        self.children = []

    @property
    def text(self) -> str:
        return "".join(
            child.strip() if isinstance(child, str) else child.text
            for child in self.children
        )

    @property
    def src(self) -> str | None:
        image = self.one("img")
        return image.attrs.get("src") if image else None

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, selector: str) -> list["Node"]:
        """Return descendants matching a space-separated chain of selectors like ``div.class`` or ``a@testid``."""
        first, _, rest = selector.partition(" ")
        matched_nodes = [node for node in self.descendants() if node.matches(first)]
        if not rest:
            return matched_nodes
        return list(
            dict.fromkeys(
                descendant for node in matched_nodes for descendant in node.all(rest)
            )
        )

    def one(self, selector: str) -> "Node | None":
        return next(iter(self.all(selector)), None)

    def texts(self, selector: str) -> list[str]:
        return [node.text for node in self.all(selector)]

    def text_of(self, selector: str) -> str | None:
        return next(iter(self.texts(selector)), None)

    def matches(self, selector: str) -> bool:
        if "@" in selector:
            return [self.tag, self.attrs.get("data-testid")] == selector.split("@")
        tag, _, class_name = selector.partition(".")
        return self.tag == tag and (
            not class_name or class_name in self.attrs.get("class", "").split()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    # Escape a bare "<", which would make HTMLParser split the text node in three.
    builder.feed((html or "").replace("< ", "&lt; "))
    builder.close()
    return builder.open[0]
