"""A small element tree over Python's ``html.parser``, for per-page walks on executors.

Only what the shop layouts need: first/all descendant lookups by tag and class
tokens, direct children, and a node's text. Tree building follows the plain
tokenizer without HTML5 repair: void elements close at once, an end tag
closes the nearest open element of its name (and everything opened inside
it), a stray end tag is ignored, and whatever is still open at the end of a
truncated page closes there.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
})

# Elements whose text is code, not content: left out of an enclosing node's text.
CODE_TAGS = frozenset({"script", "style", "template"})


# Elements whose content the tokenizer reads in a mode of its own.
RAW_TAGS = frozenset({
    "script", "style", "textarea", "title", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext",
})

# The usual forms of tags: at most one attribute, in double quotes and without entities.
PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)(?: ([a-z][a-z-]*)="([^"&]*)")?>')
PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")


class Node:
    """An element. It doesn't know its parent, so that a page's tree is freed as soon as its walk ends."""

    __slots__ = ("tag", "class_attr", "children", "elements")

    def __init__(self, tag: str, class_attr: str | None):
        self.tag = tag
        self.class_attr = class_attr
        self.children: list = []
        self.elements: list[Node] = []

    # -- lookups
    def _matching(self, tag: str | None, cls: str | None, exact_class: str | None):
        stack = self.elements[::-1]
        while stack:
            node = stack.pop()
            if (
                (tag is None or node.tag == tag)
                and (cls is None or (node.class_attr is not None and cls in node.class_attr.split()))
                and (exact_class is None or node.class_attr == exact_class)
            ):
                yield node
            if node.elements:
                stack += node.elements[::-1]

    def find(self, tag: str | None = None, cls: str | None = None, exact_class: str | None = None) -> "Node | None":
        """First descendant in document order with this tag and class token."""
        return next(self._matching(tag, cls, exact_class), None)

    def find_all(self, tag: str | None = None, cls: str | None = None, exact_class: str | None = None) -> list["Node"]:
        """All descendants in document order with this tag and class token."""
        return list(self._matching(tag, cls, exact_class))

    def child_elements(self, tag: str) -> list["Node"]:
        """Direct children with this tag."""
        return [c for c in self.elements if c.tag == tag]

    @property
    def text(self) -> str:
        """All descendant text, entities decoded, nothing stripped; code blocks left out."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in CODE_TAGS or self.tag in CODE_TAGS:
                stack.extend(reversed(item.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", None)
        self.stack = [self.root]
        self.open_count: dict[str, int] = {}

    # Most tags have a plain form, which one match reads. All others are left to the standard tokenizer.
    def parse_starttag(self, i):
        plain = PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in RAW_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], [(plain[2], plain[3])] if plain[2] else [])
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i, j):
        """Lines aren't counted: no one asks for positions."""
        return j

    def handle_starttag(self, tag, attrs):
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v or ""
                break
        parent = self.stack[-1]
        node = Node(tag, cls)
        parent.children.append(node)
        parent.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            node = self.stack.pop()
            self.open_count[node.tag] -= 1
            if node.tag == tag:
                break

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """The element tree of one page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def text_of(node: Node | None) -> str | None:
    return None if node is None else node.text
