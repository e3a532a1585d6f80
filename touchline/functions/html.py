"""A small HTML tree and the selector steps the page extractors need.

Runs inside Python workers, one page at a time. It tolerates the markup real pages carry:
unclosed ``<br>``, stray end tags, implied ``</td>``/``</tr>`` and tables nested in cells.

Well-formed markup is cut at every ``<``, and tags that are written alike are read once, which takes a
small part of the time of the standard library's ``html.parser``.
A page with anything that this does not cover goes through ``html.parser`` as a whole; both ways give
the same tree.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset(("script", "style"))
# Opening one of these closes an open element of the same group inside the same table.
_TABLE_SCOPE = frozenset(("table", "tbody", "thead", "tfoot"))
_ROW_SCOPE = frozenset(("tr",)) | _TABLE_SCOPE
_CLOSES = {
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), _ROW_SCOPE)),
    "tr": (frozenset(("tr",)), _TABLE_SCOPE),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(("tbody", "thead", "tfoot")), frozenset(("table",)))),
}

_SPACE = r"[ \t\n\r\f]"
_ATTRIBUTES = rf"""((?:{_SPACE}+[a-zA-Z_:@][^\s/=<>"']*(?:="[^"]*"|='[^']*'|=[^\s"'/=<>]+(?=[\s>]))?)*){_SPACE}*"""
_END_TAG = re.compile(r"/([a-zA-Z][a-zA-Z0-9-]*)>")
_START_TAG = re.compile(rf"(?!(?:script|style)\b)([a-z][a-z0-9-]*){_ATTRIBUTES}(/?)>")
# What may hold "<" or ">" inside: a start tag; a hidden element, its attributes. Or what gives no element.
_LONG_PIECE = re.compile(
    rf"({_START_TAG.pattern})"
    rf"|(script|style){_ATTRIBUTES}>[^<]*(?:<(?!/)[^<]*)*</\5>"
    r"|!--(?!-?>)[^-]*(?:-[^-]+)*-->|!(?:DOCTYPE|doctype)[^<>]*>")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:="([^"]*)"|='([^']*)'|=([^\s"']+))?""")
# Whether markup inside these counts as text differs between versions of html.parser.
_TEXT_ONLY = frozenset("iframe noembed noframes noscript plaintext textarea title xmp".split())


def _read_attributes(markup: str) -> dict[str, str]:
    found = {name.lower(): double or single or bare for name, double, single, bare in _ATTRIBUTE.findall(markup)}
    return {name: unescape(value) for name, value in found.items()} if "&" in markup else found


class StartTag:
    """A start tag as written. ``attrs`` may be given as the markup between its name and ``>``, which is
    read when needed."""

    __slots__ = ("name", "markup", "closed", "simple", "_attrs", "_classes")

    def __init__(self, name: str, attrs: "dict[str, str] | str", closed: bool = False):
        self.name = name
        # Whether the element ends here, without an end tag.
        self.closed = closed or name in VOID_TAGS
        # Whether it only opens an element, whatever is open and comes next.
        self.simple = not self.closed and name not in _CLOSES and name not in _TEXT_ONLY
        if isinstance(attrs, str) and "&" in attrs:
            attrs = _read_attributes(attrs)
        # Holds every attribute value as it reads, so that most elements can be passed over by one look.
        if isinstance(attrs, str):
            self.markup, self._attrs = attrs, None
        else:
            self.markup, self._attrs = " ".join(attrs.values()), attrs
        self._classes = None

    @property
    def attrs(self) -> dict[str, str]:
        if self._attrs is None:
            self._attrs = _read_attributes(self.markup)
        return self._attrs

    @property
    def classes(self) -> frozenset:
        if self._classes is None:
            self._classes = frozenset((self.attrs.get("class") or "").split())
        return self._classes


class _KnownTags(dict):
    """What the markup between ``<`` and ``>`` says, read once while it is remembered: a start tag, the name
    that an end tag closes, or None for anything else."""

    MOST = 5_000
    LONGEST = 500

    def __missing__(self, markup: str) -> "StartTag | str | None":
        whole = markup + ">"
        if end := _END_TAG.fullmatch(whole):
            read = end[1].lower()
        elif start := _START_TAG.fullmatch(whole):
            read = StartTag(start[1], start[2], bool(start[3]))
        else:
            return None
        if len(self) >= self.MOST:
            self.clear()
        if len(markup) <= self.LONGEST:
            self[markup] = read
        return read

    def __reduce__(self):
        # Other processes start with nothing remembered.
        return _KnownTags, ()


_KNOWN_TAGS = _KnownTags()


class Node:
    """An element."""

    __slots__ = ("tag", "start", "markup", "children", "_page", "_at", "_end")

    def __init__(self, start: StartTag, page: "list[Node]"):
        self.tag = start.name
        self.start = start
        self.markup = start.markup
        self.children: list["Node | str"] = []
        # All elements of the page in document order; those from _at + 1 to _end - 1 are inside this one.
        self._page = page
        self._at = at = len(page)
        self._end = at + 1
        page.append(self)

    @property
    def attrs(self) -> dict[str, str]:
        return self.start.attrs

    @property
    def classes(self) -> frozenset:
        return self.start.classes

    def text(self) -> str:
        """Visible text: all descendant text outside script and style, trimmed."""
        if len(self.children) == 1 and self.tag not in HIDDEN_TAGS:
            only = self.children[0]
            return only.strip() if isinstance(only, str) else only.text()
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in HIDDEN_TAGS:
                stack.extend(reversed(item.children))
        return "".join(parts).strip()

    def elements(self) -> "list[Node]":
        """Descendant elements in document order (the node itself excluded)."""
        return self._page[self._at + 1:self._end]

    def child_elements(self, tag: str):
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def find_all(self, tag: str | None = None, cls: str | None = None,
                 attr: tuple[str, str] | None = None) -> list["Node"]:
        value = cls or (attr[1] if attr else "")
        return [n for n in self._page[self._at + 1:self._end] if value in n.markup and matches(n, tag, cls, attr)]

    def find(self, tag: str | None = None, cls: str | None = None,
             attr: tuple[str, str] | None = None) -> "Node | None":
        value = cls or (attr[1] if attr else "")
        page = self._page
        for at in range(self._at + 1, self._end):
            if value in page[at].markup and matches(page[at], tag, cls, attr):
                return page[at]
        return None

    def discard(self) -> None:
        """Let go of the page, whose elements refer to each other, without waiting for the garbage collector."""
        self._page.clear()


def matches(node: Node, tag: str | None, cls: str | None, attr: tuple[str, str] | None) -> bool:
    if tag is not None and node.tag != tag:
        return False
    if cls is not None and cls not in node.start.classes:
        return False
    if attr is not None and node.start.attrs.get(attr[0]) != attr[1]:
        return False
    return True


class _Tree:
    """The open elements of a page while its tags are read."""

    def __init__(self):
        self.page: list[Node] = []
        self.root = Node(StartTag("#document", {}), self.page)
        self.stack = [self.root]

    def close_from(self, i: int) -> None:
        """Close the open elements from the ``i``-th on."""
        for node in self.stack[i:]:
            node._end = len(self.page)
        del self.stack[i:]

    def open(self, start: StartTag) -> None:
        if start.closed:
            self.add(start)
            return
        if start.name in _CLOSES:
            tags, scope = _CLOSES[start.name]
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag in tags:
                    self.close_from(i)
                    break
                if self.stack[i].tag in scope:
                    break
        self.stack.append(self.add(start))

    def add(self, start: StartTag) -> Node:
        node = Node(start, self.page)
        self.stack[-1].children.append(node)
        return node

    def close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close_from(i)
                return
        # An end tag with no open element is ignored, as browsers do.

    def finish(self) -> Node:
        self.close_from(0)
        return self.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = _Tree()

    def handle_starttag(self, tag, attrs, closed=False):
        self.tree.open(StartTag(tag, {k: (v if v is not None else "") for k, v in attrs}, closed))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, closed=True)

    def handle_endtag(self, tag):
        self.tree.close(tag)

    def handle_data(self, data):
        self.tree.stack[-1].children.append(data)


def _parse_plain(html: str) -> Node | None:
    """The tree of a page of which every piece is known markup or a ``_LONG_PIECE``, else None."""
    tree = _Tree()
    stack, page, known = tree.stack, tree.page, _KNOWN_TAGS
    pieces = iter(html.split("<"))
    text = next(pieces)
    # Where the next piece starts, and where the last long one ended.
    at, done = len(text) + 1, 0
    if text:
        stack[-1].children.append(unescape(text) if "&" in text else text)
    text_only = ""
    for piece in pieces:
        start, at = at, at + len(piece) + 1
        if start < done:
            continue
        markup, closed, text = piece.partition(">")
        if text_only and markup != text_only:
            return None
        read = known[markup] if closed else None
        if read is None:
            long = _LONG_PIECE.match(html, start)
            if long is None:
                return None
            done = long.end()
            following = html.find("<", done)
            text = html[done:] if following < 0 else html[done:following]
            if long[1]:
                read = known[long[1][:-1]]
            elif long[5]:
                tree.add(StartTag(long[5], long[6], closed=True))
        if read.__class__ is StartTag:
            if read.simple:
                node = Node(read, page)
                stack[-1].children.append(node)
                stack.append(node)
            else:
                tree.open(read)
                text_only = "/" + read.name if read.name in _TEXT_ONLY and not read.closed else ""
        elif read:
            text_only = ""
            if stack[-1].tag == read:
                stack.pop()._end = len(page)
            else:
                tree.close(read)
        if text:
            stack[-1].children.append(unescape(text) if "&" in text else text)
    return tree.finish()


def parse_any(html: str) -> Node:
    """The tree of any page, by ``html.parser``."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.tree.finish()


def parse(html: str) -> Node:
    root = _parse_plain(html)
    return parse_any(html) if root is None else root


def first_text(scope: Node | None, tag: str | None = None, cls: str | None = None,
               attr: tuple[str, str] | None = None) -> str | None:
    """Text of the first matching descendant of ``scope``; None if there is none."""
    if scope is None:
        return None
    node = scope.find(tag, cls, attr)
    return None if node is None else node.text()
