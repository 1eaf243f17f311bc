"""Parse real-world HTML into an element tree, inferring omitted tags as browsers do."""

from __future__ import annotations

import html
import re

from matchcast.llm.html_style import StyleSheet

# Element categories, from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# Maps each table part to its allowed parent elements.
_TABLE_PARTS = {
    **dict.fromkeys(ROW_GROUPS | {"caption"}, frozenset({"table"})),
    "tr": ROW_GROUPS | {"table"},
    **dict.fromkeys(CELLS, ROW_GROUPS | {"table", "tr"}),
}
# Structural tags that do not affect the text. Everything allowed in <head> is already invisible.
_IGNORED = frozenset({"colgroup", "head"})

# Scope boundaries: an explicit or implied end tag inside one of these cannot close an element outside it.
_SCOPE = CELLS | {"applet", "caption", "marquee", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "button": ({"button"}, _SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "table": ({"table"}, _SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*) (?P<attributes>(?: [^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)? )*) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT
}


class Element:
    """An HTML element with a lowercase tag, attributes, style and children (elements or text strings)."""

    __slots__ = ("attributes", "children", "style", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        self.style: dict[str, str] = {}
        # For duplicate attribute names, keep the first occurrence.
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }


def parse(source: str) -> Element:
    """Parse any string into a tree of any depth, dropping comments and resolving character references and styles."""
    source = (
        source.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    stylesheet = StyleSheet()
    position = 0
    while markup := _MARKUP.search(source, position):
        builder.add_text(unescape(source[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IGNORED:
            continue
        if tag in builder.frame:
            builder.frame[tag].attributes = (
                Element(tag, markup["attributes"]).attributes
                | builder.frame[tag].attributes
            )
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["attributes"])
        if tag in _RAW_TEXT and builder.open[-1].tag == tag:
            text = source[
                position : _RAW_TEXT_ENDS[tag].search(source, position).start()
            ]
            builder.add_text(unescape(text) if tag == "textarea" else text)
            position += len(text)
            if tag == "style" and "template" not in builder.depths:
                stylesheet.add(
                    text,
                    builder.open[-1].attributes.get("media", "").lower()
                    not in ("", "all", "screen"),
                )
    builder.add_text(unescape(source[position:]))
    for element in builder.elements:
        element.style = stylesheet.style_of(element.tag, element.attributes)
    return builder.frame["html"]


def unescape(text: str) -> str:
    """Decode character references.

    Python rejects very long integer strings, so decimal references are truncated to eight significant digits,
    which is already outside the Unicode range.
    """
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Build an element tree from start and end tags, using a stack of open elements."""

    def __init__(self):
        # Every page has <html> and <body> elements, even if the source omits the tags.
        self.frame = {tag: Element(tag) for tag in ("html", "body")}
        self.frame["html"].children.append(self.frame["body"])
        self.open, self.elements = [self.frame["body"]], list(self.frame.values())
        # Stack positions indexed by tag, so lookups do not have to scan the stack.
        self.depths: dict[str, list[int]] = {}
        # Implicitly closed formatting elements to reopen before the next text, with one list per open scope.
        self.interrupted: list[list[Element]] = [[]]

    def add_text(self, text: str) -> None:
        if text:
            if not text.isspace():
                self._reopen()
            self.open[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self._pop()
        elif tag in _TABLE_PARTS:
            # A table part closes everything still open inside its parent. It is ignored outside a table.
            if not (parent_depth := self._find(_TABLE_PARTS[tag], _TABLE_SCOPE)):
                return
            self._cut(parent_depth + 1)
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")
        else:
            if tag == "a":
                self.end(tag)
            self._reopen()
        self._add(Element(tag, attributes))
        if tag in _VOID or (
            attributes.endswith("/") and self._find({"math", "svg"}, ())
        ):
            self._pop()

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE)):
            self.start(tag)
        if tag in ROW_GROUPS:
            self._close({"tr"}, _TABLE_SCOPE)
        if tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCKS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        else:
            self._close({tag}, () if tag == "template" else _SCOPE)

    def _end_formatting(self, tag: str) -> None:
        if pending := [
            element for element in self.interrupted[-1] if element.tag == tag
        ]:
            self.interrupted[-1].remove(pending[-1])
        elif depth := self._find({tag}, _SCOPE):
            # Unclosed blocks inside a formatting element stay open after it closes.
            open_blocks = [
                element for element in self.open[depth + 1 :] if element.tag in BLOCKS
            ]
            self._cut(depth + 1)
            self._pop()
            for block in open_blocks:
                self._push(block)

    def _reopen(self) -> None:
        for element in self.interrupted[-1]:
            self._add(Element(element.tag))
            self.open[-1].attributes = element.attributes
        self.interrupted[-1].clear()

    def _find(self, tags, boundary_tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = self._innermost(tags)
        return depth if depth and self._innermost(boundary_tags) <= depth else 0

    def _innermost(self, tags) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if tag in self.depths), default=0
        )

    def _close(self, tags, boundary_tags) -> None:
        if depth := self._find(tags, boundary_tags):
            self._cut(depth)

    def _cut(self, depth: int) -> None:
        """Close elements at ``depth`` and deeper. As in browsers, at most three identical formatting elements reopen."""
        while len(self.open) > depth:
            closed = self._pop()
            if closed.tag in _FORMATTING:
                pending = self.interrupted[-1]
                if (
                    sum(
                        (other.tag, other.attributes) == (closed.tag, closed.attributes)
                        for other in pending
                    )
                    < 3
                ):
                    pending.insert(0, closed)

    def _add(self, element: Element) -> None:
        self.elements.append(element)
        self.open[-1].children.append(element)
        self._push(element)

    def _push(self, element: Element) -> None:
        self.depths.setdefault(element.tag, []).append(len(self.open))
        self.open.append(element)
        if element.tag in _SCOPE:
            self.interrupted.append([])

    def _pop(self) -> Element:
        element = self.open.pop()
        self.depths[element.tag].pop()
        if not self.depths[element.tag]:
            del self.depths[element.tag]
        if element.tag in _SCOPE:
            self.interrupted.pop()
        return element
