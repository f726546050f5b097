"""Parse an HTML page into visible text blocks, each with its containing element.

Any string is accepted. The parser makes a single non-recursive pass, and handles missing, unmatched or truncated tags
much as browsers do.
"""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML element categories: text structure, layout containers, void elements (no end tag), and elements whose content is
# neither parsed as markup nor rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th "
    "thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav search section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_CELLS = {"td", "th"}
_ROW_PARTS = {"td", "th", "tr", "caption", "thead", "tbody"}
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_CELLS, _CELLS),
    **dict.fromkeys(("tbody", "tfoot"), _ROW_PARTS),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]+|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``place`` is its 1-based sibling index, and ``in_link`` is set if a link wraps it."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    place: int = 0
    in_link: bool = False
    n_children: int = 0


class Block(NamedTuple):
    """A run of inline text with whitespace collapsed. ``linked`` is its link density (fraction of text in links)."""

    element: Element
    text: str
    linked: float


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _tokenize_html(
    page: str,
) -> Iterator[tuple[str, str | None, dict[str, str] | None]]:
    """Yield each text run, the tag that follows it (if any), and that tag's attributes (None for an end tag)."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        tag = match["tag"] and match["tag"].lower()
        if not tag or match["end"]:
            yield text, tag, None
        elif tag in _END_TAGS and not match["rest"].endswith("/"):
            position = _END_TAGS[tag].search(page, position).end()
            yield text, None, None
        else:
            yield text, tag, {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(match["rest"])
            }
            if tag not in _VOID_TAGS and match["rest"][-2:] in ("/", " /", '"/', "'/"):
                yield "", tag, None
    yield page[position:], None, None


class _PageParser:
    def __init__(self, skip_predicate: Callable[[str, dict[str, str], Element], bool]):
        self.elements = [Element("", {})]
        self.blocks = []
        self._mutes = skip_predicate
        self._open = [_OpenElement("", self.elements[0], False)]
        self._depths = defaultdict(list)
        self._pieces, self._n_linked = [], 0
        # Stack depth of the open link, or 0 if none. Links do not nest, and close even across an unclosed block.
        self._link = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].muted:
            self._pieces.append(_decode_entities(text))
            self._n_linked += len(self._pieces[-1].strip()) if self._link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    self._open[-1].element, text, min(1.0, self._n_linked / len(text))
                )
            )
        self._pieces, self._n_linked = [], 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in TEXT_TAGS and tag not in CONTAINER_TAGS:
            element = self._open[-1].element
        else:
            self.end_block()
            while (
                parent := self._open[-1].element
            ).tag == "p" or parent.tag in _IMPLICIT_END_TAGS.get(tag, ()):
                self.end(parent.tag)
            parent.n_children += 1
            element = Element(
                tag, attributes, parent, parent.n_children, self._link > 0
            )
            self.elements.append(element)
        if tag == "a":
            self._link = len(self._open) if "href" in attributes else 0
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                element,
                self._open[-1].muted or self._mutes(tag, attributes, element),
            )
        )

    def end(self, tag: str) -> None:
        """Close the innermost matching element and its descendants, unless it is visible inline with an open block.

        A heading is closed by the end tag of any heading level. ``</p>`` ends the current text block even if no
        paragraph is open.
        """
        innermost = self._open[-1].element
        if tag in HEADINGS and innermost.tag in HEADINGS:
            tag = innermost.tag
        elif tag == "p":
            self.end_block()
        elif tag == "a":
            self._link = 0
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        if self._open[depth].element.tag == tag:
            self.end_block()
        elif self._open[depth].element is not innermost and not self._open[depth].muted:
            return
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._link >= depth:
            self._link = 0


def parse_page(
    page: str, skip_predicate: Callable[[str, dict[str, str], Element], bool]
) -> tuple[list[Element], list[Block]]:
    """Return the elements in pre-order, starting with an unnamed root, and the non-empty blocks in document order.

    Character references are decoded, and line breaks become whitespace. Text inside a tag is skipped if
    ``skip_predicate`` returns true for the tag's name, its attributes and the element that it opens or is inside.
    """
    parser = _PageParser(skip_predicate)
    for text, tag, attributes in _tokenize_html(page.removeprefix("\ufeff")):
        parser.add_text(f"{text} " if tag == "br" else text)
        if tag == "hr":
            parser.end_block()
        elif attributes is None:
            parser.end(tag)
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            parser.start(tag, attributes)
    parser.end_block()
    return parser.elements, parser.blocks
