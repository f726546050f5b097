"""Content and boilerplate hints derived from HTML markup. Hints are optional and only weight the tag paths."""

import re
from enum import Enum, auto

from starcast.llm.html_blocks import CONTAINER_TAGS, Element

# Tags, ARIA roles and class or id words that conventionally mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Form controls and embedded objects, whose text is not part of the surrounding prose.
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object option select svg video".split()
)

# Classes such as "has-sidebar" or "tag-social" describe an element's state or metadata, not its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Hint(Enum):
    """An element's role according to its markup.

    ``FURNITURE`` is boilerplate. ``SUSPECT`` is boilerplate unless it wraps the whole page, and ``HEADER`` is
    boilerplate unless it is inside the main content.
    """

    ARTICLE = auto()
    MAIN = auto()
    HEADLINED = auto()
    FURNITURE = auto()
    SUSPECT = auto()
    HEADER = auto()


def _words(names: str) -> frozenset[str]:
    return frozenset(
        word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", names))
    )


def hint(tag: str, attributes: dict[str, str]) -> Hint | None:
    """Classify an element by tag and attributes. Heading and paragraph ids usually name a topic, so are ignored."""
    role = attributes.get("role")
    is_container = tag in CONTAINER_TAGS or tag in ("ul", "ol", "table", "td")
    words = _words(
        f"{attributes.get('class', '')} {attributes.get('id', '') if is_container else ''}"
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return Hint.FURNITURE
    if "main" in (tag, role):
        return Hint.MAIN
    if tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words):
        return Hint.SUSPECT
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Hint.ARTICLE
    return (
        Hint.HEADER if tag == "header" or (is_container and "header" in words) else None
    )


def is_muted(tag: str, attributes: dict[str, str], element: Element) -> bool:
    """Return whether a tag is hidden, a control or inline boilerplate.

    Inside ``<pre>``, a class such as "comment" is syntax highlighting and does not count as boilerplate.
    """
    if tag in _CONTROL_TAGS or not attributes:
        return tag in _CONTROL_TAGS
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    return element.tag not in (tag, "pre") and hint(tag, attributes) in (
        Hint.FURNITURE,
        Hint.SUSPECT,
    )
