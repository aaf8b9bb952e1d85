"""Extract text blocks from an HTML page, using its markup to filter out boilerplate."""

import re
import zlib
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: void (no end tag), inline, skipped (never extracted) and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "script small span strike strong style sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Class and id keywords that identify user comments, other boilerplate and main content.
_COMMENT_NAME_RE = re.compile(r"(?<![a-z])(comments?|replies|reply|disqus)(?![a-z])")
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|consent|cookies?|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar"
    r"|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
_CONTENT_NAME_RE = re.compile(
    r"(?<!\S)((main|article|post|entry|story)([-_]*(content|body|text))?|content)(?!\S)"
)
# Modifiers such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_NAME_RE = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_TAG_START_RE = re.compile(r"<[A-Za-z/!]")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Outside an article, blocks above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.7


class Zone(Enum):
    """The type of a page region, inferred from its markup."""

    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FURNITURE = auto()
    ARTICLE_IN_FURNITURE = auto()
    UNREAD = auto()


class Block(NamedTuple):
    """A text block and the hash of its DOM path."""

    text: str
    place: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    place: int
    is_link: bool
    # Index in the open-element stack of the nearest block-level element, possibly this one.
    block_depth: int


def extract_content_blocks(html: str) -> tuple[list[Block], bool]:
    """Return the candidate main-content blocks and whether they are marked up as an article."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the standard library parser may reject them.
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("<![", "<!")
    truncated_tag = _TAG_START_RE.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()

    def get_blocks(zone: Zone) -> list[Block]:
        return [block for block_zone, block in parser.blocks if block_zone is zone]

    if parser.has_article:
        return get_blocks(Zone.ARTICLE), True
    # Some sites wrap the whole page in a form, or in an element with a navigation class or id.
    fallbacks = get_blocks(Zone.PLAIN), get_blocks(Zone.ARTICLE_IN_FURNITURE)
    return (
        get_blocks(Zone.MAIN)
        or max(fallbacks, key=lambda blocks: sum(len(b.text) for b in blocks)),
        False,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[Zone, Block]] = []
        self.has_article = False
        self._open = [_Element("", Zone.PLAIN, 0, False, 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = tag in _INLINE_TAGS
        if tag == "br":
            self.handle_data(" ")
        if not is_inline:
            self.end_block()
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        zone = _classify_zone(
            tag, {name: (value or "").lower() for name, value in attrs}, parent.zone
        )
        self.has_article |= zone is Zone.ARTICLE
        path_hash = zlib.crc32(tag.encode(), parent.place)
        depth = parent.block_depth if is_inline else len(self._open)
        self._open.append(
            _Element(tag, zone, path_hash, parent.is_link or tag == "a", depth)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        if self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._is_open_in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone is self._block().zone:
            self._pieces.append(data)
            self._linked += element.is_link * len("".join(data.split()))

    def end_block(self) -> None:
        """Flush the buffered text and end the current block."""
        if words := "".join(self._pieces).split():
            element = self._block()
            is_menu = self._linked and self._linked > _MAX_LINK_DENSITY * sum(
                map(len, words)
            )
            if element.zone is Zone.ARTICLE or not is_menu:
                self.blocks.append(
                    (element.zone, Block(" ".join(words), element.place))
                )
        self._pieces, self._linked = [], 0

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _is_open_in_block(self, tag: str) -> bool:
        inline_depths = range(len(self._open) - 1, self._open[-1].block_depth, -1)
        return any(self._open[depth].tag == tag for depth in inline_depths)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    """Classify an element's zone from its tag, attributes and ``parent_zone``."""
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
        attributes.get("style", "")
    )
    if parent_zone is Zone.UNREAD or tag in _SKIPPED_TAGS or is_hidden:
        return Zone.UNREAD
    if tag in ("html", "body"):
        return parent_zone
    role = attributes.get("role")
    names = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if attributes
        else ""
    )
    names = names and _MODIFIER_NAME_RE.sub("", names)
    if _COMMENT_NAME_RE.search(names):
        return Zone.UNREAD
    if parent_zone is Zone.ARTICLE_HEADER:
        # Within an article header, only the headline counts as article text.
        return Zone.ARTICLE if tag == "h1" else parent_zone
    if tag == "header" and parent_zone is Zone.ARTICLE:
        return Zone.ARTICLE_HEADER
    if "main" in (tag, role) and parent_zone is not Zone.ARTICLE:
        return Zone.MAIN
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAME_RE.search(names)
    ):
        return Zone.FURNITURE
    if tag in _INLINE_TAGS:
        return parent_zone
    if "article" in (tag, role):
        in_boilerplate = parent_zone in (Zone.FURNITURE, Zone.ARTICLE_IN_FURNITURE)
        return Zone.ARTICLE_IN_FURNITURE if in_boilerplate else Zone.ARTICLE
    return (
        Zone.MAIN
        if parent_zone is Zone.PLAIN and _CONTENT_NAME_RE.search(names)
        else parent_zone
    )
