"""Parse HTML into visible text blocks, annotated with signals from the surrounding markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count, takewhile
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = _parse_name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul"""
)
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_CODE_TAGS = _parse_name_set("code pre samp")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _parse_name_set(
    """audio button canvas datalist iframe noframes noscript object script select style
    svg template textarea title video"""
)
_IMPLICITLY_CLOSED_BY = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th tr"),
    "th": _parse_name_set("td th tr"),
    "tr": _parse_name_set("tr"),
    "p": _BLOCK_TAGS,
}

# Keywords in tag names, roles, classes and ids that indicate boilerplate or main content.
_STRONG_BOILERPLATE_HINTS = _parse_name_set(
    """aside comment commentlist comments complementary contentinfo dialog
    disqus footer nav navigation recommended related replies reply teaser teasers"""
)
_WEAK_BOILERPLATE_HINTS = _parse_name_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner
    breadcrumb breadcrumbs consent cookie cookies copyright form gdpr header login masthead menu
    modal navbar newsletter notice pager pagination popup promo search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar widget"""
)
_CONTENT_HINTS = _parse_name_set("article content entry main post story")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|is|no|with)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# Limit nesting depth, as browsers do. Deeper text is kept and assigned to the last open element.
_MAX_DEPTH = 512


class ContentSignal(IntEnum):
    """How strongly the markup indicates that text is main content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates boilerplate. A nested article element clears ``SOME``."""

    NONE = 0
    SOME = 1
    FIRM = 2
    INVISIBLE = 3


class Block(NamedTuple):
    text: str
    linked_share: float
    tag: str
    container: int
    standing: ContentSignal
    doubted: bool
    distance: int
    """Path length from the previous block in the tree of block-level elements."""


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    block: int = 0
    container: int = 0
    level: int = 0
    standing: ContentSignal = ContentSignal.UNMARKED
    doubt: BoilerplateSignal = BoilerplateSignal.NONE
    linked: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on malformed marked sections (which should parse as comments) and on
    # overlong numeric character references, so sanitize both first.
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._holder = _Element()
        self._open = [self._holder]
        self._n_open: Counter[str] = Counter()
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._n_linked = self._last_level = self._highest_level = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._n_open["a"]:
            self.handle_endtag("a")
        if (
            tag in _VOID_TAGS
            or tag == "head"
            or (len(self._open) > _MAX_DEPTH and tag not in _SKIPPED_TAGS)
        ):
            return
        self._open.append(self._child(self._open[-1], tag, dict(attrs)))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag not in _SKIPPED_TAGS:
            # An inline end tag can only close an element opened in the current block.
            inline_elements = takewhile(
                lambda element: element.tag not in _BLOCK_TAGS, reversed(self._open)
            )
            if all(element.tag != tag for element in inline_elements):
                return
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.doubt < BoilerplateSignal.INVISIBLE:
            self._holder = element
            self._pieces.append(data)
            self._n_linked += len(data.strip()) * element.linked

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._holder
            distance = self._last_level + element.level - 2 * self._highest_level
            link_density = min(self._n_linked / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.block_tag,
                    element.container,
                    element.standing,
                    element.doubt > 0,
                    distance,
                )
            )
            self._last_level = self._highest_level = element.level
        self._pieces.clear()
        self._n_linked = 0

    def _child(
        self, parent: _Element, tag: str, attrs: dict[str, str | None]
    ) -> _Element:
        content_signal, boilerplate_signal = _get_markup_signals(
            tag, *map(attrs.get, self._telling_attributes(parent, tag))
        )
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            boilerplate_signal = BoilerplateSignal.INVISIBLE
        if tag not in _BLOCK_TAGS:
            # Blocks are classified as a whole, so inline boilerplate is dropped during parsing.
            boilerplate_signal = (
                BoilerplateSignal.INVISIBLE if boilerplate_signal else parent.doubt
            )
            # Blocks inside a skipped element must not implicitly close the enclosing blocks.
            block_tag = "" if tag in _SKIPPED_TAGS else parent.block_tag
            linked = parent.linked or "href" in attrs
            return parent._replace(
                tag=tag, block_tag=block_tag, doubt=boilerplate_signal, linked=linked
            )

        is_headline = tag == "h1" and parent.standing == ContentSignal.ARTICLE
        overrides_parent = parent.doubt == BoilerplateSignal.SOME and (
            tag in ("article", "main") or is_headline
        )
        return _Element(
            tag,
            tag,
            next(self._numbers),
            parent.block,
            parent.level + 1,
            max(content_signal, parent.standing),
            (
                boilerplate_signal
                if overrides_parent
                else max(boilerplate_signal, parent.doubt)
            ),
            parent.linked,
        )

    def _telling_attributes(self, parent: _Element, tag: str) -> tuple[str, ...]:
        """Return the names of the attributes to check for content and boilerplate hints.

        Some are misleading inside the main content: classes in code are for syntax highlighting
        (e.g. "comment"), and a heading's id is a slug of its text (e.g. "related-work").
        """
        if parent.standing != ContentSignal.UNMARKED:
            is_inline = tag not in _BLOCK_TAGS
            if is_inline and any(map(self._n_open.get, _CODE_TAGS)):
                return ("role",)
            if (parent.block_tag if is_inline else tag) in HEADING_TAGS:
                return ("role", "class")
        return ("role", "class", "id")

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._highest_level = min(self._highest_level, self._open[-1].level)


@lru_cache(maxsize=4096)
def _get_markup_signals(
    tag: str, *labels: str | None
) -> tuple[ContentSignal, BoilerplateSignal]:
    """Derive content and boilerplate signals from an element's own tag, role, classes and id."""
    if tag in _SKIPPED_TAGS:
        return ContentSignal.UNMARKED, BoilerplateSignal.INVISIBLE
    if tag in ("html", "body"):
        return ContentSignal.UNMARKED, BoilerplateSignal.NONE
    label_text = _MODIFIER_CLASS_PATTERN.sub("", " ".join(filter(None, labels)))
    tokens = {tag, *map(str.lower, _NAME_PART_PATTERN.findall(label_text))}
    if tokens & _STRONG_BOILERPLATE_HINTS:
        return ContentSignal.UNMARKED, BoilerplateSignal.FIRM
    if tag == "article":
        return ContentSignal.ARTICLE, BoilerplateSignal.NONE
    if tokens & _WEAK_BOILERPLATE_HINTS and tag != "main":
        return ContentSignal.UNMARKED, BoilerplateSignal.SOME
    return (
        ContentSignal.MAIN if tokens & _CONTENT_HINTS else ContentSignal.UNMARKED
    ), BoilerplateSignal.NONE
