"""Parse web pages into leaf blocks: runs of visible text, each with its ancestor tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple
from zlib import crc32

PATH_BITS = 128

# HTML elements grouped by how they render: inline, void, or not as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and keywords in class, id and role attributes that identify the zones of a page.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_LAYOUT_TAGS = frozenset(["form", "header"])
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_LAYOUT_WORDS = _ADVERT_WORDS | frozenset(
    "alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog footer header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup search share sidebar signup social subscribe toolbar widget".split()
)
_ASIDE_TAGS = frozenset("aside dialog footer label menu nav".split())
_ASIDE_WORDS = frozenset(
    "comment comments discussion hidden recommended related replies reply respond".split()
)
# Classes such as "has-sidebar" or "comments-open" describe a state or topic, not a page zone.
_STATE_CLASS = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:closed|disabled|enabled|open)"
)
# Exclude single-letter words so that generated names such as "kXAdQz" are not split.
_CAMEL_CASE = re.compile(r"[A-Za-z][a-z]+(?:[A-Z][a-z]+)+")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """A page region inferred from markup. Articles can nest in layout frames, but not in asides."""

    UNMARKED = 0
    ARTICLE = 1
    FRAME = 2
    ASIDE = 3


class Block(NamedTuple):
    """Text between block boundaries. ``path`` is a bitmask of hashed ancestor tags and classes."""

    text: str
    path: int
    zone: Zone
    link_share: float


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser may reject them.
    parser.feed((html or "").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return _demote_article_wrappers(
        _demote_teasers(parser.blocks, parser.parents), parser.parents
    )


def label_main_content(blocks: list[Block]) -> list[bool]:
    """Label article blocks as main content, falling back to unmarked ones with low link density."""
    in_article = [block.zone == Zone.ARTICLE for block in blocks]
    if any(in_article):
        return in_article
    return [block.zone == Zone.UNMARKED and block.link_share < 0.5 for block in blocks]


class _Element(NamedTuple):
    """An open element. ``framed`` is true if it belongs to an article nested in a layout frame."""

    tag: str
    path: int
    zone: Zone
    unseen: bool = False
    in_article: bool = False
    framed: bool = False


def _demote_teasers(blocks: list[Block], parents: list[_Element]) -> list[Block]:
    """Relabel articles in a frame (e.g. a sidebar) as ``FRAME`` if the main article is outside."""
    outside_frame = [not parent.framed for parent in parents]
    if all(outside_frame):
        return blocks
    has_main_article = _has_most_article_text(blocks, outside_frame) or any(
        parent.zone == Zone.ARTICLE and parent.in_article
        for parent in compress(parents, outside_frame)
    )
    return (
        _restrict_article_zone(blocks, outside_frame, Zone.FRAME)
        if has_main_article
        else blocks
    )


def _demote_article_wrappers(
    blocks: list[Block], parents: list[_Element]
) -> list[Block]:
    """Relabel wrappers as ``UNMARKED`` if ``article`` elements contain most of the article text."""
    in_article = [parent.in_article for parent in parents]
    return (
        _restrict_article_zone(blocks, in_article, Zone.UNMARKED)
        if _has_most_article_text(blocks, in_article)
        else blocks
    )


def _has_most_article_text(blocks: list[Block], mask: list[bool]) -> bool:
    """Return whether the blocks selected by ``mask`` contain most of the ``ARTICLE`` zone's text."""
    article_lengths = [
        (len(b.text), selected)
        for b, selected in zip(blocks, mask)
        if b.zone == Zone.ARTICLE
    ]
    return (
        sum(length if selected else -length for length, selected in article_lengths) > 0
    )


def _restrict_article_zone(
    blocks: list[Block], mask: list[bool], fallback_zone: Zone
) -> list[Block]:
    return [
        (
            block._replace(zone=fallback_zone)
            if block.zone == Zone.ARTICLE and not selected
            else block
        )
        for block, selected in zip(blocks, mask)
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.parents: list[_Element] = []
        self._open = [_Element("", 0, Zone.UNMARKED)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._in_link = False
        self._link_length = 0
        self._article_has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _INLINE_TAGS:
            # Push only skipped inline elements and nested ones with the same tag, to match end tags.
            if self._open_tags[tag] or (attrs and _is_skipped_inline(tag, attrs)):
                self._open.append(self._open[-1]._replace(tag=tag, unseen=True))
                self._open_tags[tag] += 1
            else:
                self._in_link |= tag == "a" and "href" in dict(attrs)
        elif tag not in _VOID_TAGS:
            if tag not in _NON_CONTENT_TAGS and not self._open[-1].unseen:
                self.end_block()
                while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    self._close_last()
            self._open.append(
                _create_element(self._open[-1], tag, attrs, self._article_has_prose)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_length += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1]
            link_density = min(1.0, self._link_length / len(text))
            self.blocks.append(Block(text, parent.path, parent.zone, link_density))
            self.parents.append(parent)
            if self._open_tags["article"] == 1 and parent.zone == Zone.ARTICLE:
                self._article_has_prose |= parent.tag not in _HEADING_TAGS
            self._in_link = False
        self._parts, self._link_length = [], 0

    def _close_last(self) -> str:
        if not self._open[-1].unseen:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._article_has_prose &= self._open[-1].in_article
        return tag


def _create_element(
    parent: _Element, tag: str, attrs: list, article_has_prose: bool
) -> _Element:
    words = (
        _extract_attribute_words(tag, attrs)
        if attrs and tag not in ("html", "body")
        else []
    )
    # HTML uses nested articles for user comments and a blockquote's footer for its attribution.
    is_comment = tag == "article" and article_has_prose
    is_aside = is_comment or (
        tag in _ASIDE_TAGS and (parent.tag, tag) != ("blockquote", "footer")
    )
    if parent.zone == Zone.ASIDE or is_aside or not _ASIDE_WORDS.isdisjoint(words):
        zone = Zone.ASIDE
    elif tag in _ARTICLE_TAGS or (tag == "h1" and parent.in_article):
        zone = Zone.ARTICLE
    elif (
        parent.zone == Zone.FRAME
        or tag in _LAYOUT_TAGS
        or not _LAYOUT_WORDS.isdisjoint(words)
    ):
        zone = Zone.FRAME
    else:
        zone = parent.zone if _ARTICLE_WORDS.isdisjoint(words) else Zone.ARTICLE

    path = parent.path | _hash_to_path_bit(tag)
    for word in words:
        path |= _hash_to_path_bit(f".{word}")
    return _Element(
        tag,
        path,
        zone,
        unseen=parent.unseen or tag in _NON_CONTENT_TAGS,
        in_article=parent.in_article or tag == "article",
        framed=parent.framed or (tag in _ARTICLE_TAGS and parent.zone == Zone.FRAME),
    )


def _extract_attribute_words(tag: str, attrs: list) -> list[str]:
    """Extract keywords from attributes, ignoring heading ids, which only repeat the heading text."""
    words = ["hidden"] if _is_hidden(attrs) else []
    for name, value in attrs:
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in _HEADING_TAGS
        ):
            for identifier in (value or "").split():
                words += _split_identifier(identifier)
    return words


@lru_cache(maxsize=4096)
def _split_identifier(mark: str) -> tuple[str, ...]:
    """Tokenize a class or id. Camel case names (sideBar, adSlot) are returned whole and split."""
    kebab_case = re.sub("(?<=[a-z])(?=[A-Z])", "-", mark).lower()
    if _STATE_CLASS.fullmatch(kebab_case):
        return ()
    variants = (
        f"{mark.lower()} {kebab_case}" if _CAMEL_CASE.fullmatch(mark) else mark.lower()
    )
    return tuple(re.findall("[a-z]+", variants))


def _is_skipped_inline(tag: str, attrs: list) -> bool:
    """Return whether an inline element is hidden or an advert.

    Other keywords are ignored because an inline "comment" is usually part of a code snippet.
    """
    return _is_hidden(attrs) or not _ADVERT_WORDS.isdisjoint(
        _extract_attribute_words(tag, attrs)
    )


def _is_hidden(attrs: list) -> bool:
    return any(
        name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value or ""))
        for name, value in attrs
    )


@lru_cache(maxsize=4096)
def _hash_to_path_bit(name: str) -> int:
    return 1 << crc32(name.encode()) % PATH_BITS
