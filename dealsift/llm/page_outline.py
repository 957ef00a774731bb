"""Parses an HTML page into its block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

from dealsift.llm.furniture import (
    HEADINGS,
    TAG_HINTS,
    BoilerplateHint,
    ElementDescriptor,
    parse_element_descriptor,
    extract_word_set,
)

# HTML tag names, grouped by how they are parsed.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps an open tag to the start tags that implicitly close it.
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
ALLOWED_IN_PARAGRAPH = INLINE_TAGS | {
    "audio",
    "button",
    "canvas",
    "math",
    "object",
    "select",
    "svg",
    "template",
    "video",
}

NON_BOILERPLATE_TAGS = frozenset({"html", "body", "main"})
# Outside an article these names mark the site's header. Inside one they mark the headline.
HEADER_NAMES = frozenset({"header", "globalheader", "siteheader", "topbar"})
# Article scoring factors: a penalty for text clearly marked as boilerplate and a boost for text under a headline.
MARKED_DISCOUNT, HEADLINE_BONUS = 50, 40
# Floor applied to a page's non-boilerplate text length when scoring zones.
MIN_ARTICLE_CHARS = 40

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1[^>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` is a hash of its path, identifying the same layout position across a site's pages.

    ``zone`` is the nearest ancestor-or-self with a boilerplate hint, or the page root if there is none.
    """

    tag: str
    role: int
    parent: "Element | None" = None
    naming: ElementDescriptor = ElementDescriptor()
    zone: "Element | None" = None
    is_furniture: bool = False
    in_article: bool = False
    children: list["Element"] = field(default_factory=list)
    unnamed_children: int = 0


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text between two block tags, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int

    @property
    def token(self) -> int:
        return layout_hash(self.text, self.element.role)


def layout_hash(content: str, parent_hash: int) -> int:
    """Return a 63-bit hash of an element label or text, seeded by its position in the layout."""
    return xxh64_intdigest(content.encode(), parent_hash) >> 1


class Outline:
    """A parsed page: its ``elements`` in document order, starting with the page root, and its text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element("", layout_hash("", 0))]
        self.blocks: list[Block] = []
        self._open = self.elements[0].zone = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars, self._in_link = 0, False

        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._mark_furniture()

    def _mark_furniture(self) -> None:
        """Mark zones as boilerplate, except those enclosing the article and sections whose id just names a topic."""
        content_zones = {self.elements[0]}
        for zone in self._article_zones():
            while zone not in content_zones:
                content_zones.add(zone)
                zone = zone.parent.zone
        for element, text, link_chars in self.blocks:
            zone = element.zone
            is_topic_heading = (
                element.tag in HEADINGS
                and zone.naming.subject
                and zone.naming.subject <= extract_word_set(text)
            )
            is_prose = (
                element.tag == "p"
                and link_chars < len(text) / 2
                and (zone.in_article or zone.tag == "section")
            )
            if (
                is_topic_heading
                or is_prose
                and zone.naming.hint == BoilerplateHint.TOPICAL
            ):
                content_zones.add(zone)
        for element in self.elements[1:]:
            if element.zone is element:
                element.is_furniture = (
                    element not in content_zones or element.parent.is_furniture
                )
            else:
                element.is_furniture = element.zone.is_furniture

    def _article_zones(self) -> list[Element]:
        """Return wrappers with a headline or most of the prose, plus any zone that far outscores them and the root."""
        root = self.elements[0]
        prose_chars = Counter()
        headline_zones = set()
        strongest_hint = {root: BoilerplateHint.NONE}
        for element in self.elements[1:]:
            if element.zone is element:
                strongest_hint[element] = max(
                    element.naming.hint, strongest_hint[element.parent.zone]
                )
        for element, text, link_chars in self.blocks:
            if element.tag == "h1":
                headline_zones.add(element.zone)
            elif strongest_hint[element.zone] != BoilerplateHint.CERTAIN:
                prose_chars[element.zone] += len(text) - link_chars

        def score_zone(zone: Element) -> int:
            return prose_chars[zone] * (HEADLINE_BONUS if zone in headline_zones else 1)

        ambiguous_zones = (
            zone
            for zone in prose_chars
            if strongest_hint[zone] == BoilerplateHint.AMBIGUOUS
        )
        wrappers = [
            zone for zone in ambiguous_zones if score_zone(zone) > 2 * prose_chars[root]
        ]
        threshold = MARKED_DISCOUNT * max(
            MIN_ARTICLE_CHARS, *map(score_zone, [root, *wrappers])
        )
        return wrappers + [zone for zone in prose_chars if score_zone(zone) > threshold]

    def _add_text(self, text: str) -> None:
        self._text.append(unescape(text))
        if self._in_link:
            self._link_chars += len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(self._open, text, min(self._link_chars, len(text)))
                )
            self._text, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (attributes.endswith("/") and tag not in INLINE_TAGS):
            self._text.append("" if tag in ("img", "wbr") else " ")
            return
        descriptor = (
            parse_element_descriptor(tag, attributes)
            if attributes
            else ElementDescriptor()
        )
        if tag in INLINE_TAGS and not descriptor.hint and self._open.tag != tag:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            return

        self._end_block()
        while _is_implicitly_closed(self._open.tag, tag):
            self._close()
        parent, name = self._open, descriptor.name
        if not name and tag in ("div", "td"):
            parent.unnamed_children += 1
            name = str(parent.unnamed_children)
        # A nested article is a comment or teaser, unless the outer article is only a wrapper.
        is_nested = (
            tag == "article"
            and bool(self.blocks)
            and self.blocks[-1].element.in_article
        )
        is_aside = (
            is_nested if parent.in_article else tag == "header" or name in HEADER_NAMES
        )
        if (
            tag_hint := (
                BoilerplateHint.PLAIN
                if is_aside
                else TAG_HINTS.get(tag, BoilerplateHint.NONE)
            )
        ) > descriptor.hint:
            descriptor = ElementDescriptor(name, tag_hint)
        role = layout_hash(f"<{tag} {name}\n", parent.role)
        in_article = parent.in_article or tag == "article"
        self._open = Element(tag, role, parent, descriptor, in_article=in_article)
        self._open.zone = (
            self.elements[0]
            if tag in NON_BOILERPLATE_TAGS
            else self._open if descriptor.hint else parent.zone
        )
        self._open_tags[tag] += 1
        parent.children.append(self._open)
        self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
            self._in_link = False
        elif tag == "a":
            self._in_link = False
        elif tag not in INLINE_TAGS:
            self._text.append(" ")

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag


def _is_implicitly_closed(open_tag: str, new_tag: str) -> bool:
    if open_tag in ("p", "head"):
        return new_tag not in ALLOWED_IN_PARAGRAPH
    return new_tag in CLOSED_BY.get(open_tag, ())
