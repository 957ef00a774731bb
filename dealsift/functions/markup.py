"""Extracts the announcement cards from a single page of possibly malformed HTML.

This is the library's only per-row Python: matching start and end tags needs a stack, which no Spark
function offers, and Spark's XPath functions fail on unclosed tags. It only locates elements and their
text. All field parsing is done with Spark expressions in ``card_fields``.

The module imports only the standard library, so that it can be pickled by value and sent to executors.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.entities import html5
from itertools import accumulate, groupby

CARD_COLUMNS = (
    "card_text",
    "h2",
    "h3",
    "href",
    "tag_text",
    "card_time",
    "page_title",
    "page_time",
    "meta_time",
)

# Class attribute keywords that identify cards and sector tags, and the plausible text lengths of a sector tag.
CARD_CLASS = re.compile("card|story|article|result")
TAG_CLASS = re.compile("tag|category|label|badge")
TAG_LENGTHS = range(2, 51)

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches a script or style with its content, a tag, a tag truncated by the end of input, a comment, or a declaration.
_MARKUP = re.compile(
    rf"""<(?: (script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>
            | /?[a-z].*
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*+>? )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.A
)
_SELF_CLOSED = re.compile(r"""(?:\A|[\s"'])/\Z""")
_ENTITY = re.compile(r"&(#\w+;?|\w+[;=]?)", re.A)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{600,};?")


class Page:
    """An HTML page tokenized into a sequence of tags, each with the trimmed text that follows it.

    An element is identified by the index of its start tag, and spans from there up to its entry in ``ends``.
    Unclosed elements end with their parent or the page, and unmatched end tags are ignored.
    """

    def __init__(self, html: str | None):
        parts = _MARKUP.split(html or "")
        slashes, tags, self.attributes, texts = (
            parts[group::5] for group in range(2, 6)
        )
        self.by_tag: dict[str, list[int]] = defaultdict(list)
        self.ends = [len(tags)] * len(tags)
        unmatched = self._match_tags(slashes, [tag and tag.lower() for tag in tags])
        for _, run in groupby(enumerate(unmatched), lambda pair: pair[1] - pair[0]):
            # Merge text that is split by consecutive unmatched end tags.
            indices = [index for _, index in run]
            start = max(indices[0] - 1, 0)
            stop = indices[-1] + 1
            texts[start:stop] = ["".join(texts[start:stop]), *[""] * (stop - start - 1)]
        self.pieces = [
            text and (_decode_entities(text) if "&" in text else text).strip()
            for text in texts
        ]

    def _match_tags(
        self, slashes: list[str | None], tags: list[str | None]
    ) -> list[int]:
        """Populate ``by_tag`` and ``ends``, and return the indices of the unmatched end tags."""
        by_tag = self.by_tag
        ends = self.ends
        attributes = self.attributes
        stack = []
        open_counts = defaultdict(int)
        unmatched = []
        for index, tag in enumerate(tags):
            if not tag:
                continue
            if not slashes[index]:
                by_tag[tag].append(index)
                if tag in VOID_TAGS or (
                    attributes[index].endswith("/")
                    and _SELF_CLOSED.search(attributes[index])
                ):
                    ends[index] = index
                else:
                    stack.append(index)
                    open_counts[tag] += 1
            elif open_counts[tag]:
                closed_tag = None
                while closed_tag != tag:
                    element = stack.pop()
                    closed_tag, ends[element] = tags[element], index
                    open_counts[closed_tag] -= 1
            else:
                unmatched.append(index)
        return unmatched

    def text(self, element: int | None, separator: str) -> str | None:
        return (
            None
            if element is None
            else separator.join(filter(None, self.pieces[element : self.ends[element]]))
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        return (
            None if element is None else _get_attribute(self.attributes[element], name)
        )

    def with_class(self, elements: Iterable[int], words: re.Pattern) -> list[int]:
        candidates = (
            e
            for e in elements
            if self.attributes[e] and "class" in self.attributes[e].lower()
        )
        return [
            element
            for element in candidates
            if _has_class(self.attributes[element], words)
        ]

    def first(self, elements: list[int], ancestor: int | None = None) -> int | None:
        """Return the first of the sorted ``elements``, optionally restricted to descendants of ``ancestor``."""
        index = 0 if ancestor is None else bisect_right(elements, ancestor)
        found = index < len(elements) and (
            ancestor is None or elements[index] < self.ends[ancestor]
        )
        return elements[index] if found else None

    def sector_tags(self) -> list[int]:
        """Return elements with the class and text length of a sector tag. Prefix sums avoid joining long texts."""
        offsets = [
            0,
            *accumulate(len(piece) + 1 if piece else 0 for piece in self.pieces),
        ]
        tags = self.with_class(range(len(self.ends)), TAG_CLASS)
        return [
            tag
            for tag in tags
            if offsets[self.ends[tag]] - offsets[tag] - 1 in TAG_LENGTHS
        ]

    def cards(self, articles_only: bool) -> list[int]:
        """Return the articles, falling back to divs and sections with a card class unless ``articles_only`` is set."""
        if self.by_tag["article"] or articles_only:
            return self.by_tag["article"]
        return self.with_class(
            sorted(self.by_tag["div"] + self.by_tag["section"]), CARD_CLASS
        )


def parse_cards(
    html: str | None, articles_only: bool = False
) -> Iterator[tuple[str | None, ...]]:
    """Yield the ``CARD_COLUMNS`` values for each card in document order, with None for missing elements."""
    page = Page(html)
    by_tag = page.by_tag
    first = page.first
    text = page.text
    attribute = page.attribute
    hrefs = {
        link: href
        for link in by_tag["a"]
        if (href := attribute(link, "href")) is not None
    }
    links, tags = list(hrefs), page.sector_tags()
    metas = [
        meta
        for meta in by_tag["meta"]
        if attribute(meta, "property") == "article:published_time"
    ]
    page_fields = (
        text(first(by_tag["title"]), ""),
        attribute(first(by_tag["time"]), "datetime"),
        attribute(first(metas), "content"),
    )
    for card in page.cards(articles_only):
        yield (
            text(card, " "),
            text(first(by_tag["h2"], card), ""),
            text(first(by_tag["h3"], card), ""),
            hrefs.get(first(links, card)),
            text(first(tags, card), " "),
            attribute(first(by_tag["time"], card), "datetime"),
            *page_fields,
        )


def _get_attribute(attributes: str, name: str) -> str | None:
    for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        attributes
    ):
        if attr_name.lower() == name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY.sub(_decode_in_attribute, value) if "&" in value else value
            ).strip()
    return None


def _has_class(attributes: str, words: re.Pattern) -> bool:
    lowered = attributes.lower()
    return bool(
        words.search(lowered) and words.search(_get_attribute(lowered, "class") or "")
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric character references too long for Python to convert become U+FFFD."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode only complete entities, so that '&region=' in a query string is not mistaken for '&reg'."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )
