"""Derives boilerplate hints from the tags and attributes of HTML elements.

A name is only a hint. It is evaluated together with the element's content, and never causes the removal of an element
that contains the page's article.
"""

import re
from enum import IntEnum
from typing import NamedTuple


class BoilerplateHint(IntEnum):
    """How strongly an element's markup suggests that it is boilerplate."""

    NONE = 0
    # The id may just describe the topic, e.g. "social-impact".
    TOPICAL = 1
    # The element may wrap both the article and its boilerplate, e.g. a form or "layout sidebar-right".
    AMBIGUOUS = 2
    PLAIN = 3
    # The element is hidden or has no readable text.
    CERTAIN = 4


# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
TAG_HINTS = {
    "form": BoilerplateHint.AMBIGUOUS,
    **dict.fromkeys("aside dialog footer menu nav".split(), BoilerplateHint.PLAIN),
    **dict.fromkeys(
        "audio button canvas head object select svg template video".split(),
        BoilerplateHint.CERTAIN,
    ),
}
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords for article containers, plus generic layout terms that do not describe a topic.
WRAPPER_WORDS = frozenset(
    "article body container content entry layout main page post story wrap wrapper".split()
)
LAYOUT_WORDS = WRAPPER_WORDS | frozenset(
    "area articles bar block bottom box buttons form icons left links list media news panel posts reader right "
    "section slot stories thread top user".split()
)
# A heading's id usually repeats its text and does not indicate its role in the layout.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

_HINT_ATTRIBUTES = frozenset({"class", "hidden", "id", "role", "style"})
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content rather than identify the element.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|and|tag|category)[-_]")
_LETTERS = re.compile(r"[a-z]+")


class ElementDescriptor(NamedTuple):
    """An element's first class name or id without digits, its hint, and the topic words (``subject``) in its id."""

    name: str = ""
    hint: BoilerplateHint = BoilerplateHint.NONE
    subject: frozenset[str] = frozenset()


def parse_element_descriptor(tag: str, attributes: str) -> ElementDescriptor:
    """Parse the attributes of a start tag into an ``ElementDescriptor``."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if _HINT_ATTRIBUTES.isdisjoint(attrs):
        return ElementDescriptor()
    classes, roles = (
        attrs.get(attribute, "").split() for attribute in ("class", "role")
    )
    ids = [] if tag in HEADINGS else attrs.get("id", "").split()
    name = "".join(_LETTERS.findall(next(iter(classes + ids + roles), "")))
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        return ElementDescriptor(name, BoilerplateHint.CERTAIN)

    tokenized = [
        _LETTERS.findall(value)
        for value in classes + roles + ids
        if not _MODIFIER_CLASS.search(value)
    ]
    matches = [words for words in tokenized if not BOILERPLATE_WORDS.isdisjoint(words)]
    if not matches:
        return ElementDescriptor(name)
    if any(
        BOILERPLATE_WORDS.isdisjoint(words[:1] + words[-1:])
        and WRAPPER_WORDS & {*words}
        for words in tokenized
    ):
        return ElementDescriptor(name, BoilerplateHint.AMBIGUOUS)
    is_only_in_id = matches == [_LETTERS.findall(value) for value in ids]
    subject = (
        frozenset(matches[0]) - BOILERPLATE_WORDS - LAYOUT_WORDS
        if is_only_in_id
        else frozenset()
    )
    return ElementDescriptor(
        name,
        BoilerplateHint.TOPICAL if matches[0][-1] in subject else BoilerplateHint.PLAIN,
        subject,
    )


def extract_word_set(text: str) -> frozenset[str]:
    return frozenset(_LETTERS.findall(text.lower()))
