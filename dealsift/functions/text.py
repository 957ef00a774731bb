"""Text functions that handle Unicode whitespace and word boundaries, which ``trim`` and ``\\b`` do not."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space, and trim."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or the empty string with ``default``."""
    return coalesce(null_if_empty(text), lit(default))


def whole_word_pattern(word: str) -> str:
    """Build a regex that matches ``word`` with no adjacent letter, digit or underscore.

    The lookbehind runs only after the word matches, which is far cheaper than running it at every character.
    """
    literal = re.escape(word)
    return f"{literal}(?<={WORD_START}{literal}){WORD_END}"


def has_word(lowercase_text: Column, word: str) -> Column:
    """Check whether lowercase text contains ``word`` as a whole word. The substring test rejects most rows cheaply."""
    return lowercase_text.contains(word.lower()) & lowercase_text.rlike(
        whole_word_pattern(word.lower())
    )


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)
