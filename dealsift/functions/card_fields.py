"""Column expressions that extract funding announcement fields from a card's text and links."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    when,
)

from dealsift import rules
from dealsift.functions.text import (
    WORD_END,
    WORD_START,
    case_when,
    has_word,
    default_if_empty,
    normalize_whitespace,
    whole_word_pattern,
)

# Matches a monetary amount: currency, number and optional unit. The legacy pattern omits 'USD' and requires
# neither a word boundary nor a digit, so it extracts 'rs ,' from 'investors,'.
_UNIT = "(Mn|Bn|Cr|Lakh|million|billion)?"
_CURRENCY = rf"(?=[UuIiRr₹$])((?i)(?=.[sn]){WORD_START}(?:US\$|USD|INR|Rs\.?)|₹|\$)"
_MONEY = rf"{_CURRENCY}(?iU)\s*+([0-9][0-9,.]*+)\s*+{_UNIT}"
_LEGACY_MONEY = rf"(?iU)(US\$|INR|₹|\$|Rs\.?)\s*+([\d,.]++)\s*+{_UNIT}"

# Free-text date patterns, in priority order: 'Jan 15, 2024' and '15 January 2024'.
_DATE_PATTERNS = (
    r"[A-Z][a-z]{2}\s++[0-9]{1,2},\s++[0-9]{4}",
    r"[0-9]{1,2}\s++[A-Z][a-z]++\s++[0-9]{4}",
)

_NAME_SEPARATORS = f"(?i) ?(?:(?:,|{whole_word_pattern('and')}) ?)++"
_LIST_PADDING = " \t:-–—"


def extract_headline_name(heading: Column, site: Column) -> Column:
    """Strip a trailing '| site' and then a trailing '- Funding' from the heading. Return Unknown if nothing remains."""
    escaped_site = regexp_replace(site, r"\p{Punct}", r"\\$0")
    suffix_pattern = concat(lit(r"(?iU)\|\s*"), escaped_site, lit(r"\s*\z"))
    stripped = when(
        heading.contains("|"), regexp_replace(heading, suffix_pattern, lit(""))
    ).otherwise(heading)
    return default_if_empty(
        normalize_whitespace(regexp_replace(stripped, r"(?iU)-\s*+Funding\s*+\z", "")),
        rules.UNKNOWN,
    )


def money_mention(text: Column, legacy: bool = False) -> Column:
    """Extract the first amount's currency, number and unit verbatim, joined by single spaces; Undisclosed if none."""
    pattern = _LEGACY_MONEY if legacy else _MONEY
    mention = regexp_extract(text, pattern, 0)
    return default_if_empty(
        rtrim(regexp_replace(mention, pattern, "$1 $2 $3")), rules.UNDISCLOSED
    )


def find_first_keyword(
    lower_text: Column, keywords: Sequence[str], default: str
) -> Column:
    """Return the first entry of ``keywords`` with a whole-word match in ``lower_text``, as listed, or ``default``."""
    return case_when(
        ((has_word(lower_text, keyword), keyword) for keyword in keywords), default
    )


def named_investors(
    text: Column,
    lower_text: Column,
    triggers: Sequence[str] = rules.INVESTOR_TRIGGERS,
    legacy: bool = False,
) -> Column:
    """Extract the investor names after the first trigger phrase that yields any, joined by ', '; Unknown if none.

    The list ends at the end of the sentence or line and is split on commas and 'and'. Under the legacy rules it
    extends to the end of the card and is split on commas only.
    """
    span_pattern, separators = (
        (".*", " ?(?:, ?)++") if legacy else (r"[^.\n]*", _NAME_SEPARATORS)
    )

    def extract_names_after(trigger: str) -> Column:
        span = regexp_extract(text, f"(?is){re.escape(trigger)}({span_pattern})", 1)
        names = regexp_replace(
            normalize_whitespace(btrim(span, lit(_LIST_PADDING))), separators, ", "
        )
        return when(
            lower_text.contains(trigger.lower()), btrim(names, lit(", "))
        ).otherwise("")

    candidates = array_remove(
        array(*map(extract_names_after, triggers), lit(rules.UNKNOWN)), ""
    )
    return candidates[0]


def extract_date_text(text: Column) -> Column:
    """Return the first substring matching a date pattern, trying the patterns in order, or null if none matches."""
    patterns = (
        f"(?U)(?={date_pattern}){WORD_START}{date_pattern}{WORD_END}"
        for date_pattern in _DATE_PATTERNS
    )
    return coalesce(*[regexp_substr(text, lit(pattern)) for pattern in patterns])


def absolute_url(href: Column, base_url: Column) -> Column:
    """Prefix ``href`` with the origin of ``base_url`` unless it is absolute. Return ``base_url`` for a null ``href``."""
    origin = regexp_replace(
        base_url, r"(?s)\A([^/]*//)(?:[^/?#]*@)?([^/?#]*).*", "$1$2"
    )
    return (
        when(href.isNull(), base_url)
        .when(href.startswith("https://") | href.startswith("http://"), href)
        .when(href.startswith("/"), concat(origin, href))
        .otherwise(concat(origin, lit("/"), href))
    )


def extract_url_sector(
    url: Column, keywords: Sequence[str] = rules.URL_SECTOR_WORDS
) -> Column:
    """Return the leftmost sector keyword in the lowercased URL, including the host, or an empty string if none."""
    pattern = "(?<![a-z0-9])(?:{})(?![a-z0-9])".format(
        "|".join(map(re.escape, keywords))
    )
    return regexp_extract(lower(url), pattern, 0)
