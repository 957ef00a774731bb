"""Map free-text sectors and cities to the canonical names used in the lead table."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column

from dealsift import rules
from dealsift.functions.text import case_when, has_word, default_if_empty

SectorRules = Sequence[tuple[str, Sequence[str]]]


def categorize_sector(
    lower_tag: Column,
    sector_rules: SectorRules = rules.SECTOR_RULES,
    legacy: bool = False,
) -> Column:
    """Return the category of the first rule with a keyword in the lowercased tag, or Other if none matches.

    The legacy rules also match short keywords as substrings, so 'retail' maps to AI/ML. They also omit the
    keyword 'hospitality', so that tag matches 'hospital' instead.
    """

    def matches_keyword(keyword: str) -> Column:
        whole_word_only = keyword in rules.WHOLE_WORD_SECTOR_KEYS and not legacy
        return (
            has_word(lower_tag, keyword)
            if whole_word_only
            else lower_tag.contains(keyword)
        )

    if legacy:
        sector_rules = [
            (name, [kw for kw in keywords if kw != "hospitality"])
            for name, keywords in sector_rules
        ]
    cases = (
        (reduce(operator.or_, map(matches_keyword, keywords)), name)
        for name, keywords in sector_rules
        if keywords
    )
    return case_when(cases, rules.OTHER_SECTOR)


def normalize_city(
    trimmed_city: Column, aliases: Mapping[str, str] = rules.CITY_ALIASES
) -> Column:
    """Return the canonical name for a trimmed city. Aliases must match exactly; other cities pass through."""
    cases = ((trimmed_city == alias, name) for alias, name in aliases.items())
    return case_when(cases, default_if_empty(trimmed_city, rules.UNKNOWN))
