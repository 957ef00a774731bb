"""Normalized keys for matching companies, investors and articles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    when,
)

from dealsift import rules
from dealsift.functions.text import normalize_whitespace

COMPANY_PLACEHOLDERS = ("", rules.UNKNOWN.lower(), rules.UNKNOWN_STARTUP.lower())
INVESTOR_PLACEHOLDERS = (rules.UNKNOWN.lower(),)

_TRIMMED_LIST_ITEM = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def company_key(startup_name: Column) -> Column:
    """Lowercase the name and normalize its whitespace. Placeholder names become null."""
    key = lower(normalize_whitespace(startup_name))
    return when(~key.isin(*COMPANY_PLACEHOLDERS), key)


def investor_list(
    investor_names: Column, placeholders: Sequence[str] = INVESTOR_PLACEHOLDERS
) -> Column:
    """Split a comma-separated list into distinct lowercase names, in order, without placeholders. Null stays null."""
    names = regexp_extract_all(lower(investor_names), lit(_TRIMMED_LIST_ITEM), 0)
    return array_except(names, lit(list(placeholders)))


def article_address(url: Column) -> Column:
    """Normalize a URL by removing its query, fragment, scheme, 'www.' and trailing slashes."""
    return rtrim(
        regexp_extract(url, r"\A(?:https?://)?(?:www\.)?([^?#]*)", 1), lit("/")
    )
