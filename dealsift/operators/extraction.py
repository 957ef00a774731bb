"""Extract raw records from announcement cards. Each step adds one field to the output of ``split_cards``.

``legacy=True`` reproduces the older extraction rules, for comparison with the data they produced. Those rules
extract no funding stages, cities or free-text dates, and match amounts and investors less strictly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    initcap,
    isnotnull,
    isnull,
    lower,
    upper,
    when,
)

from dealsift import rules
from dealsift.functions import card_fields
from dealsift.functions.markup import CARD_COLUMNS
from dealsift.functions.text import case_when
from dealsift.scaling.barriers import method_break
from dealsift.schemas import RAW_FIELDS

# Markup date sources in order of precedence, each mapped to its ``split_cards`` column.
DATE_MARKUP = {"card_time": "card_time", "page_time": "page_time", "meta": "meta_time"}


def extract_names(cards: DataFrame) -> DataFrame:
    """Add ``startup_name`` from the first h2, else the first h3, else the page title, with site suffixes removed."""
    heading = case_when(
        (col(name) != "", col(name)) for name in ("h2", "h3", "page_title")
    )
    return cards.withColumn(
        "startup_name", card_fields.extract_headline_name(heading, col("source"))
    )


def extract_amounts(cards: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``funding_amount``: the raw text of the first monetary amount in the card."""
    return cards.withColumn(
        "funding_amount", card_fields.money_mention(col("card_text"), legacy)
    )


def extract_rounds(
    cards: DataFrame, stages: Sequence[str] = rules.FUNDING_ROUNDS
) -> DataFrame:
    """Add ``funding_round``: the first of ``stages`` found in the card text."""
    stage = card_fields.find_first_keyword(col("_lowered"), stages, rules.UNDISCLOSED)
    return _from_lowered_text(cards, "funding_round", stage)


def extract_cities(cards: DataFrame, cities: Sequence[str] = rules.CITIES) -> DataFrame:
    """Add ``city``: the first of ``cities`` found in the card text."""
    return _from_lowered_text(
        cards,
        "city",
        card_fields.find_first_keyword(col("_lowered"), cities, rules.UNKNOWN),
    )


def extract_investors(cards: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``investor_names``: the names that follow a phrase such as 'led by'."""
    names = card_fields.named_investors(
        col("card_text"), col("_lowered"), legacy=legacy
    )
    return _from_lowered_text(cards, "investor_names", names)


def extract_dates(cards: DataFrame, read_prose: bool = True) -> DataFrame:
    """Add the raw ``date_published`` string and its source, ``found_in``.

    Missing dates stay null so that the cleaning step can flag the dates it imputes as estimated.
    """
    markup_dates = [
        (col(name) != "", source, col(name)) for source, name in DATE_MARKUP.items()
    ]
    text_date = card_fields.extract_date_text(col("card_text")) if read_prose else None
    with_date = cards.withColumn(
        "date_published",
        case_when([(has_date, date) for has_date, _, date in markup_dates], text_date),
    )
    source_cases = [(has_date, source) for has_date, source, _ in markup_dates] + [
        (isnotnull("date_published"), "text")
    ]
    return with_date.withColumn("found_in", case_when(source_cases, "none"))


def resolve_urls(cards: DataFrame) -> DataFrame:
    """Add ``article_url``: the absolute URL of the card's first link, or the listing page URL if it has none."""
    return cards.withColumn(
        "article_url", card_fields.absolute_url(col("href"), col("base_url"))
    )


def extract_sectors(cards: DataFrame) -> DataFrame:
    """Add ``sector`` from the card's first tag, else from a keyword in the ``article_url`` added by ``resolve_urls``."""
    is_untagged = isnull("tag_text")
    with_keyword = cards.withColumn(
        "_word", when(is_untagged, card_fields.extract_url_sector(col("article_url")))
    )
    keyword = col("_word")
    cases = [
        (~is_untagged, col("tag_text")),
        (keyword.isin(*rules.SECTOR_ACRONYMS), upper(keyword)),
        (keyword != "", initcap(keyword)),
    ]
    return with_keyword.withColumn("sector", case_when(cases, rules.UNKNOWN)).drop(
        "_word"
    )


def extract_records(cards: DataFrame, legacy: bool = False) -> DataFrame:
    """Replace each card's markup columns with the nine raw fields. Only the date may be null."""
    records = (
        _with_lowered_text(cards)
        .transform(extract_names)
        .transform(extract_amounts, legacy)
        .transform(extract_rounds, () if legacy else rules.FUNDING_ROUNDS)
        .transform(extract_cities, () if legacy else rules.CITIES)
        .transform(extract_investors, legacy)
        .transform(method_break)
        .transform(extract_dates, not legacy)
        .transform(resolve_urls)
        .transform(extract_sectors)
    )
    return records.select(*cards.drop(*CARD_COLUMNS, *RAW_FIELDS).columns, *RAW_FIELDS)


def compare_legacy_extraction(cards: DataFrame) -> DataFrame:
    """Compare legacy and current extraction, counting total ``cards`` and ``differing`` ones per site and affected field."""
    legacy = extract_investors(extract_amounts(cards, legacy=True), legacy=True)
    legacy = legacy.withColumnsRenamed(
        {"funding_amount": "legacy_amount", "investor_names": "legacy_investors"}
    )
    current = extract_investors(
        extract_cities(extract_rounds(extract_amounts(method_break(legacy))))
    )
    current = extract_dates(method_break(current))
    mismatch_flags = {
        "funding_amount": col("funding_amount") != col("legacy_amount"),
        "funding_round": col("funding_round") != rules.UNDISCLOSED,
        "investor_names": col("investor_names") != col("legacy_investors"),
        "city": col("city") != rules.UNKNOWN,
        "date_published": col("found_in") == "text",
    }
    counts = current.groupBy("source").agg(
        count("*").alias("cards"),
        *[count_if(flag).alias(name) for name, flag in mismatch_flags.items()]
    )
    by_field = counts.unpivot(
        ["source", "cards"], list(mismatch_flags), "field", "differing"
    )
    return by_field.select("source", "field", "cards", "differing")


def _with_lowered_text(cards: DataFrame) -> DataFrame:
    return (
        cards
        if "_lowered" in cards.columns
        else cards.withColumn("_lowered", lower("card_text"))
    )


def _from_lowered_text(cards: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add ``expr`` as ``output_col``, lowercasing the text once in a temporary column as ``expr`` reads it repeatedly."""
    return method_break(_with_lowered_text(cards)).select(
        *cards.columns, expr.alias(output_col)
    )
