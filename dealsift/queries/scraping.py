"""Queries over the fetch log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import cards, crawls, extraction
from dealsift.plans import scrape
from dealsift.queries.workspace import RUN_TIME, new_output
from dealsift.schemas import RAW_FIELDS
from dealsift.sources.tables import read_table

CARD_KEY = ("fetch_id", "card_pos")


def scrape_to_raw_snapshots(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each run's records from its primary or fallback site as JSON, and read them back."""
    pages_df = read_table(spark, tables, "fetched_pages")
    return scrape.read_snapshots(
        scrape.write_snapshots(pages_df, new_output(spark, "snapshots"), run_time)
    )


def browser_pages_to_raw_snapshots(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the records from browser-rendered pages as JSON, and read them back."""
    pages_df = read_table(spark, tables, "fetched_pages")
    output = new_output(spark, "snapshots")
    return scrape.read_snapshots(
        scrape.write_snapshots(pages_df, output, run_time, [crawls.BROWSER])
    )


def split_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Split successfully fetched pages into announcement cards with their text, headings and link."""
    return _read_cards(spark, tables).select(
        *CARD_KEY, "card_text", "h2", "h3", "page_title", "href"
    )


def extract_names(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each card's headline as ``startup_name``."""
    return extraction.extract_names(_read_cards(spark, tables)).select(
        *CARD_KEY, "startup_name"
    )


def extract_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the first monetary amount from each card."""
    return extraction.extract_amounts(_read_cards(spark, tables)).select(
        *CARD_KEY, "funding_amount"
    )


def extract_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the funding round from each card."""
    return extraction.extract_rounds(_read_cards(spark, tables)).select(
        *CARD_KEY, "funding_round"
    )


def extract_sectors(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the raw sector from each card's tags or URL."""
    return extraction.extract_sectors(
        extraction.resolve_urls(_read_cards(spark, tables))
    ).select(*CARD_KEY, "sector")


def extract_investors(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the investor names from each card."""
    return extraction.extract_investors(_read_cards(spark, tables)).select(
        *CARD_KEY, "investor_names"
    )


def extract_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the city from each card."""
    return extraction.extract_cities(_read_cards(spark, tables)).select(
        *CARD_KEY, "city"
    )


def extract_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each card's unparsed publication date and record where it was found."""
    return extraction.extract_dates(_read_cards(spark, tables)).select(
        *CARD_KEY, "date_published", "found_in"
    )


def resolve_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each card's link to an absolute article URL."""
    return extraction.resolve_urls(_read_cards(spark, tables)).select(
        *CARD_KEY, "article_url"
    )


def extract_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each card into a nine-field raw record."""
    return extraction.extract_records(_read_cards(spark, tables)).select(
        *CARD_KEY, *RAW_FIELDS
    )


def legacy_extraction_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Count the cards where the legacy and current extraction rules disagree, per site and field."""
    return extraction.compare_legacy_extraction(_read_cards(spark, tables))


def crawl_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return page counts by outcome and the record count for each primary and fallback crawl."""
    pages_df = crawls.filter_by_roles(
        read_table(spark, tables, "fetched_pages"), crawls.SITE_ROLES
    )
    return crawls.summarize_crawls(
        crawls.get_attempted_pages(pages_df, cards.count_cards(pages_df))
    )


def select_source(spark: SparkSession, tables: str) -> DataFrame:
    """Select the primary or fallback site as each run's source, and report the reason."""
    return crawls.select_source(crawl_summary(spark, tables))


def site_block_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize blocked requests into the periods during which each site blocked the crawler."""
    return crawls.sessionize_blocks(read_table(spark, tables, "fetched_pages"))


def _read_cards(spark: SparkSession, tables: str) -> DataFrame:
    return cards.split_cards(
        cards.filter_served_pages(read_table(spark, tables, "fetched_pages"))
    )
