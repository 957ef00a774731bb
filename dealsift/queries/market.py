"""Queries about investors and companies."""

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import companies, investors, resolution
from dealsift.sources.tables import read_table


def investor_portfolios(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each investor's deal count, funding, top sector and active period."""
    return investors.summarize_portfolios(_leads(spark, tables))


def co_investor_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find investor pairs with shared deals and compute their portfolio overlap."""
    return investors.compute_co_investor_overlap(_leads(spark, tables))


def investor_syndicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of investors connected by repeated co-investments."""
    return investors.find_syndicates(_leads(spark, tables))


def investor_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each investor's PageRank in the co-investment graph."""
    return investors.compute_investor_pagerank(_leads(spark, tables))


def approx_frequent_investors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most frequently mentioned investors in the raw records, with approximate counts."""
    return investors.find_frequent_investors(read_table(spark, tables, "raw_records"))


def company_round_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each company's announcements in order, with the time since the previous one and cumulative funding."""
    return companies.build_round_history(_leads(spark, tables)).drop("previous_amount")


def round_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the frequency and duration of transitions between funding stages."""
    return companies.summarize_round_transitions(
        companies.build_round_history(_leads(spark, tables))
    )


def match_new_leads_to_history(spark: SparkSession, tables: str) -> DataFrame:
    """Match each new lead to its company's history in the lead table."""
    return companies.match_to_history(
        read_table(spark, tables, "cleaned_leads"), _leads(spark, tables)
    )


def resolve_companies(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each stored lead's headline to a company entity."""
    return resolution.resolve_companies(_leads(spark, tables))


def resolve_imported_companies(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each imported lead to a company entity, handling misspelled and ambiguous names."""
    return resolution.resolve_companies(read_table(spark, tables, "imported_leads"))


def _leads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_leads")
