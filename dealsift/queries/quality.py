"""Data quality queries: anomaly detection, duplicate detection and news source comparison."""

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import matching, quality
from dealsift.plans import maintain
from dealsift.queries.workspace import new_output
from dealsift.sources.tables import read_table


def amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored amounts far above their funding round's median, such as dollars parsed as millions."""
    return quality.find_amount_outliers(read_table(spark, tables, "stored_leads"))


def republished_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored leads that refer to the same article under different URLs."""
    return quality.find_republished_leads(read_table(spark, tables, "stored_leads"))


def announcement_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster raw records that are transitively linked by edits and reprints."""
    return matching.cluster_announcements(*_records_and_sites(spark, tables))


def consolidate_announcements(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each announcement's edits and reprints into one record with the latest known value of each field."""
    return maintain.consolidate(
        *_records_and_sites(spark, tables), new_output(spark, "announcements")
    )


def match_reworded_announcements(spark: SparkSession, tables: str) -> DataFrame:
    """Match reports of the same deal across sites despite differing headlines, dates or currencies."""
    return matching.find_reworded_announcements(
        read_table(spark, tables, "raw_records")
    )


def match_retold_deals(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each row of ``retold_records`` to a deal, regardless of wording, spelling or currency."""
    return matching.group_deals(read_table(spark, tables, "retold_records"))


def source_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count each site's records with a missing link, amount, date, sector or city."""
    return quality.summarize_source_quality(*_records_and_sites(spark, tables))


def source_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the announcements shared by each pair of sites, and how many were seen first on each."""
    return quality.compute_source_overlap(*_records_and_sites(spark, tables))


def _records_and_sites(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "raw_records"), read_table(
        spark, tables, "news_sites"
    )
