"""Queries that validate and clean raw records."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealsift import schemas
from dealsift.operators import cleaning
from dealsift.plans import clean
from dealsift.queries.workspace import RUN_DATE, RUN_TIME, new_output
from dealsift.sources.tables import read_table


def clean_snapshots_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Clean each snapshot file, write the leads to CSV and read them back."""
    files = read_table(spark, tables, "raw_files")
    return clean.read_cleaned_files(
        clean.clean_snapshots_to_csv(files, new_output(spark, "cleaned"))
    )


def validate_raw_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status and element counts of each snapshot file, quarantining invalid files."""
    return clean.validate_snapshots(
        read_table(spark, tables, "raw_files"), new_output(spark, "validated")
    )


def read_raw_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Read all snapshot records with their file IDs and positions, reporting files that yield no records."""
    return clean.read_snapshot_records(
        read_table(spark, tables, "raw_files"), new_output(spark, "unread-files")
    )


def normalize_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each record's funding amount to millions of US dollars."""
    records = cleaning.normalize_amounts(_read_raw_records(spark, tables))
    return records.select("record_id", "funding_amount_raw", "funding_amount_usd_mn")


def normalize_dates(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse each record's publication date, or fall back to the run date and flag it as estimated."""
    records = cleaning.normalize_dates(_read_raw_records(spark, tables), run_date)
    return records.select("record_id", "date_published", "date_was_estimated")


def normalize_sectors(spark: SparkSession, tables: str) -> DataFrame:
    """Map each record's sector to a standard category."""
    return cleaning.normalize_sectors(_read_raw_records(spark, tables)).select(
        "record_id", "sector"
    )


def normalize_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Map each record's city to its canonical name."""
    return cleaning.normalize_cities(_read_raw_records(spark, tables)).select(
        "record_id", "city"
    )


def fill_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Replace empty strings with null and fill missing required values with placeholders."""
    return cleaning.fill_missing(_read_raw_records(spark, tables)).select(
        "record_id", *schemas.RAW_FIELDS
    )


def dedup_announcements(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Map each record to the record retained for its announcement after deduplication."""
    return cleaning.audit_deduplication(_read_raw_records(spark, tables), run_date)


def clean_records(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean all raw records as a single batch and return unscored leads."""
    return cleaning.clean_records(
        _read_raw_records(spark, tables), run_time, ["record_id"]
    ).drop("copies")


def cleaning_report(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the cleaning step's input, dropped and output row counts per scrape batch."""
    records = _read_raw_records(spark, tables).select(
        "batch_id", "record_id", "funding_amount", *cleaning.ANNOUNCEMENT_KEY
    )
    cleaned_records = cleaning.clean_records(
        records, run_time, ["record_id"], ["batch_id"]
    )
    return cleaning.build_cleaning_report(cleaned_records, ["batch_id"])


def legacy_rule_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw amounts and sectors that the legacy and current rules normalize differently."""
    return cleaning.compare_legacy_rules(_read_raw_records(spark, tables))


def _read_raw_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_records")
