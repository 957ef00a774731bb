"""Queries over the raw archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import archive, snapshots
from dealsift.plans import load, maintain, refresh
from dealsift.queries.workspace import RUN_TIME, new_output, new_store
from dealsift.sources.tables import read_table

FIELD_COLUMNS = ("article_url", "field", "value", "loaded_at")


def upsert_raw_archive(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the snapshot files into the archive and return one row per document field."""
    archive_table = new_store(spark, tables, archive=True).archive
    load.upsert_raw_archive(
        read_table(spark, tables, "raw_files"), archive_table, run_time
    )
    return archive.explode_archive_fields(archive_table.read()).select(*FIELD_COLUMNS)


def archive_crawl_snapshots(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Scrape each crawl run, upsert its snapshot into the archive and return one row per document field."""
    store = new_store(spark, tables, archive=True)
    refresh.archive_crawls(read_table(spark, tables, "fetched_pages"), store, run_time)
    return archive.explode_archive_fields(store.archive.read()).select(*FIELD_COLUMNS)


def reprocess_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild leads from the archive with the current cleaning rules, flagging those already in the lead table."""
    leads = read_table(spark, tables, "stored_leads")
    rebuilt_leads = maintain.reprocess_archive(
        _read_archive(spark, tables), leads, new_output(spark, "rebuilt")
    )
    return rebuilt_leads.drop("lead_score", "lead_priority", "scraped_at")


def archive_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the fields and JSON types observed in the archived documents."""
    return archive.profile_fields(_read_archive(spark, tables))


def archive_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every archived value that a snapshot file overwrites with a different value."""
    records = snapshots.extract_snapshot_documents(
        snapshots.split_snapshots(read_table(spark, tables, "raw_files"))
    )
    return archive.build_change_history(_read_archive(spark, tables), records)


def archive_lead_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the lead table with the archive by article URL, reporting missing records and value mismatches."""
    return archive.reconcile(
        read_table(spark, tables, "stored_leads"), _read_archive(spark, tables)
    )


def _read_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_archive")
