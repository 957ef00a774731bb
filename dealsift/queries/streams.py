"""Streaming queries that process all available data in an input table and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession

from dealsift import schemas
from dealsift.operators.archive import explode_archive_fields
from dealsift.operators.scorer import train_model
from dealsift.plans.score import save_model
from dealsift.queries.workspace import new_store
from dealsift.sources.scratch import new_scratch_path
from dealsift.sources.tables import stream_table, table_path
from dealsift.streaming import ingest, monitors
from dealsift.streaming.arrivals import ParquetSource


def stream_ingest_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest snapshot files and return the new leads, scored by a model trained on the stored leads."""
    store = new_store(spark, tables, leads=True, archive=True)
    if training_result := train_model(store.leads.read()):
        save_model(training_result, store.models, evaluate=False)
    snapshot_source = _stream_source(spark, tables, "raw_files")
    ingest.ingest_leads(
        snapshot_source, store, f"{store.root}/checkpoint"
    ).awaitTermination()
    return store.leads.appended(schemas.FILE_LEAD)


def stream_archive_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert snapshot files into the archive and return every archived field with its source file."""
    store = new_store(spark, tables, archive=True)
    snapshot_source = _stream_source(spark, tables, "raw_files")
    ingest.upsert_archive(
        snapshot_source, store.archive, f"{store.root}/checkpoint"
    ).awaitTermination()
    fields_df = explode_archive_fields(store.archive.read())
    return fields_df.select(
        "article_url", "field", "value", "origin.file_id", "loaded_at"
    )


def stream_new_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct articles on the fetched pages that are not yet in the lead table."""
    store = new_store(spark, tables, leads=True)
    article_table = ingest.article_table(spark, f"{store.root}/articles")
    page_source = _stream_source(spark, tables, "fetched_pages")
    ingest.append_new_articles(
        page_source, store.leads, article_table, f"{store.root}/checkpoint"
    ).awaitTermination()
    return article_table.read()


def stream_dedup_announcements(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate raw records into announcements with occurrence counts and first and last seen times."""
    return _run_monitor(spark, tables, "raw_records", monitors.ANNOUNCEMENTS)


def stream_dashboard_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally aggregate the dashboard's counts and sums per sector, city, priority and date."""
    return _run_monitor(spark, tables, "stored_leads", monitors.DASHBOARD_TOTALS)


def stream_crawl_health(spark: SparkSession, tables: str) -> DataFrame:
    """Count successful, blocked and failed fetches per site and hour."""
    return _run_monitor(spark, tables, "fetched_pages", monitors.CRAWL_HEALTH)


def _stream_source(spark: SparkSession, tables: str, name: str) -> ParquetSource:
    return ParquetSource(spark, table_path(tables, name), schemas.INPUT_TABLES[name])


def _run_monitor(
    spark: SparkSession, tables: str, name: str, monitor: monitors.Monitor
) -> DataFrame:
    root = new_scratch_path(spark, "monitor")
    sink_table = monitor.table(spark, f"{root}/table")
    monitor.start(
        stream_table(spark, tables, name), sink_table, f"{root}/checkpoint"
    ).awaitTermination()
    return sink_table.read()
