"""Backfills the daily schedule: cleans and loads every raw record that has not been loaded yet, in date order."""

import logging
from datetime import date, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from dealsift import schemas
from dealsift.operators.cleaning import clean_records
from dealsift.plans.load import insert_batches
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import checksum
from dealsift.sources.versions import APPEND

DAILY_RUN_AT = time(18, 30)
DAYS_PER_COMMIT = 31

# Alongside its leads, each commit stores run counts, per-day checksums and the processed record ids.
RUNS, DAYS, RECORDS = "runs", "days", "records"
LABEL_PREFIX = "days-through-"
COUNT_COLUMNS = ("records", "cleaned", "rejected", "inserted", "skipped")
FINISHED_RUN_SCHEMA = schemas.columns(
    run_date=schemas.DATE, **dict.fromkeys([*COUNT_COLUMNS, "table_rows"], schemas.LONG)
)
PROCESSED_DAY_SCHEMA = schemas.columns(run_date=schemas.DATE, contents=schemas.TEXT)
PROCESSED_RECORD_SCHEMA = schemas.columns(run_date=schemas.DATE, record_id=schemas.LONG)

log = logging.getLogger(__name__)


def backfill(
    raw: DataFrame,
    lead_table: LeadTable,
    through: date | None = None,
    run_at: time = DAILY_RUN_AT,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Process pending days up to ``through``, oldest first, and return the counts for all processed days.

    Each ``scraped_at`` date is one run. A day is pending if its record id checksum has not been committed, which
    covers both skipped days and days with late-arriving records. Only unprocessed records are loaded, and their counts
    are added to the day's totals. Loading days sequentially is equivalent to keeping the earliest day per URL, so
    several days share one lead table scan and one commit, which also marks them as processed.
    """
    dated_records = raw.withColumn("run_date", col("scraped_at").cast("date"))
    due_records = (
        dated_records.filter(col("run_date") <= through) if through else dated_records
    )
    checksums = due_records.groupBy("run_date").agg(
        checksum(["record_id"]).cast("string").alias("contents")
    )
    pending_days = materialize(
        checksums.join(
            lead_table.appended(PROCESSED_DAY_SCHEMA, LABEL_PREFIX, DAYS),
            PROCESSED_DAY_SCHEMA.names,
            "left_anti",
        )
    )
    days = sorted(row.run_date for row in pending_days.collect())
    for start in range(0, len(days), days_per_commit):
        commit_days = days[start : start + days_per_commit]
        log.info("Loading the runs from %s through %s", commit_days[0], commit_days[-1])
        _load_days(commit_days, dated_records, pending_days, lead_table, run_at)
    runs = lead_table.appended(FINISHED_RUN_SCHEMA, LABEL_PREFIX, RUNS).groupBy(
        "run_date"
    )
    return runs.agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        F.max("table_rows").alias("table_rows"),
    )


def get_last_committed_day(lead_table: LeadTable) -> date | None:
    """Return the latest day that ``backfill`` has committed to this table."""
    return (
        lead_table.appended(FINISHED_RUN_SCHEMA, LABEL_PREFIX, RUNS)
        .agg(F.max("run_date"))
        .first()[0]
    )


def _load_days(
    days: list[date],
    dated_records: DataFrame,
    pending_days: DataFrame,
    lead_table: LeadTable,
    run_at: time,
) -> None:
    batch_cols = ["run_date", "batch_id"]
    record_key = PROCESSED_RECORD_SCHEMA.names
    in_commit = col("run_date").isin(days)
    records = dated_records.filter(in_commit)
    processed_ids = lead_table.appended(
        PROCESSED_RECORD_SCHEMA, LABEL_PREFIX, RECORDS
    ).filter(in_commit)
    run_time = concat_ws(" ", "run_date", lit(run_at.isoformat())).cast("timestamp_ntz")
    # Include already processed records in cleaning so that their late-arriving duplicates are still dropped.
    cleaned = clean_records(records, run_time, ["record_id"], batch_cols).drop("copies")
    cleaned = materialize(cleaned.join(processed_ids, record_key, "left_anti"))
    existing_leads = lead_table.read()
    existing_keys = lead_table.keys_taken(cleaned)
    with lead_table.commit(f"{LABEL_PREFIX}{days[-1]}", APPEND) as version:
        new_ids = (
            records.select(*record_key)
            .distinct()
            .join(processed_ids, record_key, "left_anti")
        )
        new_ids, _ = version.write_all(
            {RECORDS: new_ids, DAYS: pending_days.filter(in_commit)}
        )
        record_counts = new_ids.groupBy("run_date").agg(count("*").alias("records"))
        report = insert_batches(version, cleaned, existing_keys, batch_cols, record_key)
        outcome_sums = [
            F.sum(name).alias(name) for name in ("rejected", "inserted", "skipped")
        ]
        load_counts = report.groupBy("run_date").agg(
            F.sum("rows_in").alias("cleaned"), *outcome_sums
        )
        runs = record_counts.join(load_counts, "run_date", "left").fillna(0)
        # This unpartitioned window only spans one row per day in the commit.
        runs = runs.withColumn(
            "added", F.sum("inserted").over(Window.orderBy("run_date"))
        )
        table_rows = existing_leads.agg(count("*")).scalar() + col("added")
        version.write(
            RUNS,
            runs.withColumn("table_rows", table_rows).select(
                *FINISHED_RUN_SCHEMA.names
            ),
        )
    lead_table.tidy()
