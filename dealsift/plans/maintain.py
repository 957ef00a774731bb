"""Maintenance jobs for the stores. Lead ages and scores are computed at insert time; these jobs refresh them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from dealsift import schemas
from dealsift.functions.dates import age_in_days
from dealsift.operators.archive import archive_to_records
from dealsift.operators.cleaning import clean_records
from dealsift.operators.matching import consolidate_announcements
from dealsift.plans.score import train_or_reuse
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.versions import ROWS, VersionedFolder


def with_current_ages(leads: DataFrame, run_date: date) -> DataFrame:
    """The leads with ``days_since_funding`` as of ``run_date``."""
    return leads.withColumn(
        "days_since_funding", age_in_days("date_published", run_date)
    )


def refresh_ages(lead_table: LeadTable, run_date: date) -> DataFrame:
    """Commit a new version of the lead table with only the ages updated.

    The new files also include the audit column ``old_days``, which is hidden from table readers. Returns the rows as
    written.
    """
    with_old_days = lead_table.read().withColumn("old_days", col("days_since_funding"))
    with lead_table.revise(f"ages-{run_date}") as version:
        return version.write(ROWS, with_current_ages(with_old_days, run_date))


def rescore(
    lead_table: LeadTable, models: VersionedFolder, run_date: date
) -> DataFrame:
    """Retrain on the leads at their current ages, and commit them with new ages, scores and priorities.

    The new files also include the audit columns ``old_score``, ``old_priority`` and ``p_high``, which are hidden from
    table readers. Returns the rows as written.
    """
    refreshed_leads = with_current_ages(lead_table.read(), run_date)
    scorer = train_or_reuse(refreshed_leads, models)
    audit_cols = {"old_score": col("lead_score"), "old_priority": col("lead_priority")}
    with lead_table.revise(f"scores-{run_date}") as version:
        return version.write(
            ROWS,
            scorer.score(refreshed_leads.withColumns(audit_cols)).select(
                *schemas.LEAD_FIELDS, *audit_cols, "p_high"
            ),
        )


def reprocess_archive(
    archive: DataFrame, leads: DataFrame, output: VersionedFolder
) -> DataFrame:
    """Rerun cleaning on the full archive into a separate table, flagging URLs already in ``leads`` as ``is_stored``.

    Each record is cleaned as of its own ``loaded_at``. Deduplication keeps the earliest record per announcement.
    """
    reprocessed = clean_records(
        archive_to_records(archive), col("loaded_at"), ["loaded_at", "article_url"]
    )
    stored_urls = leads.select("article_url", lit(True).alias("is_stored")).distinct()
    flagged = reprocessed.join(stored_urls, "article_url", "left")
    with output.commit() as version:
        return version.write(
            ROWS,
            flagged.select(
                *schemas.LEAD_FIELDS, isnotnull("is_stored").alias("is_stored")
            ),
        )


def consolidate(raw: DataFrame, sites: DataFrame, output: VersionedFolder) -> DataFrame:
    """Commit one merged record per announcement, preserving values that keep-first deduplication would drop."""
    with output.commit() as version:
        return version.write(ROWS, consolidate_announcements(raw, sites))
