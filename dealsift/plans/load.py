"""Loads the lead table and the raw archive.

Each load commits its rows, report and quarantine atomically, under a label derived from its input. Loads are
idempotent: a rerun that finds the label skips the work and returns the same report.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dealsift.functions.leads import storage_order
from dealsift.operators import loading, snapshots
from dealsift.operators.archive import filter_archivable_records, merge_documents
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.scratch import materialize
from dealsift.sources.stores import Store
from dealsift.sources.tables import fingerprint
from dealsift.sources.versions import (
    APPEND,
    QUARANTINE,
    REPORT,
    ROWS,
    VIOLATIONS,
    KeyedTable,
    Version,
)


def load_lead_table(
    lines: DataFrame, lead_table: LeadTable, run_time: datetime
) -> Version:
    """Validate the staged CSV lines and append the new leads from every load with no constraint violations."""
    label = f"load-{fingerprint(lines)}"
    if existing_version := lead_table.find(label):
        return existing_version
    existing_keys = lead_table.keys_taken(lines)
    batch_cols = ["load_id"]
    order_cols = ["line_id"]
    with lead_table.commit(label, APPEND) as version:
        violations = version.write(
            VIOLATIONS, loading.check_constraints(lines, existing_keys)
        )
        candidates = loading.coerce_leads(
            loading.filter_accepted_batches(lines, violations, batch_cols, order_cols),
            run_time,
        )
        _write_load_results(
            version,
            lines,
            violations,
            loading.select_new_leads(candidates, existing_keys, order_cols),
            batch_cols,
            order_cols,
        )
    lead_table.tidy()
    return version


def append_batches(
    leads: DataFrame,
    lead_table: LeadTable,
    batch_cols: Sequence[str],
    order_cols: Sequence[str],
    label: str,
) -> Version:
    """Append typed leads that are not yet in the table, keeping the first by ``order_cols`` among duplicates.

    A length violation quarantines its entire batch. Inserted rows retain their batch and order
    columns in the data files. ``leads`` is read several times.
    """
    existing_keys = lead_table.keys_taken(leads)
    with lead_table.commit(label, APPEND) as version:
        insert_batches(version, leads, existing_keys, batch_cols, order_cols)
    lead_table.tidy()
    return version


def insert_batches(
    version: Version,
    leads: DataFrame,
    existing_keys: DataFrame,
    batch_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Insert leads as ``append_batches`` does, but within the caller's open commit. Return the load report."""
    position_cols = list(dict.fromkeys([*batch_cols, *order_cols]))
    violations = version.write(
        VIOLATIONS, loading.find_length_violations(leads, position_cols)
    )
    candidates = loading.filter_accepted_batches(
        leads, violations, batch_cols, order_cols
    )
    return _write_load_results(
        version,
        leads,
        violations,
        loading.select_new_leads(candidates, existing_keys, order_cols),
        batch_cols,
        order_cols,
    )


def upsert_raw_archive(
    files: DataFrame, archive: KeyedTable, run_time: datetime
) -> Version:
    """Upsert records from snapshot files into the archive, and quarantine unreadable files.

    The report has one row per file, where ``with_url`` is the accepted record count. Only changed documents
    are parsed, shuffled and written.
    """
    label = f"merge-{fingerprint(files)}"
    if existing_version := archive.find(label):
        return existing_version
    elements = materialize(snapshots.split_snapshots(files))
    accepted = filter_archivable_records(snapshots.extract_snapshot_documents(elements))
    parts = {
        REPORT: snapshots.build_file_report(elements),
        QUARANTINE: snapshots.find_unreadable_files(elements),
    }
    return archive.upsert(
        merge_documents(archive.lookup(accepted), accepted, run_time), label, **parts
    )


def load_both_stores(
    lines: DataFrame, files: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Load the lead table, then the archive. Commit and return a report of row counts per load and per file."""
    lead_report = (
        load_lead_table(lines, store.leads, run_time)
        .read(REPORT)
        .select(
            lit("leads").alias("store"),
            col("load_id").alias("batch_id"),
            "rows_in",
            col("inserted").alias("written"),
            "skipped",
            "rejected",
        )
    )
    archive_report = (
        upsert_raw_archive(files, store.archive, run_time)
        .read(REPORT)
        .select(
            lit("archive").alias("store"),
            col("file_id").alias("batch_id"),
            col("elements").alias("rows_in"),
            col("with_url").alias("written"),
            (col("elements") - col("with_url")).alias("skipped"),
            lit(0).alias("rejected"),
        )
    )
    with store.reports.commit("load") as version:
        return version.write(REPORT, lead_report.unionByName(archive_report))


def _write_load_results(
    version: Version,
    input_rows: DataFrame,
    violations: DataFrame,
    new_leads: DataFrame,
    batch_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    rejected = loading.filter_rejected_batches(
        input_rows, violations, batch_cols, order_cols
    )
    inserted, _ = version.write_all(
        {ROWS: new_leads.sortWithinPartitions(*storage_order()), QUARANTINE: rejected}
    )
    return version.write(
        REPORT, loading.build_load_report(input_rows, violations, inserted, batch_cols)
    )
