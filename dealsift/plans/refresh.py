"""End-to-end daily refresh: extract, clean, train, score, insert and archive for new or changed runs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from dealsift import schemas
from dealsift.functions.dates import timestamp_ntz_literal
from dealsift.functions.documents import document_from_columns
from dealsift.operators import crawls
from dealsift.operators.archive import merge_documents
from dealsift.operators.cleaning import build_cleaning_report
from dealsift.operators.loading import filter_accepted_batches, find_length_violations
from dealsift.operators.scorer import LeadScorer, ModelError
from dealsift.plans import manifest
from dealsift.plans.clean import clean_runs
from dealsift.plans.load import append_batches, upsert_raw_archive
from dealsift.plans.score import train_or_reuse
from dealsift.plans.scrape import RECORDS, write_snapshots
from dealsift.scaling.concurrency import run_concurrently
from dealsift.sources.inputs import read_snapshot_files
from dealsift.sources.scratch import materialize, temporary_results
from dealsift.sources.stores import Store
from dealsift.sources.tables import conform_schema, empty_table, fingerprint
from dealsift.sources.versions import APPEND, REPORT, ROWS, Version

BATCH, ORDER = ("run_id",), ("run_id", "pos")
CALL_PREFIX = "refresh-"
RUN_REPORT = schemas.columns(
    run_id=schemas.LONG,
    state=schemas.TEXT,
    **dict.fromkeys(schemas.RUN_COUNTS, schemas.LONG),
)

log = logging.getLogger(__name__)


def refresh_runs(pages: DataFrame, store: Store, run_time: datetime) -> Version:
    """Run all stages on the new or changed runs in a fetch log, and return this call's manifest version.

    Each is processed in full, and its previously inserted leads are kept. If none exist, only the manifest is written.

    Each stage commits under a label derived from the call number and the run digests, and the manifest is committed
    last. A failed stage raises and aborts the downstream stages; a retry resumes from that stage. If the log has grown
    in the meantime, an interrupted call that already committed its scores is completed first. Crawl, cleaning and load
    counts are in the version reports of ``store.snapshots``, ``store.scored`` and ``store.leads``.
    """
    with temporary_results():
        resumed, interrupted = None, _find_interrupted_call(store)
        if interrupted and store.scored.find(interrupted.label):
            resumed, interrupted = _finish_call(interrupted, store, run_time), None

        call_label = _next_call_label(store)
        log.info("%s: looking for new and changed runs", call_label)
        scan = manifest.scan_log(
            pages, store, _get_last_call(store), parse=interrupted is None
        )
        if scan.open_digest is None:
            unchanged_runs = scan.runs.withColumns(
                dict.fromkeys(("snapshot", *schemas.RUN_COUNTS), lit(0))
            )
            return resumed or _record_call(
                unchanged_runs, scan.files, store, call_label
            )
        label = f"{call_label}-{scan.open_digest}"
        snapshot = store.snapshots.find(label) or manifest.write_pending_snapshots(
            pages, scan, store, run_time, label
        )
        return _finish_call(snapshot, store, run_time)


def build_refresh_report(manifest_version: Version, store: Store) -> DataFrame:
    """Return one row per run in a call, with ``call_no``, run state and counts, and both stores' current row counts."""
    tables_by_metric = {
        "table_rows": store.leads.read(),
        "archive_urls": store.archive.read(),
    }
    report = manifest_version.read(REPORT, RUN_REPORT).select(
        lit(_parse_call_number(manifest_version)).alias("call_no"), "*"
    )
    return report.withColumns(
        {name: df.agg(count("*")).scalar() for name, df in tables_by_metric.items()}
    )


def daily_refresh(pages: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Call ``refresh_runs`` and return the inserted leads with their ``run_id`` and ``pos``.

    Raises ``ModelError`` if the store has no model and the log yields too few leads to train one.
    """
    if load_version := store.leads.find(refresh_runs(pages, store, run_time).label):
        return load_version.read(ROWS, schemas.RUN_LEAD)
    if store.models.is_empty():
        raise ModelError(
            f"The log has no runs to train on, and no model is saved in {store.models.root}."
        )
    return empty_table(store.spark, schemas.RUN_LEAD)


def archive_crawls(pages: DataFrame, store: Store, run_time: datetime) -> Version:
    """Write each run's snapshot and upsert the written files into the archive, without cleaning or scoring.

    The version's report has one row per run, where ``with_url`` is the accepted record count.
    """
    label = f"crawls-{fingerprint(pages)}"
    snapshot = store.snapshots.find(label) or write_snapshots(
        pages, store.snapshots, run_time, crawls.ALL_ROLES, label
    )
    return upsert_raw_archive(
        read_snapshot_files(store.spark, snapshot.path(RECORDS)),
        store.archive,
        run_time,
    )


def _get_last_call(store: Store) -> Version | None:
    return next(
        (version for version in store.runs.history() if version.mode == APPEND), None
    )


def _parse_call_number(manifest_version: Version) -> int:
    return int(manifest_version.label.split("-")[1])


def _next_call_label(store: Store) -> str:
    last_call = _get_last_call(store)
    return f"{CALL_PREFIX}{_parse_call_number(last_call) + 1 if last_call else 1}"


def _find_interrupted_call(store: Store) -> Version | None:
    """Return the snapshot version of a call that started but was not recorded in the manifest, if any."""
    latest_snapshot = next(
        (
            v
            for v in store.snapshots.history()
            if (v.label or "").startswith(CALL_PREFIX)
        ),
        None,
    )
    return (
        latest_snapshot
        if latest_snapshot
        and latest_snapshot.label.startswith(f"{_next_call_label(store)}-")
        else None
    )


def _finish_call(snapshot: Version, store: Store, run_time: datetime) -> Version:
    label = snapshot.label
    if not store.archive.find(label):
        log.info("%s: cleaning, scoring and loading", label)
        records = snapshot.read(ROWS, schemas.RUN_RECORD)
        cleaned = materialize(clean_runs(records, run_time))
        # The archive merge does not depend on scores, so it runs concurrently, but it commits only after the leads.
        _, archive_updates = run_concurrently(
            store.spark,
            lambda: _score_and_load(cleaned, store, label),
            lambda: materialize(_merge_into_archive(records, cleaned, store, run_time)),
        )
        log.info("%s: archiving", label)
        store.archive.upsert(archive_updates, label)

    def read_counts(version: Version, *count_cols: str) -> DataFrame:
        return version.read(
            REPORT,
            schemas.columns(**dict.fromkeys(("run_id", *count_cols), schemas.LONG)),
        )

    load_counts = read_counts(
        store.leads.find(label), "rows_in", "rejected", "inserted", "skipped"
    )
    runs = snapshot.read(manifest.RUNS, manifest.RUN_STATE).join(
        read_counts(snapshot, "records"), "run_id", "left"
    )
    runs = runs.join(
        load_counts.withColumnRenamed("rows_in", "cleaned"), "run_id", "left"
    ).fillna(0, schemas.RUN_COUNTS)
    file_stats = snapshot.read(manifest.FILES, manifest.FILE_RUN_STATS)
    return _record_call(
        runs.withColumn("snapshot", lit(snapshot.number)), file_stats, store, label
    )


def _record_call(
    runs: DataFrame, file_stats: DataFrame, store: Store, label: str
) -> Version:
    finished_runs = conform_schema(
        runs.filter(col("state") != manifest.UNCHANGED), schemas.FINISHED_RUN
    )
    return store.runs.upsert(
        finished_runs,
        label,
        **{REPORT: conform_schema(runs, RUN_REPORT), manifest.FILES: file_stats},
    )


def _score_and_load(cleaned: DataFrame, store: Store, label: str) -> None:
    if not store.scored.find(label):
        with store.scored.commit(label) as version:

            def write_scored_leads(scorer: LeadScorer) -> None:
                scored = scorer.score(cleaned).select(*schemas.RUN_LEAD.names)
                version.write_all(
                    {ROWS: scored, REPORT: build_cleaning_report(cleaned, BATCH)}
                )

            train_or_reuse(cleaned, store.models, label, use=write_scored_leads)
    if not store.leads.find(label):
        append_batches(
            store.scored.find(label).read(ROWS, schemas.RUN_LEAD),
            store.leads,
            BATCH,
            ORDER,
            label,
        )


def _merge_into_archive(
    records: DataFrame, cleaned: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Merge records from accepted runs (all have a URL), treating each run as a file written at ``run_time``."""
    documents = filter_accepted_batches(
        records, find_length_violations(cleaned, BATCH), BATCH, ORDER
    ).select(
        col("run_id").alias("file_id"),
        lit(None).cast("string").alias("file_name"),
        timestamp_ntz_literal(run_time).alias("written_at"),
        "pos",
        "article_url",
        document_from_columns(schemas.RAW_FIELDS).alias("document"),
    )
    return merge_documents(store.archive.lookup(documents), documents, run_time)
