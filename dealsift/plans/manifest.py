"""Detects new or changed runs in a fetch log using the manifest of finished runs, and extracts only those.

A run's *digest* is its page count and the sum of its page hashes, bodies included, so it is sensitive to every value
but independent of row order. Hashing and extraction share one scan: a run whose id is above the high-water mark of
finished runs must be new, so it is parsed as it is hashed. Only late-arriving or changed runs are read a second time.

If the pages have a ``FILE_STAMP``, the manifest also stores each file's contribution to each digest, so page bodies
in files with a known stamp are not read at all.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import DecimalType

from dealsift import schemas
from dealsift.functions.text import case_when
from dealsift.operators import crawls
from dealsift.plans.scrape import commit_snapshots, extract_pages
from dealsift.scaling.skew import prefilter_by_batch, skew_join
from dealsift.sources.inputs import FILE_STAMP
from dealsift.sources.scratch import materialize
from dealsift.sources.stores import Store
from dealsift.sources.tables import checksum, empty_table, row_hash
from dealsift.sources.versions import ROWS, Version

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
# Additional parts stored alongside the rows in a refresh call's snapshot and manifest versions.
RUNS, FILES = "runs", "files"

RUN_STATE = schemas.columns(
    run_id=schemas.LONG, digest=schemas.TEXT, state=schemas.TEXT
)
FILE_RUN_STATS = schemas.columns(
    file_stamp=schemas.TEXT,
    run_id=schemas.LONG,
    pages=schemas.LONG,
    hashes=DecimalType(38),
)


class LogScan(NamedTuple):
    """Result of a fetch log scan: the ``RUN_STATE`` of all ``runs`` and the ``FILE_RUN_STATS`` of the log's ``files``.

    ``records`` holds the records of runs flagged ``is_parsed``. ``open_digest`` identifies the set of pending (new or
    changed) runs, and ``unparsed_ids`` is the id range of those not yet parsed. Each is None if there are no such runs.
    """

    runs: DataFrame
    files: DataFrame
    records: DataFrame
    open_digest: str | None
    unparsed_ids: tuple[int, int] | None


def scan_log(
    pages: DataFrame, store: Store, last_call: Version | None, parse: bool = True
) -> LogScan:
    """Compare the log with the manifest in one pass. If ``parse`` is set, also parse runs above the high-water mark."""
    finished_runs = store.runs.read().select(
        "run_id", col("digest").alias("known_digest")
    )
    high_water_mark = (
        finished_runs.agg(F.max("run_id")).first()[0] if last_call else None
    )
    is_parsed = (
        lit(parse)
        if high_water_mark is None
        else lit(parse) & (col("run_id") > high_water_mark)
    )

    unread_pages, stored_stats = _split_unread_files(pages, last_call)
    hashed = unread_pages.withColumn("page_hash", row_hash(schemas.FETCHED_PAGES.names))
    scanned = materialize(
        extract_pages(
            hashed, is_parsed, every_page_with=["run_id", FILE_STAMP, "page_hash"]
        )
    )
    page_rows = scanned.filter(coalesce("card_pos", lit(1)) == 1)
    hash_sum = F.sum(col("page_hash").cast("decimal(38,0)")).alias("hashes")
    file_stats = (
        page_rows.groupBy(FILE_STAMP, "run_id")
        .agg(count("*").alias("pages"), hash_sum)
        .unionByName(stored_stats)
    )

    digests = file_stats.groupBy("run_id").agg(
        concat_ws("x", F.sum("pages"), F.sum("hashes")).alias("digest")
    )
    cases = [
        (isnull("known_digest"), NEW),
        (col("digest") != col("known_digest"), CHANGED),
    ]
    runs = digests.join(finished_runs, "run_id", "left")
    runs = runs.withColumns(
        {"state": case_when(cases, UNCHANGED), "is_parsed": is_parsed}
    )

    observation = Observation()
    unparsed_id = when(_is_pending() & ~col("is_parsed"), col("run_id"))
    metrics = (
        checksum(["run_id", "digest"], _is_pending()),
        F.min(unparsed_id),
        F.max(unparsed_id),
    )
    runs = materialize(
        runs.observe(observation, *map(Column.alias, metrics, ("open", "low", "high")))
    )
    pending_checksum, min_unparsed_id, max_unparsed_id = map(
        observation.get.get, ("open", "low", "high")
    )
    return LogScan(
        runs,
        file_stats.filter(isnotnull(FILE_STAMP)),
        scanned.filter(isnotnull("card_pos")).drop("run_id", FILE_STAMP, "page_hash"),
        None if pending_checksum is None else f"{int(pending_checksum) % 2**64:016x}",
        None if min_unparsed_id is None else (min_unparsed_id, max_unparsed_id),
    )


def write_pending_snapshots(
    pages: DataFrame, scan: LogScan, store: Store, run_time: datetime, label: str
) -> Version:
    """Commit snapshots of the new and changed runs, with the state needed to resume the call without the log."""
    pages = pages.select(*schemas.FETCHED_PAGES.names)
    records = scan.records
    pending_runs = scan.runs.filter(_is_pending())
    if scan.unparsed_ids:
        pages_in_range = pages.filter(col("run_id").between(*scan.unparsed_ids))
        unparsed_pages = _filter_by_runs(
            pages_in_range, pending_runs.filter(~col("is_parsed"))
        )
        records = records.unionByName(materialize(extract_pages(unparsed_pages)))
    crawled_pages = crawls.filter_by_roles(
        _filter_by_runs(pages.drop("html"), pending_runs), crawls.ALL_ROLES
    )
    parts = {RUNS: scan.runs.select(*RUN_STATE.names), FILES: scan.files}
    return commit_snapshots(
        crawled_pages,
        records,
        store.snapshots,
        run_time,
        label,
        with_table=True,
        **parts,
    )


def read_current_snapshots(store: Store) -> DataFrame:
    """Read the records of every finished run from that run's latest snapshot."""
    runs = store.runs.read().select("run_id", "snapshot")
    snapshot_numbers = {
        row.snapshot for row in runs.select("snapshot").distinct().collect()
    }
    paths = [
        version.path(ROWS)
        for version in store.snapshots.history()
        if version.number in snapshot_numbers
    ]
    if not paths:
        return empty_table(store.spark, schemas.RUN_RECORD)
    version_number = regexp_extract(
        "_metadata.file_path", rf"/([0-9]+)-[^/]*/{ROWS}/[^/]*\z", 1
    ).cast("int")
    records = (
        store.spark.read.schema(schemas.RUN_RECORD)
        .parquet(*paths)
        .withColumn("snapshot", version_number)
    )
    return skew_join(records, runs, runs.columns, "left_semi", row_key=["pos"]).select(
        *schemas.RUN_RECORD.names
    )


def _is_pending() -> Column:
    return col("state") != UNCHANGED


def _filter_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    return skew_join(
        prefilter_by_batch(pages, runs, "run_id"),
        runs,
        ["run_id"],
        "left_semi",
        row_key=["fetch_id"],
    )


def _split_unread_files(
    pages: DataFrame, last_call: Version | None
) -> tuple[DataFrame, DataFrame]:
    """Return the pages whose bodies must be read, and the stored ``FILE_RUN_STATS`` for the remaining files."""
    empty_stats = empty_table(pages.sparkSession, FILE_RUN_STATS)
    if FILE_STAMP not in pages.columns:
        return pages.withColumn(FILE_STAMP, lit(None).cast("string")), empty_stats
    if last_call is None:
        return pages, empty_stats
    stored_stats = last_call.read(FILES, FILE_RUN_STATS)
    current_stamps = materialize(pages.select(FILE_STAMP).distinct())
    # The scan lists these files anyway. Filtering on literal stamps prunes the other files before any is opened.
    new_stamps = [
        stamp
        for (stamp,) in current_stamps.join(
            stored_stats, FILE_STAMP, "left_anti"
        ).collect()
    ]
    return pages.filter(col(FILE_STAMP).isin(new_stamps)), stored_stats.join(
        current_stamps, FILE_STAMP, "left_semi"
    )
