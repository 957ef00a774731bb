"""Build a raw snapshot for each run from the fetch log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from dealsift import schemas
from dealsift.functions.dates import timestamp_ntz_literal
from dealsift.operators import crawls
from dealsift.operators.cards import PAGE_COLUMNS, split_cards
from dealsift.operators.extraction import extract_records
from dealsift.scaling.concurrency import run_concurrently
from dealsift.sources.json_files import read_json_lines, write_json_lines
from dealsift.sources.scratch import materialize
from dealsift.sources.versions import REPORT, ROWS, Version, VersionedFolder

RECORDS = "records"


def write_snapshots(
    pages: DataFrame,
    output: VersionedFolder,
    run_time: datetime,
    roles: Sequence[str] = crawls.SITE_ROLES,
    label: str | None = None,
    legacy: bool = False,
) -> Version:
    """Extract each run's records from crawls with the given ``roles`` and commit them with a per-run report.

    The HTML is parsed once, directly from the scan. Page selection then uses only the page log. Under the ``legacy``
    rules, a missing publication date defaults to the date of ``run_time``, so cleaning does not flag it as estimated.
    """
    filtered_pages = crawls.filter_by_roles(pages, roles)
    records = extract_pages(filtered_pages, legacy=legacy)
    if legacy:
        records = records.fillna({"date_published": run_time.date().isoformat()})
    return commit_snapshots(
        filtered_pages, materialize(records), output, run_time, label
    )


def extract_pages(
    pages: DataFrame,
    wanted: Column | bool = True,
    every_page_with: Sequence[str] = (),
    legacy: bool = False,
) -> DataFrame:
    """Extract records from snapshot-eligible pages matching ``wanted``, keyed by ``fetch_id`` and ``card_pos``.

    If ``every_page_with`` lists columns, they are passed through, and each page without records produces one row
    with a null ``card_pos``.
    """
    flagged_pages = crawls.mark_pages_to_parse(pages)
    should_parse = col("to_parse") & lit(wanted)
    selected_pages = (
        flagged_pages.withColumn("html", when(should_parse, col("html")))
        if every_page_with
        else flagged_pages.filter(should_parse)
    )
    is_browser_crawl = col("crawl_role") == crawls.BROWSER
    cards = split_cards(
        selected_pages,
        [*PAGE_COLUMNS, *every_page_with],
        is_browser_crawl,
        outer=bool(every_page_with),
    )
    return extract_records(cards, legacy).drop("base_url")


def commit_snapshots(
    pages: DataFrame,
    records: DataFrame,
    output: VersionedFolder,
    run_time: datetime,
    label: str | None,
    with_table: bool = False,
    **parts: DataFrame,
) -> Version:
    """Commit a snapshot of the extracted ``records`` for each run in ``pages``, plus any extra outputs in ``parts``.

    Each JSON line starts with ``run_id``, ``pos`` and ``written_at`` (set to ``run_time``), which the loaders use to
    identify it. ``with_table`` also commits the records as Parquet for downstream stages of the same job.
    """
    attempted_pages = materialize(
        crawls.get_attempted_pages(pages, crawls.build_page_log(pages, records))
    )
    selected_sources = crawls.select_source(crawls.summarize_crawls(attempted_pages))

    def write_records(version: Version) -> None:
        run_records = crawls.select_run_records(
            records, attempted_pages, selected_sources
        )
        run_records = version.write(ROWS, run_records) if with_table else run_records
        lines = run_records.select(
            *schemas.RUN_POSITION.names,
            timestamp_ntz_literal(run_time).alias("written_at"),
            *schemas.RAW_FIELDS,
        )
        write_json_lines(lines, version.path(RECORDS))

    with output.commit(label) as version:
        parts[REPORT] = selected_sources
        run_concurrently(
            output.spark,
            lambda: version.write_all(parts),
            lambda: write_records(version),
        )
    return version


def read_snapshots(version: Version) -> DataFrame:
    """Read the records committed by ``write_snapshots``, including ``run_id`` and ``pos``."""
    return read_json_lines(version.spark, version.path(RECORDS), schemas.RUN_RECORD)
