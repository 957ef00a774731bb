"""Tests that incremental refresh detects every change and processes only new or changed runs. Pages are synthetic."""

import os

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from dealsift import schemas
from dealsift.plans import manifest, scrape
from dealsift.plans.refresh import build_refresh_report, refresh_runs
from dealsift.queries.workspace import RUN_TIME
from dealsift.sources import inputs
from dealsift.sources.stores import Store
from tests.support import assert_same_rows, make_df, stop_before_commit, write_parquet

ZERO_COUNTS = (0, 0, 0, 0, 0)


def page(run_id, page_no, *names):
    html = "".join(
        f"<article><h2>{name}</h2><a href='/{name[:9]}'></a></article>"
        for name in names
    )
    site = {
        "crawl_role": "browser",
        "source": "wire",
        "base_url": "https://wire.example",
    }
    return site | {
        "fetch_id": 10 * run_id + page_no,
        "run_id": run_id,
        "page_no": page_no,
        "html": html or None,
    }


FIRST_DAY_PAGES = [
    page(2, 1, *"abcdefghij"),
    page(2, 2),
    page(4, 1, "k", "k", "a"),
    page(6, 1, "x" * 301, "innocent"),
]


def make_fetch_log_df(spark, pages):
    return make_df(spark, schemas.FETCHED_PAGES, pages).coalesce(2)


def run_refresh(fetch_log_df, store):
    """Run a refresh and return its call number, both stores' row counts, and each run's state and counts."""
    rows = build_refresh_report(
        refresh_runs(fetch_log_df, store, RUN_TIME), store
    ).collect()
    return rows[0].call_no, rows[0][-2:], {row.run_id: row[2:-2] for row in rows}


@pytest.fixture
def parsed_runs(monkeypatch):
    """Record the IDs of the runs whose HTML is passed to the parser."""
    run_ids, split_cards = [], scrape.split_cards

    def split_cards_spy(pages_df, *args, **kwargs):
        run_ids.extend(
            row.run_id
            for row in pages_df.filter("html IS NOT NULL")
            .select("run_id")
            .distinct()
            .collect()
        )
        return split_cards(pages_df, *args, **kwargs)

    monkeypatch.setattr(scrape, "split_cards", split_cards_spy)
    return run_ids


def test_refresh_parses_only_new_or_changed_runs(
    spark, as_on_a_cluster, tmp_path, parsed_runs
):
    store = Store(spark, tmp_path)
    first_stats = {
        2: ("new", 10, 10, 0, 10, 0),
        4: ("new", 3, 2, 0, 1, 1),
        6: ("new", 2, 2, 2, 0, 0),
    }
    assert run_refresh(make_fetch_log_df(spark, FIRST_DAY_PAGES), store) == (
        1,
        (11, 11),
        first_stats,
    )

    parsed_runs.clear()
    pages = [
        *FIRST_DAY_PAGES[:2],
        page(4, 1, "k", "k", "z"),
        FIRST_DAY_PAGES[3],
        page(1, 1, "late"),
        page(8, 1, "next", "z"),
    ]
    second_stats = {
        1: ("new", 1, 1, 0, 1, 0),
        4: ("changed", 3, 2, 0, 1, 1),
        8: ("new", 2, 2, 0, 1, 1),
    }
    assert run_refresh(make_fetch_log_df(spark, pages), store) == (
        2,
        (14, 14),
        dict.fromkeys([2, 6], ("unchanged", *ZERO_COUNTS)) | second_stats,
    )
    assert sorted(parsed_runs) == [1, 4, 8]
    snapshots_df = manifest.read_current_snapshots(store)
    assert snapshots_df.count() == 18
    assert_same_rows(
        snapshots_df.filter("run_id = 4").select("pos", "startup_name"),
        [(1, "k"), (2, "k"), (3, "z")],
    )

    parsed_runs.clear()
    folders = store.leads, store.archive, store.models, store.snapshots
    versions_before = [folder.latest() for folder in folders]
    unchanged_stats = dict.fromkeys([1, 2, 4, 6, 8], ("unchanged", *ZERO_COUNTS))
    assert run_refresh(make_fetch_log_df(spark, pages[::-1]), store) == (
        3,
        (14, 14),
        unchanged_stats,
    )
    assert (
        parsed_runs == [] and [folder.latest() for folder in folders] == versions_before
    )


def test_html_is_read_once_and_restart_preserves_counts(spark, tmp_path):
    store = Store(spark, tmp_path)
    bodies_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(bodies: pa.Array) -> pa.Array:
        bodies_read.add(len(bodies))
        return bodies

    run_refresh(
        make_fetch_log_df(spark, FIRST_DAY_PAGES).withColumn(
            "html", count_reads("html")
        ),
        store,
    )
    assert bodies_read.value == len(FIRST_DAY_PAGES)

    pages = [*FIRST_DAY_PAGES, page(8, 1, "next", "a")]
    for stage in (store.scored, store.archive, store.runs):
        with stop_before_commit(stage):
            run_refresh(make_fetch_log_df(spark, pages), store)
    call_no, row_counts, runs = run_refresh(make_fetch_log_df(spark, pages), store)
    assert (call_no, row_counts, runs[8]) == (2, (12, 12), ("new", 2, 2, 0, 1, 1))
    assert len(list(store.snapshots.history())) == 2

    with stop_before_commit(store.archive):
        run_refresh(make_fetch_log_df(spark, [*pages, page(9, 1, "stopped")]), store)
    call_no, row_counts, runs = run_refresh(
        make_fetch_log_df(
            spark, [*pages, page(9, 1, "stopped"), page(10, 1, "meanwhile")]
        ),
        store,
    )
    assert (call_no, row_counts, runs[9][0], runs[10]) == (
        4,
        (14, 14),
        "unchanged",
        ("new", 1, 1, 0, 1, 0),
    )


def test_refresh_with_file_metadata_reads_only_new_or_modified_files(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path / "store")
    log_dir = tmp_path / "log"
    read_ids = []
    extract_pages = manifest.extract_pages

    def extract_pages_spy(pages_df, *args, **kwargs):
        read_ids.append(
            sorted(row.fetch_id for row in pages_df.select("fetch_id").collect())
        )
        return extract_pages(pages_df, *args, **kwargs)

    def write_and_refresh(file_name, mtime, pages):
        write_parquet(log_dir / file_name, schemas.FETCHED_PAGES, pages)
        os.utime(log_dir / file_name, (mtime, mtime))
        read_ids.clear()
        runs = run_refresh(
            inputs.fetched_pages(spark, str(log_dir), stamped=True), store
        )[2]
        return {
            run_id: stats[:2]
            for run_id, stats in runs.items()
            if stats[0] != "unchanged"
        }

    monkeypatch.setattr(manifest, "extract_pages", extract_pages_spy)
    write_and_refresh("monday.parquet", 1000, FIRST_DAY_PAGES)
    assert write_and_refresh("tuesday.parquet", 2000, [page(8, 1, "next")]) == {
        8: ("new", 1)
    } and read_ids == [[81]]
    assert write_and_refresh(
        "tuesday.parquet", 3000, [page(8, 1, "next"), page(4, 2, "more")]
    ) == {4: ("changed", 4)}
    assert read_ids == [[42, 81], [41, 42]]
