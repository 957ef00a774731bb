"""Tests for batch job side outputs (reports, quarantine, violations) and recovery after an interruption."""

from collections import Counter
from datetime import date, datetime
from statistics import mean

import pytest

from dealsift import schemas
from dealsift.functions.leads import storage_order
from dealsift.operators import crawls
from dealsift.operators.archive import explode_archive_fields
from dealsift.operators.labels import add_rule_labels
from dealsift.operators.scorer import ModelError
from dealsift.operators.search import Filters, filter_leads
from dealsift.plans import catch_up, clean, index, load, maintain
from dealsift.plans.refresh import archive_crawls, daily_refresh
from dealsift.queries import cleaning_sql, loading_sql
from dealsift.queries.shared_sql import RUN_TIME as RUN_TIME_SQL
from dealsift.queries.shared_sql import SNAPSHOTS, TOO_LONG
from dealsift.queries.workspace import RUN_TIME, MAINTENANCE_DATE
from dealsift.sources.stores import Store
from dealsift.sources.tables import read_table, table_path
from dealsift.sources.versions import (
    MERGE,
    QUARANTINE,
    REPORT,
    VIOLATIONS,
    VersionedFolder,
)
from tests import tree_scraper
from tests.support import (
    assert_equals_sql,
    assert_same_rows,
    make_df,
    stop_before_commit,
    table_rows,
    write_parquet,
)

UNREADABLE_FILES = f"""
    WITH {SNAPSHOTS}
    SELECT file_id, written_at, status, content, NULL::VARCHAR AS file_name FROM files WHERE status <> 'ok'"""


@pytest.fixture
def store(spark, awkward_tables, tmp_path):
    return Store(
        spark,
        tmp_path / "store",
        table_path(awkward_tables, "stored_leads"),
        table_path(awkward_tables, "raw_archive"),
    )


def refreshed_leads_sql(folder, tmp_path):
    """Return SQL that cleans the tree parser's records into the leads a refresh should insert, excluding scores."""
    records_path = tmp_path / "records.parquet"
    write_parquet(
        records_path,
        schemas.RUN_RECORD,
        tree_scraper.snapshots(table_rows(folder, "fetched_pages"), crawls.ALL_ROLES),
    )
    cleaned_sql = cleaning_sql.cleaned_leads_sql(
        f"'{records_path}'",
        RUN_TIME_SQL,
        ["run_id", "pos"],
        order="pos",
        batch="run_id",
    )
    return f"""
        SELECT * EXCLUDE (lead_score, lead_priority)
        FROM (FROM ({cleaned_sql}) QUALIFY count(*) FILTER ({TOO_LONG}) OVER (PARTITION BY run_id) = 0)
        ANTI JOIN stored_leads USING (article_url)
        QUALIFY row_number() OVER (PARTITION BY article_url ORDER BY run_id, pos) = 1"""


def test_cleaning_writes_quarantine_and_report(spark, awkward_tables, tmp_path):
    version = clean.clean_snapshots_to_csv(
        read_table(spark, awkward_tables, "raw_files"), VersionedFolder(spark, tmp_path)
    )
    assert_equals_sql(version.read(QUARANTINE), awkward_tables, UNREADABLE_FILES)
    counts_sql = f"""
        SELECT file_id, objects AS rows_in, objects - count(*) AS duplicates_dropped, count(*) AS rows_out,
               count(funding_amount_usd_mn) AS amounts_known, count(*) FILTER (date_was_estimated) AS dates_estimated
        FROM ({cleaning_sql.CLEANED_SNAPSHOTS}) JOIN ({cleaning_sql.SNAPSHOT_STATUSES}) USING (file_id)
        GROUP BY file_id, objects"""
    assert_equals_sql(version.read(REPORT), awkward_tables, counts_sql)


def test_validate_and_read_jobs_report_files_without_records(
    spark, awkward_tables, tmp_path
):
    files_df = read_table(spark, awkward_tables, "raw_files")
    output = VersionedFolder(spark, tmp_path)
    clean.validate_snapshots(files_df, output)
    assert_equals_sql(
        output.latest().read(QUARANTINE), awkward_tables, UNREADABLE_FILES
    )
    clean.read_snapshot_records(files_df, output)
    assert_equals_sql(
        output.latest().read(REPORT),
        awkward_tables,
        f"FROM ({cleaning_sql.SNAPSHOT_STATUSES}) WHERE objects = 0",
    )


def test_load_is_atomic_and_idempotent(spark, awkward_tables, store):
    staged_df = read_table(spark, awkward_tables, "staged_leads")
    with stop_before_commit(store.leads):
        load.load_lead_table(staged_df, store.leads, RUN_TIME)
    assert_equals_sql(store.leads.read(), awkward_tables, "FROM stored_leads")

    version = load.load_lead_table(staged_df, store.leads, RUN_TIME)
    assert_equals_sql(version.read(VIOLATIONS), awkward_tables, loading_sql.VIOLATIONS)
    rejected_sql = (
        f"FROM staged_leads SEMI JOIN ({loading_sql.VIOLATIONS}) USING (load_id)"
    )
    assert_equals_sql(
        version.read(QUARANTINE).select(*staged_df.columns),
        awkward_tables,
        rejected_sql,
    )

    assert load.load_lead_table(staged_df, store.leads, RUN_TIME) == version
    resubmitted_df = staged_df.withColumns(
        {"line_id": staged_df.line_id + 1000, "load_id": staged_df.load_id + 1000}
    )
    assert load.load_lead_table(resubmitted_df, store.leads, RUN_TIME) != version
    assert_equals_sql(store.leads.read(), awkward_tables, loading_sql.LOADED_LEADS)


def test_retry_after_interruption_between_store_commits_returns_same_report(
    spark, awkward_tables, store
):
    input_dfs = [
        read_table(spark, awkward_tables, name)
        for name in ("staged_leads", "raw_files")
    ]
    with stop_before_commit(store.archive):
        load.load_both_stores(*input_dfs, store, RUN_TIME)
    assert_equals_sql(
        store.archive.read().drop("origins"), awkward_tables, "FROM raw_archive"
    )

    assert_equals_sql(
        load.load_both_stores(*input_dfs, store, RUN_TIME),
        awkward_tables,
        loading_sql.STORE_LOAD_COUNTS,
    )
    assert_equals_sql(store.leads.read(), awkward_tables, loading_sql.LOADED_LEADS)
    assert_equals_sql(
        store.archive.latest().read(QUARANTINE), awkward_tables, UNREADABLE_FILES
    )


def test_archive_upserts_apply_in_commit_order_and_preserve_json_types(spark, tmp_path):
    archive = Store(spark, tmp_path).archive
    contents = [
        '[{"article_url": "u", "a": 1.0, "b": 2, "n": {"x": 1}}]',
        *['[{"article_url": "u", "b": null, "c": "3\\n", "n": {}}]'] * 2,
    ]
    for i, content in enumerate(contents):
        backdated_file = {
            "file_id": -i,
            "written_at": datetime(2026, 1, 9 - i),
            "content": content,
        }
        load.upsert_raw_archive(
            make_df(spark, schemas.RAW_FILES, [backdated_file]), archive, RUN_TIME
        )
    assert_same_rows(
        archive.read().drop("origins"),
        [("u", '{"a":1.0,"article_url":"u","b":null,"c":"3\\n","n":{}}', RUN_TIME)],
    )


def test_interrupted_daily_backfill_matches_single_pass(spark, tables, tmp_path):
    leads = Store(spark, tmp_path, table_path(tables, "stored_leads")).leads
    raw_df = read_table(spark, tables, "raw_records")
    assert (
        catch_up.backfill(
            raw_df, leads, through=date(2026, 4, 13), days_per_commit=1
        ).count()
        == 2
    )
    with stop_before_commit(leads):
        catch_up.backfill(raw_df, leads)
    assert catch_up.get_last_committed_day(leads) == date(2026, 4, 13)
    catch_up.backfill(raw_df, leads)

    runs_df = catch_up.backfill(raw_df, leads)
    assert_equals_sql(runs_df, tables, loading_sql.DAILY_RUNS)
    assert (
        leads.read().count()
        == leads.read().select("id").distinct().count()
        == max(run.table_rows for run in runs_df.collect())
    )
    assert (
        leads.appended(schemas.LEAD, part=QUARANTINE).count()
        == sum(run.rejected for run in runs_df.collect())
        > 0
    )


def test_late_arriving_records_for_committed_and_skipped_days_are_loaded_once(
    spark, tmp_path
):
    def make_raw_df(*rows):
        records = [
            {
                "record_id": record_id,
                "scraped_at": datetime(2026, 4, day),
                "startup_name": name,
            }
            for record_id, day, name in rows
        ]
        return make_df(
            spark, schemas.RAW_RECORDS, [record | {"batch_id": 1} for record in records]
        )

    leads = Store(spark, tmp_path).leads
    on_time = [(1, 12, "a"), (2, 14, "b")]
    late = [(3, 13, "c"), (4, 14, "d"), (5, 14, "b")]
    catch_up.backfill(make_raw_df(*on_time), leads)
    catch_up.backfill(make_raw_df(*on_time, *late), leads)
    runs_df = catch_up.backfill(make_raw_df(*on_time, *late), leads).select(
        "run_date", "records", "inserted", "table_rows"
    )
    assert {run.run_date.day: run[1:] for run in runs_df.collect()} == {
        12: (1, 1, 1),
        13: (1, 1, 3),
        14: (3, 2, 4),
    }
    assert sorted(lead.startup_name for lead in leads.read().collect()) == list("abcd")
    assert len(list(leads.history())) == 2


def test_corrected_load_is_not_treated_as_retry_of_rejected_load(spark, tmp_path):
    leads = Store(spark, tmp_path).leads
    base_row = {"line_id": 1, "load_id": 1, "id": "a"}
    for column, expected_count in (("funding_amount_raw", 0), ("startup_name", 1)):
        load.load_lead_table(
            make_df(spark, schemas.STAGED_LEADS, [base_row | {column: "Acme"}]),
            leads,
            RUN_TIME,
        )
        assert leads.read().count() == expected_count


def test_indexed_files_are_sorted_and_balanced_and_queries_prune_files(
    spark, tables, tmp_path
):
    leads = Store(spark, tmp_path, table_path(tables, "stored_leads")).leads
    stored_df = leads.read()
    indexed_df = index.read_indexed_leads(index.index_leads(leads, 16))
    file_numbers = [
        lead.file_no for lead in indexed_df.orderBy(*storage_order()).collect()
    ]
    rows_per_file = Counter(file_numbers)
    assert file_numbers == sorted(file_numbers) and list(rows_per_file) == list(
        range(1, 17)
    )
    assert max(rows_per_file.values()) - min(rows_per_file.values()) <= 1
    assert_same_rows(leads.read(), stored_df.collect())

    appended_df = make_df(
        spark, schemas.LEAD, [{"id": "added later", "sector": "SaaS", "lead_score": 9}]
    ).coalesce(1)
    leads.append(appended_df)
    filters = Filters(sector="SaaS", min_score=8)
    matched_df = index.matching_leads(leads, filters)
    assert len(matched_df.inputFiles()) <= 4
    assert_same_rows(
        matched_df, filter_leads(stored_df.union(appended_df), filters).collect()
    )
    lead = stored_df.filter("article_url IS NOT NULL").first()
    for column in index.INDEX_COLUMNS:
        matched_df = index.lookup_leads(leads, column, lead[column])
        assert len(matched_df.inputFiles()) == 2 and matched_df.collect() == [lead]
    assert (
        index.lookup_leads(leads, "id", "added later").collect()
        == appended_df.collect()
    )


def test_archive_merges_scraped_records_in_run_and_position_order(
    spark, awkward_tables, as_on_a_cluster, store
):
    expected = {
        (row.article_url, row.field): row
        for row in explode_archive_fields(store.archive.read()).collect()
    }
    expected = {key: (row.value, row.loaded_at) for key, row in expected.items()}
    records = list(
        tree_scraper.snapshots(
            table_rows(awkward_tables, "fetched_pages"), crawls.ALL_ROLES
        )
    )
    scraped_urls = {record["article_url"] for record in records}
    expected |= {
        key: (value, RUN_TIME)
        for key, (value, _) in expected.items()
        if key[0] in scraped_urls
    }
    for record in sorted(records, key=lambda record: (record["run_id"], record["pos"])):
        expected |= {
            (record["article_url"], name): (record[name], RUN_TIME)
            for name in schemas.RAW_FIELDS
        }

    pages_df = read_table(spark, awkward_tables, "fetched_pages")
    version = archive_crawls(pages_df, store, RUN_TIME)
    assert (
        archive_crawls(pages_df, store, RUN_TIME) == version
        and version.read(QUARANTINE).isEmpty()
    )
    assert sum(run.with_url for run in version.read(REPORT).collect()) == len(records)
    fields_df = explode_archive_fields(store.archive.read()).select(
        "article_url", "field", "value", "loaded_at"
    )
    assert_same_rows(fields_df, [(*key, *values) for key, values in expected.items()])


def test_refresh_ages_updates_only_ages_and_is_idempotent(store):
    original_df = store.leads.read()
    with stop_before_commit(store.leads):
        maintain.refresh_ages(store.leads, MAINTENANCE_DATE)
    assert_same_rows(store.leads.read(), original_df.collect())
    maintain.refresh_ages(store.leads, MAINTENANCE_DATE)
    assert_same_rows(
        store.leads.read().drop("days_since_funding"),
        original_df.drop("days_since_funding").collect(),
    )
    assert (
        maintain.refresh_ages(store.leads, MAINTENANCE_DATE)
        .filter("NOT old_days <=> days_since_funding")
        .isEmpty()
    )


def test_refresh_interrupted_at_each_stage_inserts_leads_exactly_once(
    spark, awkward_tables, as_on_a_cluster, store, tmp_path
):
    pages_df = read_table(spark, awkward_tables, "fetched_pages")
    stages = [store.scored, store.leads, store.archive]
    initial_archive_version = store.archive.latest()
    for stage in stages:
        with stop_before_commit(stage):
            daily_refresh(pages_df, store, RUN_TIME)
        assert store.archive.latest() == initial_archive_version
    inserted_df = daily_refresh(pages_df, store, RUN_TIME)
    assert daily_refresh(pages_df, store, RUN_TIME).isEmpty()

    assert_equals_sql(
        inserted_df.drop("lead_score", "lead_priority"),
        awkward_tables,
        refreshed_leads_sql(awkward_tables, tmp_path),
    )
    assert (
        store.leads.read().count()
        == len(table_rows(awkward_tables, "stored_leads")) + inserted_df.count()
    )
    assert inserted_df.join(store.archive.read(), "article_url", "left_anti").isEmpty()
    folders = (store.snapshots, store.models, *stages)
    assert [
        sum(version.mode != MERGE for version in folder.history()) for folder in folders
    ] == [1, 1, 1, 2, 2]


def test_refresh_requires_model_rejects_run_with_overlong_field_and_detects_changed_pages(
    spark, tmp_path
):
    def make_page(run_id, *names):
        html = "".join(
            f"<article><h2>{name}</h2><a href='/{name[:9]}'></a></article>"
            for name in names
        )
        site = {
            "crawl_role": "browser",
            "source": "wire",
            "base_url": "https://wire.example",
        }
        return site | {"fetch_id": run_id, "run_id": run_id, "page_no": 1, "html": html}

    store = Store(spark, tmp_path)
    small_batch_df = make_df(spark, schemas.FETCHED_PAGES, [make_page(3, "a", "new")])
    with pytest.raises(ModelError):
        daily_refresh(small_batch_df, store, RUN_TIME)
    assert store.leads.read().isEmpty() and store.archive.read().isEmpty()

    daily_refresh(
        make_df(
            spark,
            schemas.FETCHED_PAGES,
            [make_page(1, *"abcdefghij"), make_page(2, "x" * 301, "innocent")],
        ),
        store,
        RUN_TIME,
    )
    assert store.leads.read().count() == store.archive.read().count() == 10
    assert_same_rows(
        store.leads.latest().read(REPORT), [(1, 10, 10, 0, 0), (2, 2, 0, 0, 2)]
    )
    assert [
        lead.startup_name
        for lead in daily_refresh(small_batch_df, store, RUN_TIME).collect()
    ] == ["new"]
    refetched_df = make_df(
        spark, schemas.FETCHED_PAGES, [make_page(3, "a", "new", "cut off")]
    )
    assert [
        lead.startup_name
        for lead in daily_refresh(refetched_df, store, RUN_TIME).collect()
    ] == ["cut off"]
