"""Test that streaming results match a single pass over the input regardless of batching, restarts or replays."""

import json
import os
import random
from dataclasses import replace
from statistics import mean
from unittest.mock import patch

import pytest

from dealsift import schemas
from dealsift.operators.archive import explode_archive_fields
from dealsift.operators.labels import add_rule_labels
from dealsift.operators.scorer import ModelError
from dealsift.plans.score import train_or_reuse
from dealsift.queries import streams, streams_sql
from dealsift.sources import indexed_table
from dealsift.sources.stores import Store
from dealsift.sources.tables import stream_parquet, table_path
from dealsift.sources.versions import MAX_VERSIONS, QUARANTINE
from dealsift.streaming import ingest, monitors
from dealsift.streaming.arrivals import ParquetSource, SnapshotSource
from dealsift.streaming.runner import start_stream
from tests import tree_scraper
from tests.awkward_tables import MALFORMED_FILES
from tests.support import (
    assert_equals_sql,
    assert_same_rows,
    stop_before_commit,
    table_rows,
    write_parquet,
)

BATCHES = 50


def run_stream_with_crash_and_replay(
    spark,
    folder,
    table_name,
    tmp_path,
    start_query,
    failing_table,
    in_order=False,
    read=ParquetSource,
):
    """Stream a table in three incremental runs. The second fails before committing and the third replays its batch."""
    schema = schemas.INPUT_TABLES[table_name]
    rows = sorted(table_rows(folder, table_name), key=lambda row: row[schema.names[0]])
    if not in_order:
        random.Random(5).shuffle(rows)
    batch_size = len(rows) // 3 + 1
    for index in range(3):
        part_path = tmp_path / "inbox" / f"{index}.parquet"
        write_parquet(
            part_path, schema, rows[index * batch_size : (index + 1) * batch_size]
        )
        os.utime(part_path, (1000 + index, 1000 + index))
        stream = read(spark, str(part_path.parent), schema, 1)
        if index == 1:
            with stop_before_commit(failing_table):
                start_query(stream, str(tmp_path / "checkpoint")).awaitTermination()
        else:
            start_query(stream, str(tmp_path / "checkpoint")).awaitTermination()
    return read(spark, str(tmp_path / "inbox"), schema)


def make_out_of_order_backlog(spark, folder, table_name, tmp_path, files_per_step):
    """Return a source over a table split into three files: the oldest has the highest IDs, the others interleave."""
    schema = schemas.INPUT_TABLES[table_name]
    rows = sorted(table_rows(folder, table_name), key=lambda row: row[schema.names[0]])
    low_id_rows = rows[: len(rows) // 3]
    high_id_rows = rows[len(rows) // 3 :]
    for index, part_rows in enumerate(
        [high_id_rows, low_id_rows[1::2], low_id_rows[::2]]
    ):
        part_path = tmp_path / "inbox" / f"part [{index}] 100%.parquet"
        write_parquet(part_path, schema, part_rows)
        os.utime(part_path, (1000 + index, 1000 + index))
    return ParquetSource(spark, str(tmp_path / "inbox"), schema, files_per_step)


def expected_new_articles(folder):
    existing_urls = {lead["article_url"] for lead in table_rows(folder, "stored_leads")}
    records = tree_scraper.extract_all_records(
        sorted(table_rows(folder, "fetched_pages"), key=lambda page: page["fetch_id"])
    )
    new_records = (
        r
        for r in reversed(records)
        if r["article_url"] != r["base_url"] and r["article_url"] not in existing_urls
    )
    return {record["article_url"]: record for record in new_records}.values()


@pytest.fixture
def store(spark, awkward_tables, tmp_path):
    return Store(
        spark,
        tmp_path / "store",
        table_path(awkward_tables, "stored_leads"),
        table_path(awkward_tables, "raw_archive"),
    )


@pytest.mark.parametrize(
    "monitor, name, statement",
    [
        (monitors.ANNOUNCEMENTS, "raw_records", streams_sql.ANNOUNCEMENT_OCCURRENCES),
        (monitors.DASHBOARD_TOTALS, "stored_leads", streams_sql.TOTALS_BY_DIMENSION),
        (monitors.CRAWL_HEALTH, "fetched_pages", streams_sql.HOURLY_HEALTH),
    ],
    ids=["announcements", "dashboard", "health"],
)
def test_incremental_monitors_match_sql_after_crash_recovery(
    spark, awkward_tables, as_on_a_cluster, tmp_path, monitor, name, statement
):
    table = monitor.table(spark, str(tmp_path / "table"))

    def start_query(stream, checkpoint):
        return monitor.start(stream, table, checkpoint)

    run_stream_with_crash_and_replay(
        spark, awkward_tables, name, tmp_path, start_query, table, read=stream_parquet
    )
    assert_equals_sql(table.read(), awkward_tables, statement)


def test_committed_batch_is_not_rewritten_after_crash(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monitor = monitors.CRAWL_HEALTH
    checkpoint = str(tmp_path / "checkpoint")
    table = monitor.table(spark, str(tmp_path / "table"))
    pages = table_rows(awkward_tables, "fetched_pages")
    original_upsert = table.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("crashed after the commit")

    write_parquet(
        tmp_path / "inbox" / "first.parquet", schemas.FETCHED_PAGES, pages[::2]
    )
    stream = stream_parquet(spark, str(tmp_path / "inbox"), schemas.FETCHED_PAGES)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed after the commit"
    ):
        patch.setattr(table, "upsert", upsert_and_crash)
        monitor.start(stream, table, checkpoint).awaitTermination()
    write_parquet(
        tmp_path / "inbox" / "second.parquet", schemas.FETCHED_PAGES, pages[1::2]
    )
    monitor.start(stream, table, checkpoint).awaitTermination()
    assert len(list(table.history())) == 2
    assert_equals_sql(table.read(), awkward_tables, streams_sql.HOURLY_HEALTH)


def test_late_files_do_not_overwrite_newer_values(
    spark, awkward_tables, store, tmp_path
):
    def start_query(stream, checkpoint):
        return ingest.upsert_archive(stream, store.archive, checkpoint)

    replay_source = run_stream_with_crash_and_replay(
        spark, awkward_tables, "raw_files", tmp_path, start_query, store.archive
    )
    assert store.archive.appended(schemas.RAW_FILES, part=QUARANTINE).count() == len(
        MALFORMED_FILES
    )
    start_query(replay_source, str(tmp_path / "replay")).awaitTermination()
    fields_df = explode_archive_fields(store.archive.read())
    actual_df = fields_df.select(
        "article_url", "field", "value", "origin.file_id", "loaded_at"
    )
    assert_equals_sql(actual_df, awkward_tables, streams_sql.LATEST_FIELDS)


def test_long_json_stream_processes_all_files_with_bounded_version_reads(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    archive = Store(spark, tmp_path / "store").archive
    version_counts = []
    input_dir.mkdir()
    for index in range(2 * BATCHES):
        file_path = input_dir / f"file {index:03}.json"
        file_path.write_text(
            json.dumps([{"article_url": f"u{index // 2 % 3}", "n": index}])
            if index % 7
            else ""
        )
        os.utime(file_path, (1000 + index // 2,) * 2)

    def spy_current(original_current=archive.current):
        version_counts.append(len(original_current()))
        return original_current()

    monkeypatch.setattr(archive, "current", spy_current)
    source = SnapshotSource(spark, str(input_dir), files_per_step=2)
    ingest.upsert_archive(
        source, archive, str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected_latest_by_url = {
        f"u{index // 2 % 3}": index for index in range(2 * BATCHES) if index % 7
    }
    assert {
        row.article_url: json.loads(row.doc)["n"] for row in archive.read().collect()
    } == expected_latest_by_url
    quarantined_df = archive.appended(
        schemas.texts("file_name", "status"), part=QUARANTINE
    )
    assert_same_rows(
        quarantined_df,
        [(f"file {index:03}.json", "empty") for index in range(0, 2 * BATCHES, 7)],
    )
    assert max(version_counts) == MAX_VERSIONS + 1


@pytest.mark.parametrize("indexed", [False, True])
def test_each_new_article_is_emitted_once(
    spark, awkward_tables, tmp_path, monkeypatch, indexed
):
    articles = ingest.article_table(spark, str(tmp_path / "table"))
    leads = Store(
        spark, tmp_path / "store", table_path(awkward_tables, "stored_leads")
    ).leads
    if indexed:
        monkeypatch.setattr(indexed_table, "INDEXED_FROM_BYTES", 0)
        leads.index_keys()

    def start_query(stream, checkpoint):
        return ingest.append_new_articles(stream, leads, articles, checkpoint)

    replay_source = run_stream_with_crash_and_replay(
        spark,
        awkward_tables,
        "fetched_pages",
        tmp_path,
        start_query,
        articles,
        in_order=True,
    )
    start_query(replay_source, str(tmp_path / "replay")).awaitTermination()
    assert_same_rows(articles.read(), expected_new_articles(awkward_tables))
    assert articles.keys.is_empty() != indexed


def test_article_deduplication_uses_id_order_regardless_of_mtime_batching_and_restarts(
    spark, awkward_tables, tmp_path
):
    articles = ingest.article_table(spark, tmp_path / "table")
    leads = Store(
        spark, tmp_path / "store", table_path(awkward_tables, "stored_leads")
    ).leads
    source = make_out_of_order_backlog(
        spark, awkward_tables, "fetched_pages", tmp_path, 1
    )
    original_append = articles.append
    checkpoint = str(tmp_path / "checkpoint")

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("crashed after the first step")

    with patch.object(articles, "append", append_and_crash), pytest.raises(
        Exception, match="after the first step"
    ):
        ingest.append_new_articles(
            source, leads, articles, checkpoint
        ).awaitTermination()
    ingest.append_new_articles(
        replace(source, files_per_step=None), leads, articles, checkpoint
    ).awaitTermination()
    assert len(list(articles.history())) == 3
    assert_same_rows(articles.read(), expected_new_articles(awkward_tables))


def test_lead_deduplication_uses_id_order_regardless_of_mtime(
    spark, awkward_tables, store, tmp_path, monkeypatch
):
    source = make_out_of_order_backlog(
        spark, awkward_tables, "raw_files", tmp_path, None
    )
    backlog_bytes = sum(
        file_path.stat().st_size for file_path in (tmp_path / "inbox").iterdir()
    )
    monkeypatch.setattr(
        "dealsift.sources.tables.MICRO_BATCH_BYTES", backlog_bytes // 3 + 1
    )
    train_or_reuse(store.leads.read(), store.models, evaluate=False)
    ingest.ingest_leads(source, store, str(tmp_path / "checkpoint")).awaitTermination()
    inserted_df = store.leads.appended(schemas.FILE_LEAD).drop(
        "lead_score", "lead_priority"
    )
    assert len(list(store.leads.history())) == 1 + 3
    assert_equals_sql(inserted_df, awkward_tables, streams_sql.INGESTED_LEADS)


def test_scrape_run_split_across_files_is_processed_in_one_batch(spark, tmp_path):
    input_dir, batches = tmp_path / "inbox", []
    input_dir.mkdir()
    for pos in (1, 2):
        records = [
            {
                "run_id": run_id,
                "pos": pos,
                "written_at": "2026-04-25T18:30:00",
                "city": None,
            }
            for run_id in (8, 7)
        ]
        (input_dir / f"part-{pos}.json").write_text(
            "\n".join(json.dumps(record, separators=",:") for record in records)
        )

    def collect_batch(batch_df, label):
        batches.append(sorted((row.file_id, row.pos) for row in batch_df.collect()))

    SnapshotSource(spark, str(input_dir), 1).start(
        collect_batch, str(tmp_path / "checkpoint"), None
    ).awaitTermination()
    assert batches == [[(7, 1), (7, 2)], [(8, 1), (8, 2)]]


def test_stream_new_articles_matches_reference_on_full_table(spark, any_tables):
    assert_same_rows(
        streams.stream_new_articles(spark, any_tables),
        expected_new_articles(any_tables),
    )


def test_lead_ingestion_is_idempotent(spark, awkward_tables, store, tmp_path):
    def start_query(stream, checkpoint):
        return ingest.ingest_leads(stream, store, checkpoint)

    with pytest.raises(ModelError):
        start_query(None, str(tmp_path / "checkpoint"))
    train_or_reuse(store.leads.read(), store.models, evaluate=False)
    replay_source = run_stream_with_crash_and_replay(
        spark,
        awkward_tables,
        "raw_files",
        tmp_path,
        start_query,
        store.archive,
        in_order=True,
    )
    start_query(replay_source, str(tmp_path / "replay")).awaitTermination()
    inserted_df = store.leads.appended(schemas.FILE_LEAD)
    assert not inserted_df.filter("article_url IS NULL").isEmpty()
    assert_equals_sql(
        inserted_df.drop("lead_score", "lead_priority"),
        awkward_tables,
        streams_sql.INGESTED_LEADS,
    )

    quarantined_df = store.leads.appended(schemas.FILE_POSITION, part=QUARANTINE)
    archived_file_ids_df = explode_archive_fields(store.archive.read()).select(
        "origin.file_id"
    )
    assert (
        not quarantined_df.isEmpty()
        and archived_file_ids_df.join(quarantined_df, "file_id").isEmpty()
    )


def test_ingested_lead_priorities_mostly_match_rule_labels(spark, tables):
    inserted_df = streams.stream_ingest_leads(spark, tables)
    assert_equals_sql(
        inserted_df.drop("lead_score", "lead_priority"),
        tables,
        streams_sql.INGESTED_LEADS,
    )
    assert (
        mean(
            lead.lead_priority == lead.label
            for lead in add_rule_labels(inserted_df).collect()
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    "files_that_fit, expected", [(0.5, [[0], [1], [2]]), (2.5, [[0, 1], [2]])]
)
def test_backlog_is_fully_processed_in_bounded_micro_batches(
    spark, tmp_path, monkeypatch, files_that_fit, expected
):
    schema = schemas.columns(number=schemas.LONG)
    batches = []
    for index in range(3):
        part_path = tmp_path / "inbox" / f"{index}.parquet"
        write_parquet(part_path, schema, [{"number": index}])
        os.utime(part_path, (1000 + index, 1000 + index))
    monkeypatch.setattr(
        "dealsift.sources.tables.MICRO_BATCH_BYTES",
        int(files_that_fit * part_path.stat().st_size),
    )

    def collect_batch(batch_df, label):
        batches.append(sorted(row.number for row in batch_df.collect()))

    start_stream(
        stream_parquet(spark, str(part_path.parent), schema),
        collect_batch,
        str(tmp_path / "checkpoint"),
    ).awaitTermination()
    assert batches == expected
