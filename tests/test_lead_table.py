"""Tests that loads using the ID and URL index match a full table scan while reading far less data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod

from dealsift import schemas
from dealsift.plans import maintain
from dealsift.plans.index import index_leads
from dealsift.plans.load import load_lead_table
from dealsift.queries import loading_sql
from dealsift.queries.workspace import RUN_DATE, RUN_TIME
from dealsift.sources import indexed_table, lead_table, versions
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.tables import conform_schema, read_table, table_path
from dealsift.sources.versions import REPORT, VIOLATIONS
from dealsift.streaming.arrivals import ParquetSource
from dealsift.streaming.ingest import ARTICLE_SCHEMA, article_table, append_new_articles
from tests.support import (
    assert_equals_sql,
    assert_same_rows,
    make_df,
    stop_before_commit,
    write_parquet,
)


@pytest.fixture
def table(spark, tmp_path):
    return LeadTable(spark, tmp_path / "leads")


def make_numbered_leads(spark, start, end):
    """Build a lead with ID ``i<n>`` and URL ``u<n>`` for each n in ``range(start, end)``."""
    columns = [
        concat(lit(prefix), "id").alias(name)
        for prefix, name in zip("iu", lead_table.KEY_COLUMNS)
    ]
    return conform_schema(
        spark.range(start, end, numPartitions=1).select(*columns), schemas.LEAD
    )


def make_staged_load(spark, *keys):
    """Build a separate single-row staged load for each (ID, URL) pair."""
    rows = [
        {
            "line_id": i,
            "load_id": i,
            "id": lead_id,
            "article_url": url,
            "startup_name": "Acme",
        }
        for i, (lead_id, url) in enumerate(keys)
    ]
    return make_df(spark, schemas.STAGED_LEADS, rows)


def list_parquet_files(table):
    return [
        file
        for version in table.current()
        for file in Path(version.folder).glob("rows/*.parquet")
    ]


def test_indexed_load_matches_reference_sql(spark, any_tables, table):
    table.start_from(table_path(any_tables, "stored_leads"))
    table.index_keys()
    version = load_lead_table(
        read_table(spark, any_tables, "staged_leads"), table, RUN_TIME
    )
    assert_equals_sql(version.read(VIOLATIONS), any_tables, loading_sql.VIOLATIONS)
    assert_equals_sql(table.read(), any_tables, loading_sql.LOADED_LEADS)


def test_small_load_reads_only_matching_index_buckets(
    spark, table, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(versions, "BUCKET_BYTES", 2000)
    table.replace(make_numbered_leads(spark, 0, 3000))
    table.index_keys()
    existing = ("i1", "u1")
    new = ("new", "u-new")
    duplicate_url = ("other", "u2")
    conflicting_id = ("i3", "u-new")
    bucket_files = list_parquet_files(table.keys)
    keys = [
        f"{kind} {key}"
        for pair in (existing, new, duplicate_url, conflicting_id)
        for kind, key in zip(("id", "url"), pair)
    ]
    matching_buckets = (
        spark.range(1)
        .select(*[pmod(F.hash(lit(key)), lit(len(bucket_files))) for key in keys])
        .first()
    )
    pruned_files = [
        file
        for file in bucket_files
        if not any(f"_{bucket:05d}." in file.name for bucket in matching_buckets)
    ]
    assert len(pruned_files) > len(bucket_files) / 2
    for file in list_parquet_files(table) + pruned_files:
        # Corrupt the file so the load fails if it opens it.
        file.write_bytes(b"not parquet")

    report_df = load_lead_table(
        make_staged_load(spark, existing, new, duplicate_url, conflicting_id),
        table,
        RUN_TIME,
    ).read(REPORT)
    outcomes_df = report_df.select("load_id", "inserted", "skipped", "rejected")
    assert_same_rows(
        outcomes_df, [(0, 0, 1, 0), (1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1)]
    )


def test_key_lookup_includes_leads_missed_by_interrupted_index_update(spark, table):
    table.append(make_numbered_leads(spark, 0, 5))
    table.index_keys()
    table.append(make_numbered_leads(spark, 5, 7))
    with stop_before_commit(table.keys):
        table.index_keys()
    batch_df = make_staged_load(spark, ("i1", None), ("i5", "u2"), (None, "i3"))
    assert_same_rows(
        table.keys_taken(batch_df),
        [("i1", "u1"), (None, "u2"), ("i5", "u5"), ("i6", "u6")],
    )
    table.index_keys()
    assert_same_rows(
        table.keys_taken(batch_df), [("i1", "u1"), (None, "u2"), ("i5", "u5")]
    )


def test_maintenance_preserves_index_and_replacing_leads_invalidates_it(spark, table):
    table.append(make_numbered_leads(spark, 0, 5))
    table.index_keys()
    maintain.refresh_ages(table, RUN_DATE)
    index_leads(table)
    batch_df = make_staged_load(spark, ("i1", None), ("i8", None))
    assert_same_rows(table.keys_taken(batch_df), [("i1", "u1")])

    table.replace(make_numbered_leads(spark, 8, 10))
    assert_same_rows(table.keys_taken(batch_df), [("i8", "u8"), ("i9", "u9")])
    table.index_keys()
    assert_same_rows(table.keys_taken(batch_df), [("i8", "u8")])


def test_large_table_is_indexed_on_second_load_then_periodically(
    spark, table, monkeypatch
):
    monkeypatch.setattr(indexed_table, "INDEXED_FROM_BYTES", 1)
    monkeypatch.setattr(indexed_table, "MAX_VERSIONS", 1)
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    table.index_keys()
    entry_counts = []
    for load_no in range(5):
        table.append(make_numbered_leads(spark, load_no, load_no + 1))
        entry_counts.append(table.keys.read().count())
    assert entry_counts == [0, 4, 4, 8, 8]
    existing_keys_df = table.keys_taken(make_numbered_leads(spark, 0, 9)).dropna()
    assert_same_rows(
        existing_keys_df, [(f"i{number}", f"u{number}") for number in range(5)]
    )


def test_index_deduplicates_shared_urls(spark, table):
    table.replace(make_numbered_leads(spark, 0, 50).withColumn("article_url", lit("u")))
    table.index_keys()
    assert_same_rows(
        table.keys_taken(make_staged_load(spark, ("new", "u"))), [(None, "u")]
    )


def test_article_stream_skips_indexed_data_files_and_checks_unindexed_rows(
    spark, table, tmp_path
):
    base_url = "https://news.example/"
    articles = article_table(spark, tmp_path / "articles")

    def make_url_df(schema, *names):
        return make_df(
            spark,
            schema,
            [{"id": name, "article_url": base_url + name} for name in names],
        )

    table.replace(make_url_df(schemas.LEAD, "stored"))
    articles.append(make_url_df(ARTICLE_SCHEMA, "emitted"))
    for target_table in (table, articles):
        target_table.index_keys()
        for file in list_parquet_files(target_table):
            file.write_text("Spoilt on purpose, so that reading it fails.")
    table.append(make_url_df(schemas.LEAD, "stored-later"))
    articles.append(make_url_df(ARTICLE_SCHEMA, "emitted-later"))

    names = (
        "stored",
        "emitted",
        "stored-later",
        "emitted-later",
        "new",
        "Stored",
        "new",
    )
    html = "".join(
        f'<article><h2>Acme</h2><a href="{base_url}{name}">More</a></article>'
        for name in names
    )
    page = {
        "fetch_id": 1,
        "run_id": 1,
        "page_no": 1,
        "status": 200,
        "fetched_at": RUN_TIME,
        "html": html,
    }
    page |= {"crawl_role": "primary", "source": "news", "base_url": base_url}
    write_parquet(tmp_path / "inbox" / "1.parquet", schemas.FETCHED_PAGES, [page])
    page_source = ParquetSource(spark, str(tmp_path / "inbox"), schemas.FETCHED_PAGES)
    append_new_articles(
        page_source, table, articles, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(
        articles.scan([articles.latest()]).select("article_url"),
        [(base_url + "new",), (base_url + "Stored",)],
    )
