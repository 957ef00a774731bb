"""Tests that load shuffles and merge file reads scale with the batch size, not the stored table size."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, count, count_if, lit, nullif, when

from dealsift import schemas
from dealsift.operators.loading import check_constraints, select_new_leads
from dealsift.plans.load import upsert_raw_archive
from dealsift.queries.workspace import RUN_TIME
from dealsift.scaling import bloom
from dealsift.scaling.sizing import estimated_bytes
from dealsift.session import session_settings
from dealsift.sources import versions
from dealsift.sources.scratch import materialize
from dealsift.sources.stores import Store
from dealsift.sources.tables import conform_schema
from tests.support import assert_same_rows, make_df, plan_of


def leads(spark, start, end):
    row_id = col("id")
    columns = {"line_id": row_id, "load_id": row_id, "startup_name": lit("Acme")}
    columns |= {
        "article_url": concat(lit("https://news.example/"), row_id),
        "id": concat(lit("lead "), row_id),
    }
    leads_df = spark.range(start, end, numPartitions=2).withColumns(columns)
    return materialize(conform_schema(leads_df, schemas.STAGED_LEADS))


def count_shuffled_rows(df):
    """Count the shuffle records written for a DataFrame that was collected with AQE disabled."""

    def count_subtree(node):
        children = map(node.children().apply, range(node.children().size()))
        metric = node.metrics().get("shuffleRecordsWritten")
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_subtree, children)
        )

    return count_subtree(df._jdf.queryExecution().executedPlan())


def count_broadcast_rows(df):
    """Count the rows broadcast for a DataFrame that was collected with AQE disabled."""

    def count_subtree(node):
        children = map(node.children().apply, range(node.children().size()))
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "BroadcastExchange"
            else 0
        )
        return row_count + sum(map(count_subtree, children))

    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    batch_df = spark.range(0, 200_000, 40).select(col("id").cast("int"))
    counts = (
        bloom.apply_bloom_filter(df, batch_df, "id")
        .agg(count_if(col("id") % 40 == 0), count("*"))
        .first()
    )
    assert counts[0] == 5000 and counts[1] < 5000 + 0.003 * 195_000


def test_bloom_filter_respects_max_blocks(spark):
    df = spark.range(20_000).select(nullif("id", lit(7)).alias("id"))
    filtered_df = bloom.apply_bloom_filter(
        df, df.filter("id < 800 OR id IS NULL"), "id", max_blocks=8
    )
    assert filtered_df.filter("id < 800").count() == 799 and filtered_df.count() < 6000
    assert "Broadcast" not in plan_of(
        bloom.apply_bloom_filter(df, df, "id", max_blocks=8)
    )
    assert bloom.apply_bloom_filter(df, df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("stored_rows", [20_000, 200_000])
def test_load_shuffle_scales_with_batch_size_without_broadcasts(
    spark, as_on_a_cluster, stored_rows
):
    stored_df = leads(spark, 0, stored_rows)
    batch_df = leads(spark, -600, 400)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_df = select_new_leads(batch_df, stored_df, ["line_id"])
        invalid_df = check_constraints(batch_df, stored_df)
        assert sorted(lead.line_id for lead in new_df.collect()) == list(range(-600, 0))
        assert invalid_df.collect() == []
        assert (
            1000 <= count_shuffled_rows(new_df) < 4000
            and 1000 <= count_shuffled_rows(invalid_df) < 5000
        )


def test_batch_ids_are_not_broadcast_when_batch_is_only_small_on_disk(spark):
    url = when(col("line_id") == 7, "https://news.example/moved").otherwise(
        col("article_url")
    )
    stored_df = leads(spark, 0, 100_000).withColumn("article_url", url)
    batch_df = leads(spark, -10_000, 10_000)
    threshold = estimated_bytes(batch_df.select("line_id", "load_id", "id"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": str(threshold),
    }
    with session_settings(spark, settings):
        invalid_df = check_constraints(batch_df, stored_df)
        assert invalid_df.collect() == [(7, 7, "id", "duplicate_id")]
        assert count_broadcast_rows(invalid_df) < 1000


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_single_url_upsert_reads_one_bucket_file_per_version(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    def make_archive_df(num_rows, city):
        url = concat(lit("u"), "id").alias("article_url")
        doc = lit(json.dumps({"city": city})).alias("doc")
        return conform_schema(
            spark.range(num_rows, numPartitions=1).select(url, doc), schemas.ARCHIVE
        )

    monkeypatch.setattr(versions, "BUCKET_BYTES", 2000)
    archive = Store(spark, tmp_path).archive
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive.upsert(make_archive_df(3000, "Pune"))
        archive.upsert(make_archive_df(1000, "Kochi"))
    matching_files_df = (
        archive.scan(archive.current())
        .filter("article_url = 'u7'")
        .select("_metadata.file_name")
    )
    required_files = {row.file_name for row in matching_files_df.collect()}
    bucket_files = [
        file
        for version in archive.current()
        for file in Path(version.folder).glob("rows/*.parquet")
    ]
    assert len(required_files) == 2 and len(bucket_files) > 8
    for file in bucket_files:
        if file.name not in required_files:
            # Corrupt the file so that the upsert fails if it is not pruned.
            file.write_bytes(b"not parquet")

    snapshot = {
        "file_id": 1,
        "written_at": RUN_TIME,
        "content": '[{"article_url": "u7", "sector": "SaaS"}]',
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        merged = upsert_raw_archive(
            make_df(spark, schemas.RAW_FILES, [snapshot]), archive, RUN_TIME
        )
    expected = '{"article_url":"u7","city":"Kochi","sector":"SaaS"}'
    assert_same_rows(merged.read(versions.ROWS).select("doc"), [(expected,)])
