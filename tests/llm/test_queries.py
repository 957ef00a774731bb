"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import re
import zlib
from collections import Counter
from html import unescape
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dealsift.llm import queries, queries_sql
from dealsift.llm.__main__ import main
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    group_turns_by_conversation,
)
from tests.support import SQL_TYPES, assert_same_rows, table_rows


def run_sql(tables_dir, statement):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        result = connection.execute(statement)
        return [
            (name, SQL_TYPES[str(sql_type)])
            for name, sql_type, *_ in result.description
        ], result.fetchall()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.jump_hash_shards, queries_sql.SHARD_ASSIGNMENTS),
        (queries.lattice_likelihoods, queries_sql.WORD_MODEL_SCORES),
        (queries.suffix_array_overlaps, queries_sql.BENCHMARK_OVERLAPS),
        (queries.shared_prefixes, queries_sql.SHARED_PREFIXES),
    ],
    ids=["shards", "likelihoods", "overlaps", "prefixes"],
)
def test_leading_columns_match_reference_sql(
    spark, small_tables, tokenizers, query, statement
):
    expected_dtypes, expected_rows = run_sql(small_tables, statement)
    result_df = query(spark, small_tables)
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert_same_rows(result_df.select(*dict(expected_dtypes)), expected_rows)


def test_top_phrases_match_reference_sql(spark, tables):
    expected_dtypes, expected_rows = run_sql(tables, queries_sql.TOP_PHRASES)
    result_df = queries.quotient_filter_phrases(spark, tables)
    assert result_df.dtypes == expected_dtypes and expected_rows
    assert_same_rows(result_df, expected_rows)


def test_sample_conversation_status_depends_on_final_assistant_turn(
    spark, small_tables
):
    conversations = group_turns_by_conversation(
        tuple(row.values()) for row in table_rows(small_tables, "conversations")
    )
    expected = [
        (conv_id, "ok" if turns[-1][0] == "assistant" else "unfinished")
        for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        queries.chat_examples(spark, small_tables).select("conv_id", "status"), expected
    )


def test_extracted_main_text_matches_article_element(spark, tables):
    def extract_article(html):
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )

    articles = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in table_rows(tables, "pages")
    ]
    assert_same_rows(
        queries.template_main_text(spark, tables),
        [(*row, len(row[2])) for row in articles],
    )


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.kneser_ney_toxicity, "toxic", (5, 0), 0.95),
        (queries.rule_ensemble_quality, "quality", (3, 1), 0.98),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, tables, tmp_path, query, label, fold, accuracy
):
    label_rows = table_rows(tables, "labels")
    held_out_labels = {
        row["doc_id"]: row[label]
        for row in label_rows
        if zlib.crc32(b"%d" % row["doc_id"]) % fold[0] == fold[1]
    }
    flipped_rows = [
        row | {label: row[label] ^ (row["doc_id"] in held_out_labels)}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), table_path(tmp_path, "labels"))
    pq.write_table(
        pq.read_table(table_path(tables, "documents")),
        table_path(tmp_path, "documents"),
    )
    predictions = {row.doc_id: row for row in query(spark, tmp_path).collect()}
    assert len(predictions) == len(table_rows(tables, "documents")) and all(
        predictions[doc_id].held_out for doc_id in held_out_labels
    )
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1
        for row in predictions.values()
    )
    assert (
        mean(
            predictions[doc_id].predicted == value
            for doc_id, value in held_out_labels.items()
        )
        >= accuracy
    )
    for class_id in (0, 1):
        recall = mean(
            predictions[doc_id].predicted == class_id
            for doc_id, value in held_out_labels.items()
            if value == class_id
        )
        precision = mean(
            value == class_id
            for doc_id, value in held_out_labels.items()
            if predictions[doc_id].predicted == class_id
        )
        assert recall >= 0.6 and precision >= 0.9


def test_cli_writes_query_result(spark, small_tables, tokenizers, tmp_path):
    main(
        [
            "packed_sequences",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "packed"),
        ]
    )
    written_ids = (
        pq.read_table(tmp_path / "packed")["doc_ids"].combine_chunks().flatten()
    )
    assert set(written_ids.to_pylist()) == {
        row["doc_id"] for row in table_rows(small_tables, "documents")
    }


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, tables, tokenizers
):
    docs_df = source_df = spark.read.parquet(table_path(tables, "documents"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables))
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, decontaminated, mixed = stage_outputs

    quality_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(tables, "labels")
    }
    accepted_ids = {row.doc_id for row in filtered}
    assert (
        mean(
            (doc_id in accepted_ids) == label
            for doc_id, label in quality_labels.items()
        )
        >= 0.99
    )
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated) > 0.8 * len(filtered)
    contaminated_ids = {
        row[0] for row in run_sql(tables, queries_sql.BENCHMARK_OVERLAPS)[1] if row[-1]
    }
    assert (
        set(decontaminated)
        == {row for row in deduplicated if row.doc_id not in contaminated_ids}
        != set(deduplicated)
    )
    word_counts = Counter()
    for row in mixed:
        word_counts[row.lang] += len(row.text.split())
    assert set(mixed) < set(decontaminated)
    assert {
        lang: n / word_counts.total() for lang, n in word_counts.items()
    } == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.04)
    packed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
        .select("doc_ids", "doc_offsets")
        .collect()
    )
    first_segment_counts = Counter(
        doc_id for row in packed_rows for doc_id, offset in zip(*row) if offset == 0
    )
    assert first_segment_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(
    "rows, packed_ids",
    [(EDGE_CASE_DOCUMENTS, {-5, -6, -7, -8}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, tokenizers, tmp_path, rows, packed_ids
):
    string_fields = dict.fromkeys(
        ["text", "lang", *CONFLICTING_COLUMN_NAMES], pa.string()
    )
    input_tables = {
        "documents": (
            [dict(zip(("doc_id", "text"), row)) for row in rows],
            {"doc_id": pa.int64(), **string_fields},
        ),
        "labels": ([], {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (
            [{"item_id": 1, "text": "without an id"}],
            {"item_id": pa.int64(), "text": pa.string()},
        ),
    }
    for name, (records, fields) in input_tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), table_path(tmp_path, name)
        )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).select("doc_ids").collect()
    assert {doc_id for row in packed_rows for doc_id in row.doc_ids} == packed_ids
