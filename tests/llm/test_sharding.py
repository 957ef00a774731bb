"""Tests for jump consistent hashing and slot assignment within shards."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from dealsift.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_by_repr, make_documents_df
from tests.support import evaluate_column_function, plan_of


def reference_shard_for_key(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 40, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    actual = evaluate_column_function(
        spark, lambda key: jump_hash(key, shards), keys, "long"
    )
    assert actual == [reference_shard_for_key(key % 2**64, shards) for key in keys]


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    df = spark.range(20_000).select(concat(lit("doc "), "id").alias("name"))
    reassigned_counts = Counter(
        row.new_shard for row in find_reassigned_rows(df, "name", 8, 10).collect()
    )
    assert reassigned_counts == {
        8: pytest.approx(2000, rel=0.1),
        9: pytest.approx(2000, rel=0.1),
    }


def test_assigns_contiguous_slots_in_key_order_without_python_udfs(spark):
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_DOCUMENTS
        + [(7, "hot")] * 200
        + [(doc_id, "x") for doc_id in range(300)],
    )
    sharded_df = assign_shards(docs_df, "doc_id", 4)
    rows = sharded_df.collect()
    assert sort_by_repr(row[:-2] for row in rows) == sort_by_repr(
        docs_df.drop("shard", "slot").collect()
    )
    assert all(
        row.shard == reference_shard_for_key((row.doc_id or 0) % 2**64, 4)
        for row in rows
    )
    for shard in range(4):
        slots, keys = zip(
            *sorted((row.slot, row.doc_id) for row in rows if row.shard == shard)
        )
        assert list(slots) == list(range(len(slots)))
        assert list(keys) == sorted(keys, key=lambda key: (key is not None, key))
    assert "Python" not in plan_of(sharded_df) and "Arrow" not in plan_of(sharded_df)


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(spark.range(100), "id", 3, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("id", "shard").collect()
    )
    assert sorted(written_rows) == [
        (key, reference_shard_for_key(key, 3)) for key in range(100)
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 4).collect() == []
    with pytest.raises(ValueError):
        jump_hash(lit(1), 0)
