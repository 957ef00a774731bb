"""Tests that skew-resistant operators match their standard equivalents and spread hot keys across partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    md5,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from dealsift.scaling import graphs, ordering
from dealsift.scaling.barriers import filter_without_pushdown
from dealsift.scaling.pairs import weighted_pairs
from dealsift.scaling.skew import first_per_key, anti_join_table, skew_join
from dealsift.session import session_settings
from tests.support import assert_same_rows, plan_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, a third have a null key, and the rest span 200 keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 200)
    return spark.range(3000, numPartitions=4).select(
        "id", key.alias("key"), (row_id * 7919 % 101).alias("value")
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 200, 2).select(
        col("id").alias("key"), (-col("id")).alias("payload")
    )
    joined_df = skew_join(skewed, lookup_df, ["key"], how, row_key=["id"])
    assert "_salt" in plan_of(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).collect())


def test_salted_join_matches_int_and_long_keys(spark, skewed):
    lookup_df = spark.range(2).select(col("id").cast("int").alias("key"))
    assert (
        skew_join(skewed, lookup_df, ["key"], row_key=["id"]).count()
        == skewed.join(lookup_df, "key").count()
    )


def test_hot_key_is_spread_across_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        counts_df = skewed.groupBy("key").count()
        assert largest_partition_fraction(skewed.join(counts_df, "key")) > 0.45
        assert (
            largest_partition_fraction(
                skew_join(skewed, counts_df, ["key"], row_key=["id"])
            )
            < 0.15
        )
        assert (
            largest_partition_fraction(
                ordering.with_position(skewed, ["key"], ["id"]).filter("pos > 0")
            )
            < 0.25
        )


def test_first_per_key_matches_row_number_deduplication(skewed):
    rank = row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = (
        skewed.withColumn("rank", rank).filter("rank = 1").select("key", "id", "value")
    )
    assert_same_rows(
        first_per_key(skewed, ["key"], ["value", "id"]), expected_df.collect()
    )


def test_anti_join_table_returns_unmatched_rows(spark, skewed):
    batch_df = spark.range(198, 203).withColumnRenamed("id", "key")
    assert_same_rows(anti_join_table(batch_df, skewed, "key"), [(200,), (201,), (202,)])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_and_positions_match_window_functions(skewed, keys):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*keys)
    preceding_sum = F.sum("value").over(window.orderBy(*order_by)) - col("value")
    summed_df = ordering.with_running_sum(
        skewed, keys, order_by, col("value"), "before", "total"
    )
    assert_same_rows(
        summed_df,
        skewed.select("*", preceding_sum, F.sum("value").over(window)).collect(),
    )
    numbered_df = ordering.with_position(skewed, keys, order_by)
    assert_same_rows(
        numbered_df,
        skewed.select("*", row_number().over(window.orderBy(*order_by))).collect(),
    )


def test_with_previous_matches_lag_across_partition_boundaries_including_nulls(skewed):
    df = skewed.withColumn("value", when(col("value") % 2 == 0, col("value")))
    expected_df = df.select(
        "*", lag(struct("value")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ordering.with_previous(df, ["key"], ["id"], "value", "previous"),
        expected_df.collect(),
    )


def test_exact_medians(skewed):
    values_by_key = defaultdict(list)
    for row in skewed.collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        ordering.exact_medians(skewed, ["key"], "value", "median"), expected
    )


def test_weighted_pairs_generates_all_pairs_across_tiles(spark):
    member_lists = [list(range(11, 0, -1)), [3, 1], [3, 1], [7], [], None]
    df = spark.createDataFrame(
        [(members, 2) for members in member_lists], "members array<int>, weight int"
    )
    expected = Counter(
        pair
        for members in member_lists
        for pair in combinations(sorted(members or []), 2)
    )
    pair_weights_df = (
        weighted_pairs(df, "members", ["weight"], tile=4)
        .groupBy("a", "b")
        .sum("weight")
    )
    assert_same_rows(
        pair_weights_df, [(*pair, 2 * count) for pair, count in expected.items()]
    )


@pytest.fixture
def small_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        yield


def test_connected_components_on_long_chain_and_star_graphs(spark, small_batches):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long"), 40
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(1000, 2000)),
        {5000, 5001},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_page_rank_matches_power_iteration(spark, broadcast_limit):
    groups = [([0, node], node % 3 + 1) for node in range(1, 30)] + [
        ([1, 2, 3, 4], 5),
        ([0, 1, 2], 1),
        ([30, 31], 1),
    ]
    weights = np.zeros((32, 32))
    for members, weight in groups:
        weights[np.ix_(members, members)] += weight * (1 - np.eye(len(members)))
    ranks = np.full(32, 1 / 32)
    for _ in range(7):
        ranks = 0.15 / 32 + 0.85 * weights @ (ranks / weights.sum(axis=1))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual_df = graphs.page_rank(
            spark.createDataFrame(groups, "members array<int>, weight long"), 7, 0.85
        )
    assert_same_rows(actual_df, enumerate(ranks.tolist()))


def test_filter_without_pushdown_evaluates_column_once(skewed):
    hashed_df = skewed.withColumn("digest", md5(col("key").cast("string")))
    filtered_df = filter_without_pushdown(hashed_df, col("digest") < "8")
    assert plan_of(filtered_df).count("md5(") == 1
    assert_same_rows(filtered_df, hashed_df.filter(col("digest") < "8").collect())
