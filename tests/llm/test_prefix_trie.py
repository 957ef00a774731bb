"""Tests for the prefix trie against an in-memory reference implementation. All conversations are synthetic."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from dealsift.llm import prefix_trie
from dealsift.llm.prefix_trie import branch_points, build_prefix_trie, trie_report
from dealsift.llm.spilling_queue import SpillingQueue
from tests.llm.corpus import (
    EDGE_CASE_TURNS,
    make_conversations_df,
    group_turns_by_conversation,
)
from tests.support import assert_same_rows


def reference_report(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(conv_id for conv_id in conversations if conv_id is not None):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield ids[0], len(prefix), parent_id, len(ids), child_counts[
            prefix
        ], n_leaves, saved_bytes, digest


def reference_branch_points(conversations):
    seen = {}
    for conv_id in sorted(conv_id for conv_id in conversations if conv_id is not None):
        turns = conversations[conv_id]
        prefix_lengths = {
            other_id: len(commonprefix([turns, other_turns]))
            for other_id, other_turns in seen.items()
        }
        max_length = max(prefix_lengths.values(), default=0)
        yield conv_id, max_length, (
            max(prefix_lengths, key=prefix_lengths.get) if max_length else None
        ), bool(prefix_lengths) and max_length == len(turns)
        seen[conv_id] = turns


def generate_branching_turns(seed, n_conversations):
    rng = random.Random(seed)
    messages = [("user", "a"), ("user", "é"), ("usera", ""), ("tool", "a")]
    return [
        (conv_id, turn * 10, *rng.choices(messages, [9, 2, 1, 1])[0])
        for conv_id in rng.sample(range(1, 2000), n_conversations)
        for turn in range(rng.randint(1, 11))
    ]


def test_builds_expected_nodes_for_small_example(spark):
    rows = [
        (1, 0, "user", "Hé"),
        (1, 1, "assistant", "Yes"),
        (2, 0, "user", "Hé"),
        (2, 1, "assistant", "No"),
    ]
    rows += [(3, 5, "user", "Hé"), (4, 0, "system", "Hé")]
    nodes_df = build_prefix_trie(make_conversations_df(spark, rows)).nodes
    actual_df = nodes_df.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_ends",
        "n_children",
        "n_leaves",
        "saved",
    )
    expected = [
        (1, 0, None, 4, 0, 2, 3, 6),
        (1, 1, 1, 3, 1, 2, 2, 6),
        (4, 1, 1, 1, 1, 0, 1, 0),
    ]
    assert_same_rows(
        actual_df, [*expected, (1, 2, 1, 1, 1, 0, 1, 0), (2, 2, 1, 1, 1, 0, 1, 0)]
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"fan": 4, "band_levels": 3, "queue_capacity": 2},
        {"fan": 16, "band_levels": 1},
    ],
    ids=["default", "small shards that spill", "a band per level"],
)
def test_trie_matches_in_memory_reference_for_any_sharding(spark, options):
    rows = generate_branching_turns(1, 150) + EDGE_CASE_TURNS
    conv_ids_df = spark.createDataFrame(
        [(5000,), (5000,), (-1,), (None,)], "conv_id long"
    )
    trie = build_prefix_trie(make_conversations_df(spark, rows), conv_ids_df, **options)
    assert_same_rows(
        trie_report(trie, ids_per_chunk=7),
        reference_report(group_turns_by_conversation(rows) | {5000: []}),
    )
    assert_same_rows(
        branch_points(trie),
        reference_branch_points(group_turns_by_conversation(rows) | {5000: []}),
    )


def test_shard_size_is_bounded_with_shared_first_turn_and_long_conversation(
    spark, monkeypatch
):
    rows = [
        (n, turn, "user", f"question {n}" if turn else "Hello")
        for n in range(1, 500)
        for turn in range(2)
    ]
    rows += [(0, turn, "user", "Hello") for turn in range(500)]
    shard_sizes = []
    sweep_tiers = prefix_trie._sweep_tiers

    def sweep_tiers_spy(sharded_df, *args):
        shard_sizes.extend(
            row["count"] for row in sharded_df.groupBy("shard").count().collect()
        )
        return sweep_tiers(sharded_df, *args)

    monkeypatch.setattr(prefix_trie, "_sweep_tiers", sweep_tiers_spy)
    nodes_df = build_prefix_trie(
        make_conversations_df(spark, rows), size=lit(2), fan=8, band_levels=20
    ).nodes
    assert max(shard_sizes) == 20 and sum(shard_sizes) == 1000
    top_nodes_df = nodes_df.filter("depth < 2").select(
        "depth", "n_convs", "n_children", "n_leaves", "saved"
    )
    assert_same_rows(top_nodes_df, [(0, 500, 1, 500, 998), (1, 500, 500, 500, 998)])


def test_empty_input_has_a_root_only_when_conversation_ids_are_given(spark):
    empty_df = make_conversations_df(spark, [])
    assert trie_report(build_prefix_trie(empty_df)).collect() == []
    root_only_trie = build_prefix_trie(empty_df, spark.range(9, 12).toDF("conv_id"))
    assert_same_rows(
        trie_report(root_only_trie),
        [(9, 0, None, 3, 0, 1, 0, hashlib.sha256(b"9,10,11").hexdigest())],
    )
    assert_same_rows(
        branch_points(root_only_trie),
        [(9, 0, None, False), (10, 0, None, True), (11, 0, None, True)],
    )


def test_spilling_queue_matches_heapq_across_spills_and_merges(tmp_path):
    rng = random.Random(2)
    queue = SpillingQueue(tmp_path.as_uri(), capacity=5, max_runs=3)
    heap = []
    for step in range(6000):
        if heap and rng.random() < step / 5000:
            assert queue.peek() == heap[0] and queue.pop() == heapq.heappop(heap)
        else:
            entry = (rng.randrange(50), str(rng.randrange(4)))
            queue.push(entry)
            heapq.heappush(heap, entry)
        assert len(queue._fresh) + len(queue._runs) < 20
    assert [queue.pop() for _ in heap] == sorted(heap) and queue.peek() is None
    assert len(list(tmp_path.iterdir())) > 100
