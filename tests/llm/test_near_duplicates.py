"""Tests for MinHash sketches, banded alignment, and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.llm import near_duplicates
from dealsift.llm.alignment import banded_distance, edit_distances
from dealsift.llm.hash_filter import build_bloom_filter, might_contain
from dealsift.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from dealsift.llm.order_minhash import Kmers, SketchSettings, band_buckets, encode_words
from dealsift.scaling.union_find import find_component_roots
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    sort_by_repr,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import plan_of, recorded_stages

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def levenshtein(a, b):
    row = offsets = np.arange(len(b) + 1)
    for symbol in a:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (np.asarray(b) != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def words_of(text):
    return np.array([hash(word) for word in alphanumeric_words(text)])


def kmers_of(text):
    words = alphanumeric_words(text)
    return np.array(
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
    )


def are_similar(a, b):
    max_length = max(len(a), len(b))
    return 2 * np.isin(a, b).sum() > max_length and 5 * levenshtein(a, b) <= max_length


def band_collision_rate(*texts):
    first, second = band_buckets(
        Kmers.of(encode_words(pa.array(texts)), 5), SketchSettings(samples=3, bands=400)
    )
    return (first == second).mean()


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_distance_matches_levenshtein(a, b, max_edits):
    distance = levenshtein(a, b)
    assert banded_distance(np.array(a), np.array(b), max_edits) == (
        distance if distance <= max_edits else None
    )


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, st.lists(SEQUENCES, min_size=1, max_size=6))
def test_batched_edit_distances_match_levenshtein(a, others):
    actual = edit_distances(
        np.array(a, np.uint64), [np.array(other, np.uint64) for other in others]
    )
    assert actual.tolist() == [levenshtein(a, other) for other in others]


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 300) for seed in range(8)]
    text = " ".join(parts)
    assert band_collision_rate(text, text.replace(".", "!").replace("b", "B")) == 1
    assert band_collision_rate(text, apply_random_edits(text, 20, 1)) > 0.7
    assert band_collision_rate(text, " ".join(reversed(parts))) < 0.1
    assert band_collision_rate(f"{parts[0]} " * 2, f"{parts[0]} " * 8) < 0.1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "xxhash64(id) AS hash"
    )
    bloom_filter = build_bloom_filter(hashes_df.filter("id < 1000").drop("id"))
    matches = might_contain(
        bloom_filter, hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert matches[:1000].all() and matches[1000:].mean() < 0.005


def test_groups_agree_with_brute_force_pairwise_alignment(spark):
    rng = random.Random(3)
    passage = generate_text("passage", 80)
    texts = [
        apply_random_edits(generate_text("hot", 100), rng.randrange(7), seed)
        for seed in range(60)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(5, 60))}" for seed in range(30)
    ]
    texts += [
        apply_random_edits(generate_text(f"pair {seed // 3}", 60), seed % 4, seed)
        for seed in range(45)
    ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 1, 100 + step))
    rng.shuffle(texts)

    def same_group_pairs(group_ids):
        return {
            (a, b)
            for a, b in combinations(range(len(texts)), 2)
            if group_ids[a] == group_ids[b]
        }

    def brute_force_pairs(sequences):
        links = [
            (a, b)
            for a, b in combinations(range(len(texts)), 2)
            if are_similar(sequences[a], sequences[b])
        ]
        return same_group_pairs(find_component_roots(*np.array(links).T, len(texts)))

    actual = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), DuplicateSettings(tile_kmers=1000)
    ).collect()
    group_ids = [row.group_id for row in sorted(actual)]
    kmer_pairs, word_pairs = (
        brute_force_pairs(list(map(encode, texts))) for encode in (kmers_of, words_of)
    )
    assert 20 < len(set(group_ids)) < 100
    assert kmer_pairs < same_group_pairs(group_ids) <= word_pairs and len(
        same_group_pairs(group_ids)
    ) >= 0.99 * len(word_pairs)
    assert sorted(actual) == [
        (n, group_ids.index(root), group_ids.count(root), n == root)
        for n, root in enumerate(group_ids)
    ]


def test_copies_with_scattered_edits_are_linked_only_within_similarity_threshold(spark):
    def replace_words(text, positions):
        return " ".join(
            f"edit{i}" if i in positions else word
            for i, word in enumerate(text.split())
        )

    rng = random.Random(4)
    originals = [generate_text(f"original {i}", 200) for i in range(300)]
    edit_positions = [range(19, 200, 20)] * 20 + [
        rng.sample(range(200), 20 + i % 28) for i in range(280)
    ]
    copies = list(map(replace_words, originals, edit_positions))
    similar_ids = {
        n
        for n, pair in enumerate(zip(originals, copies))
        if are_similar(*map(words_of, pair))
    }
    duplicates = (
        group_near_duplicates(make_documents_df(spark, enumerate(originals + copies)))
        .filter("NOT kept")
        .collect()
    )
    linked_ids = {row.group_id for row in duplicates}
    assert (
        all(row.doc_id == row.group_id + 300 for row in duplicates)
        and len(similar_ids) == 230
    )
    assert set(range(20)) <= linked_ids <= similar_ids and len(
        linked_ids
    ) >= 0.95 * len(similar_ids)


def test_densely_edited_copies_are_linked_when_all_bucket_leaders_are_dissimilar(spark):
    def replace_words(words):
        return [
            f"edit{i}" if i < 60 and i % 3 == 2 else word
            for i, word in enumerate(words)
        ]

    def insert_words(words, count=25):
        return [
            f"{word} more{i}" if i < 2 * count and i % 2 else word
            for i, word in enumerate(words)
        ]

    edit_fns = [replace_words, insert_words, lambda words: insert_words(words, 26)]
    originals = [generate_text(f"led {i}", 100) for i in range(3)]
    leaders = [
        f"{text} {generate_text(f'{text} {i}', 40)}"
        for text in originals
        for i in range(20)
    ]
    copies = [
        " ".join(edit_fn(text.split())) for edit_fn, text in zip(edit_fns, originals)
    ]
    assert [are_similar(*map(words_of, pair)) for pair in zip(originals, copies)] == [
        True,
        True,
        False,
    ]
    duplicates_df = group_near_duplicates(
        make_documents_df(spark, enumerate(leaders + originals + copies))
    ).filter("NOT kept")
    assert sorted(duplicates_df.select("doc_id", "group_id").collect()) == [
        (63, 60),
        (64, 61),
    ]


def find_links_in_single_group(spark, is_left, tile_kmers):
    """Return the links and shuffle record count for a group whose only similar pairs are (0, 1), (2, 3), etc."""
    texts = [
        apply_random_edits(generate_text(f"twin {node // 2}", 30), node % 2, node)
        for node in range(len(is_left))
    ]
    words_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "words": encode_words(pa.array(texts))})
    )
    entries_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "is_left": is_left})
    )
    entries_df = entries_df.selectExpr(
        "0L AS group", "node", "26L AS weight", "node AS component", "is_left"
    )
    with recorded_stages(spark) as stages:
        links = near_duplicates._link_by_alignment(
            entries_df, words_df, DuplicateSettings(tile_kmers=tile_kmers)
        ).collect()
    return sorted(map(sorted, links)), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def test_shuffle_records_grow_at_most_linearly_with_group_size(spark):
    (small_links, small_records), (large_links, large_records) = (
        find_links_in_single_group(spark, [True, False] * n_pairs, 52)
        for n_pairs in (50, 150)
    )
    assert (
        large_links == [[node, node + 1] for node in range(0, 300, 2)]
        and small_links == large_links[:50]
    )
    assert large_records <= 3.3 * small_records


def test_pairs_with_a_left_text_are_linked_once_for_any_tile_size(spark):
    is_left = [True, True, True, False, False, True, False, False] * 100
    expected = [
        [node, node + 1]
        for node in range(0, len(is_left), 2)
        if is_left[node] or is_left[node + 1]
    ]
    for tile_kmers in (500, 4000, 200_000):
        assert find_links_in_single_group(spark, is_left, tile_kmers)[0] == expected


def test_merge_buckets_counts_buckets_per_text_without_a_join(spark, monkeypatch):
    buckets = {10: [1, 2], 11: [2, 3], 12: [2, 3, 4], 13: [5, 6]}
    rows = [
        (group, node, 1, node) for group, nodes in buckets.items() for node in nodes
    ]
    members_df = spark.createDataFrame(
        rows, "group long, node long, weight long, component long"
    )
    plans = []
    materialize = near_duplicates.materialize
    monkeypatch.setattr(
        near_duplicates,
        "materialize",
        lambda df: plans.append(plan_of(df)) or materialize(df),
    )
    merged_df = near_duplicates._merge_buckets(members_df).select("group", "node")
    assert sorted(merged_df.collect()) == [
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 4),
        (6, 5),
        (6, 6),
    ]
    assert plans and not any("Join" in plan for plan in plans)


def test_deduplicates_edge_case_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, apply_random_edits(LONG_TEXT, 100, 1)),
            (2, "A text, without an ID."),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [
        *EDGE_CASE_DOCUMENTS[3:8],
        EDGE_CASE_DOCUMENTS[9],
        (2, "A text, without an ID."),
    ]
    assert deduplicated_df.columns == docs_df.columns and sort_by_repr(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_by_repr(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
