"""Test suffix array matching against a brute-force comparison of all document and benchmark item offsets."""

import random
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.llm.decontamination import (
    find_overlaps,
    longest_matches,
    remove_contaminated,
)
from dealsift.llm.suffix_array import sort_suffixes
from dealsift.llm.window_screen import WindowPrefilter
from dealsift.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    sort_by_repr,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import plan_of

WINDOW_SIZE = 4


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def generate_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "B,", "é", "b"], k=rng.randrange(2, max_words))))
        for n in range(count)
    ]


DOCS = generate_texts(1, 60, 14) + [(60, "a " * 30)]
ITEMS = generate_texts(5, 12, 16) + [(12, "a " * 12), (13, "")]


def reference_matches(text, items):
    """Yield ``(length, start, item_id, item_start, window_size)`` for the longest match at each word offset pair."""
    words = alphanumeric_words(text)
    for item_id, item_words in (
        (str(item_id), alphanumeric_words(item_text)) for item_id, item_text in items
    ):
        for start, item_start in np.ndindex(len(words), len(item_words)):
            pairs = zip(words[start:], item_words[item_start:])
            length = len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
            yield length, start, item_id, item_start, min(WINDOW_SIZE, len(item_words))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    docs_df = make_documents_df(spark, DOCS)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    overlaps = sorted(
        find_overlaps(docs_df, benchmark_df, WINDOW_SIZE, block_bytes).collect()
    )
    for row, (_, text) in zip(overlaps, DOCS, strict=True):
        hits = [
            match[:4]
            for match in reference_matches(text, ITEMS)
            if match[0] >= match[4]
        ]
        hit_positions = sorted(
            {pos for length, start, *_ in hits for pos in range(start, start + length)}
        )
        assert (row.n_words, row.n_hit) == (
            len(alphanumeric_words(text)),
            len(hit_positions),
        )
        assert [pos for span in row.spans for pos in range(*span)] == hit_positions
        assert all(
            first.end < second.start for first, second in zip(row.spans, row.spans[1:])
        )
        assert row.item_ids == sorted({hit[2] for hit in hits})
        assert row.longest == min(hits, key=lambda hit: (-hit[0], hit), default=None)

    clean_ids = [row.doc_id for row in overlaps if not row.n_hit]
    clean_df = remove_contaminated(docs_df, benchmark_df, WINDOW_SIZE, block_bytes)
    assert (
        0 < len(clean_ids) < len(DOCS)
        and sorted(row.doc_id for row in clean_df.collect()) == clean_ids
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in plan_of(clean_df)


def test_prefilter_selects_only_items_sharing_a_window_with_the_shard():
    items = [generate_text(seed, 30) for seed in range(500)] + [
        "a short item",
        "",
        "another short one",
    ]
    shard = [
        " ".join(items[7].split()[20:]),
        " ".join(items[8].split()[:9]),
        "With A short item.",
        items[400] + " x",
    ]
    prefilter = WindowPrefilter.of(split_words(pa.array(items), NOT_ALPHANUMERIC), 10)
    assert prefilter.suspects(
        split_words(pa.array(shard), NOT_ALPHANUMERIC)
    ).tolist() == [7, 400, 500]


def test_finds_longest_match_per_item_across_shards(spark):
    best_by_item = {}
    for doc_id, text in DOCS:
        for length, start, item_id, item_start, _ in reference_matches(text, ITEMS):
            best_by_item[item_id] = min(
                best_by_item.get(item_id, (0,)), (-length, doc_id, start, item_start)
            )
    expected = [
        (item_id, -neg_length, *location)
        for item_id, (neg_length, *location) in best_by_item.items()
    ]
    assert sorted(
        longest_matches(
            make_documents_df(spark, DOCS), make_benchmark_df(spark, ITEMS)
        ).collect()
    ) == sorted(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-3000:])
    items = [
        (1, suffix),
        (2, "THE same-row"),
        (2, "THE same-row"),
        (None, "without an id"),
        (3, None),
        (4, "?"),
    ]
    overlaps = find_overlaps(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_benchmark_df(spark, items)
    ).collect()
    contaminated = [
        (row.doc_id, row.n_hit, row.item_ids, row.longest.start)
        for row in overlaps
        if row.n_hit
    ]
    assert len(overlaps) == len(EDGE_CASE_DOCUMENTS)
    assert sort_by_repr(contaminated) == sort_by_repr(
        [
            (-6, 3000, ["1"], 397_000),
            (-8, 3, ["2"], 1),
            (-8, 3, ["2"], 1),
            (None, 3, [], 2),
        ]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    assert find_overlaps(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 1, 0, [], [], None)]
    assert (
        remove_contaminated(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, ITEMS)
        ).count()
        == 1
    )
