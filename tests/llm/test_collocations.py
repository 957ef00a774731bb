"""Test quotient filters against dictionaries, and collocation mining against reference n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from dealsift.llm import collocations
from dealsift.llm.collocations import mine_collocations, top_collocations
from dealsift.llm.ngram_counts import frequent_ngrams
from dealsift.llm.quotient_filter import (
    NgramKeyCodec,
    QuotientFilter,
    Segment,
    count_keys,
    merge,
)
from dealsift.llm.word_shards import encode_words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@st.composite
def counted_ngrams(draw):
    codec = NgramKeyCodec(
        draw(st.integers(1, 5)), draw(st.sampled_from([1, 7, 16, 17, 21, 32]))
    )
    ngram = st.tuples(*[st.integers(0, 2**codec.id_bits - 1)] * codec.words)
    counts = st.one_of(st.integers(1, 3), st.integers(1, 2**50))
    return (
        codec,
        draw(st.dictionaries(ngram, counts, max_size=200)),
        draw(st.lists(ngram, max_size=20)),
    )


def encode_ngram_keys(keys, ngrams):
    return keys.permute(np.array(list(ngrams), np.int64).reshape(-1, keys.words).T)


def build_sorted_entries(keys, counts):
    return count_keys(
        encode_ngram_keys(keys, counts), np.array(list(counts.values()), np.int64)
    )


def entries_to_dict(keys, entries):
    return dict(
        zip(map(tuple, keys.invert(entries[0]).T.tolist()), entries[1].tolist())
    )


@settings(deadline=None, max_examples=150, database=None)
@given(counted_ngrams())
def test_filter_round_trips_counts_without_false_positives(case):
    codec, counts, extra_ngrams = case
    full_segment = Segment(codec.widths)
    restored = QuotientFilter.from_bytes(
        full_segment,
        QuotientFilter.build(
            full_segment, *build_sorted_entries(codec, counts)
        ).to_bytes(),
    )
    assert entries_to_dict(codec, restored.items()) == counts
    queries = [*counts, *extra_ngrams]
    assert restored.lookup(encode_ngram_keys(codec, queries)).tolist() == [
        counts.get(ngram, 0) for ngram in queries
    ]


@settings(deadline=None, max_examples=100, database=None)
@given(counted_ngrams(), st.integers(1, 6))
def test_merging_filter_segments_sums_counts(case, split_bits):
    codec, counts, extra_ngrams = case
    other_counts = Counter([*extra_ngrams, *counts, (0,) * codec.words])
    parts = [
        part
        for source in (counts, other_counts)
        for part in Segment(codec.widths).split(
            *build_sorted_entries(codec, source), split_bits
        )
    ]
    restored = [
        QuotientFilter.from_bytes(part.segment, part.to_bytes()) for part in parts
    ]
    assert entries_to_dict(codec, merge(restored)) == Counter(counts) + other_counts


def test_keys_differing_only_in_a_later_limb_do_not_collide():
    keys, counts = count_keys(np.array([[7, 7, 7, 3], [2, 1, 2, 9]], np.uint64))
    assert (keys.T.tolist(), counts.tolist()) == ([[3, 9], [7, 1], [7, 2]], [1, 1, 2])
    assert QuotientFilter.build(Segment((64, 8)), keys, counts).lookup(
        keys
    ).tolist() == [1, 1, 2]


def test_filter_is_smaller_than_packed_ids_and_distributes_skewed_keys_evenly():
    codec = NgramKeyCodec(2, 20)
    entries = count_keys(
        codec.permute([np.ones(100_000, np.int64), np.arange(100_000)])
    )
    parts = list(Segment(codec.widths).split(*entries, 4))
    assert sum(len(part.to_bytes()) for part in parts) * 8 < 100_000 * 28
    assert all(5800 < len(part.items()[1]) < 6700 for part in parts)


def generate_corpus(seed, count):
    rng = random.Random(seed)
    phrases = [
        "New York",
        "new",
        "york city",
        "the",
        "of the",
        "ha ha ha",
        "É é",
        "as far as we can go",
        "x\0y",
        "z",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0c", "?!", "\u00a0", "-"]
    texts = [
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(40))
        for _ in range(count)
    ]
    return [(rng.choice(["en", "en", "de", "und", None]), text) for text in texts]


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, lang=pa.string(), text=pa.string())
    )


def reference_ngram_counts(rows, max_words=5):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", lower_ascii(text)):
            words = tuple(re.findall("[^ \t]+", clause))
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*[words[offset:] for offset in range(size)])
                )
    return counts


def reference_collocations(rows, min_count, cover_percent):
    for lang, counts in reference_ngram_counts(rows).items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        frequent = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, count in frequent.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + 1)
            if end - start < len(ngram)
            and 100 * count >= cover_percent * counts[ngram[start:end]]
        }
        for phrase in frequent.keys() - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            min_score_split = min(
                (1000 * counts[phrase] * n_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            yield lang, " ".join(phrase), counts[phrase], *min_score_split, n_words


@pytest.mark.parametrize("min_count, cover_percent", [(5, 100), (12, 60)])
def test_mined_collocations_match_reference(spark, min_count, cover_percent):
    rows = generate_corpus(1, 120) + [("", text) for _, text in EDGE_CASE_DOCUMENTS]
    mined_df = mine_collocations(
        make_corpus_df(spark, rows),
        min_count,
        cover_percent=cover_percent,
        shard_bytes=8000,
    )
    expected = list(reference_collocations(rows, min_count, cover_percent))
    assert_same_rows(mined_df, expected)

    english_rows = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[3], -row[2], row[1].encode()),
    )
    top_df = (
        top_collocations(mined_df, 30).filter("lang = 'en'").select("rank", "phrase")
    )
    assert_same_rows(
        top_df, [(rank, row[1]) for rank, row in enumerate(english_rows[:30], 1)]
    )


@pytest.mark.parametrize("max_screen_ngrams", [0, 200], ids=["no screen", "pairs only"])
def test_counts_are_independent_of_merge_steps_and_prefilter(spark, max_screen_ngrams):
    rows = [("en", text) for _, text in generate_corpus(2, 60)]
    corpus = encode_words(
        make_corpus_df(spark, rows), 3, shard_bytes=1000, segment_entries=150
    )
    assert corpus.shards.count() > 16
    word_by_id = {
        row.id: bytes(row.word).decode() for row in corpus.vocabulary.collect()
    }
    actual = frequent_ngrams(
        corpus, 4, 3, fan_bits=2, max_screen_ngrams=max_screen_ngrams
    ).collect()
    expected = [
        (phrase, count)
        for phrase, count in reference_ngram_counts(rows, 4)["en"].items()
        if count >= 3
    ]
    assert sorted(
        (tuple(map(word_by_id.get, ids)), count) for ids, count in actual
    ) == sorted(expected)


def test_score_is_exact_when_intermediates_exceed_64_bits(spark):
    count = 10**12 + 1
    n_words = 3 * 10**13 + 7
    left = 2 * 10**12 + 3
    right = 5 * 10**12 - 1
    split = struct(
        lit(1).alias("cut"),
        lit(left).alias("left_count"),
        lit(right).alias("right_count"),
    )
    scored_df = spark.createDataFrame([(count, n_words)], "count long, n long").select(
        collocations._score_split(split)["score"]
    )
    assert scored_df.first()[0] == 1000 * count * n_words // (left * right) == 2999


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "...")], [("en", "one. " * 200)]]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert (
        top_collocations(mine_collocations(make_corpus_df(spark, rows)), 10).collect()
        == []
    )
