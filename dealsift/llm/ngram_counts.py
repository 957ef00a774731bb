"""Exact counts of frequent n-grams, computed by merging per-shard counting quotient filters.

Only the filters are shuffled, costing a few bytes per distinct n-gram per shard. They are merged in a butterfly
reduction: each step splits every filter into ``2 ** bits`` key-space segments and merges each segment across
``2 ** bits`` shards. Each merge therefore reads about one shard's worth of data, regardless of corpus size. This avoids
skew: even the most frequent n-gram is one entry per filter, and the key permutation spreads the n-grams of a common
word across all segments.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, xxhash64

from dealsift.llm.arrays import to_list_array
from dealsift.llm.quotient_filter import (
    NgramKeyCodec,
    QuotientFilter,
    Segment,
    count_keys,
    merge,
)
from dealsift.llm.word_shards import GAP_ID, WordShards
from dealsift.sources.scratch import materialize

# Each merge combines the filters of up to 2 ** FAN_BITS shards.
FAN_BITS = 8
# Maximum number of n-grams in the broadcast prefilter, which keeps it within 50 MB.
MAX_PREFILTER_NGRAMS = 2_000_000

_FILTER_SCHEMA = pa.schema(
    {"shard": pa.int64(), "prefix": pa.int64(), "filter": pa.binary()}
)
_FILTER_ROWS = "shard long, prefix long, filter binary"
_COUNT_ROWS = "ids array<long>, count long"


def frequent_ngrams(
    corpus: WordShards,
    max_words: int,
    min_count: int,
    fan_bits: int = FAN_BITS,
    max_screen_ngrams: int = MAX_PREFILTER_NGRAMS,
) -> DataFrame:
    """Return ``(ids, count)`` for all n-grams of 1 to ``max_words`` words that occur at least ``min_count`` times.

    Lengths are counted in increasing order. An n-gram cannot be more frequent than its sub-grams, so the frequent
    shorter n-grams serve as a prefilter (Apriori pruning). If there are too many to broadcast, the previous prefilter
    is reused, which counts more rare n-grams but does not change the result.
    """
    spark = corpus.shards.sparkSession
    result = corpus.vocabulary.select(array("id").alias("ids"), "count")
    id_bits = (corpus.vocabulary.agg(F.max("id")).first()[0] or 1).bit_length()
    steps = _plan_butterfly_steps(corpus.shards.count(), fan_bits)
    prefilter = None
    for num_words in range(2, max_words + 1):
        codec = NgramKeyCodec(num_words, id_bits)
        ngram_counts = materialize(
            _count_ngrams(corpus.shards, codec, prefilter, steps, min_count)
        )
        num_frequent = ngram_counts.count()
        if not num_frequent:
            break
        result = result.unionByName(ngram_counts)
        if num_words < max_words and num_frequent <= max_screen_ngrams:
            prefilter = spark.sparkContext.broadcast(
                (
                    num_words,
                    _build_quotient_filter(ngram_counts.toArrow(), codec).to_bytes(),
                )
            )
    return result


def _plan_butterfly_steps(num_shards: int, fan_bits: int) -> list[int]:
    """Return the number of bits for each step. They sum to the bit width of a shard index."""
    bits = max(num_shards - 1, 1).bit_length()
    num_steps = math.ceil(bits / fan_bits)
    return [(bits + step) // num_steps for step in range(num_steps)]


def _count_ngrams(
    shards: DataFrame,
    keys: NgramKeyCodec,
    screen: Broadcast | None,
    steps: list[int],
    min_count: int,
) -> DataFrame:
    filters = shards.mapInArrow(
        partial(_count_shards, keys=keys, screen=screen, bits=steps[0]), _FILTER_ROWS
    )
    filters = filters.withColumn("shard", xxhash64("shard"))
    for step in range(1, len(steps)):
        regrouped = filters.withColumn(
            "shard", pmod("shard", lit(2 ** sum(steps[step:])))
        )
        merge_step = _merge_and_split(keys, sum(steps[:step]), steps[step])
        filters = regrouped.groupBy("shard", "prefix").applyInArrow(
            merge_step, _FILTER_ROWS
        )

    def merge_and_threshold(group: pa.Table) -> pa.Table:
        merged_keys, counts = merge(_deserialize_filters(group, keys, sum(steps)))
        is_frequent = counts >= min_count
        ids = keys.invert(merged_keys[:, is_frequent]).T.ravel()
        return pa.table(
            {
                "ids": to_list_array(ids, np.arange(0, len(ids) + 1, keys.words)),
                "count": counts[is_frequent],
            }
        )

    return filters.groupBy("prefix").applyInArrow(merge_and_threshold, _COUNT_ROWS)


def _merge_and_split(
    keys: NgramKeyCodec, bits: int, split_bits: int
) -> Callable[[pa.Table], pa.Table]:
    def merge_step(group: pa.Table) -> pa.Table:
        filters = _deserialize_filters(group, keys, bits)
        return pa.table(
            _as_rows(
                group["shard"][0].as_py(),
                filters[0].segment.split(*merge(filters), split_bits),
            )
        )

    return merge_step


def _count_shards(
    batches: Iterator[pa.RecordBatch],
    keys: NgramKeyCodec,
    screen: Broadcast | None,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    if screen:
        subgram_codec = NgramKeyCodec(screen.value[0], keys.id_bits)
        frequent_subgrams = QuotientFilter.from_bytes(
            Segment(subgram_codec.widths), screen.value[1]
        )
    for batch in batches:
        for shard, data in zip(batch["shard"].to_pylist(), batch["ids"]):
            ids = np.frombuffer(data.as_buffer(), "<u4")
            is_subgram_start, subgram_words = ids != GAP_ID, 1
            if screen:
                starts = _find_run_starts(is_subgram_start, subgram_codec.words)
                subgram_words = subgram_codec.words
                is_subgram_start = np.zeros(len(ids), bool)
                is_subgram_start[starts] = (
                    frequent_subgrams.lookup(_keys_at(ids, starts, subgram_codec)) > 0
                )
            starts = _find_run_starts(is_subgram_start, keys.words - subgram_words + 1)
            yield _as_rows(
                shard,
                Segment(keys.widths).split(
                    *count_keys(_keys_at(ids, starts, keys)), bits
                ),
            )


def _find_run_starts(mask: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` consecutive true values."""
    num_windows = max(len(mask) - length + 1, 0)
    return np.flatnonzero(
        np.logical_and.reduce(
            [mask[shift : shift + num_windows] for shift in range(length)]
        )
    )


def _keys_at(ids: np.ndarray, starts: np.ndarray, keys: NgramKeyCodec) -> np.ndarray:
    return keys.permute([ids[starts + offset] for offset in range(keys.words)])


def _build_quotient_filter(
    ngram_counts: pa.Table, keys: NgramKeyCodec
) -> QuotientFilter:
    ids = (
        ngram_counts["ids"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, keys.words)
        .T
    )
    return QuotientFilter.build(
        Segment(keys.widths),
        *count_keys(keys.permute(ids), ngram_counts["count"].to_numpy()),
    )


def _as_rows(shard: int, filters: Iterator[QuotientFilter]) -> pa.RecordBatch:
    rows = [
        {"shard": shard, "prefix": qf.segment.prefix, "filter": qf.to_bytes()}
        for qf in filters
    ]
    return pa.RecordBatch.from_pylist(rows, _FILTER_SCHEMA)


def _deserialize_filters(
    group: pa.Table, keys: NgramKeyCodec, bits: int
) -> list[QuotientFilter]:
    segment = Segment(keys.widths, group["prefix"][0].as_py(), bits)
    return [
        QuotientFilter.from_bytes(segment, data) for data in group["filter"].to_pylist()
    ]
