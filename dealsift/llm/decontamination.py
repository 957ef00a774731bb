"""Finds benchmark items in training documents, using suffix arrays over the documents.

Each task splits its documents into shards of a few megabytes and builds a suffix array per shard. It prefilters items
by their window hashes and binary-searches every suffix of the remaining candidates, so the cost per shard does not
grow with the benchmark. No text is shuffled and no match relies on a hash alone. The benchmark is broadcast in blocks
of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and characters of any other script, with A to Z lowercased. A window is
``window`` consecutive words of an item; a shorter, non-empty item is a single window.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dealsift.llm.arrays import to_list_array, offsets_to_run_ids, to_struct_array
from dealsift.llm.corpus import document_key, text_bytes
from dealsift.llm.suffix_array import Matches, SuffixArray
from dealsift.llm.window_screen import WindowPrefilter
from dealsift.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    chunk_batches,
    apply_text_udf,
    split_words,
)
from dealsift.sources.scratch import materialize

WINDOW = 10
SHARD_BYTES = 2 * 1024 * 1024
BENCHMARK_BLOCK_BYTES = 24 * 1024 * 1024

_OVERLAP_FIELDS = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, "
    "longest struct<words: long, start: long, item_id: string, item_start: long>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of ``docs``, with its full text's overlap with ``benchmark`` (``item_id``, ``text``).

    * ``n_words``: the word count; ``n_hit``: the words in any matched window; ``spans``: their 0-based ranges.
    * ``item_ids``: the items with a matched window, as sorted distinct strings.
    * ``longest``: the longest verbatim match that contains a window, as ``words``, ``start``, ``item_id`` and
      ``item_start``. Ties go to the earliest match. Null for a clean document.

    Null and empty texts have no words, in either input. An item with a null id counts towards hits but is not listed.
    Items are deduplicated, while duplicate documents each get a row. Other columns are ignored. With an empty
    benchmark every document is clean.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")

    def search_block(block: Broadcast) -> DataFrame:
        return keyed_docs.select(
            "key", _overlap_column(block, window).alias("found")
        ).select("key", "found.*")

    block_results = list(
        _search_benchmark_blocks(benchmark, block_bytes, window, search_block)
    )
    longest = col("longest")
    sort_key = struct(
        -longest["words"], longest["start"], longest["item_id"], longest["item_start"]
    )
    by_document = reduce(DataFrame.unionByName, block_results).groupBy("key", "n_words")
    merged = by_document.agg(
        (count("*") / len(block_results)).cast("int").alias("repeats"),
        _merge_spans(flatten(collect_set("spans"))).alias("spans"),
        array_sort(
            array_distinct(array_compact(flatten(collect_set("item_ids"))))
        ).alias("item_ids"),
        min_by(longest, sort_key).alias("longest"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return merged.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        "item_ids",
        when(longest["words"] > 0, longest).alias("longest"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` matches a window. Preserves all columns and does not shuffle them."""

    def filter_clean_docs(block: Broadcast) -> DataFrame:
        return docs.filter(size(_overlap_column(block, window)["spans"]) == 0)

    for clean_docs in _search_benchmark_blocks(
        benchmark, block_bytes, window, filter_clean_docs
    ):
        docs = clean_docs
    return docs


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match across all shards for each item id that shares a word with the corpus.

    The columns are ``item_id`` (a string), ``words``, ``doc_id``, ``start`` and ``item_start``. Ties are broken by
    the last three columns, in ascending order.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "item_id string, words long, doc_id long, start long, item_start long"
    block_results = _search_benchmark_blocks(
        benchmark,
        block_bytes,
        None,
        lambda block: texts.mapInArrow(_make_item_search(block), schema),
    )
    best_match = F.min(
        struct(-col("words"), "words", "doc_id", "start", "item_start")
    ).alias("best")
    matches = (
        reduce(DataFrame.unionByName, block_results).groupBy("item_id").agg(best_match)
    )
    return matches.select(
        "item_id", "best.words", "best.doc_id", "best.start", "best.item_start"
    )


def _search_benchmark_blocks(
    benchmark: DataFrame,
    block_bytes: int,
    window: int | None,
    search_block: Callable[[Broadcast], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the result of ``search_block`` for each broadcast block of item ids, ``Words`` and window prefilter.

    Distinct items are hash-partitioned into blocks of about ``block_bytes``. Every result but the last is materialized
    and its broadcast destroyed, so only one block is held at a time.
    """
    if window is not None and window < 1:
        raise ValueError("A window must hold at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(length("text") + 16)).first()[0] or 1) / block_bytes
    )
    for block_index in reversed(range(n_blocks)):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).toArrow()
        table = table.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        words = split_words(table["text"], NOT_ALPHANUMERIC)
        payload = (
            table["item_id"].combine_chunks(),
            tuple(words),
            window and tuple(WindowPrefilter.of(words, window)),
        )
        block = benchmark.sparkSession.sparkContext.broadcast(payload)
        result = search_block(block)
        if block_index:
            result = materialize(result)
            block.destroy()
        yield result


def _overlap_column(block: Broadcast, window: int) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, items, prefilter = block.value
        words = split_words(texts, NOT_ALPHANUMERIC)
        candidates = WindowPrefilter(*prefilter).suspects(words)
        return _overlaps_in_shard(
            SuffixArray(words),
            Words(*items).take(candidates),
            item_ids.take(candidates),
            window,
        )

    return apply_text_udf(search_shard, _OVERLAP_FIELDS, "text", SHARD_BYTES)


def _overlaps_in_shard(
    shard: SuffixArray, items: Words, item_ids: pa.Array, window: int
) -> pa.Array:
    suffix_to_item = offsets_to_run_ids(items.offsets)
    window_sizes = np.minimum(items.counts, window)[suffix_to_item]
    match_lengths, match_suffixes = np.zeros((2, len(shard.order)), np.int64)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for matches in shard.search(items, window):
        hits = matches.only(window_sizes[matches.suffixes] <= matches.length)
        positions, suffixes = shard.places(_deduplicate_matches(hits, hits.low))
        match_lengths[positions], match_suffixes[positions] = hits.length, suffixes
        if hits.length <= window:
            positions, suffixes = shard.places(
                _deduplicate_matches(
                    hits, hits.low * len(item_ids) + suffix_to_item[hits.suffixes]
                )
            )
            text_item_pairs.append(
                np.stack([shard.text_at(positions), suffix_to_item[suffixes]])
            )

    text_indices = np.arange(len(shard.offsets))
    hit_texts, hit_items = np.unique(np.hstack(text_item_pairs), axis=1)
    return to_struct_array(
        n_words=np.diff(shard.offsets) - 1,
        spans=_covered_spans(shard, match_lengths),
        item_ids=to_list_array(
            item_ids.take(hit_items), np.searchsorted(hit_texts, text_indices)
        ),
        longest=_longest_per_text(
            shard, match_lengths, match_suffixes, items, item_ids
        ),
    )


def _deduplicate_matches(matches: Matches, keys: np.ndarray) -> Matches:
    """Keep the first match per key. Equal-length matches starting at the same suffix array entry are the same words."""
    return matches.only(np.unique(keys, return_index=True)[1])


def _covered_spans(shard: SuffixArray, match_lengths: np.ndarray) -> pa.Array:
    """Return the matched word ranges of each text, given the match length at every position."""
    positions = np.arange(len(match_lengths))
    is_covered = np.maximum.accumulate(positions + match_lengths) > positions
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    offsets = shard.offsets[shard.text_at(starts)]
    return to_list_array(
        to_struct_array(start=starts - offsets, end=ends - offsets),
        np.searchsorted(starts, shard.offsets),
    )


def _longest_per_text(
    shard: SuffixArray,
    match_lengths: np.ndarray,
    match_suffixes: np.ndarray,
    items: Words,
    item_ids: pa.Array,
) -> pa.Array:
    """Return the longest match in each text, or a match of 0 words if it has none."""
    positions = np.flatnonzero(match_lengths)
    positions = positions[np.argsort(-match_lengths[positions], kind="stable")]
    text_indices, first_indices = np.unique(shard.text_at(positions), return_index=True)
    best_positions = shard.offsets[:-1].copy()
    best_positions[text_indices] = positions[first_indices]
    item_indices = (
        np.searchsorted(items.offsets, match_suffixes[best_positions], side="right") - 1
    )
    return to_struct_array(
        words=match_lengths[best_positions],
        start=best_positions - shard.offsets[:-1],
        item_id=item_ids.take(
            pa.array(item_indices, mask=match_lengths[best_positions] == 0)
        ),
        item_start=match_suffixes[best_positions] - items.offsets[item_indices],
    )


def _make_item_search(
    block: Broadcast,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, words, _ = block.value
        for chunk in chunk_batches(batches, "text", SHARD_BYTES):
            yield _longest_per_item(
                chunk.sort_by("doc_id", null_placement="at_start"),
                Words(*words),
                item_ids,
            )

    return search_partition


def _longest_per_item(
    docs: pa.RecordBatch, items: Words, item_ids: pa.Array
) -> pa.RecordBatch:
    shard = SuffixArray(split_words(docs["text"], NOT_ALPHANUMERIC))
    suffix_to_item = offsets_to_run_ids(items.offsets)
    lengths, positions, suffixes = np.zeros((3, len(item_ids)), np.int64)
    for matches in shard.search(items, exhaustive_length=1):
        distinct = _deduplicate_matches(matches, matches.low)
        bounds = np.column_stack([distinct.low, distinct.high]).ravel()
        earliest = np.minimum.reduceat(shard.order, bounds)[::2][
            np.searchsorted(distinct.low, matches.low)
        ]
        position_order = np.argsort(earliest, kind="stable")
        matched, first_indices = np.unique(
            suffix_to_item[matches.suffixes[position_order]], return_index=True
        )
        best = position_order[first_indices]
        lengths[matched], positions[matched], suffixes[matched] = (
            matches.length,
            earliest[best],
            matches.suffixes[best],
        )
    text_indices = shard.text_at(positions)
    columns = {
        "item_id": item_ids,
        "words": lengths,
        "doc_id": docs["doc_id"].take(text_indices),
        "start": positions - shard.offsets[text_indices],
        "item_start": suffixes - items.offsets[:-1],
    }
    return pa.record_batch(columns).filter(lengths > 0)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans.

    Starts and ends are sorted independently; a start opens a new span if it is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        new_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(bounds), merge)[0]
