"""Encodes a corpus as shards of word ids, without collecting its vocabulary on a single node.

Each shard is encoded with a local dictionary. The dictionaries are hash-partitioned by word into *segments*. One task
aggregates each segment across all shards and emits, per shard, the global ids of its frequent words. Words are never
exploded into rows, and even the most frequent word takes only one entry per shard.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    isnull,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from dealsift.llm.words import Words, bytes_in, chunk_batches, is_one_of
from dealsift.sources.scratch import materialize

SHARD_BYTES = 8 * 1024 * 1024
SEGMENT_ENTRIES = 400_000
# Sentinel id for a rare word or a clause boundary; phrases never span it.
GAP_ID = 0

CLAUSE_DELIMITERS = bytes_in(rb"[.,;:!?\x0A-\x0D]")
SEPARATORS = CLAUSE_DELIMITERS + b" \t"

# Binary columns hold pairs of 32-bit integers: a word's shard-local code, and its count in that shard or its global id.
_ENTRIES_SCHEMA = "segment long, shard long, lang string, words binary, counts binary"
# Each row holds a frequent word, a language's total word count, or a shard's code-to-id mapping in ``ids``.
_WORD_COUNTS_SCHEMA = (
    "id long, lang string, word binary, count long, shard long, ids binary"
)


class WordShards(NamedTuple):
    """A corpus encoded as ``shards`` (``shard``, ``ids`` as 32-bit integers), with the tables needed to decode them.

    ``vocabulary`` holds the ``id``, ``lang``, ``word`` and ``count`` of each frequent word. Ids are positive and nearly
    dense, and the same word has a different id in each language. ``totals`` holds the total word count ``n`` per
    ``lang``.
    """

    shards: DataFrame
    vocabulary: DataFrame
    totals: DataFrame


def encode_words(
    texts: DataFrame,
    min_count: int,
    shard_bytes: int = SHARD_BYTES,
    segment_entries: int = SEGMENT_ENTRIES,
) -> WordShards:
    """Encode ``(lang, text)`` rows. Words that occur fewer than ``min_count`` times in their language become gaps."""
    encode = partial(_encode_shards, shard_bytes=shard_bytes)
    encoded = texts.select("lang", "text").mapInArrow(
        encode, "codes binary, dictionary binary, entries long"
    )
    encoded = materialize(encoded.withColumn("shard", monotonically_increasing_id()))
    segments = (encoded.agg(F.sum("entries")).first()[0] or 0) // segment_entries + 1
    schema = to_arrow_schema(StructType.fromDDL(_WORD_COUNTS_SCHEMA))

    def count_segment(entries: pa.Table) -> pa.Table:
        tables = [schema.empty_table(), *_count_segment(entries, segments, min_count)]
        return pa.concat_tables(tables, promote_options="default")

    entries = encoded.select("shard", "dictionary").mapInArrow(
        partial(_partition_dictionaries, segments=segments), _ENTRIES_SCHEMA
    )
    word_counts = materialize(
        entries.groupBy("segment").applyInArrow(count_segment, _WORD_COUNTS_SCHEMA)
    )
    id_mappings = (
        word_counts.where(isnotnull("shard"))
        .groupBy("shard")
        .agg(collect_list("ids").alias("ids"))
    )
    joined = encoded.select("shard", "codes").join(id_mappings.hint("merge"), "shard")
    return WordShards(
        materialize(joined.mapInArrow(_remap_to_global_ids, "shard long, ids binary")),
        materialize(
            word_counts.where(isnotnull("id")).select("id", "lang", "word", "count")
        ),
        word_counts.where(isnull("id") & isnull("shard"))
        .groupBy("lang")
        .agg(F.sum("count").alias("n")),
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's ``dictionary`` and ``codes``: 1-based dictionary indices, with a gap between clauses."""
    tokenized = map(
        _tokenize, chunk_batches(batches, "text", max(shard_bytes // 16, 1))
    )
    for shard in _coalesce_batches(tokenized, shard_bytes):
        words = shard["words"].combine_chunks()
        if len(words.values):
            codes, dictionary = _dictionary_encode_words(shard["lang"], words)
            clause_starts = np.flatnonzero(
                pc.list_flatten(shard["opens_piece"]).to_numpy()
            )
            with_gaps = (
                np.insert(codes + 1, clause_starts, GAP_ID).astype("<u4").tobytes()
            )
            serialized = _serialize_table(
                dictionary.append_column("count", [np.bincount(codes)])
            )
            yield pa.record_batch(
                {
                    "codes": [with_gaps],
                    "dictionary": [serialized],
                    "entries": [len(dictionary)],
                }
            )


def _tokenize(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's ``lang`` and ``words``, with ``opens_piece`` flagging the words that start a clause."""
    data, text_offsets = to_bytes_and_offsets(texts["text"])
    in_word = np.pad(~is_one_of(data, SEPARATORS), 1)
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    words = to_binary_array(
        data.translate(None, SEPARATORS).lower(), lengths_to_offsets(ends - starts)
    )
    word_offsets = np.searchsorted(starts, text_offsets)
    starts_clause = np.zeros(len(starts) + 1, bool)
    starts_clause[word_offsets] = starts_clause[
        np.searchsorted(starts, np.flatnonzero(is_one_of(data, CLAUSE_DELIMITERS)))
    ] = True
    columns = {
        "lang": texts["lang"],
        "words": to_list_array(words, word_offsets),
        "opens_piece": to_list_array(starts_clause[:-1], word_offsets),
    }
    return pa.record_batch(columns)


def _partition_dictionaries(
    batches: Iterator[pa.RecordBatch], segments: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the dictionaries into one row per shard, segment and language, with space-separated words."""
    for batch in batches:
        for shard, serialized in zip(batch["shard"], batch["dictionary"]):
            langs, words, counts = (
                c.combine_chunks()
                for c in pa.ipc.open_stream(serialized.as_py()).read_all()
            )
            segment_ids = (
                Words(np.arange(len(words)), None, words).hashes() % segments
            ).astype(np.int64)
            group_keys = (
                segment_ids << 32 | langs.dictionary_encode().indices.to_numpy()
            )
            order = np.argsort(group_keys, kind="stable")
            offsets = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-1))
            first_rows = order[offsets[:-1]]
            pairs = _pack_pairs(order + 1, counts.to_numpy()[order], offsets)
            joined = pc.binary_join(to_list_array(words.take(order), offsets), b" ")
            columns = [
                segment_ids[first_rows],
                pa.repeat(shard, len(first_rows)),
                langs.take(first_rows),
                joined,
                pairs,
            ]
            yield pa.record_batch(
                columns, ["segment", "shard", "lang", "words", "counts"]
            )


def _count_segment(
    entries: pa.Table, segments: int, min_count: int
) -> Iterator[pa.Table]:
    """Count a segment's words and assign global ids. Ids are strided by segment, so tasks need no coordination."""
    words = pc.split_pattern(entries["words"].combine_chunks(), b" ")
    offsets = words.offsets.to_numpy()
    codes, counts = (
        np.frombuffer(to_bytes_and_offsets(entries["counts"])[0], "<u4")
        .reshape(-1, 2)
        .T
    )
    indices, dictionary = _dictionary_encode_words(entries["lang"], words)
    totals = np.zeros(len(dictionary), np.int64)
    np.add.at(totals, indices, counts.astype(np.int64))
    is_frequent = totals >= min_count
    word_counts = dictionary.append_column("count", [totals])
    ids = (np.cumsum(is_frequent) - 1) * segments + entries["segment"][0].as_py() + 1
    has_id = is_frequent[indices]
    id_mappings = _pack_pairs(
        codes[has_id], ids[indices[has_id]], lengths_to_offsets(has_id)[offsets]
    )

    yield word_counts.append_column("id", [ids]).filter(is_frequent)
    yield word_counts.group_by("lang").aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    yield pa.table({"shard": entries["shard"], "ids": id_mappings})


def _remap_to_global_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, data, id_mappings in zip(
            batch["shard"], batch["codes"], batch["ids"]
        ):
            codes = np.frombuffer(data.as_buffer(), "<u4")
            local_codes, global_ids = (
                np.frombuffer(to_bytes_and_offsets(id_mappings.values)[0], "<u4")
                .reshape(-1, 2)
                .T
            )
            code_to_id = np.full(int(codes.max()) + 1, GAP_ID, "<u4")
            code_to_id[local_codes] = global_ids
            yield pa.record_batch(
                {"shard": [shard], "ids": [code_to_id[codes].tobytes()]}
            )


def _dictionary_encode_words(
    langs: pa.ChunkedArray, words: pa.ListArray
) -> tuple[np.ndarray, pa.Table]:
    """Dictionary-encode single-language word lists. Return each word's index and the distinct ``(lang, word)`` rows."""
    lengths = np.diff(words.offsets.to_numpy())
    langs = langs.combine_chunks().dictionary_encode()
    words = words.flatten().dictionary_encode()
    pairs = np.repeat(langs.indices.to_numpy().astype(np.int64) << 32, lengths)
    pairs |= words.indices.to_numpy()
    encoded = pa.array(pairs).dictionary_encode()
    lang, word = np.divmod(encoded.dictionary.to_numpy(), 2**32)
    return encoded.indices.to_numpy(), pa.table(
        {"lang": langs.dictionary.take(lang), "word": words.dictionary.take(word)}
    )


def _pack_pairs(codes: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if values.max(initial=0) >= 2**32:
        raise OverflowError(
            "There are too many frequent words for 32-bit ids; raise the minimum count."
        )
    return to_binary_array(
        np.column_stack([codes, values]).astype("<u4").tobytes(),
        8 * offsets.astype(np.int64),
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
