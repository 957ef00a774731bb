"""Packs tokenized documents into fixed-length sequences with no truncation and very little padding.

Documents are tokenized before the shuffle. Only those longer than a sequence are split, into full-length segments
and a remainder. Segments are hash-partitioned into shards of bounded size, which also randomizes the corpus order, and
each shard is packed with best-fit decreasing. The number of shards scales with the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from dealsift.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from dealsift.llm.best_fit import best_fit_decreasing
from dealsift.llm.byte_pairs import BytePairVocabulary
from dealsift.llm.corpus import text_bytes
from dealsift.llm.words import chunk_batches

SEQUENCE_LENGTH = 2048
# A token covers at least one byte, so this also bounds the number of tokens a task packs at a time.
SHARD_TEXT_BYTES = 4 * 1024 * 1024
ENCODER_PIECE_BYTES = 4 * 1024 * 1024

PACKED_SCHEMA = (
    "shard long, sequence int, n_tokens int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return one row per packed sequence, keyed by ``shard`` and ``sequence``.

    * ``input_ids``: ``sequence_length`` little-endian integers of ``id_type``. The first ``n_tokens`` are document
      tokens and the rest are EOS padding. Each row of a shard is one row of its token id matrix.
    * ``position_ids``: same encoding, restarting from 0 in every segment, and 0 for padding.
    * ``cu_seqlens``: 0 followed by the cumulative segment lengths, as variable-length attention kernels expect.
    * ``doc_ids``, ``doc_offsets``: each segment's source document and its starting token offset in that document.

    Every document ends with the EOS token, so a null or empty text yields only that token. Duplicate rows are all
    packed, usually into different shards, and a null id stays null in ``doc_ids``. Equal-length segments are placed in
    id order. Token ids match the tokenizer's for texts of any length, and long texts span as many sequences as
    needed. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    pad_id = vocabulary.end_id
    id_type = np.dtype("<u2" if max(pad_id, sequence_length - 1) < 2**16 else "<u4")

    def pack(segments: pa.Table) -> pa.Table:
        return _pack_shard(segments, sequence_length, id_type, pad_id)

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    num_shards = math.ceil(
        (texts.agg(F.sum(length("text") + 1)).first()[0] or 1) / shard_text_bytes
    )
    shard = pmod(
        xxhash64("doc_id", "repeat", "doc_offset", "ids"), lit(num_shards)
    ).cast("long")
    sharded = (
        _encode_segments(texts, vocabulary, sequence_length, id_type)
        .withColumn("shard", shard)
        .drop("repeat")
    )
    return sharded.groupBy("shard").applyInArrow(pack, PACKED_SCHEMA)


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to the new directory ``path`` and return the written table."""
    packed.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return packed.sparkSession.read.schema(PACKED_SCHEMA).parquet(path)


def as_matrix(
    packed: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` from one or more packed rows into a matrix for a data loader."""
    data, _ = to_bytes_and_offsets(packed[column])
    return np.frombuffer(
        data, np.dtype(packed["id_type"][0].as_py()).newbyteorder("<")
    ).reshape(len(packed), -1)


def _encode_segments(
    texts: DataFrame,
    vocabulary: BytePairVocabulary,
    sequence_length: int,
    id_type: np.dtype,
) -> DataFrame:
    """Tokenize texts into segments of token ``ids``. ``repeat`` distinguishes rows in a batch that share a doc id."""
    ranks = texts.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = BytePairVocabulary(ranks.value).batch_encoder()
        for chunk in chunk_batches(batches, "text", ENCODER_PIECE_BYTES):
            ids, offsets = encode(chunk["text"])
            segment_counts = -(-np.diff(offsets) // sequence_length)
            row_indices = offsets_to_run_ids(lengths_to_offsets(segment_counts))
            doc_offsets = (
                concat_ranges(np.zeros_like(segment_counts), segment_counts)
                * sequence_length
            )
            repeat_indices = pc.subtract(
                *(
                    pc.rank(chunk["doc_id"], tiebreaker=method)
                    for method in ("first", "min")
                )
            )
            segment_offsets = np.append(offsets[row_indices] + doc_offsets, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "repeat": repeat_indices.cast(pa.int32()).take(row_indices),
                    "doc_offset": doc_offsets,
                    "ids": to_binary_array(
                        ids.astype(id_type), segment_offsets * id_type.itemsize
                    ),
                }
            )

    return texts.mapInArrow(
        tokenize_and_split, "doc_id long, repeat int, doc_offset long, ids binary"
    )


def _pack_shard(
    segments: pa.Table, sequence_length: int, id_type: np.dtype, pad_id: int
) -> pa.Table:
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    )
    sizes = pc.binary_length(segments["ids"]).to_numpy() // id_type.itemsize
    bins = best_fit_decreasing(sizes.tolist(), sequence_length)
    order = np.concatenate(bins)
    packed_segments = segments.take(order)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    n_tokens = np.diff(lengths_to_offsets(sizes[order])[bin_offsets])
    token_mask = np.arange(sequence_length) < n_tokens[:, None]

    def to_padded_rows(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(token_mask.shape, pad_value, id_type)
        matrix[token_mask] = values
        return to_binary_array(
            matrix.ravel(),
            np.arange(len(bins) + 1) * sequence_length * id_type.itemsize,
        )

    positions = np.arange(sequence_length).astype(id_type)
    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(bins)),
            "sequence": np.arange(len(bins), dtype=np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "id_type": pa.repeat(id_type.name, len(bins)),
            "input_ids": to_padded_rows(
                np.frombuffer(to_bytes_and_offsets(packed_segments["ids"])[0], id_type),
                pad_id,
            ),
            "position_ids": to_padded_rows(
                np.concatenate([positions[:size] for size in sizes[order]]), 0
            ),
            "cu_seqlens": pa.array(
                [lengths_to_offsets(sizes[items]).tolist() for items in bins],
                pa.list_(pa.int32()),
            ),
            "doc_ids": to_list_array(
                packed_segments["doc_id"].combine_chunks(), bin_offsets
            ),
            "doc_offsets": to_list_array(
                packed_segments["doc_offset"].combine_chunks(), bin_offsets
            ),
        }
    )
