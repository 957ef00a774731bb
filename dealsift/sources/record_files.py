"""Split text files of any size into numbered records, in parallel across input splits.

Spark reads JSON arrays and multiline CSV with one task per file, because a task starting mid-file cannot tell whether
it is inside a quoted string. This module avoids that limitation in three steps:

1. Each task packs its split into blocks and summarizes each block for every possible initial parser state.
2. A window over the summaries (one small row per block) resolves each block's actual state and first record number.
3. Each block is joined to its resolved state and split independently. Records that span blocks are then reassembled.

Runtime is linear in the input size. The longest segment without a ``RecordSyntax.block_end`` must fit in memory, but
a whole file does not have to.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    some,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift.scaling.sizing import hint_hash_join
from dealsift.sources import files
from dealsift.sources.scratch import materialize, temporary_results

BLOCK_BYTES, BLOCKS_AT_ONCE = 256 * 1024, 16
# Larger records are not reassembled. This is Spark's size limit for parsing a single JSON value.
MAX_RECORD_BYTES = 128 * 1024 * 1024
CUT_OFF = "cut_off"
RECORD_TOO_LARGE = "record_too_large"

_SPLIT_SCHEMA = "file_path string, file_size long, modified_micros long, split long"
_BLOCK_KEY_COLUMNS = ["file_path", "split", "block"]
_BYTE_ORDER_MARK_BYTES = 3


class RecordSyntax(NamedTuple):
    """Format-specific rules for finding record boundaries.

    Blocks end with the character ``block_end``. ``summarize`` maps a block to a ``summary`` of type ``summary_type``.
    ``settle`` takes the summaries and a window over the preceding blocks of each file. It adds ``state`` (a struct of
    keyword arguments for ``find_cuts``), ``cuts`` (the number of record boundaries in the block) and ``is_unbalanced``
    (true if the file is structurally incomplete).
    """

    block_end: str
    summarize: Callable[[bytes], dict]
    summary_type: str
    settle: Callable[[DataFrame, WindowSpec], DataFrame]
    find_cuts: Callable[..., np.ndarray]


class RecordFiles(NamedTuple):
    """A scan result: all input ``files`` (``file_path``, ``modified_at``, nullable ``fault``) and their ``records``.

    Each record has a ``file_path``, a 0-based ``number``, its ``text`` (possibly empty or invalid UTF-8) and its
    delimiter as ``end`` (null at end of file). A file with a fault is missing some or all of its records.
    """

    files: DataFrame
    records: DataFrame


def scan_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    syntax: RecordSyntax,
    **options: str,
) -> RecordFiles:
    """Split the files at ``paths`` into records, skipping any BOM. ``options`` are passed to the Spark reader."""
    scan_df = spark.read.options(**options).text(paths, lineSep=syntax.block_end)
    with temporary_results() as materialize_outer:
        blocks = materialize(
            _summarize_blocks(scan_df, syntax), rows_per_group=BLOCKS_AT_ONCE
        )
        states_df = materialize_outer(_resolve_blocks(blocks.drop("data"), syntax))
        valid_df = hint_hash_join(
            states_df.where(isnull("fault")).drop("fault", "modified_at")
        )
        parts_df = materialize_outer(
            _cut(
                blocks.select(*_BLOCK_KEY_COLUMNS, "data").join(
                    valid_df, _BLOCK_KEY_COLUMNS
                ),
                syntax,
            )
        )
    merged_df = materialize(_merge_fragments(parts_df.where("is_fragment")))
    records_df = (
        parts_df.where(~col("is_fragment"))
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )

    paths_df = files.scanned_files(scan_df).select(_normalize_file_path(col("path")))
    oversized_df = merged_df.where(isnull("data")).select(
        "file_path", lit(RECORD_TOO_LARGE).alias("fault")
    )
    files_df = states_df.select("file_path", "modified_at", "fault")
    files_df = files_df.unionByName(paths_df, allowMissingColumns=True).unionByName(
        oversized_df, allowMissingColumns=True
    )
    return RecordFiles(
        files_df.groupBy("file_path").agg(
            F.max("modified_at").alias("modified_at"), F.max("fault").alias("fault")
        ),
        records_df.select(
            "file_path",
            "number",
            col("data").cast("string").alias("text"),
            char("end").alias("end"),
        ),
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers which expand globs match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _summarize_blocks(scan_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    schema = StructType.fromDDL(
        f"{_SPLIT_SCHEMA}, block long, data binary, length long, summary {syntax.summary_type}"
    )
    arrow_schema = to_arrow_schema(schema)
    summarize = syntax.summarize
    block_bytes = BLOCK_BYTES

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_number = 0
        for batch in filter(len, batches):
            sizes = pc.binary_length(batch["data"]).to_numpy()
            is_block_start = (
                np.diff(np.cumsum(sizes, dtype=np.int64) // block_bytes) != 0
            )
            for name in ("file_path", "split"):
                is_block_start |= pc.not_equal(
                    batch[name][1:], batch[name][:-1]
                ).to_numpy(zero_copy_only=False)
            block_starts = np.concatenate([[0], np.flatnonzero(is_block_start) + 1])
            block_segments = pa.ListArray.from_arrays(
                [*block_starts, len(batch)], batch["data"]
            )
            contents = pc.binary_join(
                block_segments, pa.scalar(b"", batch["data"].type)
            ).to_pylist()
            rows = batch.drop_columns("data").take(block_starts).to_pylist()
            for block_number, (row, data) in enumerate(
                zip(rows, contents), block_number + 1
            ):
                row |= {
                    "block": block_number,
                    "data": data,
                    "length": len(data),
                    "summary": summarize(data),
                }
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return scan_df.select(
        _normalize_file_path(col("_metadata.file_path")),
        "_metadata.file_size",
        unix_micros("_metadata.file_modification_time").alias("modified_micros"),
        col("_metadata.file_block_start").alias("split"),
        concat(col("value").cast("binary"), lit(syntax.block_end.encode())).alias(
            "data"
        ),
    ).mapInArrow(pack_blocks, schema)


def _resolve_blocks(summaries_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute the state needed to split each block, along with its file's ``fault``.

    The reader strips ``block_end``, so it is re-appended to every segment. If that makes the data one byte longer than
    the file, the file had no trailing ``block_end``, and the extra byte is recorded as the last block's ``overhang``.
    """
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("split", "block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    pos = row_number().over(ordered_window)
    extra_bytes = F.sum("length").over(file_window) - col("file_size")
    flagged_df = summaries_df.withColumns(
        {"is_first": pos == 1, "is_last": pos == count("*").over(file_window)}
    )
    has_extra_byte = col("is_last") & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)
    return syntax.settle(
        flagged_df.withColumn("overhang", has_extra_byte.cast("int")), preceding_window
    ).select(
        *_BLOCK_KEY_COLUMNS,
        "is_first",
        "is_last",
        "overhang",
        "state",
        coalesce(F.sum("cuts").over(preceding_window), lit(0)).alias("first_number"),
        timestamp_micros("modified_micros").alias("modified_at"),
        when(some("is_unbalanced").over(file_window), CUT_OFF).alias("fault"),
    )


def _cut(blocks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    find_boundaries = syntax.find_cuts

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            data = block["data"][: len(block["data"]) - block["overhang"]]
            boundaries = find_boundaries(data, **block["state"])
            byte_array = np.frombuffer(data, np.uint8)
            indices = np.arange(len(boundaries) + 1)
            offsets = np.concatenate(
                [[0], np.append(boundaries, len(data)) - indices]
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.delete(byte_array, boundaries)),
            ]
            is_head = indices == 0
            is_tail = indices == len(boundaries)
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(block[name], len(indices))
                        for name in _BLOCK_KEY_COLUMNS
                    },
                    "number": block["first_number"] + indices,
                    "data": pa.Array.from_buffers(pa.binary(), len(indices), buffers),
                    "end": pa.array(
                        np.append(byte_array[boundaries], 0), pa.int32(), mask=is_tail
                    ),
                    "is_fragment": is_head & (not block["is_first"])
                    | is_tail & (not block["is_last"]),
                }
            )

    schema = "file_path string, split long, block long, number long, data binary, end int, is_fragment boolean"
    return blocks.mapInArrow(split_blocks, schema)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span blocks. Records larger than ``MAX_RECORD_BYTES`` get null ``data``."""
    record_key = ["file_path", "number"]
    within_limit = (
        F.sum(length("data")).over(Window.partitionBy(*record_key)) <= MAX_RECORD_BYTES
    )
    sorted_fragments = sort_array(
        collect_list(when(col("fits"), struct("split", "block", "data")))
    )
    merged_data = array_join(sorted_fragments["data"].cast("array<string>"), "").cast(
        "binary"
    )
    grouped = fragments_df.withColumn("fits", within_limit).groupBy(*record_key)
    return grouped.agg(
        when(every("fits"), merged_data).alias("data"), F.max("end").alias("end")
    )


def _normalize_file_path(uri: Column) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since listings and scans format an empty URI authority differently."""
    return regexp_replace(uri, r"\A([^/]*:)///", "$1/").alias("file_path")
