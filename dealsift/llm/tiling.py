"""Tiles large groups for pairwise comparison while keeping shuffle size linear in the group size.

With fixed-size tiles, each entry's replication factor would grow with its group. Instead, a group gets only enough
tiles to keep the cores busy, and a task processes a large tile in batches spilled to its local disk.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice
from tempfile import TemporaryFile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from dealsift.scaling.skew import skew_join

TILES_PER_CORE = 2


def assign_tiles(entries_df: DataFrame, capacity: int) -> DataFrame:
    """Replicate entries so each left entry shares exactly one tile with every other entry in its group, left or not.

    Entries are narrow rows ``(group, node, is_left, weight, ...)`` and are read more than once. They are hashed into
    blocks of total weight about ``capacity``, or more if the block count is capped. Tile ``(tile_row, tile_column)``
    flags the first block's left entries as ``is_left`` and all of the second as ``is_right``, so an entry can be both.
    """
    max_rows = math.ceil(
        math.sqrt(
            2 * TILES_PER_CORE * entries_df.sparkSession.sparkContext.defaultParallelism
        )
    )

    def count_blocks(condition: Column) -> Column:
        return least(
            count_if(condition), ceil(F.sum(when(condition, col("weight"))) / capacity)
        )

    is_left, n_rows, n_cols, block, other_block = map(
        col, ("is_left", "rows", "columns", "block", "other")
    )
    extra_blocks = (count_blocks(lit(True)) - count_blocks(is_left)).alias("further")
    grids_df = entries_df.groupBy("group").agg(
        least(count_blocks(is_left), lit(max_rows)).alias("rows"),
        extra_blocks,
        count("*").alias("size"),
    )
    width = n_rows + least("further", floor(try_divide(lit(max_rows**2), n_rows)))
    grids_df = grids_df.filter((n_rows > 0) & (col("size") > 1)).select(
        "group", "rows", width.alias("columns")
    )

    # Non-left entries start in the last left block so that a small group fits in a single tile.
    node_hash = xxhash64("node")
    block_id = when(is_left, pmod(node_hash, n_rows)).otherwise(
        n_rows - 1 + pmod(node_hash, n_cols - n_rows + 1)
    )
    tiled_df = skew_join(entries_df, grids_df, ["group"], row_key=["node"]).withColumn(
        "block", block_id
    )
    tiled_df = tiled_df.withColumn(
        "other", explode(sequence(lit(0), when(is_left, n_cols).otherwise(n_rows) - 1))
    )
    return tiled_df.select(
        *entries_df.drop("is_left").columns,
        least(block, other_block).alias("tile_row"),
        greatest(block, other_block).alias("tile_column"),
        (is_left & (block <= other_block)).alias("is_left"),
        (block >= other_block).alias("is_right"),
    )


def iter_batch_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the Cartesian product of a tile's left and right batches, holding only a few batches in memory."""
    split_batches = (
        (batch.filter(batch["is_left"]), batch.filter(batch["is_right"]))
        for batch in batches
    )
    head = list(islice(split_batches, 2))
    if len(head) < 2:
        yield from ((left, right) for left, right in head if len(left) and len(right))
        return
    schema = head[0][0].schema
    with TemporaryFile() as left_file, TemporaryFile() as right_file:
        with pa.ipc.new_stream(left_file, schema) as left_stream, pa.ipc.new_stream(
            right_file, schema
        ) as right_stream:
            for left, right in chain(head, split_batches):
                left_stream.write(left)
                right_stream.write(right)
        yield from (
            (left, right)
            for left in _read_spilled_batches(left_file)
            for right in _read_spilled_batches(right_file)
        )


def _read_spilled_batches(file: BinaryIO) -> Iterator[pa.RecordBatch]:
    file.seek(0)
    return filter(len, pa.ipc.open_stream(file))
