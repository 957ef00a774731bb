"""Spark helpers shared by the operators: document keys, training samples, tiling and scratch space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from dealsift.scaling.skew import skew_join
from dealsift.session import session_settings
from dealsift.sources.scratch import temporary_results

TILE_KEYS = ("group", "tile_row", "tile_column")


def text_bytes(column: str = "text") -> Column:
    """Return a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. As a struct, it is null-safe in joins."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hashes of ``key``, so the sample is independent of partitioning."""
    key_hash = shiftrightunsigned(xxhash64(lit("sample"), key), 1)
    # The prefilter almost certainly leaves enough rows, and avoids every task sending its own top ``max_rows``.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_rows`` of the ids in ``labels`` (``doc_id``, ``label``).

    Null ids and labels are dropped. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, "doc_id", max_rows))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def in_tiles(entries: DataFrame, capacity: int) -> DataFrame:
    """Replicate entries so that each left-right pair in a group shares exactly one tile, keyed by ``TILE_KEYS``.

    Entries are narrow rows ``(group, node, is_left, weight, ...)`` and are read more than once. The weight on each
    side of a tile is capped at roughly ``capacity``, regardless of group size. Groups with only one side are dropped.
    """

    def count_blocks(is_on_side: Column) -> Column:
        return least(
            count_if(is_on_side),
            ceil(F.sum(when(is_on_side, col("weight"))) / capacity),
        )

    def explode_block_ids(is_on_side: Column, count_col: str) -> Column:
        hashed_block = array(pmod(xxhash64("node"), col(count_col)))
        return explode(
            when(is_on_side, hashed_block).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    is_left = col("is_left")
    grids = entries.groupBy("group").agg(
        count_blocks(is_left).alias("rows"), count_blocks(~is_left).alias("columns")
    )
    tiled = skew_join(
        entries, grids.filter(least("rows", "columns") > 0), ["group"], row_key=["node"]
    )
    tiled = tiled.withColumn("tile_row", explode_block_ids(is_left, "rows")).withColumn(
        "tile_column", explode_block_ids(~is_left, "columns")
    )
    return tiled.drop("rows", "columns")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up a multi-step job's shuffle files after each step, and its intermediate tables on exit.

    Yields a function that writes the final result so that it survives the cleanup.
    """
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with temporary_results() as save_result:
            yield save_result
