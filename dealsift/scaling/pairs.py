"""Weighted pair generation for co-occurrence totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sort_array, when

TILE_SIZE = 32


def weighted_pairs(
    df: DataFrame, members_col: str, weight_cols: Sequence[str], tile: int = TILE_SIZE
) -> DataFrame:
    """Return ``(a, b, *weight_cols)`` with ``a < b`` for members that co-occur in an array, for the caller to sum.

    Use this only when the pairs themselves are the output. Long arrays are split into tiles distributed
    across tasks, and identical tiles are aggregated before pairs are generated, so neither a very long
    array nor a heavily repeated one overloads a single task. Arrays must not contain duplicates.
    """
    arrays = df.select(sort_array(members_col).alias("_members"), *weight_cols)
    size = F.size("_members")
    step = lit(tile)
    tiles = (
        arrays.withColumn("_i", explode(when(size > 1, sequence(lit(1), size, step))))
        .withColumn("_j", explode(sequence("_i", size, step)))
        .groupBy(
            F.slice("_members", "_i", tile).alias("_left"),
            F.slice("_members", "_j", tile).alias("_right"),
        )
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
    )
    pairs = tiles.withColumn("a", explode("_left")).withColumn("b", explode("_right"))
    return pairs.filter(col("a") < col("b")).select("a", "b", *weight_cols)
