"""Row numbers, running sums, lag values and medians over arbitrarily large groups.

A window function sorts each group in a single task. These helpers range-partition the rows into slices instead,
so a large group spans many tasks. Windows run within each slice, and a small carryover table supplies the
aggregates of the preceding slices. Each partition boundary splits at most one group, so that table has at most
two rows per shuffle partition regardless of data size, and is safe to broadcast.

Range partitioning samples its input before reading it, so materialize input that is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from dealsift.scaling.sizing import fits_broadcast
from dealsift.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE, _GROUP = "_slice", "_group"


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows, and the group total if ``total_col`` is given."""
    sliced = _with_slice_carryover(
        df.withColumn("_weight", weight),
        keys,
        order_by,
        F.sum("_weight"),
        _carried=F.sum("_summary").over(_preceding_slices_window()),
        _whole=F.sum("_summary").over(Window.partitionBy(_GROUP)),
    )
    zero = lit(0)
    sums = {
        output_col: coalesce("_carried", zero)
        + coalesce(F.sum("_weight").over(_preceding_rows_window(order_by)), zero)
    }
    if total_col:
        sums[total_col] = coalesce(
            "_whole", F.sum("_weight").over(Window.partitionBy(_SLICE, _GROUP))
        )
    return sliced.withColumns(sums).select(*df.columns, *sums)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str = "pos"
) -> DataFrame:
    """Add a 1-based row number within each group. With no ``keys``, the whole DataFrame is one group."""
    return with_running_sum(df, keys, order_by, lit(1), output_col).withColumn(
        output_col, col(output_col) + 1
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: a struct with ``value_col`` from the group's previous row, or null for its first row."""
    value_struct = struct(value_col)
    last_value = max_by(value_struct, struct(*order_by))
    sliced = _with_slice_carryover(
        df,
        keys,
        order_by,
        last_value,
        _carried=last("_summary").over(_preceding_slices_window()),
    )
    slice_lag = lag(value_struct).over(
        Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    )
    return sliced.select(*df.columns, coalesce(slice_lag, "_carried").alias(output_col))


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for an even count.

    Unlike Spark's built-in exact median, this does not need all of a group's distinct values in one task.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked = with_running_sum(
        counts, keys, [value_col], col("_count"), "_below", "_size"
    )
    is_middle_value = col("_size").between(
        2 * col("_below"), 2 * (col("_below") + col("_count"))
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _with_slice_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    slice_agg: Column,
    **carryover_cols: Column
) -> DataFrame:
    """Range-partition into slices and add ``carryover_cols``: window expressions over a group's per-slice ``_summary``.

    They are null for a group within one slice. Input within the broadcast threshold fits one task and is one slice.
    """
    # Wrapping the keys in a struct makes the join null-safe.
    group_key = struct(*keys) if keys else col(_SLICE) >= 0
    if fits_broadcast(df):
        typed_null = lit(None).cast(df.agg(slice_agg).schema[0].dataType)
        return df.withColumn(_SLICE, lit(0)).withColumns(
            {_GROUP: group_key, **dict.fromkeys(carryover_cols, typed_null)}
        )
    # Materialize the slices, because sampling may choose different boundaries on recomputation.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    sliced = sliced.withColumn(_GROUP, group_key)
    summaries = sliced.groupBy(_SLICE, _GROUP).agg(slice_agg.alias("_summary"))
    summaries = summaries.withColumns(
        {**carryover_cols, "_parts": count("*").over(Window.partitionBy(_GROUP))}
    )
    carryover = summaries.filter(col("_parts") > 1).select(
        _SLICE, _GROUP, *carryover_cols
    )
    return sliced.join(broadcast(carryover), [_SLICE, _GROUP], "left")


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_rows_window(order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(_SLICE, _GROUP)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
