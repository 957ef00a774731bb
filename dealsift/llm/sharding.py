"""Assigns rows to shards with jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. Scaling
from ``n`` to ``m`` shards reassigns a fraction ``1 - n / m`` of the rows, all of them to the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dealsift.scaling.ordering import with_position
from dealsift.sources.scratch import materialize, temporary_results

# The multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key takes about ln(num_shards) jumps. The probability that any of the 2**64 keys exceeds this limit is below 1e-30.
MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit ``key`` to a shard from 0 to ``num_shards - 1``. Matches other implementations of the paper."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be between 1 and 2**31 - 1.")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = floor((state["target"] + 1) * (2.0**31 / (shiftright(high, 1) + 1)))
        return when(
            state["target"] < num_shards, make_state(high, low, state["target"], target)
        ).otherwise(state)

    initial = make_state(shiftrightunsigned(key, 32), _low_32_bits(key), lit(0), lit(0))
    return aggregate(array_repeat(lit(0), min(num_shards, MAX_JUMPS)), initial, jump)[
        "shard"
    ].cast("int")


def compute_shard(df: DataFrame, key: str, num_shards: int) -> Column:
    """Compute each row's shard. Integer keys are used directly, other types are hashed, and nulls go to shard 0."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = col(key).cast("long") if is_integer else xxhash64(key)
    return jump_hash(when(isnotnull(key), numeric_key).otherwise(0), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard, ordered by ascending key, nulls first.

    Rows with equal keys, including duplicate rows, share a shard and get consecutive slots in input order. Existing
    ``shard`` or ``slot`` columns are replaced. Other columns are unchanged, including null, empty or very long values,
    and empty input returns no rows. No single task sorts or indexes an entire shard.
    """
    input_df = df.drop("shard", "slot")
    sharded_df = input_df.select(
        struct("*").alias("row"),
        compute_shard(input_df, key, num_shards).alias("shard"),
        col(key).alias("key"),
        monotonically_increasing_id().alias("arrival"),
    )
    ranked_df = with_position(
        materialize(sharded_df), ["shard"], ["key", "arrival"], "place"
    )
    return ranked_df.select(
        "row.*", "shard", (col("place") - 1).cast("long").alias("slot")
    )


def find_reassigned_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the number of shards changes, with their ``shard`` and ``new_shard``."""
    assigned_df = df.withColumns(
        {
            "shard": compute_shard(df, key, num_shards),
            "new_shard": compute_shard(df, key, new_num_shards),
        }
    )
    return assigned_df.filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> None:
    """Write Parquet to the new directory ``path``, partitioned as ``shard=N`` with each file sorted by slot."""
    with temporary_results():
        assigned_df = assign_shards(df, key, num_shards)
        assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * MULTIPLIER + 1`` modulo 2**64 on 32-bit halves, since overflow is an error in ANSI mode.

    The multiplier's low half is treated as signed, which keeps every product within 63 bits.
    """
    high_factor = round(MULTIPLIER / 2**32)
    low_factor = MULTIPLIER - high_factor * 2**32
    product = low * low_factor + 1
    high_sum = (
        shiftright(product, 32)
        + _low_32_bits(high * low_factor)
        + _low_32_bits(low * high_factor)
    )
    return _low_32_bits(high_sum), _low_32_bits(product)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(lit(2**32 - 1))
