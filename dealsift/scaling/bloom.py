"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), built and probed with built-in functions only.

The filter is a table with one row per block of eight 64-bit words. A key hashes to one block and sets one bit in each
of its words, so the filter is built with an aggregation and probed with a broadcast join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

WORDS_PER_BLOCK = 8
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 64 MiB, enough for 33 million keys at the target false positive rate.
MAX_BLOCKS = 2**20
# Above this many keys per block, the false positive rate exceeds 50%.
SATURATED_KEYS_PER_BLOCK = 160


def apply_bloom_filter(
    df: DataFrame, batch_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Prefilter ``df`` to rows whose key may be in ``batch_df``. An exact join must follow to drop false positives."""
    return split(df, batch_df, key, max_blocks)[0]


def split(
    df: DataFrame, batch_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``batch_df`` and definite non-matches.

    If the batch would saturate a filter of ``max_blocks`` blocks, all rows are returned as possible matches.
    """
    keys_df = batch_df.select(
        col(key).try_cast(df.schema.toNullable()[key].dataType)
    ).filter(isnotnull(key))
    num_distinct_keys = keys_df.agg(approx_count_distinct(key)).first()[0]
    if num_distinct_keys > max_blocks * SATURATED_KEYS_PER_BLOCK:
        return df, df.limit(0)
    num_blocks = min(max(math.ceil(num_distinct_keys / KEYS_PER_BLOCK), 1), max_blocks)
    block_index = pmod(xxhash64(key), lit(num_blocks))
    masks = _bit_masks(col("_bit_hash"))
    bit_hash = xxhash64(lit("bits"), key)

    word_aggs = [bit_or(mask).alias(name) for name, mask in masks.items()]
    bloom_df = (
        keys_df.withColumn("_bit_hash", bit_hash)
        .groupBy(block_index.alias("_block"))
        .agg(*word_aggs)
    )
    all_bits_set = reduce(
        operator.and_, (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    )
    probe_df = df.withColumn("_bit_hash", bit_hash)
    condition = (block_index == col("_block")) & all_bits_set
    return tuple(
        probe_df.join(broadcast(bloom_df), condition, how).drop("_bit_hash")
        for how in ("left_semi", "left_anti")
    )


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask per word, using a six-bit slice of the hash as the bit position."""
    positions = (
        shiftrightunsigned(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    return {
        f"_word_{word}": call_function("shiftleft", one, position)
        for word, position in enumerate(positions)
    }
