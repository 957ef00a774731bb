"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy. Each hash sets four bits in one word."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

HASHES_PER_WORD = 2
# Caps the filter collected and sent to tasks at 32 MiB. Beyond that, more hashes only raise the false positive rate.
MAX_WORDS = 2**22

_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a single-column DataFrame of hashes. The input is scanned twice."""
    hash_col = col(*hashes_df.columns)
    num_words = min(hashes_df.count() // HASHES_PER_WORD + 1, MAX_WORDS)
    positions = (
        shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    indices, bits = (
        hashes_df.groupBy(pmod(hash_col, lit(num_words)))
        .agg(bit_or(mask))
        .toArrow()
        .columns
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[indices.to_numpy()] = bits.to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each unsigned hash for membership. False positives are possible, but false negatives are not."""
    words = bloom_filter[hashes.view(np.int64) % len(bloom_filter)]
    return np.logical_and.reduce(
        [words >> (hashes >> shift & 63) & 1 for shift in _SHIFTS]
    )
