"""Deduplication and joins for skewed data, where one key may account for a third of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dealsift.scaling import bloom
from dealsift.scaling.sizing import (
    fits_broadcast,
    keys_fit_broadcast,
    shuffle_partitions,
)

MAX_HOT_KEYS = 1000
# Rows per salt, as a fraction of an average shuffle partition. Kept small so load stays balanced when salts collide.
SALT_SIZE = 1 / 8
MIN_ROWS_PER_SALT = 8

_SALT = "_salt"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``, adding any ``aggregates`` over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    first_row = min_by(struct(*df.drop(*keys).columns), struct(*order_by)).alias(
        "_first"
    )
    return (
        df.groupBy(*keys)
        .agg(first_row, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


class KeySalter:
    """Salts the hot join keys of ``df`` without splitting the other keys.

    A key is hot if it would fill more than half of an average shuffle partition. Hot keys are detected with a
    fixed-size sketch in one pass over the key columns. Each gets salts in proportion to its row count, so the total
    is only a few salts per partition.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        # Cast so that a key hashes identically when the other side of the join uses a narrower or wider type.
        key_hash = xxhash64(
            *[col(name).try_cast(dtype) for name, dtype in df.select(*keys).dtypes]
        )
        top_k_expr = call_function("approx_top_k", key_hash, lit(MAX_HOT_KEYS))
        top_keys, total_rows = df.agg(top_k_expr, F.count("*")).first()
        partition_rows = total_rows / shuffle_partitions(df.sparkSession)
        salt_rows = max(partition_rows * SALT_SIZE, MIN_ROWS_PER_SALT)
        salt_counts = {
            key: math.ceil(count / salt_rows)
            for key, count in top_keys
            if count > max(partition_rows / 2, salt_rows)
        }
        self.join_keys = [*keys, _SALT] if salt_counts else list(keys)
        self._salts = None
        if salt_counts:
            salts_by_key = map_from_arrays(
                lit(list(salt_counts)), lit(list(salt_counts.values()))
            )
            self._salts = when(
                key_hash.isin(*salt_counts), salts_by_key[key_hash]
            ).otherwise(1)

    def scatter(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``row_key``, so task retries are deterministic."""
        if self._salts is None:
            return df
        return df.withColumn(_SALT, pmod(xxhash64(*row_key), self._salts).cast("int"))

    def join(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to ``lookup``, replicating each lookup row for every salt of its key."""
        if self._salts is not None:
            lookup = lookup.withColumn(
                _SALT, explode(sequence(lit(0), self._salts - 1))
            )
        return salted.join(lookup, self.join_keys, how).drop(_SALT)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_key: Sequence[str]
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup``: left_semi, left_anti or, if the lookup has few rows per key, inner or left.

    A lookup within the broadcast threshold is broadcast; otherwise hot keys are salted by ``row_key``, the
    columns that distinguish rows with the same key. Adaptive query execution is not a substitute, because it
    does not split a skewed join when one side is an aggregate.
    """
    can_broadcast = fits_broadcast(lookup)
    if how in ("left_semi", "left_anti"):
        # The size estimate comes from files, where duplicate keys compress well; in memory they do not.
        lookup = lookup.select(*keys).distinct()
    if can_broadcast:
        return df.join(broadcast(lookup), list(keys), how)
    salter = KeySalter(df, keys)
    return salter.join(salter.scatter(df, row_key), lookup, how)


def prefilter_by_broadcast(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``table`` to the keys in ``batch`` when this is possible without shuffling it.

    Call this before joining or grouping the two, so a daily batch costs one table scan instead of a shuffle.
    The table is returned unfiltered if the batch exceeds the broadcast threshold or the table is within it.
    Keys that fit the threshold on disk but not in memory use a Bloom filter, which allows a few false positives.
    """
    keys = batch.select(key)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    if not keys_fit_broadcast(batch, key):
        return bloom.apply_bloom_filter(table, batch, key)
    return table.join(broadcast(keys.distinct()), key, "left_semi")


def prefilter_by_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter like ``prefilter_by_broadcast``, but use a Bloom filter if the batch exceeds the broadcast threshold.

    A few false positives may remain, which the subsequent exact join removes.
    """
    if fits_broadcast(table) or fits_broadcast(batch.select(key)):
        return prefilter_by_broadcast(table, batch, key)
    return bloom.apply_bloom_filter(table, batch, key)


def anti_join_table(
    batch: DataFrame, table: DataFrame, key: str, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``table``. ``batch`` must have one row per key.

    A large table is prefiltered, so little more than the batch's keys is shuffled. Pass ``drawn_from`` as a
    cheaper source of those keys; it must contain all of them.
    """
    existing_keys = table.select(key)
    if fits_broadcast(existing_keys):
        return batch.join(broadcast(existing_keys), key, "left_anti")
    existing_keys = prefilter_by_batch(
        existing_keys, batch if drawn_from is None else drawn_from, key
    )
    return batch.join(existing_keys.distinct(), key, "left_anti")
