"""Size estimates for choosing between execution plans. They never affect results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, avg, col, octet_length

MIN_TASK_BYTES = 64 * 1024
WELL_SPLIT_BYTES_PER_CORE = 16 * 1024 * 1024
# Per-entry overhead of a join hash table, excluding the two copies of the key.
HASH_ENTRY_BYTES = 80


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_limit(df.sparkSession)


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffled hash join with the narrow ``lookup`` as the build side, if it is too large to broadcast.

    Spark would otherwise use a sort-merge join, in which each task buffers its entire partition of the wide side.
    """
    return lookup if fits_broadcast(lookup) else lookup.hint("shuffle_hash")


def keys_fit_broadcast(df: DataFrame, key: str) -> bool:
    """Return whether a hash table of the distinct ``key`` values fits the broadcast threshold. Triggers a scan.

    The optimizer estimates a column as a fraction of the compressed file size, which can be 20 times too low.
    """
    entry_bytes = HASH_ENTRY_BYTES + 2 * avg(octet_length(col(key).cast("string")))
    table_bytes = df.agg(approx_count_distinct(key) * entry_bytes).first()[0]
    return (table_bytes or 0) <= _broadcast_limit(df.sparkSession)


def repartition_small_scan(df: DataFrame, row_key: str) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    Markup and JSON compress so well that a single file split can take minutes to parse. A large
    scan already has enough splits and is not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * WELL_SPLIT_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions, row_key)


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
