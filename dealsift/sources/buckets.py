"""Bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so reads and writes temporarily register the directory as an
external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from dealsift.sources import files


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.format("parquet")
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, path=files.qualify_path(df.sparkSession, path))


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_buckets``. The keys and number of buckets must match."""
    columns = ", ".join(keys)
    with _temp_table_name(spark) as table_name:
        bucket_spec = (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS"
        )
        ddl = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION {{path}}"
        spark.sql(ddl, path=files.qualify_path(spark, path))
        return spark.table(table_name)


def prune_buckets(df: DataFrame, keys: DataFrame, num_buckets: int) -> DataFrame:
    """Prune a DataFrame from ``read_buckets`` to the buckets that ``keys`` hash to. No other files are opened.

    The columns of ``keys`` must be the bucket columns. At most one ID per bucket is collected to the driver.
    """
    key_cols = [col(name).cast(df.schema[name].dataType) for name in keys.columns]
    bucket_ids = [
        bucket
        for (bucket,) in keys.select(pmod(F.hash(*key_cols), lit(num_buckets)))
        .distinct()
        .collect()
    ]
    if len(bucket_ids) == num_buckets:
        return df
    # Spark suffixes each file name with its bucket ID and pushes file name filters down to the file listing.
    bucket = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[^_]*$', 1))"
    return df.filter(
        f"{bucket} IN ({', '.join(map(str, bucket_ids))})" if bucket_ids else "false"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"dealsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
