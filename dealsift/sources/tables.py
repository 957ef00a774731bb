"""Read the Parquet input tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

from dealsift.schemas import INPUT_TABLES
from dealsift.sources import files

MICRO_BATCH_BYTES = 64 * 1024**3


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table under ``folder``. It may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES``."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(folder, table_name)
    )


def micro_batch_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the reader option that caps micro-batch size, so a restart reprocesses only one batch of a backlog."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first. Use when results do not depend on row order."""
    return open_parquet_stream(
        spark, path, schema, **micro_batch_options(files_per_batch)
    )


def open_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).options(**options)
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` as a stream."""
    return stream_parquet(
        spark, table_path(folder, table_name), INPUT_TABLES[table_name]
    )


def conform_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns cast to their types, filling missing ones with null."""
    existing_cols = set(df.columns)
    conformed_cols = [
        (col(field.name) if field.name in existing_cols else lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(*keep, *conformed_cols)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_schema(spark.range(1).drop("id"), schema).limit(0)


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the rows, which a restarted job uses to identify its input."""
    row_count, hash_sum = df.agg(count("*"), checksum(df.columns)).first()
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns together with their null flags, since Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def checksum(columns: Sequence[str], condition: Column | bool = True) -> Column:
    """Return an order-independent checksum of ``columns`` over rows matching ``condition``, or null if none match."""
    return F.sum(when(lit(condition), row_hash(columns)).cast("decimal(38,0)"))
