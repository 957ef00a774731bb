"""Materialize intermediate results to shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dealsift.sources import files

_scoped_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "made_in_block"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), rows_per_group: int | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, kept until the application exits, and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a
    checkpoint, it supports column pruning and gives the optimizer accurate size statistics.

    Readers load thousands of rows per batch, but at most one row group. Set ``rows_per_group`` when rows are large.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, new_scratch_path(spark, "intermediate"))
    _scoped_temp_folders.get([]).append(folder)
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        f"{folder.path}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def temporary_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything ``materialize`` wrote in this context. Required for long-running streams.

    Yields a ``materialize`` function bound to the outer scope, for results that must outlive the context.
    """
    temp_folders: list[files.TemporaryFolder] = []
    outer_context = copy_context()
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='dealsift-')}"
