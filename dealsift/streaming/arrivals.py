"""Streaming file sources that process rows in sort key order, regardless of file modification times.

Spark splits a backlog into micro-batches by modification time, which is arbitrary for part files written in
parallel. When deduplication keeps the first row per key, the result would then depend on batch boundaries. To avoid
this, each micro-batch includes all new files, which costs only a file listing. It is then processed in *steps*: sort
key ranges with roughly equal row counts, each committed separately. A restart redoes only the interrupted step.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealsift.functions.dates import truncate_to_second
from dealsift.scaling.ordering import with_running_sum
from dealsift.scaling.sizing import estimated_bytes
from dealsift.scaling.skew import skew_join
from dealsift.sources import files, json_files, tables
from dealsift.sources.record_files import escape_glob_path
from dealsift.sources.scratch import materialize, temporary_results
from dealsift.streaming.runner import parse_batch_number, start_stream

StepReader = Callable[[int], DataFrame | None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileSource(ABC):
    """A directory monitored for new files. A backlog takes one step per ``files_per_step``, or per 64 GiB if unset."""

    spark: SparkSession
    files_per_step: int | None

    def start(
        self,
        handler: Callable[[DataFrame, str], None],
        checkpoint: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Call ``handler(df, label)`` for each step. A label identifies the same rows across restarts."""

        @temporary_results()
        def process_batch(listing_df: DataFrame, label: str) -> None:
            batch_id = parse_batch_number(label)
            paths = _to_reader_paths(self._new_files(listing_df, checkpoint, batch_id))
            if not paths:
                return
            num_steps = self._step_count(paths, f"{checkpoint}/steps/{batch_id}")
            if num_steps == 1:
                return handler(self._read(paths), label)
            read_step = self._in_steps(paths, num_steps)
            for step in range(num_steps):
                with temporary_results():
                    if (step_df := read_step(step)) is not None:
                        handler(step_df, f"{label}-step-{step}")

        return start_stream(self._listing(), process_batch, checkpoint, interval)

    def _step_count(self, paths: list[str], folder: str) -> int:
        """Return the step count, persisted as a file name so a restart with a different limit uses the same steps."""
        if not files.list_names(self.spark, folder):
            size = estimated_bytes(self.spark.read.format("binaryFile").load(paths))
            steps_needed = (
                len(paths) / self.files_per_step
                if self.files_per_step
                else size / tables.MICRO_BATCH_BYTES
            )
            files.write_text(
                self.spark, f"{folder}/{max(math.ceil(steps_needed), 1)}", ""
            )
        return int(*files.list_names(self.spark, folder))

    @abstractmethod
    def _listing(self) -> DataFrame:
        """Return the streaming DataFrame used to discover new files."""

    @abstractmethod
    def _new_files(
        self, listing_df: DataFrame, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """Return the URIs of the files in a micro-batch."""

    @abstractmethod
    def _read(self, paths: list[str]) -> DataFrame:
        """Read all rows from the given files."""

    @abstractmethod
    def _in_steps(self, paths: list[str], num_steps: int) -> StepReader:
        """Return a function that maps a step number to its rows, or to None if the step is empty."""


@dataclass(frozen=True)
class ParquetSource(FileSource):
    """A Parquet file or directory processed in order of its first column, a non-null integer id.

    Files may have overlapping id ranges. Each step reads only the files that overlap its own range.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_step: int | None = None

    def _listing(self) -> DataFrame:
        return tables.open_parquet_stream(self.spark, self.path, self.schema).select(
            "_metadata.file_path"
        )

    def _new_files(
        self, listing_df: DataFrame, checkpoint: str, batch_id: int
    ) -> DataFrame:
        return listing_df

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _in_steps(self, paths: list[str], num_steps: int) -> StepReader:
        row_id = col(self.schema.names[0])
        ids_df = self._read(paths).select(row_id.alias("key"), "_metadata.file_path")
        min_max = F.min("key").alias("low"), F.max("key").alias("high")
        ranges = {
            step: bounds
            for step, *bounds in _assign_keys_to_steps(ids_df, num_steps)
            .groupBy("step")
            .agg(*min_max)
            .collect()
        }
        file_stats_df = materialize(ids_df.groupBy("file_path").agg(*min_max))

        def read_step(step: int) -> DataFrame | None:
            if step not in ranges:
                return None
            low, high = ranges[step]
            step_files_df = file_stats_df.filter(
                (col("high") >= low) & (col("low") <= high)
            ).select("file_path")
            return self._read(_to_reader_paths(step_files_df)).filter(
                row_id.between(low, high)
            )

        return read_step


@dataclass(frozen=True)
class SnapshotSource(FileSource):
    """A directory of JSON snapshots, read with ``read_snapshot_files``.

    Snapshots are ordered by write time (truncated to the second), file name and file id. A snapshot is never
    split across steps, even when it is a scrape run whose lines span several files.
    """

    spark: SparkSession
    path: str
    files_per_step: int | None = None

    def _listing(self) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(self.path, pathGlobFilter=json_files.FILE_PATTERN).select(
            "path"
        )

    def _new_files(
        self, listing_df: DataFrame, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """List files from the checkpoint's source log, since scans skip zero-byte files that must still be reported."""
        log_reader = self.spark.read.schema("path string, batchId long")
        entries_df = log_reader.json(
            f"{checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        return entries_df.filter(col("batchId") == batch_id).select("path")

    def _read(self, paths: list[str]) -> DataFrame:
        return json_files.read_snapshot_files(self.spark, paths)

    def _in_steps(self, paths: list[str], num_steps: int) -> StepReader:
        sort_key = struct(
            truncate_to_second(col("written_at")).alias("second"),
            "file_name",
            "file_id",
        )
        elements_df = self._read(paths).withColumn("key", sort_key)
        steps_df = materialize(_assign_keys_to_steps(elements_df, num_steps))
        partitioned_df = materialize(
            skew_join(elements_df, steps_df, ["key"], row_key=["pos"]).drop("key"),
            partition_by=["step"],
        )
        non_empty_steps = {
            row.step for row in steps_df.select("step").distinct().collect()
        }
        return lambda step: (
            partitioned_df.filter(col("step") == step).drop("step")
            if step in non_empty_steps
            else None
        )


def _assign_keys_to_steps(df: DataFrame, num_steps: int) -> DataFrame:
    """Return ``(key, step)`` rows that deterministically split the keys into ranges with similar row counts."""
    cumulative_df = with_running_sum(
        df.groupBy("key").count(), [], ["key"], col("count"), "before", "total"
    )
    return cumulative_df.select(
        "key", expr(f"before * {num_steps} div total").alias("step")
    )


def _to_reader_paths(uris_df: DataFrame) -> list[str]:
    """Collect file URIs as decoded, glob-escaped paths. The stream already holds the same list on the driver."""
    return sorted(
        escape_glob_path(unquote(uri)) for (uri,) in uris_df.distinct().collect()
    )
