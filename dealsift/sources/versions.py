"""Versioned output directories with atomic commits, built on plain files.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists::

    leads/000001-replace-start/   _LINK  _COMMITTED
    leads/000002-append-load-7x…/ rows/  quarantine/  report/  _COMMITTED
    leads/000003-append-load-9x…/ rows/                  <- uncommitted partial write: ignored
    leads/000014-merge-2/         rows/  _COMMITTED      <- compacts and supersedes versions 2 to 13

Files are never overwritten or deleted, so writes do not affect concurrent readers and a failure at any point
leaves the previous state intact. Each directory supports only one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from dealsift.scaling.concurrency import run_concurrently
from dealsift.scaling.sizing import fits_broadcast
from dealsift.scaling.skew import first_per_key
from dealsift.sources import files
from dealsift.sources.buckets import prune_buckets, read_buckets, write_buckets
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import empty_table

REPLACE = "replace"
APPEND = "append"
MERGE = "merge"
ROWS = "rows"
REPORT = "report"
QUARANTINE = "quarantine"
VIOLATIONS = "violations"
MAX_VERSIONS = 8
BUCKET_BYTES = 64 * 1024 * 1024

_COMMITTED = "_COMMITTED"
_LINK = "_LINK"
_BUCKETS = "_BUCKETS"
_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)-({REPLACE}|{APPEND}|{MERGE})(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """A numbered version directory containing named parts, such as rows, a report and quarantined records."""

    spark: SparkSession
    folder: str
    number: int
    mode: str
    label: str | None

    def path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def has(self, part: str) -> bool:
        return files.exists(self.spark, self.path(part))

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write a part as Parquet and return a DataFrame over the written files to avoid recomputation."""
        df.write.parquet(self.path(part))
        return self.read(part, df.schema)

    def write_all(self, parts: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several independent parts concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.write, part, df) for part, df in parts.items()]
        )

    def read(self, part: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(part))


class VersionedFolder:
    """A job's output directory. Each rerun adds a version that supersedes the previous one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (version for version in self._started() if version.has(_COMMITTED))

    def is_empty(self) -> bool:
        return next(self.history(), None) is None

    def latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"Nothing has been committed to {self.root}")

    def find(self, label: str) -> Version | None:
        """Return the committed version with this label, if any. Callers use this to skip completed work."""
        return next(
            (v for v in self._started() if v.label == label and v.has(_COMMITTED)), None
        )

    @contextmanager
    def commit(
        self, label: str | None = None, mode: str = REPLACE
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an exception."""
        number = 1 + max((version.number for version in self._started()), default=0)
        name = "-".join(filter(None, (f"{number:06d}", mode, label)))
        version = Version(self.spark, f"{self.root}/{name}", number, mode, label)
        yield version
        files.write_text(self.spark, version.path(_COMMITTED), "")

    def _started(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.root),
            ),
        )
        versions = [
            Version(self.spark, f"{self.root}/{m[0]}", int(m[1]), m[2], m[3])
            for m in matches
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)


class Table(VersionedFolder):
    """A Parquet table made up of its latest replace version and all subsequent appends.

    If ``order`` is given, compaction sorts the rows by the columns it returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        order: Callable[[], list[Column]] | None = None,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self._order = order

    def start_from(self, path: str) -> None:
        """Initialize a new table from existing Parquet data, which is read in place and never modified."""
        if self.is_empty():
            if not files.exists(self.spark, path):
                raise FileNotFoundError(path)
            with self.commit("start") as version:
                files.write_text(
                    self.spark,
                    version.path(_LINK),
                    files.qualify_path(self.spark, path),
                )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.scan(self.current())

    def current(self) -> list[Version]:
        """Return the active versions, newest first, without opening superseded ones."""
        active_versions, merged_from = [], math.inf
        for version in self._started():
            if version.number < merged_from and version.has(_COMMITTED):
                active_versions.append(version)
                if version.mode == REPLACE:
                    break
                if version.mode == MERGE:
                    merged_from = int(version.label)
        return active_versions

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read all rows from the given versions."""
        return self._scan(
            [self._location(version) for version in versions], self.schema
        )

    def appended(
        self,
        schema: StructType,
        label_prefix: str = "",
        part: str = ROWS,
        after: int = 0,
    ) -> DataFrame:
        """Read ``part`` from the appends newer than version ``after`` whose label starts with ``label_prefix``.

        ``schema`` selects which of their columns to read.
        """
        appends = (
            version
            for version in self._started()
            if version.mode == APPEND and version.number > after
        )
        matching = (
            version
            for version in appends
            if (version.label or "").startswith(label_prefix)
        )
        return self._scan(
            [v.path(part) for v in matching if v.has(_COMMITTED) and v.has(part)],
            schema,
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        with self.commit(label) as version:
            version.write(ROWS, df)

    def append(
        self, df: DataFrame, label: str | None = None, **parts: DataFrame
    ) -> Version:
        """Append the rows in a single commit with any additional ``parts``, such as a report."""
        with self.commit(label, APPEND) as version:
            version.write_all({ROWS: df, **parts})
        self.tidy()
        return version

    def tidy(self) -> None:
        """Compact the newest versions once more than ``MAX_VERSIONS`` are active.

        Compaction is size-tiered: a version is rewritten only when the combined size of newer versions reaches its
        own. Write amplification is therefore logarithmic, and the cost scales with appended data, not table size.
        """
        if to_compact := self._piled_up(self.current()):
            self._rewrite(
                to_compact, str(_first_covered_version_number(to_compact[-1])), MERGE
            )

    def compact(self) -> None:
        """Rewrite the whole table as one version."""
        self._rewrite(self.current(), "compacted", REPLACE)

    def _piled_up(self, versions: list[Version]) -> list[Version]:
        sizes = self._sizes(versions) if len(versions) > MAX_VERSIONS else []
        eligible_indices = [
            i for i in range(1, len(sizes)) if sizes[i] <= sum(sizes[:i])
        ]
        return versions[: eligible_indices[-1] + 1] if eligible_indices else []

    def _rewrite(self, versions: list[Version], label: str, mode: str) -> None:
        df = self.scan(versions)
        with self.commit(label, mode) as version:
            version.write(
                ROWS,
                df.orderBy(*self._order()) if self._order else df.hint("rebalance"),
            )

    def _sizes(self, versions: list[Version]) -> list[int]:
        return [files.size(self.spark, self._location(version)) for version in versions]

    def _location(self, version: Version) -> str:
        is_link = version.mode == REPLACE and version.has(_LINK)
        return (
            files.read_text(self.spark, version.path(_LINK))
            if is_link
            else version.path(ROWS)
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, where the most recently appended row wins.

    Upserts write only the changed rows. Any version above the broadcast threshold is rewritten bucketed by key,
    so that neither full reads nor batch key lookups shuffle its rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, root, schema)
        self.key = list(key)

    def start_from(self, path: str) -> None:
        super().start_from(path)
        self.tidy()

    def read(self) -> DataFrame:
        return self._newest_rows(self.current())

    def lookup(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``, applying bucket pruning to bucketed versions."""
        keys, active_versions = batch.select(*self.key).distinct(), self.current()
        if any(version.has(_BUCKETS) for version in active_versions):
            keys = materialize(keys)
        return self._first_of(
            [self._join(version, keys, "left_semi") for version in active_versions]
        )

    def upsert(
        self, updates_df: DataFrame, label: str | None = None, **parts: DataFrame
    ) -> Version:
        """Upsert ``updates_df`` in a single commit with any additional ``parts``, such as a report."""
        return self.append(updates_df, label, **parts)

    def _newest_rows(self, versions: list[Version]) -> DataFrame:
        """Deduplicate the small recent versions by key, and anti-join each older version against all newer keys."""
        num_small = len(
            list(takewhile(lambda version: not version.has(_BUCKETS), versions[:-1]))
        )
        parts = [
            self._first_of([self.scan([version]) for version in versions[:num_small]])
        ]
        for i, version in enumerate(versions[num_small:], num_small):
            parts.append(
                self._join(
                    version, self.scan(versions[:i]).select(*self.key), "left_anti"
                )
            )
        return reduce(DataFrame.unionByName, parts)

    def _first_of(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) <= 1:
            return parts[0] if parts else self.scan([])
        union_df = reduce(
            DataFrame.unionByName,
            (part.withColumn("_age", lit(i)) for i, part in enumerate(parts)),
        )
        return first_per_key(union_df, self.key, ["_age"]).select(*self.schema.names)

    def _join(self, version: Version, keys: DataFrame, how: str) -> DataFrame:
        """Join a version with ``keys``, broadcasting or co-partitioning the keys to avoid shuffling bucketed rows."""
        if not version.has(_BUCKETS):
            return self.scan([version]).join(keys, self.key, how)
        num_buckets = int(files.read_text(self.spark, version.path(_BUCKETS)))
        df = read_buckets(
            self.spark, version.path(ROWS), self.schema, self.key, num_buckets
        )
        if how == "left_semi":
            df = prune_buckets(df, keys, num_buckets)
            if fits_broadcast(keys):
                return df.join(broadcast(keys), self.key, how)
        return df.join(keys.repartition(num_buckets, *self.key), self.key, how)

    def _piled_up(self, versions: list[Version]) -> list[Version]:
        oversized = [
            i
            for i, v in enumerate(versions)
            if not v.has(_BUCKETS) and not fits_broadcast(self.scan([v]))
        ]
        return max(
            super()._piled_up(versions),
            versions[: oversized[-1] + 1] if oversized else [],
            key=len,
        )

    def _rewrite(self, versions: list[Version], label: str, mode: str) -> None:
        df = self._newest_rows(versions)
        num_buckets = sum(self._sizes(versions)) // BUCKET_BYTES + 1
        with self.commit(label, mode) as version:
            write_buckets(df, version.path(ROWS), self.key, num_buckets)
            files.write_text(self.spark, version.path(_BUCKETS), str(num_buckets))


def _first_covered_version_number(version: Version) -> int:
    """Return the lowest version number among this version and those it supersedes."""
    if version.mode == MERGE:
        return int(version.label)
    return version.number if version.mode == APPEND else 0
