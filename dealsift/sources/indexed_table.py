"""An insert-only table with a key index, so batches can look up their keys without a full table scan.

The index is a bucketed ``KeyedTable`` in the ``keys`` subdirectory, so a batch reads only the buckets its keys hash
to. Each index commit is labelled with the last table version it covers. Later appends are scanned, so a stale index
or an interrupted index update affects performance but never correctness.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealsift.scaling.sizing import estimated_bytes, fits_broadcast
from dealsift.sources import files
from dealsift.sources.scratch import materialize
from dealsift.sources.versions import (
    APPEND,
    MAX_VERSIONS,
    REPLACE,
    KeyedTable,
    Table,
    Version,
)

# Below this table size, the index would have so few buckets that every batch would read them all.
INDEXED_FROM_BYTES = 4 * 1024**3

_THROUGH, _SAME_KEYS = "through-", "_SAME_KEYS"


class IndexedTable(Table):
    """A table that is indexed once it is large and has two appends, so a one-off load avoids the indexing cost.

    ``entry`` is the index schema, with the key column first. Tables with multiple keys override the methods that
    convert between rows and index entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        entry: StructType,
        order: Callable[[], Sequence[Column]] | None = None,
    ):
        super().__init__(spark, root, schema, order)
        self.keys = KeyedTable(spark, f"{self.root}/keys", entry, entry.names[:1])

    def keys_taken(self, batch: DataFrame) -> DataFrame:
        """Return the key columns of existing rows to check ``batch`` against.

        The result includes every batch key already stored. It may include other keys, and has all keys without an index.
        """
        unindexed_versions = self._unindexed()
        if unindexed_versions is None:
            return self._key_columns(self.read())
        matched_df = materialize(self._as_rows(self.keys.lookup(self._entries(batch))))
        return matched_df.unionByName(self._key_columns(self.scan(unindexed_versions)))

    def index_keys(self) -> None:
        """Update the index. A full scan is needed only for the initial build and after the table is replaced."""
        if self.is_empty():
            return
        unindexed_versions = self._unindexed()
        label = f"{_THROUGH}{self.latest().number}"
        if unindexed_versions is None:
            self.keys.replace(self._entries(self.read()).distinct(), label)
        elif unindexed_versions:
            self.keys.upsert(
                self._entries(self.scan(unindexed_versions)).distinct(), label
            )
        self.keys.tidy()

    @contextmanager
    def revise(self, label: str) -> Iterator[Version]:
        """Like ``commit``, but keeps the index valid. The new version must have the same keys as the current one."""
        with self.commit(label) as version:
            yield version
            files.write_text(self.spark, version.path(_SAME_KEYS), "")

    def tidy(self) -> None:
        """Run table maintenance, and index the appends once they are too many or too large to scan for every batch."""
        super().tidy()
        unindexed_versions = self._unindexed()
        if unindexed_versions is None:
            appends = islice(
                (version for version in self.history() if version.mode == APPEND), 2
            )
            needs_indexing = (
                len(list(appends)) == 2
                and estimated_bytes(self.read()) >= INDEXED_FROM_BYTES
            )
        else:
            needs_indexing = len(
                unindexed_versions
            ) > MAX_VERSIONS or not fits_broadcast(self.scan(unindexed_versions))
        if needs_indexing:
            self.index_keys()

    def _unindexed(self) -> list[Version] | None:
        """Return the appends not yet indexed, or None if the index is missing or was invalidated by a replace."""
        labels = (
            version.label
            for version in self.keys.history()
            if version.label.startswith(_THROUGH)
        )
        if (label := next(labels, None)) is None:
            return None
        last_indexed = int(label.removeprefix(_THROUGH))
        newer_versions = list(
            takewhile(lambda version: version.number > last_indexed, self.history())
        )
        if any(
            version.mode == REPLACE and not version.has(_SAME_KEYS)
            for version in newer_versions
        ):
            return None
        return [version for version in newer_versions if version.mode == APPEND]

    def _key_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys.schema.names)

    def _entries(self, df: DataFrame) -> DataFrame:
        return self._key_columns(df).dropna(subset=self.keys.key)

    def _as_rows(self, entries: DataFrame) -> DataFrame:
        return entries
