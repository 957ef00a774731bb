"""Streaming aggregations that maintain small summary tables: announcements, dashboard totals and crawl health.

Late data is always counted, so there are no watermarks and state is never evicted. Partial aggregation runs
before the shuffle, so skew toward one site, sector or announcement adds no cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealsift import schemas
from dealsift.operators.cleaning import ANNOUNCEMENT_KEY, clean_announcement_keys
from dealsift.operators.crawls import hourly_health
from dealsift.operators.dashboard import running_totals
from dealsift.session import ROCKSDB_STATE_SETTINGS, session_settings
from dealsift.sources.tables import empty_table
from dealsift.sources.versions import KeyedTable
from dealsift.streaming.runner import upsert_streaming_aggregate


@dataclass(frozen=True)
class Monitor:
    """An aggregation over a stream with ``input_schema`` that produces one row per ``key``."""

    input_schema: StructType
    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def table(self, spark: SparkSession, root: str) -> KeyedTable:
        """Return the result table at ``root``. It can be read while the stream is running."""
        return KeyedTable(
            spark,
            root,
            self.aggregate(empty_table(spark, self.input_schema)).schema,
            self.key,
        )

    def start(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with the RocksDB state store, regardless of the session's configuration."""
        with session_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return upsert_streaming_aggregate(
                self.aggregate(stream_df), table, checkpoint, interval
            )


def announcement_sightings(raw: DataFrame) -> DataFrame:
    """Return each announcement's first record, record count and first/last seen times, ignoring duplicate rows."""
    records_df = raw.select("record_id", "scraped_at", "article_url", *ANNOUNCEMENT_KEY)
    deduped_df = clean_announcement_keys(
        records_df, col("scraped_at").cast("date")
    ).dropDuplicates(["record_id"])
    return deduped_df.groupBy(*ANNOUNCEMENT_KEY).agg(
        F.min("record_id").alias("first_record_id"),
        min_by("article_url", "record_id").alias("article_url"),
        count("*").alias("sightings"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )


ANNOUNCEMENTS = Monitor(schemas.RAW_RECORDS, announcement_sightings, ANNOUNCEMENT_KEY)
DASHBOARD_TOTALS = Monitor(schemas.LEAD, running_totals, ("dimension", "label"))
CRAWL_HEALTH = Monitor(schemas.FETCHED_PAGES, hourly_health, ("source", "hour_start"))
