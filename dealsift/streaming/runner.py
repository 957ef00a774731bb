"""Helpers for starting streaming queries with exactly-once micro-batch commits.

Spark's checkpoint fixes the contents of each micro-batch and replays the last one on restart. Each commit is
labelled with the query id and batch id, so a replayed batch can detect that it has already been committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealsift.sources.versions import KeyedTable

LABEL_PREFIX = "stream-"


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(batch_df, label)`` for each micro-batch.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes all
    available data and terminates, which suits scheduled jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{LABEL_PREFIX}{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def parse_batch_number(label: str) -> int:
    """Extract the micro-batch id from a label generated by ``start_stream``."""
    return int(label.rpartition("-")[2])


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, upserting only the groups updated by each micro-batch into ``table``."""

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        if table.find(label):
            # Already committed, but the batch must still be evaluated to advance the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, label)

    return start_stream(aggregate_df, upsert_batch, checkpoint, interval, "update")
