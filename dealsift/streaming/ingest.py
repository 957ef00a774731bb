"""Streaming ingestion into the lead table, the archive and the new articles table.

URLs must be deduplicated indefinitely, so no watermark could bound Spark's built-in deduplication state.
The target tables serve as the state instead: each step of incoming rows is checked against them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dealsift import schemas
from dealsift.functions.dates import truncate_to_second
from dealsift.operators import snapshots
from dealsift.operators.archive import filter_archivable_records, merge_documents
from dealsift.operators.cards import PAGE_COLUMNS, filter_served_pages, split_cards
from dealsift.operators.extraction import extract_records
from dealsift.operators.loading import filter_accepted_batches
from dealsift.plans.clean import clean_files
from dealsift.plans.load import append_batches
from dealsift.plans.score import load_model
from dealsift.scaling.barriers import filter_without_pushdown
from dealsift.scaling.skew import first_per_key, anti_join_table
from dealsift.sources.indexed_table import IndexedTable
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.scratch import materialize, temporary_results
from dealsift.sources.stores import Store
from dealsift.sources.versions import QUARANTINE, VIOLATIONS, KeyedTable
from dealsift.streaming.arrivals import FileSource, SnapshotSource

ARTICLE_SCHEMA = schemas.combine(
    schemas.columns(
        fetch_id=schemas.LONG, card_pos=schemas.INT, fetched_at=schemas.TIMESTAMP
    ),
    schemas.RAW_RECORD,
)

# Sort keys that decide which lead came first: file id or, for a snapshot directory, scrape time and file name.
FILE_ID_ORDER = ("file_id", "pos")
FILE_TIME_ORDER = ("scraped_at", "file_name", "file_id", "pos")
# A re-scraped run keeps its id but is a separate snapshot, so the key includes the scrape time.
SNAPSHOT_SCHEMA = schemas.columns(file_id=schemas.LONG, scraped_at=schemas.TIMESTAMP)


def ingest_leads(
    source: FileSource, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming snapshot files, score them with the saved model, insert new leads and update the archive.

    A file containing a value over the length limit is excluded from both tables. Raises ``ModelError`` if no
    usable model exists.
    """
    scorer = load_model(store.models)
    sort_columns = (
        FILE_TIME_ORDER if isinstance(source, SnapshotSource) else FILE_ID_ORDER
    )

    @temporary_results()
    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        if store.archive.find(label):
            return
        elements_df = materialize(snapshots.split_snapshots(batch_df))
        version = store.leads.find(label)
        if version is None:
            scored_df = materialize(
                scorer.score(clean_files(elements_df)).select(
                    *schemas.FILE_LEAD.names, "file_name"
                )
            )
            version = append_batches(
                scored_df, store.leads, SNAPSHOT_SCHEMA.names, sort_columns, label
            )
        timestamped_df = elements_df.withColumn(
            "scraped_at", truncate_to_second(col("written_at"))
        )
        accepted_df = filter_accepted_batches(
            timestamped_df,
            version.read(VIOLATIONS, SNAPSHOT_SCHEMA),
            SNAPSHOT_SCHEMA.names,
            ["pos"],
        )
        _merge_elements(accepted_df, store.archive, label)

    return source.start(ingest_batch, checkpoint, interval)


def upsert_archive(
    source: FileSource,
    archive: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming snapshot files into the archive. Late files fill in missing data but never overwrite newer data."""

    @temporary_results()
    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not archive.find(label):
            _merge_elements(
                materialize(snapshots.split_snapshots(batch_df)), archive, label
            )

    return source.start(upsert_batch, checkpoint, interval)


def article_table(spark: SparkSession, root: str) -> IndexedTable:
    """Return the target table for ``append_new_articles``, indexed by URL."""
    return IndexedTable(spark, root, ARTICLE_SCHEMA, schemas.texts("article_url"))


def append_new_articles(
    source: FileSource,
    leads: LeadTable,
    articles: IndexedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract articles from incoming pages and append the first record for each URL not yet in either table.

    Each step reads the current state of the lead table. URLs are checked by index lookup if a table has an index,
    and by a full scan otherwise.
    """

    @temporary_results()
    def append_batch(batch_df: DataFrame, label: str) -> None:
        if not articles.find(label):
            records_df = extract_records(
                split_cards(
                    filter_served_pages(batch_df), [*PAGE_COLUMNS, "fetched_at"]
                )
            )
            with_url_df = filter_without_pushdown(
                records_df, col("article_url") != col("base_url")
            ).select(*ARTICLE_SCHEMA.names)
            deduped_df = materialize(
                first_per_key(with_url_df, ["article_url"], ["fetch_id", "card_pos"])
            )
            existing_urls_df = leads.urls_taken(deduped_df).unionByName(
                articles.keys_taken(deduped_df)
            )
            articles.append(
                anti_join_table(deduped_df, existing_urls_df, "article_url"), label
            )

    return source.start(append_batch, checkpoint, interval)


def _merge_elements(elements_df: DataFrame, archive: KeyedTable, label: str) -> None:
    accepted_df = filter_archivable_records(
        snapshots.extract_snapshot_documents(elements_df)
    )
    updates_df = merge_documents(archive.lookup(accepted_df), accepted_df)
    archive.upsert(
        updates_df, label, **{QUARANTINE: snapshots.find_unreadable_files(elements_df)}
    )
