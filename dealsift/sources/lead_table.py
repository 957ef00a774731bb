"""The insert-only lead table, with a single index for both ids and URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    substr,
    when,
)

from dealsift import schemas
from dealsift.functions.leads import storage_order
from dealsift.sources.indexed_table import IndexedTable

KEY_COLUMNS = ("id", "article_url")
# Id entries also store the lead's URL, to distinguish a redelivered lead from an id collision.
INDEX_ENTRY_SCHEMA = schemas.columns(key=schemas.TEXT, url_of_id=schemas.TEXT)

_ID, _URL = "id ", "url "


class LeadTable(IndexedTable):
    """A table of leads with unique ids.

    ``keys_taken`` returns ``(id, article_url)`` rows: every batch id that already exists, with its stored URL, and
    every batch URL that already exists, possibly with a null id.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.LEAD, INDEX_ENTRY_SCHEMA, storage_order)

    def urls_taken(self, records_df: DataFrame) -> DataFrame:
        """Like ``keys_taken``, for records that have an ``article_url`` but no id yet."""
        batch_df = records_df.select(
            lit(None).cast("string").alias("id"), "article_url"
        )
        return self.keys_taken(batch_df).select("article_url")

    def _key_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*KEY_COLUMNS)

    def _entries(self, df: DataFrame) -> DataFrame:
        keys = array(concat(lit(_ID), "id"), concat(lit(_URL), "article_url"))
        keys_df = df.select(explode(keys).alias("key"), "article_url").filter(
            isnotnull("key")
        )
        return keys_df.select(
            "key",
            when(col("key").startswith(_ID), col("article_url")).alias("url_of_id"),
        )

    def _as_rows(self, entries: DataFrame) -> DataFrame:
        key = col("key")
        lead_id, url = (
            when(key.startswith(prefix), substr(key, lit(len(prefix) + 1)))
            for prefix in (_ID, _URL)
        )
        return entries.select(lead_id, coalesce(url, "url_of_id")).toDF(*KEY_COLUMNS)
