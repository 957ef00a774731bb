"""The raw archive: one schemaless JSON document per article URL, merged field by field.

Incoming *records* are the rows returned by ``extract_snapshot_documents``. They are applied in order of ``written_at``,
file name (if any), ``file_id`` and ``pos``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from dealsift.functions import documents
from dealsift.functions.dates import timestamp_ntz_literal
from dealsift.functions.text import case_when, null_if_empty
from dealsift.scaling.barriers import filter_without_pushdown, method_break
from dealsift.scaling.ordering import with_previous
from dealsift.scaling.sizing import repartition_small_scan
from dealsift.scaling.skew import first_per_key
from dealsift.schemas import FIELD_ORIGIN, RAW_FIELDS
from dealsift.sources.scratch import materialize

RECORD_ORDER = tuple(FIELD_ORIGIN.names)
FIELD_VERSION_COLUMNS = ("article_url", "field", "value", "is_string", "origin")
# The archive stores this timestamp in its own column, so a document field of the same name is never stored.
RESERVED_FIELD = "loaded_at"

# Raw fields that reach the lead table unchanged, as change flag -> (raw field, lead column).
COMPARED_FIELDS = {
    "name_changed": ("startup_name", "startup_name"),
    "amount_changed": ("funding_amount", "funding_amount_raw"),
    "round_changed": ("funding_round", "funding_round"),
}


def filter_archivable_records(records: DataFrame) -> DataFrame:
    """Add ``article_url`` and keep only the records where it is a non-empty string."""
    with_url = records.withColumn(
        "article_url", documents.document_url(col("document"))
    )
    return filter_without_pushdown(with_url, isnotnull("article_url"))


def explode_archive_fields(archive: DataFrame) -> DataFrame:
    """Return one row per document and ``field``, with its ``value`` as a string and its ``origin`` record, if known."""
    fields = _fields(archive, documents.parse_document(col("doc"))).drop("doc")
    origin = (
        col("origins")[col("field")]
        if "origins" in archive.columns
        else lit(None).cast(FIELD_ORIGIN)
    )
    return fields.withColumn("origin", origin).drop("origins")


def archive_to_records(
    archive: DataFrame, field_names: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Convert documents to raw records, taking ``article_url`` and ``loaded_at`` from the archive's own columns."""
    parsed = repartition_small_scan(archive, "article_url").withColumn(
        "document", documents.parse_document(col("doc"))
    )
    fields = documents.field_texts(
        "document", [name for name in field_names if name != "article_url"]
    )
    return method_break(parsed.select("article_url", "loaded_at", *fields))


def merge_documents(
    existing: DataFrame, updates: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Upsert the archivable records in ``updates`` into their ``existing`` documents and return the merged documents.

    Each field is last-write-wins: an explicit null overwrites, an absent field keeps its value, and a nested
    value is replaced whole. With a ``run_time``, updates take precedence over the archive and it becomes the new
    ``loaded_at``. Without one, updates and archived fields are ordered by their own timestamps, so the result
    does not depend on merge order, and ``loaded_at`` is the latest record's timestamp.

    The latest value of each field is selected by aggregation, so a URL with many records does not cause skew.
    """
    stored = explode_archive_fields(existing).select(
        *FIELD_VERSION_COLUMNS, lit(False).alias("on_top")
    )
    incoming = _explode_record_fields(updates).withColumn(
        "on_top", lit(run_time is not None)
    )
    latest_version = F.max(struct("on_top", "origin", "value", "is_string")).alias(
        "last"
    )
    latest_fields = (
        stored.unionByName(incoming).groupBy("article_url", "field").agg(latest_version)
    )

    member = documents.json_member(
        col("field"), col("last.value"), col("last.is_string")
    )
    members = sort_array(collect_list(member))
    known_origin = when(isnotnull("last.origin"), struct("field", "last.origin"))
    return latest_fields.groupBy("article_url").agg(
        concat(lit("{"), array_join(members, ","), lit("}")).alias("doc"),
        (
            timestamp_ntz_literal(run_time)
            if run_time
            else F.max("last.origin.written_at")
        ).alias("loaded_at"),
        map_from_entries(collect_list(known_origin)).alias("origins"),
    )


def build_change_history(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Return the old and new value of every field that a record would change. Merging discards this history."""
    incoming = materialize(_explode_record_fields(filter_archivable_records(records)))
    existing = archive.join(
        incoming.select("article_url").distinct(), "article_url", "left_semi"
    )
    versions = incoming.unionByName(
        explode_archive_fields(existing).select(*incoming.columns)
    )
    versions = versions.select("article_url", "field", "origin.*", "value")
    lagged = with_previous(
        versions, ["article_url", "field"], RECORD_ORDER, "value", "previous"
    )
    changed = lagged.filter(
        isnotnull("previous") & ~col("previous.value").eqNullSafe(col("value"))
    )
    values = col("previous.value").alias("old_value"), col("value").alias("new_value")
    return changed.select(
        "article_url", "field", "file_id", "pos", "written_at", *values
    )


def profile_fields(archive: DataFrame) -> DataFrame:
    """Profile each field name and JSON type: document counts, first and last load time, and whether it is expected."""
    entries = explode(documents.parse_document(col("doc"))).alias("field", "entry")
    fields = repartition_small_scan(archive, "article_url").select("loaded_at", entries)
    return fields.groupBy(
        "field", documents.value_type(col("entry")).alias("json_type")
    ).agg(
        count("*").alias("documents"),
        (count("*") / archive.agg(count("*")).scalar()).alias("share"),
        count_if(documents.value_text(col("entry")) == "").alias("empty_strings"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        col("field").isin(*RAW_FIELDS).alias("is_expected"),
    )


def reconcile(leads: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare leads with the archive, labeling each URL as lead_only, archive_only, changed or same."""
    fields, lead_columns = zip(*COMPARED_FIELDS.values())
    leads_with_url = leads.filter(isnotnull("article_url")).select(
        "article_url", "id", struct(*lead_columns).alias("lead")
    )
    archived = archive_to_records(archive, fields).select(
        "article_url", struct(*fields).alias("raw")
    )
    joined = first_per_key(leads_with_url, ["article_url"], ["id"]).join(
        archived, "article_url", "full"
    )

    def has_changed(field: str, column: str) -> Column:
        raw_value = null_if_empty(col("raw")[field])
        return when(
            isnotnull("id") & isnotnull("raw"),
            raw_value.isNotNull() & ~raw_value.eqNullSafe(col("lead")[column]),
        )

    compared = joined.withColumns(
        {flag: has_changed(*pair) for flag, pair in COMPARED_FIELDS.items()}
    )
    cases = [
        (isnull("raw"), "lead_only"),
        (isnull("id"), "archive_only"),
        (greatest(*COMPARED_FIELDS), "changed"),
    ]
    status = case_when(cases, "same").alias("status")
    return compared.select(
        "article_url", col("id").alias("lead_id"), status, *COMPARED_FIELDS
    )


def _fields(df: DataFrame, document: Column) -> DataFrame:
    entries = df.select("*", explode(document).alias("field", "entry")).filter(
        col("field") != RESERVED_FIELD
    )
    entry = col("entry")
    value_columns = {
        "value": documents.value_text(entry),
        "is_string": documents.is_string(entry),
    }
    return entries.withColumns(value_columns).drop("entry")


def _explode_record_fields(records: DataFrame) -> DataFrame:
    return _fields(
        records.withColumn("origin", struct(*RECORD_ORDER)), col("document")
    ).select(*FIELD_VERSION_COLUMNS)
