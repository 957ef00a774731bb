"""Validation and order-preserving parsing of raw JSON snapshot files, each an array of records.

Input is either a table with one whole file per row, or a directory already split into elements by
``read_snapshot_files``. Only the latter has a ``file_name``, which breaks ties between equal timestamps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from dealsift.functions import documents
from dealsift.functions.text import case_when
from dealsift.scaling.barriers import filter_without_pushdown, method_break
from dealsift.scaling.sizing import repartition_small_scan
from dealsift.schemas import RAW_FIELDS
from dealsift.sources.json_files import OK

POSITION_COLUMNS = ("file_id", "file_name", "written_at", "pos")


def split_snapshots(files: DataFrame) -> DataFrame:
    """Parse each file once into the ``elements`` DataFrame used by the other functions in this module.

    A valid file has ``status`` ok and yields one row per array element, with its 1-based ``pos`` and, if it
    is an object, its ``document``. An invalid file yields one row with the reason as ``status``: missing, empty,
    malformed, not_array or no_records. For table input, that row also includes the file's ``content``.
    """
    if "status" in files.columns:
        parsed = {
            "content": lit(None).cast("string"),
            "document": documents.parse_document(col("content")),
        }
        return files.select(
            *POSITION_COLUMNS,
            "status",
            *[value.alias(name) for name, value in parsed.items()]
        )
    content = col("content")
    array = col("_array")
    is_valid = col("status") == OK
    status_cases = [
        (array_size(array) > 0, OK),
        (array.isNotNull(), "no_records"),
        (content.isNull(), "missing"),
        (~content.rlike(r"[^ \t\r\n]"), "empty"),
        (documents.is_single_json_value(content), "not_array"),
    ]
    element = posexplode_outer(array).alias("index", "value")
    return (
        repartition_small_scan(files, "file_id")
        .withColumns({"file_name": lit(None).cast("string"), "pos": lit(1)})
        .withColumn("_array", documents.parse_array_with_sentinel(content))
        .withColumn("_array", documents.get_validated_elements(array, content))
        .withColumn("status", case_when(status_cases, "malformed"))
        .select(
            *POSITION_COLUMNS,
            "status",
            when(~is_valid, content).alias("content"),
            element
        )
        .withColumns(
            {
                "pos": col("pos") + col("index"),
                "document": documents.as_document(col("value")),
            }
        )
        .drop("index", "value")
    )


def build_file_report(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each file's status, any ``extra_columns``, and its counts of elements, objects and objects with a URL."""
    return elements.groupBy("file_id", "status", *extra_columns).agg(
        count("pos").alias("elements"),
        count("document").alias("objects"),
        count(documents.document_url(col("document"))).alias("with_url"),
    )


def find_unreadable_files(elements: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their failure reason, content and file name, if any."""
    return elements.filter(col("status") != OK).select(
        "file_id", "written_at", "status", "content", "file_name"
    )


def extract_snapshot_documents(elements: DataFrame) -> DataFrame:
    """Return the JSON objects with all of their fields, in the format that the archive expects."""
    return filter_without_pushdown(elements, isnotnull("document")).select(
        *POSITION_COLUMNS, "document"
    )


def extract_snapshot_records(elements: DataFrame) -> DataFrame:
    """Convert objects to raw records: missing fields become null, extra ones are dropped and non-strings become JSON."""
    return method_break(
        extract_snapshot_documents(elements).select(
            *POSITION_COLUMNS, *documents.field_texts("document", RAW_FIELDS)
        )
    )
