"""Ingests external files: bulk dumps of raw records and lead CSV files. Invalid files are quarantined individually."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    size,
)

from dealsift.functions import documents
from dealsift.operators.loading import coerce_leads
from dealsift.scaling.barriers import filter_without_pushdown
from dealsift.schemas import LEAD_FIELDS, RAW_FIELDS
from dealsift.sources.csv_files import read_by_header
from dealsift.sources.json_files import OK, read_elements
from dealsift.sources.scratch import temporary_results
from dealsift.sources.versions import QUARANTINE, REPORT, ROWS, Version, VersionedFolder

# Maps optional numeric dump fields to column names. They hold a record's id or its position in a scraped run.
OPTIONAL_NUMBERS = {"record_id": "record_id", "run_id": "run_id", "pos": "run_pos"}
AUDIT_METRICS = ("records", "filled", "characters", "longest")


def import_raw_dumps(path: str, output: VersionedFolder) -> Version:
    """Import a folder of JSON array and JSON Lines files of any size into one table. A rerun overwrites it.

    Each record has its ``file_name``, its ``pos`` in that file, the ``OPTIONAL_NUMBERS`` and the raw fields. Non-object
    elements count towards ``pos`` but produce no record. A file with no records is quarantined with its ``status``:
    either the error status from ``read_elements`` or ``no_records``.
    """
    with temporary_results(), output.commit() as version:
        elements = read_elements(output.spark, path)
        parsed = elements.withColumn(
            "document", documents.parse_document(F.col("content"))
        )
        text_cols = documents.field_texts("document", list(OPTIONAL_NUMBERS))
        numeric_cols = [
            col.try_cast("long").alias(name)
            for col, name in zip(text_cols, OPTIONAL_NUMBERS.values())
        ]
        objects = filter_without_pushdown(parsed, isnotnull("document"))
        records = objects.select(
            "file_name",
            "pos",
            *numeric_cols,
            *documents.field_texts("document", RAW_FIELDS)
        )

        object_counts = elements.groupBy("file_name", "status").agg(
            count_if(F.col("content").rlike(r"\A\s*\{")).alias("n")
        )
        invalid_files = (
            object_counts.filter(F.col("n") == 0)
            .drop("n")
            .replace(OK, "no_records", "status")
        )
        version.write_all({ROWS: records, QUARANTINE: invalid_files})
    return version


def read_import_results(version: Version) -> DataFrame:
    """Read the records committed by ``import_raw_dumps``, plus one row with ``pos`` 0 per quarantined file."""
    records = version.read(ROWS).withColumn("status", lit(OK))
    results = records.unionByName(
        version.read(QUARANTINE).withColumn("pos", lit(0)), allowMissingColumns=True
    )
    return results.select("file_name", "pos", "status", "record_id", *RAW_FIELDS)


def import_lead_csv(
    path: str, output: VersionedFolder, run_time: datetime
) -> DataFrame:
    """Import lead CSV files with arbitrary headers into one typed table, and quarantine unreadable files.

    Each line produces one row, cast by ``coerce_leads``. It includes ``line_id`` if the file has that column, and
    ``absent_columns``, the number of lead columns missing from the file.
    """
    with temporary_results(), output.commit() as version:
        folder = read_by_header(output.spark, path, ["line_id", *LEAD_FIELDS])
        absent_columns = size(array_remove("absent", "line_id")).alias("absent_columns")
        typed = coerce_leads(folder.lines, run_time).withColumn(
            "line_id", F.col("line_id").try_cast("long")
        )
        parts = {
            ROWS: typed.select("line_id", *LEAD_FIELDS, absent_columns),
            QUARANTINE: folder.unreadable,
        }
        return version.write_all(parts)[0]


def audit_lead_csv(path: str, output: VersionedFolder) -> DataFrame:
    """Commit a column profile of lead CSV files, parsed as in ``import_lead_csv``, and quarantine unreadable files.

    The report has one row per ``file_path`` and lead column, with the file's ``status``, its row count (``records``),
    the non-empty value count (``filled``), and the total and maximum value lengths (``characters`` and ``longest``).
    All four metrics are 0 for an unreadable file.
    """
    with temporary_results(), output.commit() as version:
        folder = read_by_header(output.spark, path, LEAD_FIELDS)
        lengths = folder.lines.select(
            "file_path", *[length(name).alias(name) for name in LEAD_FIELDS]
        )
        unpivoted = lengths.unpivot(
            "file_path", list(LEAD_FIELDS), "column_name", "length"
        )
        agg_exprs = (
            count("*"),
            count_if(F.col("length") > 0),
            F.sum("length"),
            F.max("length").cast("long"),
        )
        metrics = unpivoted.groupBy("file_path", "column_name").agg(
            *[expr.alias(name) for expr, name in zip(agg_exprs, AUDIT_METRICS)]
        )
        file_columns = folder.files.select(
            "file_path", explode(lit(list(LEAD_FIELDS))).alias("column_name"), "status"
        )
        report = file_columns.join(
            metrics, ["file_path", "column_name"], "left"
        ).fillna(0, AUDIT_METRICS)
        return version.write_all({REPORT: report, QUARANTINE: folder.unreadable})[0]
