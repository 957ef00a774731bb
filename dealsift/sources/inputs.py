"""Path-based readers for job inputs. Where two formats are supported, the file extension determines which is used."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_micros, xxhash64

from dealsift import schemas
from dealsift.functions.leads import cast_lead_columns
from dealsift.scaling.ordering import with_position
from dealsift.sources import csv_files, files, json_files
from dealsift.sources.tables import conform_schema
from dealsift.sources.versions import QUARANTINE, VersionedFolder

FILE_STAMP = "file_stamp"

log = logging.getLogger(__name__)


def fetched_pages(spark: SparkSession, path: str, stamped: bool = False) -> DataFrame:
    """Read the fetch log. If ``stamped``, add the source file's path, size and modification time as ``FILE_STAMP``."""
    pages_df = spark.read.schema(schemas.FETCHED_PAGES).parquet(path)
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        unix_micros("_metadata.file_modification_time"),
    )
    return (
        pages_df.withColumn(FILE_STAMP, concat_ws(" ", *metadata_cols))
        if stamped
        else pages_df
    )


def search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_REQUESTS).parquet(path)


def raw_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_RECORDS).parquet(path)


def news_sites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.NEWS_SITES).parquet(path)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots from JSON files (arrays, JSON Lines or scrape job output) or from a Parquet table."""
    if files.has_suffix(spark, path, json_files.SUFFIXES):
        return json_files.read_snapshot_files(spark, path)
    return spark.read.schema(schemas.RAW_FILES).parquet(path)


def read_typed_leads(
    spark: SparkSession, path: str, run_time: datetime, quarantine: VersionedFolder
) -> DataFrame:
    """Read leads from Parquet, or from CSV with the loader's casts. Unreadable files are listed in ``quarantine``."""
    if files.has_suffix(spark, path, ".csv"):
        return (
            _read_csv_lines(spark, path, quarantine)
            .withColumns(cast_lead_columns(run_time))
            .select(*schemas.LEAD_FIELDS)
        )
    return spark.read.schema(schemas.LEAD).parquet(path)


def read_staged_lines(
    spark: SparkSession, path: str, quarantine: VersionedFolder
) -> DataFrame:
    """Read staged lines from a Parquet table or ``*.csv`` files. Unreadable files are listed in ``quarantine``.

    Each CSV file is one load. Values remain strings, and lines are numbered by file modification time, then file path.
    """
    if not files.has_suffix(spark, path, ".csv"):
        return spark.read.schema(schemas.STAGED_LEADS).parquet(path)
    lines_df = _read_csv_lines(spark, path, quarantine).withColumn(
        "load_id", xxhash64("file_path")
    )
    numbered_df = with_position(
        lines_df, [], ["modified_at", "file_path", "place"], "line_id"
    )
    return conform_schema(numbered_df, schemas.STAGED_LEADS)


def _read_csv_lines(
    spark: SparkSession, path: str, quarantine: VersionedFolder
) -> DataFrame:
    csv_result = csv_files.read_by_header(spark, path, schemas.LEAD_FIELDS)
    if unreadable_count := csv_result.unreadable.count():
        with quarantine.commit("unreadable-csv") as version:
            version.write(QUARANTINE, csv_result.unreadable)
        log.warning(
            "%d files cannot be read; they are listed in %s",
            unreadable_count,
            version.path(QUARANTINE),
        )
    return csv_result.lines
