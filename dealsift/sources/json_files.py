"""I/O for raw records in JSON files of any size: arrays from scrapers, and JSON Lines written by this library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dealsift.functions import record_cuts
from dealsift.functions.documents import is_single_json_value
from dealsift.functions.numbers import zero_if_null
from dealsift.functions.text import case_when
from dealsift.scaling.sizing import hint_hash_join
from dealsift.scaling.skew import skew_join
from dealsift.schemas import RAW_FIELDS
from dealsift.sources import files
from dealsift.sources.record_files import CUT_OFF, RecordSyntax, scan_records
from dealsift.sources.scratch import materialize

OK = "ok"
SUFFIXES = (".json", ".jsonl", ".ndjson")
FILE_PATTERN = f"*{{{','.join(SUFFIXES)}}}"

_RUN_LINE_START = r'\A\{"run_id":(-?[0-9]+),"pos":([0-9]+),(?:"written_at":"([^"]+)",)?'
_RECORD_START = rf'(?s)\A\s*\{{.*?"(?:{"|".join(RAW_FIELDS)})"\s*:'


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines to a new directory, with explicit nulls and non-ASCII characters unescaped.

    One array per run would force each run into a single task. Lines that store their position can be written in parallel.
    """
    df.write.json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_json_lines``, failing on any line that does not match ``schema``."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_elements(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the elements of JSON files as ``file_name``, ``written_at``, ``status``, ``pos`` and ``content``.

    A file starting with ``[`` is parsed as one array, pretty-printed or not. In any other file, each value starts on a
    new line. A valid file has status ok and one row per element, with its 1-based position and JSON text. Invalid
    files are rejected entirely. Each yields one row with null position and content, and one of these statuses:

    * empty: contains nothing but whitespace;
    * malformed: is truncated or contains invalid JSON;
    * no_records: is an empty array;
    * not_array: is a single non-record value, such as a server error message;
    * record_too_large: see ``record_files.MAX_RECORD_BYTES``.
    """
    scan_result = scan_records(spark, paths, _JSON_SYNTAX, pathGlobFilter=FILE_PATTERN)
    records_df = scan_result.records.withColumn("text", make_valid_utf8("text"))
    since_epoch = unix_micros("modified_at") * expr("INTERVAL 1 MICROSECOND")
    status_df = scan_result.files.join(
        _aggregate_file_checks(records_df), "file_path", "left"
    ).select(
        "file_path",
        files.file_name_from_uri("file_path").alias("file_name"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("written_at"),
        _file_status().alias("status"),
        "first_number",
    )
    status_df = materialize(status_df)
    file_cols = ["file_name", "written_at", "status"]
    valid_files_df = hint_hash_join(status_df.filter(col("status") == OK))
    valid_records_df = skew_join(
        records_df.filter(_is_non_blank()),
        valid_files_df,
        ["file_path"],
        row_key=["number"],
    )
    position = col("number") - col("first_number") + 1
    elements_df = valid_records_df.select(
        *file_cols, position.alias("pos"), col("text").alias("content")
    )
    return elements_df.unionByName(
        status_df.filter(col("status") != OK).select(*file_cols),
        allowMissingColumns=True,
    )


def read_snapshot_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``read_elements`` with their snapshot's ``file_id``, as the snapshot jobs expect.

    Each file is one snapshot, identified by the hash of its name. Scrape job output is the exception: each run is one
    snapshot, even if it spans files. Its id is the ``run_id`` and its name is the scrape timestamp.
    """
    run_id, pos, written_at = (
        regexp_extract("content", _RUN_LINE_START, group) for group in (1, 2, 3)
    )
    elements_df = read_elements(spark, paths).withColumn(
        "run_id", run_id.try_cast("long")
    )
    has_run_id = isnotnull("run_id")
    return elements_df.select(
        coalesce("run_id", xxhash64("file_name")).alias("file_id"),
        when(has_run_id, written_at).otherwise(col("file_name")).alias("file_name"),
        coalesce(
            when(has_run_id, written_at.try_cast("timestamp_ntz")), "written_at"
        ).alias("written_at"),
        "status",
        when(has_run_id, pos.try_cast("long"))
        .otherwise(col("pos"))
        .cast("int")
        .alias("pos"),
        when(has_run_id, regexp_replace("content", _RUN_LINE_START, "{"))
        .otherwise(col("content"))
        .alias("content"),
    )


def _resolve_block_states(blocks: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Derive each block's initial parser state from the quote parity and depth changes of the preceding blocks."""
    quotes_before = col("quotes_before")
    blocks = blocks.withColumn(
        "quotes_before", zero_if_null(F.sum("summary.quotes").over(earlier))
    )
    blocks = blocks.withColumn("reading", col("summary.readings")[quotes_before % 2])
    file_window = earlier.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(
        (quotes_before % 2 == 1).alias("in_string"),
        zero_if_null(F.sum("reading.depth_change").over(earlier)).alias("depth"),
        first("summary.first_byte", ignorenulls=True)
        .over(file_window)
        .eqNullSafe(ord("["))
        .alias("is_array"),
    )
    min_depth_stats = when(col("state.is_array"), col("reading.as_array")).otherwise(
        col("reading.as_lines")
    )
    min_depth = col("state.depth") + min_depth_stats["level"]
    ends_in_string = (quotes_before + col("summary.quotes")) % 2 == 1
    ends_nested = (
        col("state.depth") + col("reading.depth_change") + col("overhang") != 0
    )
    return blocks.withColumn("state", state).withColumns(
        {
            "cuts": when(min_depth == 0, min_depth_stats["cuts"]).otherwise(0),
            "is_unbalanced": (min_depth < 0)
            | col("is_last") & (ends_in_string | ends_nested),
        }
    )


_JSON_SYNTAX = RecordSyntax(
    "}",
    record_cuts.summarize_json,
    record_cuts.JSON_SUMMARY,
    _resolve_block_states,
    record_cuts.json_cuts,
)


def _is_non_blank() -> Column:
    return col("text").rlike(r"[^ \t\r\n]")


def _aggregate_file_checks(records_df: DataFrame) -> DataFrame:
    """Aggregate records into the per-file metrics used to validate each file."""
    delimiter = col("end")
    is_non_blank = col("filled")
    in_array = coalesce(delimiter.isin(",", "]"), lit(False))
    return (
        records_df.withColumn("filled", _is_non_blank())
        .groupBy("file_path")
        .agg(
            count_if(delimiter == "[").alias("arrays"),
            count_if(delimiter == "]").alias("closed"),
            count_if(in_array).alias("slots"),
            count_if(is_non_blank).alias("values"),
            count_if(is_non_blank & ~in_array).alias("outside"),
            count_if(is_non_blank & ~is_single_json_value(col("text"))).alias(
                "invalid"
            ),
            count_if((col("number") < 2) & col("text").rlike(_RECORD_START)).alias(
                "leading_records"
            ),
            F.min(when(is_non_blank, col("number"))).alias("first_number"),
        )
    )


def _file_status() -> Column:
    array_count = col("arrays")
    slot_count = col("slots")
    value_count = col("values")
    is_single_array = (array_count == 1) & (col("closed") == 1) & (col("outside") == 0)
    cases = [
        (col("fault") == CUT_OFF, "malformed"),
        (isnotnull("fault"), col("fault")),
        (col("invalid") > 0, "malformed"),
        (is_single_array & (slot_count == value_count), OK),
        (is_single_array & (slot_count == 1), "no_records"),
        (array_count > 0, "malformed"),
        (zero_if_null(value_count) == 0, "empty"),
        ((value_count == 1) & (col("leading_records") == 0), "not_array"),
    ]
    return case_when(cases, OK)
