"""CSV I/O that round-trips quotes, backslashes, line breaks, surrounding whitespace, and null versus ''."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    every,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from dealsift.functions import record_cuts
from dealsift.functions.numbers import zero_if_null
from dealsift.functions.text import case_when, null_if_empty
from dealsift.scaling.barriers import method_break
from dealsift.scaling.skew import skew_join
from dealsift.sources.record_files import RecordSyntax, scan_records
from dealsift.sources.scratch import materialize

OK = "ok"
# Spark's built-in reader cannot split multiline CSV files, so this caps how much one task has to read.
MAX_ROWS_PER_FILE = 500_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_IN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G((?:"{_IN_QUOTES}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({_IN_QUOTES})"(.*)'


class CsvFolder(NamedTuple):
    """Parsed ``lines`` from the readable files, and all ``files`` with their ``file_path`` and ``status``.

    Each line has its ``file_path``, the file's ``modified_at``, an increasing position within the file (``place``),
    the requested columns, and the names of any requested columns missing from its file (``absent``).
    """

    lines: DataFrame
    files: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.files.filter(col("status") != OK)


def write_csv(
    df: DataFrame, path: str, quote_all: bool = False, mode: str = "error"
) -> None:
    """Write CSV files with headers, by default to a new directory. Sort order is preserved across files."""
    # Casting gives the 'yyyy-mm-dd hh:mm:ss' format the loader expects, with fractional seconds only when present.
    timestamp_cols = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_cols).write.options(
        **_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.csv(path, mode, quoteAll=quote_all, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on any header or value that does not match ``schema``."""
    # With a Unicode noncharacter as the null marker, only an unquoted empty field is null and "" stays ''.
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, nullValue=chr(0xFDD0)
    )
    return reader.schema(schema).csv(path, lineSep="\n", mode="FAILFAST")


def read_by_header(spark: SparkSession, path: str, columns: Sequence[str]) -> CsvFolder:
    """Read ``columns`` as strings from CSV files of any size and width, whose headers may all differ.

    Column names must match exactly. Missing columns are null, unknown or unnamed columns are dropped, and duplicate
    names resolve to the first occurrence. Records end with CR, LF or CRLF, and empty lines are skipped.

    A quote opens a quoted value only at the start of a field. Within it, a doubled quote is an escaped quote and a
    lone one closes the value. All other quotes and all backslashes are literal. An unquoted empty field is null.

    An unreadable file gets the first status that applies: cut_off (it ends inside a quoted value), record_too_large,
    not_utf8, empty, no_known_columns, or too_many_fields (a record has a value past the last header column).
    """
    scanned = scan_records(spark, path, _CSV)
    records = scanned.records.filter(col("text") != "").withColumnRenamed(
        "number", "place"
    )
    headers = materialize(_parse_headers(scanned.files, records, columns))

    readable = headers.filter(col("status") == OK)
    lines = skew_join(records, readable, ["file_path"], row_key=["place"]).filter(
        col("place") > col("header_place")
    )
    lines = method_break(lines.withColumn("fields", _fields(col("text"))))
    lines = method_break(
        lines.withColumn(
            "values",
            transform("places", lambda pos: _parse_field(get("fields", pos - 1))),
        )
    )
    value_cols = [
        col("values")[index].alias(name) for index, name in enumerate(columns)
    ]
    parsed_lines = lines.select(
        "file_path", "modified_at", "place", *value_cols, "absent"
    )
    return CsvFolder(parsed_lines, headers.select("file_path", "status"))


def _parse_headers(
    files: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each file's ``status`` and the 1-based header positions (``places``) of ``columns``, or 0 if missing."""
    is_utf8 = is_valid_utf8("text")
    file_stats = records.groupBy("file_path").agg(
        F.min("place").alias("header_place"),
        every(is_utf8).alias("is_utf8"),
        F.max(when(is_utf8, size(_fields(rtrim("text", lit(",")))))).alias("widest"),
    )
    file_stats = materialize(files.join(file_stats, "file_path", "left"))
    header_rows = records.select(
        "file_path", col("place").alias("header_place"), "text"
    )
    header_rows = header_rows.join(
        file_stats.select("file_path", "header_place"), ["file_path", "header_place"]
    )
    headers = header_rows.select(
        "file_path", transform(_fields(col("text")), _parse_field).alias("header")
    )
    file_info = file_stats.join(headers, "file_path", "left")
    file_info = file_info.withColumn(
        "places", array(*[array_position("header", c).cast("int") for c in columns])
    )
    error_cases = [
        (isnotnull("fault"), col("fault")),
        (~col("is_utf8"), "not_utf8"),
        (isnull("header"), "empty"),
        (array_max("places") == 0, "no_known_columns"),
        (col("widest") > size("header"), "too_many_fields"),
    ]
    missing_columns = F.filter(
        lit(list(columns)), lambda _, index: col("places")[index] == 0
    ).alias("absent")
    status = case_when(error_cases, OK).alias("status")
    return file_info.select(
        "file_path", "modified_at", "header_place", "places", missing_columns, status
    )


def _fields(record: Column) -> Column:
    """Split a record into raw fields, leaving quotes intact."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)


def _parse_field(field: Column) -> Column:
    quoted, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(null_if_empty(field))


def _resolve_quote_state(blocks: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Determine whether each block starts inside quotes. Each preceding block sets, preserves or toggles that state."""
    from_unquoted, from_quoted = (
        col("summary.readings")[start]["ends_quoted"] for start in range(2)
    )
    flips = col("flips_before")
    blocks = blocks.withColumn(
        "flips_before", zero_if_null(F.sum(from_unquoted.cast("int")).over(earlier))
    )
    flips_before_reset = zero_if_null(
        F.max(when(from_unquoted == from_quoted, flips)).over(earlier)
    )
    blocks = blocks.withColumn(
        "state", struct(((flips - flips_before_reset) % 2 == 1).alias("quoted"))
    )
    parsed = col("summary.readings")[col("state.quoted").cast("int")]
    return blocks.withColumns(
        {
            "cuts": parsed["cuts"],
            "is_unbalanced": col("is_last") & parsed["ends_quoted"],
        }
    )


_CSV = RecordSyntax(
    "\n",
    record_cuts.summarize_csv,
    record_cuts.CSV_SUMMARY,
    _resolve_quote_state,
    record_cuts.csv_cuts,
)
