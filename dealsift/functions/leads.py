"""Type casts for the lead table's columns, and sort orders for displaying and storing leads."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, desc_nulls_first

from dealsift.functions import dates
from dealsift.functions.numbers import read_number
from dealsift.functions.text import null_if_empty
from dealsift.schemas import LEAD_FIELDS

NUMERIC_COLUMNS = {
    "funding_amount_usd_mn": "double",
    "days_since_funding": "int",
    "lead_score": "int",
}


def cast_numeric_column(name: str) -> Column:
    """Cast a string column to its type in ``NUMERIC_COLUMNS``. Integer columns truncate any fractional part."""
    return read_number(col(name)).try_cast(NUMERIC_COLUMNS[name])


def cast_lead_columns(run_time: datetime) -> dict[str, Column]:
    """Return expressions that cast the sixteen lead columns from strings.

    ``date_was_estimated`` defaults to false and ``scraped_at`` defaults to ``run_time``.
    """
    columns = {name: null_if_empty(name) for name in LEAD_FIELDS} | {
        name: cast_numeric_column(name) for name in NUMERIC_COLUMNS
    }
    columns["date_published"] = dates.parse_iso_date(col("date_published"))
    columns["date_was_estimated"] = (
        col("date_was_estimated").rlike(r"(?i)\A *(true|1) *\z").eqNullSafe(True)
    )
    columns["scraped_at"] = coalesce(
        dates.parse_iso_timestamp(col("scraped_at")),
        dates.timestamp_ntz_literal(run_time),
    )
    return columns


def lead_sort_order() -> list[Column]:
    """Sort by score, then publication date, descending. Nulls sort first, as in a relational database; id breaks ties."""
    return [
        desc_nulls_first("lead_score"),
        desc_nulls_first("date_published"),
        asc("id"),
    ]


def storage_order() -> list[Column]:
    """Sort by sector, then by ``lead_sort_order``, to enable data skipping for sector and score filters."""
    return [asc_nulls_last("sector"), *lead_sort_order()]
