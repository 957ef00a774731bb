"""Cleans raw records into typed, deduplicated, unscored leads.

``legacy=True`` applies the older amount and sector rules; ``compare_legacy_rules`` reports the differences.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    when,
)

from dealsift import rules, schemas
from dealsift.functions import amounts, categories, dates
from dealsift.functions.numbers import format_two_decimals
from dealsift.functions.text import null_if_empty, default_if_empty, strip
from dealsift.scaling.barriers import filter_without_pushdown, method_break
from dealsift.scaling.skew import first_per_key, skew_join
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import conform_schema

# Deduplication key: records that match on these columns after cleaning report the same announcement.
ANNOUNCEMENT_KEY = ("startup_name", "date_published")

PLACEHOLDERS = {
    "startup_name": rules.UNKNOWN_STARTUP,
    "funding_round": rules.UNDISCLOSED,
    "investor_names": rules.UNKNOWN,
    "city": rules.UNKNOWN,
}


def normalize_amounts(
    records: DataFrame, crore_rate: float = rules.USD_MN_PER_CRORE, legacy: bool = False
) -> DataFrame:
    """Keep ``funding_amount`` as ``funding_amount_raw`` and add its value, ``funding_amount_usd_mn``."""
    return (
        records.withColumn(
            "_amount", amounts.normalize_amount(col("funding_amount"), legacy)
        )
        .withColumn(
            "funding_amount_usd_mn",
            amounts.to_usd_millions(col("_amount"), crore_rate, legacy),
        )
        .withColumnRenamed("funding_amount", "funding_amount_raw")
        .drop("_amount")
    )


def normalize_dates(records: DataFrame, run_date: date | Column) -> DataFrame:
    """Parse ``date_published``. An unreadable one becomes ``run_date`` and sets ``date_was_estimated``."""
    parsed = records.withColumn(
        "date_published", dates.read_news_date(col("date_published"))
    )
    return parsed.withColumns(
        {
            "date_published": coalesce("date_published", lit(run_date)),
            "date_was_estimated": isnull("date_published"),
        }
    )


def normalize_sectors(
    records: DataFrame,
    sector_rules: categories.SectorRules = rules.SECTOR_RULES,
    legacy: bool = False,
) -> DataFrame:
    """Replace the free-text ``sector`` with its category."""
    lowercased = records.withColumn("sector", lower("sector"))
    return lowercased.withColumn(
        "sector", categories.categorize_sector(col("sector"), sector_rules, legacy)
    )


def normalize_cities(
    records: DataFrame, aliases: Mapping[str, str] = rules.CITY_ALIASES
) -> DataFrame:
    """Trim ``city`` and map known aliases to the canonical name."""
    stripped = records.withColumn("city", strip(col("city")))
    return stripped.withColumn("city", categories.normalize_city(col("city"), aliases))


def fill_missing(records: DataFrame) -> DataFrame:
    """Convert empty strings to null, and fill missing name, funding round, investors and city with placeholders."""
    text_columns = [name for name, data_type in records.dtypes if data_type == "string"]
    return records.withColumns(
        {
            name: (
                default_if_empty(name, PLACEHOLDERS[name])
                if name in PLACEHOLDERS
                else null_if_empty(name)
            )
            for name in text_columns
        }
    )


def clean_announcement_keys(records: DataFrame, run_date: date | Column) -> DataFrame:
    """Clean only the ``ANNOUNCEMENT_KEY`` columns: fill missing names and parse the date."""
    filled = records.withColumn(
        "startup_name", default_if_empty("startup_name", rules.UNKNOWN_STARTUP)
    )
    return normalize_dates(filled, run_date)


def dedup_announcements(
    records: DataFrame, order: Sequence[str], batch: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record of each announcement in each batch, and count its ``copies``."""
    return first_per_key(
        records, [*batch, *ANNOUNCEMENT_KEY], order, count("*").alias("copies")
    )


def add_recency(records: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Add the age in days at ``run_time``, set ``scraped_at`` to that time, and add the default score and priority."""
    now = dates.timestamp_ntz_literal(run_time)
    return records.withColumns(
        {
            "days_since_funding": dates.age_in_days("date_published", now.cast("date")),
            "lead_score": lit(0),
            "lead_priority": lit(rules.UNKNOWN),
            "scraped_at": now,
        }
    )


def assign_ids(records: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Add ``id``, a deterministic hash of the ``identity`` columns, so that ids are stable across retries."""
    key_values = [col(name).cast("string") for name in identity]
    # Prefix the lengths so that different value tuples cannot concatenate to the same string.
    return records.withColumn(
        "id", sha2(concat_ws(" ", *map(octet_length, key_values), *key_values), 256)
    )


def clean_records(
    raw: DataFrame,
    run_time: datetime | Column,
    order: Sequence[str],
    batch: Sequence[str] = (),
    legacy: bool = False,
) -> DataFrame:
    """Clean any number of batches with a single shuffle on the batch columns and announcement key.

    ``run_time`` is the processing time, either a constant or a per-record column. Records are
    deduplicated within each group of the ``batch`` columns, keeping the first by ``order``. The result
    has the batch and order columns, the sixteen lead columns and ``copies``.
    """
    lineage_columns = [
        name for name in (*batch, *order) if name not in schemas.RAW_FIELDS
    ]
    with_run_time = raw.withColumn("_run_time", dates.timestamp_ntz_literal(run_time))
    now = col("_run_time")
    return (
        conform_schema(
            with_run_time, schemas.RAW_RECORD, keep=[*lineage_columns, "_run_time"]
        )
        .transform(fill_missing)
        .transform(normalize_dates, now.cast("date"))
        .transform(dedup_announcements, order, batch)
        .transform(normalize_amounts, legacy=legacy)
        .transform(normalize_sectors, legacy=legacy)
        .transform(normalize_cities)
        .transform(add_recency, now)
        .transform(assign_ids, [*lineage_columns, *ANNOUNCEMENT_KEY, "article_url"])
        .select(*lineage_columns, *schemas.LEAD_FIELDS, "copies")
    )


def build_cleaning_report(cleaned: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Summarize ``clean_records`` output per batch: rows in, dropped and out, known amounts and estimated dates."""
    return cleaned.groupBy(*batch).agg(
        F.sum("copies").alias("rows_in"),
        F.sum(col("copies") - 1).alias("duplicates_dropped"),
        count("*").alias("rows_out"),
        count("funding_amount_usd_mn").alias("amounts_known"),
        count_if("date_was_estimated").alias("dates_estimated"),
    )


def audit_deduplication(raw: DataFrame, run_date: date) -> DataFrame:
    """Map each ``record_id`` to the record kept for its announcement and the size of its duplicate group."""
    keyed = clean_announcement_keys(
        raw.select("record_id", *ANNOUNCEMENT_KEY).distinct(), run_date
    )
    records = materialize(keyed.select("record_id", *ANNOUNCEMENT_KEY))
    groups = records.groupBy(*ANNOUNCEMENT_KEY).agg(
        F.min("record_id").alias("first"), count("*").alias("copies")
    )
    joined = skew_join(
        records,
        groups.filter(col("copies") > 1),
        ANNOUNCEMENT_KEY,
        "left",
        row_key=["record_id"],
    )
    kept_record_id = coalesce("first", "record_id")
    return joined.select(
        "record_id",
        *ANNOUNCEMENT_KEY,
        kept_record_id.alias("kept_record_id"),
        (kept_record_id == col("record_id")).alias("is_kept"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def compare_legacy_rules(raw: DataFrame) -> DataFrame:
    """Return the raw amounts and sectors that the legacy and current rules parse differently, with record counts."""
    records = raw.select("record_id", "funding_amount", "sector").distinct()
    values = records.unpivot(
        [], ["funding_amount", "sector"], "field", "raw_value"
    ).filter(isnotnull("raw_value"))
    value_counts = values.groupBy("field", "raw_value").agg(count("*").alias("records"))
    is_amount = col("field") == "funding_amount"
    text = col("_text")
    for name, legacy in (("legacy_value", True), ("current_value", False)):
        normalized = when(
            is_amount, amounts.normalize_amount(col("raw_value"), legacy)
        ).otherwise(lower("raw_value"))
        amount = format_two_decimals(amounts.to_usd_millions(text, legacy=legacy))
        parsed_value = when(is_amount, amount).otherwise(
            categories.categorize_sector(text, legacy=legacy)
        )
        value_counts = (
            method_break(value_counts)
            .withColumn("_text", normalized)
            .withColumn(name, parsed_value)
        )
    mismatches = filter_without_pushdown(
        value_counts, ~col("legacy_value").eqNullSafe(col("current_value"))
    )
    return mismatches.select(
        "field", "raw_value", "legacy_value", "current_value", "records"
    )
