"""Data quality checks: amount outliers, duplicate articles, and per-source quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    when,
)

from dealsift import rules
from dealsift.functions.dates import read_news_date
from dealsift.functions.names import article_address
from dealsift.functions.text import default_if_empty
from dealsift.operators import cleaning
from dealsift.operators.trends import stage_or_undisclosed
from dealsift.scaling.barriers import filter_without_pushdown, method_break
from dealsift.scaling.graphs import symmetrize_edges
from dealsift.scaling.ordering import exact_medians
from dealsift.scaling.pairs import weighted_pairs
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

OUTLIER_FACTOR = 100


def find_amount_outliers(leads: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return leads whose amount exceeds ``factor`` times the median for their funding stage."""
    amount = col("funding_amount_usd_mn")
    with_amount = leads.filter(amount > 0).select(
        "id", stage_or_undisclosed(), "funding_amount_raw", amount
    )
    medians = materialize(
        exact_medians(
            with_amount, ["funding_round"], "funding_amount_usd_mn", "round_median"
        )
    )
    with_median = skew_join(with_amount, medians, ["funding_round"], row_key=["id"])
    with_median = with_median.select(
        *with_amount.columns,
        "round_median",
        (amount / col("round_median")).alias("times_median"),
    )
    return with_median.filter(col("times_median") > factor)


def find_republished_leads(leads: DataFrame) -> DataFrame:
    """Return leads with duplicate article addresses, flagging the earliest in each group as the one to keep."""
    with_address = leads.select(
        "id", article_address(col("article_url")).alias("address"), "scraped_at"
    )
    with_address = filter_without_pushdown(with_address, col("address") != "")
    earliest_id = F.min(struct(isnull("scraped_at"), "scraped_at", "id"))["id"]
    groups = with_address.groupBy("address").agg(
        earliest_id.alias("kept_id"), count("*").alias("copies")
    )
    duplicates = skew_join(
        with_address, groups.filter(col("copies") > 1), ["address"], row_key=["id"]
    )
    return duplicates.select(
        "id",
        "address",
        "kept_id",
        (col("id") == col("kept_id")).alias("is_kept"),
        "copies",
    )


def article_url_or_null(sites: DataFrame) -> Column:
    """Return ``article_url``, or null if it is empty or a site's listing page (e.g. for a card without a link).

    The site list is a config table of a few dozen rows, so it is sent to every task as a single array.
    """
    url = col("article_url")
    return when(
        (url != "") & ~array_contains(sites.agg(collect_set("base_url")).scalar(), url),
        url,
    )


def startup_name_or_null() -> Column:
    """Return ``startup_name``, or null if it is empty or the placeholder."""
    return when(~col("startup_name").isin("", rules.UNKNOWN), col("startup_name"))


def summarize_source_quality(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each source's record count, missing-value counts and median publication-to-scrape lag in days."""
    scrape_date = col("scraped_at").cast("date")
    normalized = (
        raw.transform(cleaning.normalize_amounts)
        .transform(cleaning.normalize_dates, scrape_date)
        .transform(method_break)
        .transform(cleaning.normalize_sectors)
        .transform(cleaning.normalize_cities)
    )
    missing_checks = {
        "without_link": article_url_or_null(sites).isNull(),
        "without_amount": isnull("funding_amount_usd_mn"),
        "without_date": col("date_was_estimated"),
        "without_sector": col("sector") == rules.OTHER_SECTOR,
        "without_city": col("city") == rules.UNKNOWN,
    }
    records = normalized.select(
        "record_id",
        default_if_empty("source", rules.UNKNOWN).alias("source"),
        *[check.alias(name) for name, check in missing_checks.items()],
        when(~col("date_was_estimated"), datediff(scrape_date, "date_published")).alias(
            "lag_days"
        ),
    ).distinct()
    # The built-in median keeps a count per distinct value, which is safe here because lag_days has low cardinality.
    return records.groupBy("source").agg(
        count("*").alias("records"),
        *[count_if(name).alias(name) for name in missing_checks],
        median("lag_days").alias("median_lag_days"),
    )


def compute_source_overlap(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Count shared announcements per ordered pair of sources, and how many were scraped from ``source`` first."""
    with_name = raw.filter((col("source") != "") & startup_name_or_null().isNotNull())
    with_date = with_name.withColumn(
        "date_published", read_news_date(col("date_published"))
    )
    source_announcements = filter_without_pushdown(
        with_date, isnotnull("date_published")
    ).groupBy(*cleaning.ANNOUNCEMENT_KEY, "source")
    source_announcements = materialize(
        source_announcements.agg(F.min("scraped_at").alias("since"))
    )

    # The collected array is bounded: at most one entry per source, however many records report the announcement.
    sources_by_announcement = source_announcements.groupBy(
        *cleaning.ANNOUNCEMENT_KEY
    ).agg(
        collect_list(struct("source", "since")).alias("sites"), lit(1).alias("shared")
    )
    directed_edges = symmetrize_edges(
        weighted_pairs(sources_by_announcement, "sites", ["shared"])
    )
    was_first = col("node.since") < col("partner.since")
    pairs = directed_edges.groupBy(
        col("node.source").alias("source"), col("partner.source").alias("other_source")
    ).agg(
        F.sum("shared").alias("shared"),
        F.sum(when(was_first, col("shared")).otherwise(0)).alias("seen_first"),
    )
    source_totals = (
        source_announcements.groupBy("source")
        .count()
        .join(sites.select("source", "fallback_source"), "source", "left")
    )
    return pairs.join(source_totals, "source").select(
        "source",
        "other_source",
        "shared",
        (col("shared") / col("count")).alias("coverage"),
        "seen_first",
        col("fallback_source").eqNullSafe(col("other_source")).alias("is_fallback"),
    )
