"""Funding trends over time and aggregates by sector and funding stage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    posexplode_outer,
    rank,
    sequence,
    trunc,
    when,
)

from dealsift import rules
from dealsift.functions.names import company_key, investor_list
from dealsift.functions.numbers import zero_if_null
from dealsift.functions.text import default_if_empty
from dealsift.scaling.ordering import exact_medians, with_running_sum

TRAILING_DAYS = {"funding_7d": 7, "funding_30d": 30}
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Relative rank error is at most 1 / QUANTILE_ACCURACY; HyperLogLog count error is about 0.8% (2^14 registers).
QUANTILE_ACCURACY = 2000
SKETCH_BITS = 14


def sector_or_other() -> Column:
    return default_if_empty("sector", rules.OTHER_SECTOR).alias("sector")


def stage_or_undisclosed() -> Column:
    return default_if_empty("funding_round", rules.UNDISCLOSED).alias("funding_round")


def compute_rolling_funding(leads: DataFrame) -> DataFrame:
    """Compute deal count, funding, trailing sums and the running total for every day from the first lead to the last."""
    day = col("date_published")
    daily = leads.filter(day.isNotNull()).groupBy(day)
    daily = daily.agg(
        count("*").alias("deals"), F.sum("funding_amount_usd_mn").alias("funding")
    )
    date_spine = daily.select(
        explode(sequence(F.min(day), F.max(day))).alias("date_published")
    )

    # Explode each day to the dates whose trailing sums include it, to avoid a window over the whole history.
    lagged = daily.withColumn(
        "lag", explode(sequence(lit(0), lit(max(TRAILING_DAYS.values()) - 1)))
    )

    def trailing_sum(days: int, measure: str) -> Column:
        return F.sum(when(col("lag") < days, col(measure)))

    trailing_totals = lagged.groupBy(date_add(day, "lag").alias("date_published")).agg(
        trailing_sum(1, "deals").alias("deals"),
        trailing_sum(1, "funding").alias("total_funding"),
        *[
            trailing_sum(days, "funding").alias(name)
            for name, days in TRAILING_DAYS.items()
        ],
    )
    gap_filled = date_spine.join(trailing_totals, "date_published", "left").fillna(0)
    cumulative = with_running_sum(
        gap_filled, [], ["date_published"], col("total_funding"), "earlier"
    )
    return cumulative.withColumn(
        "funding_to_date", col("earlier") + col("total_funding")
    ).drop("earlier")


def compute_monthly_momentum(leads: DataFrame) -> DataFrame:
    """Compute deals, funding and median amount per sector and month, plus prior-month deals, deal share and rank."""
    group_key = ["sector", "month_start"]
    with_month = leads.filter(isnotnull("date_published")).select(
        sector_or_other(),
        trunc("date_published", "month").alias("month_start"),
        "funding_amount_usd_mn",
    )
    monthly = with_month.groupBy(*group_key).agg(
        count("*").alias("deals"),
        zero_if_null(F.sum("funding_amount_usd_mn")).alias("total_funding"),
    )
    medians = exact_medians(
        with_month, group_key, "funding_amount_usd_mn", "median_amount"
    )
    sector_window = Window.partitionBy("sector").orderBy("month_start")
    month_window = Window.partitionBy("month_start")
    is_consecutive_month = lag("month_start").over(sector_window) == add_months(
        "month_start", -1
    )
    return monthly.join(medians, group_key, "left").withColumns(
        {
            "previous_deals": when(
                is_consecutive_month, lag("deals").over(sector_window)
            ).otherwise(0),
            "deal_share": col("deals") / F.sum("deals").over(month_window),
            "deal_rank": rank().over(month_window.orderBy(desc("deals"))),
        }
    )


def estimate_amount_quantiles(leads: DataFrame) -> DataFrame:
    """Return the count and approximate ``QUANTILES`` of non-null amounts per sector and funding stage."""
    with_amount = leads.filter(isnotnull("funding_amount_usd_mn"))
    estimates = percentile_approx(
        "funding_amount_usd_mn", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return with_amount.groupBy(sector_or_other(), stage_or_undisclosed()).agg(
        count("*").alias("deals"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_distinct_counts(leads: DataFrame) -> DataFrame:
    """Count leads and estimate distinct companies and investors per sector, with a grand total row as sector ''."""
    with_company = leads.select(
        sector_or_other(),
        company_key(col("startup_name")).alias("company"),
        "investor_names",
    )
    mentions = with_company.select(
        "*",
        posexplode_outer(investor_list(col("investor_names"))).alias("nth", "investor"),
    )
    sketches = mentions.groupBy("sector").agg(
        count_if(zero_if_null("nth") == 0).alias("lead_count"),
        hll_sketch_agg("company", SKETCH_BITS).alias("companies"),
        hll_sketch_agg("investor", SKETCH_BITS).alias("investors"),
    )
    with_overall = sketches.withColumn("sector", explode(array("sector", lit(""))))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("companies", "investors")
    ]
    return with_overall.groupBy("sector").agg(
        F.sum("lead_count").alias("lead_count"), *estimates
    )
