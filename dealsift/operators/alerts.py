"""Daily alerts of new High-priority leads for each saved search.

As in ``request_log``, searches and leads are joined on the filter key. Searches that share a key match the same leads
on every day after their first, so those leads are pre-aggregated and reduced to the top N per key, day and score before
the join fans them out. A search is joined to individual leads only for its first day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from dealsift import rules, schemas
from dealsift.functions.leads import lead_sort_order
from dealsift.functions.numbers import zero_if_null
from dealsift.operators.request_log import (
    FILTER_KEY,
    NO_SCORE,
    search_filters,
    explode_filter_combinations,
)
from dealsift.operators.search import RANK_COLUMNS
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

ALERT_PRIORITY = rules.PRIORITIES[0]
LISTED_LEADS = 20
SEARCH_KEY = (*FILTER_KEY, "min_score")
ALERT_KEY = ("search_id", "alert_date")

SAVED_SEARCH_SCHEMA = schemas.combine(
    schemas.texts(*FILTER_KEY),
    schemas.columns(
        min_score=schemas.LONG, search_id=schemas.LONG, since=schemas.TIMESTAMP
    ),
)
ALERT_SCHEMA = schemas.columns(
    search_id=schemas.LONG,
    alert_date=schemas.DATE,
    leads=schemas.LONG,
    total_funding=schemas.DOUBLE,
    lead_ids=schemas.TEXT_ARRAY,
)


def extract_saved_searches(request_log: DataFrame) -> DataFrame:
    """Return each distinct filter set in the log, with its lowest request id as ``search_id`` and its earliest time."""
    requests = request_log.filter(col("route") == "list").groupBy(*search_filters())
    return requests.agg(
        F.min("request_id").alias("search_id"), F.min("requested_at").alias("since")
    )


def build_daily_alerts(
    searches: DataFrame, leads: DataFrame, listed_leads: int = LISTED_LEADS
) -> DataFrame:
    """Aggregate matching High leads from ``since`` on per search and ``scraped_at`` date: count, funding, top ids."""
    high_priority = leads.filter(col("lead_priority") == ALERT_PRIORITY).select(
        *FILTER_KEY,
        *RANK_COLUMNS,
        "scraped_at",
        col("funding_amount_usd_mn").alias("funding"),
        lit(1).alias("leads")
    )
    high_priority = high_priority.withColumn(
        "alert_date", col("scraped_at").cast("date")
    )
    matched = materialize(
        skew_join(
            explode_filter_combinations(high_priority),
            searches,
            FILTER_KEY,
            "left_semi",
            row_key=["id"],
        )
    )

    group_key = [*FILTER_KEY, "alert_date", "lead_score"]
    sums = [F.sum(name).alias(name) for name in ("leads", "funding")]
    top_leads = _top_leads_per_group(matched, group_key, listed_leads).select(
        *FILTER_KEY, "alert_date", *RANK_COLUMNS
    )
    summaries = materialize(
        matched.groupBy(*group_key)
        .agg(*sums)
        .unionByName(top_leads, allowMissingColumns=True)
    )
    start_date = col("since").cast("date")
    later_days = skew_join(
        summaries, searches, FILTER_KEY, row_key=["alert_date", "id"]
    ).filter(col("alert_date") > start_date)
    first_day = skew_join(
        matched,
        searches.withColumn("alert_date", start_date),
        [*FILTER_KEY, "alert_date"],
        row_key=["id"],
    )
    entries = later_days.unionByName(
        first_day.filter(col("scraped_at") >= col("since")).drop("scraped_at")
    )
    entries = entries.filter(coalesce("lead_score", lit(NO_SCORE)) >= col("min_score"))

    ids = sort_array(collect_list(struct("rank", "id")))["id"].alias("lead_ids")
    top_ids = (
        _top_leads_per_group(entries.filter(isnotnull("id")), ALERT_KEY, listed_leads)
        .groupBy(*ALERT_KEY)
        .agg(ids)
    )
    alerts = entries.groupBy(*ALERT_KEY).agg(*sums).join(top_ids, list(ALERT_KEY))
    return alerts.withColumn("total_funding", zero_if_null("funding")).select(
        *ALERT_SCHEMA.names
    )


def _top_leads_per_group(
    leads: DataFrame, group_key: Sequence[str], limit: int
) -> DataFrame:
    """Keep the top ``limit`` leads per group. The row number filter lets each task shuffle only its local top leads."""
    rank = row_number().over(Window.partitionBy(*group_key).orderBy(*lead_sort_order()))
    return leads.withColumn("rank", rank).filter(col("rank") <= limit)
