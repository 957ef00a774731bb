"""Dashboard metrics, derived from additive aggregates that can be rolled up over any grouping."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from dealsift import rules
from dealsift.functions.dates import age_in_days
from dealsift.functions.numbers import zero_if_null, divide_or_zero
from dealsift.operators.request_log import explode_filter_combinations
from dealsift.scaling.ordering import with_position

DIMENSIONS = ("sector", "city", "lead_priority", "date_published")
SUM_COLUMNS = ("lead_count", "total_funding", "score_sum", "scored", "new_this_week")
KPI_COLUMNS = (
    "total_startups",
    "total_funding_usd_mn",
    "avg_lead_score",
    "new_this_week",
    "high_priority",
)
TOP_GROUPS, TREND_DAYS = 10, 60

# Maps each dashboard list section to the JSON field names for an item's label and value.
LIST_SECTIONS = {
    "top_sectors": ("sector", "count"),
    "top_cities": ("city", "count"),
    "funding_trend": ("date_published", "total_funding"),
    "priority_distribution": ("priority", "count"),
}
OPTION_LISTS = {
    "sector": "sectors",
    "funding_round": "funding_rounds",
    "city": "cities",
    "lead_priority": "lead_priorities",
}


def lead_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``SUM_COLUMNS``."""
    return [
        count("*").alias("lead_count"),
        zero_if_null(F.sum("funding_amount_usd_mn")).alias("total_funding"),
        F.sum("lead_score").alias("score_sum"),
        count("lead_score").alias("scored"),
        count_if(col("days_since_funding") <= rules.NEW_LEAD_DAYS).alias(
            "new_this_week"
        ),
    ]


def kpi_aggregates() -> list[Column]:
    """Return expressions that roll up ``SUM_COLUMNS`` into the first four ``KPI_COLUMNS``. Each defaults to 0."""
    return [
        zero_if_null(F.sum("lead_count")).alias("total_startups"),
        zero_if_null(F.sum("total_funding")).alias("total_funding_usd_mn"),
        divide_or_zero(F.sum("score_sum"), F.sum("scored")).alias("avg_lead_score"),
        zero_if_null(F.sum("new_this_week")).alias("new_this_week"),
    ]


def aggregate_by_dimension(
    leads: DataFrame,
    dimensions: Sequence[Column | str] = DIMENSIONS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute ``SUM_COLUMNS`` per ``dimension`` and ``label`` (its value as a string) in a single scan.

    New leads are identified by their stored age, or by their age on ``as_of`` if given. Supports streaming.
    """
    age = age_in_days("date_published", as_of) if as_of else col("days_since_funding")
    projected = leads.select(
        "funding_amount_usd_mn",
        "lead_score",
        age.alias("days_since_funding"),
        *dimensions
    )
    measure_cols = projected.columns[:3]
    dimension_cols = projected.columns[3:]
    labelled = projected.withColumns(
        {name: col(name).cast("string") for name in dimension_cols}
    )
    return (
        labelled.unpivot(measure_cols, dimension_cols, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(*lead_aggregates())
    )


def get_top_groups(
    aggregates: DataFrame, dimension: str, top: int | None = TOP_GROUPS
) -> DataFrame:
    """Rank a dimension's values by lead count as ``(pos, label, value)`` rows. Nulls form their own group."""
    return _rank_groups(
        aggregates,
        dimension,
        "lead_count",
        [desc("lead_count"), asc_nulls_last("label")],
        top,
    )


def funding_trend(aggregates: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return total funding for each of the earliest dates with leads as ``(pos, label, value)`` rows."""
    return _rank_groups(
        aggregates, "date_published", "total_funding", [asc_nulls_last("label")], days
    )


def compute_kpi_totals(aggregates: DataFrame) -> DataFrame:
    """Roll up the per-priority aggregates into one row of ``KPI_COLUMNS``.

    ``high_priority`` is the size of the largest group whose label matches "High" case-insensitively.
    """
    high_priority_count = when(col("label").rlike(r"(?i)\Ahigh\z"), col("lead_count"))
    by_priority = aggregates.filter(col("dimension") == "lead_priority")
    return by_priority.agg(
        *kpi_aggregates(),
        zero_if_null(F.max(high_priority_count)).alias("high_priority")
    )


def compute_dashboard_metrics(aggregates: DataFrame) -> DataFrame:
    """Compute all metrics as ``(section, pos, label, value)`` rows from the aggregates by ``DIMENSIONS``."""
    kpis = (
        compute_kpi_totals(aggregates)
        .unpivot([], list(KPI_COLUMNS), "section", "value")
        .withColumn("pos", lit(1))
    )
    sections = {
        "top_sectors": get_top_groups(aggregates, "sector"),
        "top_cities": get_top_groups(aggregates, "city"),
        "funding_trend": funding_trend(aggregates),
        "priority_distribution": get_top_groups(aggregates, "lead_priority", top=None),
    }
    items = reduce(
        DataFrame.unionByName,
        (df.withColumn("section", lit(name)) for name, df in sections.items()),
    )
    return kpis.unionByName(items, allowMissingColumns=True).select(
        "section", "pos", "label", "value"
    )


def build_dashboard_document(metrics: DataFrame) -> DataFrame:
    """Pivot the metrics into a single row of KPIs and sorted arrays for JSON output."""

    def cast_and_alias(value: Column, name: str) -> Column:
        is_count = name in ("count", "total_startups", "new_this_week", "high_priority")
        return (value.cast("long") if is_count else value).alias(name)

    def when_section(name: str, value: Column) -> Column:
        return when(col("section") == name, value)

    def collect_section(name: str) -> Column:
        label_field, value_field = LIST_SECTIONS[name]
        items = sort_array(
            collect_list(when_section(name, struct("pos", "label", "value")))
        )
        return transform(
            items,
            lambda item: struct(
                item["label"].alias(label_field),
                cast_and_alias(item["value"], value_field),
            ),
        )

    kpis = [
        cast_and_alias(F.max(when_section(name, col("value"))), name)
        for name in KPI_COLUMNS
    ]
    return metrics.agg(
        *kpis, *[collect_section(name).alias(name) for name in LIST_SECTIONS]
    )


def running_totals(leads: DataFrame) -> DataFrame:
    """Compute KPIs per dimension and label, plus an ``all`` grand total. Null labels become empty strings."""
    labels = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in DIMENSIONS
    ]
    aggregates = aggregate_by_dimension(leads, [*labels, lit("").alias("all")])
    mean_score = divide_or_zero("score_sum", "scored").alias("avg_lead_score")
    return aggregates.select(
        "dimension", "label", "lead_count", "total_funding", mean_score, "new_this_week"
    )


def compute_kpis_by_filter(leads: DataFrame) -> DataFrame:
    """Compute KPIs for every filter combination that matches any leads. An empty string means unfiltered."""
    aggregates = leads.groupBy(*rules.FILTER_COLUMNS).agg(*lead_aggregates())
    return (
        explode_filter_combinations(aggregates)
        .groupBy(*rules.FILTER_COLUMNS)
        .agg(*kpi_aggregates())
    )


def get_filter_options(leads: DataFrame) -> DataFrame:
    """Return the sorted distinct values for each search filter as ``(list_name, pos, value)`` rows."""
    projected = leads.select(
        *[col(column).alias(name) for column, name in OPTION_LISTS.items()]
    )
    values = (
        projected.unpivot([], None, "list_name", "value")
        .filter(isnotnull("value"))
        .distinct()
    )
    return with_position(values, ["list_name"], ["value"]).select(
        "list_name", col("pos").cast("int"), "value"
    )


def _rank_groups(
    aggregates: DataFrame,
    dimension: str,
    value_col: str,
    order_by: Sequence[Column],
    top: int | None,
) -> DataFrame:
    groups = aggregates.filter(col("dimension") == dimension)
    if top is not None:
        groups = groups.orderBy(*order_by).limit(top)
    pos = row_number().over(Window.partitionBy("dimension").orderBy(*order_by))
    return groups.select(pos.alias("pos"), "label", col(value_col).alias("value"))
