"""Queries for the full dashboard, individual panels and long-term trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import dashboard, trends
from dealsift.plans import serve
from dealsift.queries.workspace import new_output
from dealsift.sources.tables import read_table


def dashboard_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return all dashboard metrics and also write them as a single JSON document."""
    return serve.publish_dashboard(
        _leads(spark, tables), new_output(spark, "dashboard")
    )


def headline_totals(
    spark: SparkSession, tables: str, as_of: date | None = None
) -> DataFrame:
    """Compute the KPIs: lead count, total funding, mean score, new leads and high-priority leads."""
    return dashboard.compute_kpi_totals(
        dashboard.aggregate_by_dimension(
            _leads(spark, tables), ["lead_priority"], as_of
        )
    )


def top_sectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten sectors by lead count."""
    return dashboard.get_top_groups(
        _sums_by_dimension(spark, tables, "sector"), "sector"
    ).toDF("pos", "sector", "leads")


def top_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten cities by lead count."""
    return dashboard.get_top_groups(
        _sums_by_dimension(spark, tables, "city"), "city"
    ).toDF("pos", "city", "leads")


def priority_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count leads per priority, ranked by descending count."""
    priority_counts = dashboard.get_top_groups(
        _sums_by_dimension(spark, tables, "lead_priority"), "lead_priority", top=None
    )
    return priority_counts.toDF("pos", "priority", "leads")


def funding_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily funding for the trend chart, covering the earliest 60 dates with leads."""
    daily_funding = dashboard.funding_trend(
        _sums_by_dimension(spark, tables, "date_published")
    )
    return daily_funding.select(
        "pos",
        daily_funding.label.cast("date").alias("date_published"),
        daily_funding.value.alias("total_funding"),
    )


def filter_options(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct sectors, funding stages, cities and priorities for the search form."""
    return dashboard.get_filter_options(_leads(spark, tables))


def dashboard_by_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the KPIs for every combination of filters."""
    return dashboard.compute_kpis_by_filter(_leads(spark, tables))


def funding_trend_rolling(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily funding over the full history, with rolling sums and a running total."""
    return trends.compute_rolling_funding(_leads(spark, tables))


def sector_monthly_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly deal counts and funding per sector, with month-over-month and cross-sector comparisons."""
    return trends.compute_monthly_momentum(_leads(spark, tables))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct companies and investors per sector."""
    return trends.estimate_distinct_counts(_leads(spark, tables))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate deal size quantiles per sector and funding stage."""
    return trends.estimate_amount_quantiles(_leads(spark, tables))


def _leads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_leads")


def _sums_by_dimension(spark: SparkSession, tables: str, dimension: str) -> DataFrame:
    return dashboard.aggregate_by_dimension(_leads(spark, tables), [dimension])
