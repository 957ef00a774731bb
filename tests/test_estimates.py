"""Tests that sketch-based reports stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, when

from dealsift.operators import investors, trends
from dealsift.queries import dashboard, market, market_sql
from tests.support import run_sql, table_rows


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.investor: row.mentions for row in rows}
    assert {row.total_mentions for row in rows} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.001 * total and abs(
            estimate - exact_counts[name]
        ) <= math.ceil(0.0005 * total)


def test_distinct_company_and_investor_counts_within_error_bounds(spark, any_tables):
    expected_dtypes, exact_rows = run_sql(any_tables, market_sql.EXACT_DISTINCT_COUNTS)
    result_df = dashboard.approx_distinct_counts(spark, any_tables)
    assert result_df.dtypes == expected_dtypes
    for estimated, exact in zip(
        sorted(result_df.collect()), sorted(exact_rows), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert all(
            abs(a - b) <= (max(2, 0.05 * b) if b else 0)
            for a, b in zip(estimated[2:], exact[2:])
        )


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    name = col("id").cast("string")
    leads_df = spark.range(300_000).select(
        lit("SaaS").alias("sector"),
        name.alias("startup_name"),
        lit("Unknown").alias("investor_names"),
    )
    for row in trends.estimate_distinct_counts(leads_df).collect():
        assert (row.lead_count, row.investors) == (300_000, 0) and abs(
            row.companies - 300_000
        ) < 15_000


def test_amount_quantiles_within_error_bounds(spark, any_tables):
    amounts_by_group = defaultdict(list)
    for lead in table_rows(any_tables, "stored_leads"):
        if lead["funding_amount_usd_mn"] is not None:
            amounts_by_group[
                lead["sector"] or "Other", lead["funding_round"] or "Undisclosed"
            ].append(lead["funding_amount_usd_mn"])
    rows = dashboard.approx_amount_quantiles(spark, any_tables).collect()
    assert {row[:2]: row.deals for row in rows} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for row in rows:
        amounts, tolerance = sorted(amounts_by_group[row[:2]]), 1 + row.deals / 100
        for name, quantile in trends.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.deals <= max_rank + tolerance
            )


def test_frequent_investors_within_error_bounds(spark, any_tables):
    exact_counts = Counter()
    for record in table_rows(any_tables, "raw_records"):
        exact_counts.update(
            {
                name.strip().lower()
                for name in (record["investor_names"] or "").split(",")
            }
            - {"", "unknown", "n/a"}
        )
    assert_frequency_estimates(
        market.approx_frequent_investors(spark, any_tables).collect(), exact_counts
    )


def test_frequent_investors_when_cardinality_exceeds_sketch_size(spark):
    def get_investor_name(row_id):
        return (
            "common"
            if row_id % 500 == 0
            else "rare" if row_id % 1100 == 1 else str(row_id)
        )

    row_id = col("id")
    names = (
        when(row_id % 500 == 0, "common")
        .when(row_id % 1100 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    result_df = investors.find_frequent_investors(
        spark.range(400_000).select(names.alias("investor_names"))
    )
    assert_frequency_estimates(
        result_df.collect(), Counter(map(get_investor_name, range(400_000)))
    )
