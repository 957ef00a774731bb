"""Edge-case tests for filters, pagination, lookups and dashboard metrics."""

from datetime import date, timedelta

import pytest

from dealsift import schemas
from dealsift.functions.leads import lead_sort_order
from dealsift.operators import dashboard, search
from dealsift.operators.search import Filters, Page
from dealsift.sources.tables import read_table
from tests.support import assert_same_rows, make_df


@pytest.fixture
def leads(spark, awkward_tables):
    return read_table(spark, awkward_tables, "stored_leads")


@pytest.mark.parametrize(
    "asked, used", [((0, 500), (1, 100)), ((-3, 0), (1, 1)), ((9, 20), (9, 20))]
)
def test_page_and_size_are_clamped(asked, used):
    assert (Page(*asked).number, Page(*asked).size) == used


@pytest.mark.parametrize("total, pages", [(0, 1), (40, 2), (41, 3)])
def test_page_totals(spark, total, pages):
    assert_same_rows(
        search.summarize_page(spark.range(total), Page(7)), [(total, 7, 20, pages)]
    )


def test_empty_filters_are_ignored_but_zero_min_score_is_applied(leads):
    assert (
        search.filter_leads(leads, Filters(sector="", city=None)).count()
        == leads.count()
    )
    expected = [
        row
        for row in leads.collect()
        if row.city == "Pune" and row.lead_score is not None and row.lead_score >= 0
    ]
    assert_same_rows(
        search.filter_leads(leads, Filters(city="Pune", min_score=0)), expected
    )


@pytest.mark.parametrize("max_top_rows", [10_000, 0], ids=["top rows", "numbered"])
def test_pagination_returns_each_lead_once_in_sort_order(leads, max_top_rows):
    pages = [
        search.get_leads_page(leads, Page(page_no, 100), max_top_rows).collect()
        for page_no in (1, 2, 3, 4, 5)
    ]
    assert [(row.pos, row.id) for page in pages for row in page] == [
        (pos, row.id)
        for pos, row in enumerate(leads.orderBy(*lead_sort_order()).collect(), 1)
    ]


def test_out_of_range_page_is_empty(leads):
    assert search.search_leads(leads, Filters(), Page(2_000_000_000, 100)).isEmpty()


def test_id_lookup_requires_exact_match(leads):
    assert [
        search.get_lead_by_id(leads, lead_id).count()
        for lead_id in ("lead 1", "LEAD 1", "lead 2 ")
    ] == [1, 0, 0]


def test_funding_trend_keeps_first_60_days_and_as_of_recomputes_ages(spark):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(61)]
    leads = make_df(
        spark,
        schemas.LEAD,
        [{"date_published": day, "days_since_funding": 0} for day in days],
    )
    trend = dashboard.funding_trend(dashboard.aggregate_by_dimension(leads))
    assert_same_rows(
        trend, [(pos, str(day), 0.0) for pos, day in enumerate(days[:60], 1)]
    )
    totals = [
        dashboard.compute_kpi_totals(
            dashboard.aggregate_by_dimension(leads, as_of=as_of)
        ).first()
        for as_of in (None, days[-1])
    ]
    assert [row.new_this_week for row in totals] == [61, 8]
