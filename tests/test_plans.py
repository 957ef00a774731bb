"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from dealsift import schemas
from dealsift.operators import request_log
from dealsift.queries import cleaning, dashboard, market, quality, scraping
from dealsift.scaling.ordering import with_position
from dealsift.scaling.skew import anti_join_table
from dealsift.session import session_settings
from dealsift.sources.tables import read_table
from tests.support import assert_same_rows, make_df, plan_of

JIT_LIMIT = 8000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def test_extraction_uses_one_map_in_arrow_and_no_shuffle(spark, small_tables):
    plan = plan_of(scraping.extract_records(spark, small_tables))
    assert (
        plan.count("MapInArrow") == 1
        and "Exchange" not in plan
        and "EqualTo(status,200)" in plan
    )


def test_site_block_spells_prunes_html_column(spark, small_tables):
    assert "html" not in plan_of(scraping.site_block_spells(spark, small_tables))


def test_cleaning_stays_on_jvm_and_deduplicates_before_single_shuffle(
    spark, small_tables
):
    plan = plan_of(cleaning.clean_records(spark, small_tables))
    assert (
        plan.count("Exchange") == 1
        and "partial_min_by" in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_by_filter,
        market.match_new_leads_to_history,
        quality.republished_leads,
        scraping.select_source,
    ],
)
def test_queries_avoid_cartesian_joins_and_broadcasts_above_threshold(
    spark, small_tables, as_on_a_cluster, query
):
    assert not re.search("Broadcast|Cartesian", plan_of(query(spark, small_tables)))


def test_search_fans_out_only_leads_near_requested_page_and_prunes_names(
    spark, tables, monkeypatch
):
    captured_dfs = []

    def spy_with_position(df, *args):
        captured_dfs.append(df)
        return with_position(df, *args)

    monkeypatch.setattr(request_log, "with_position", spy_with_position)
    requests_df = make_df(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"request_id": 1, "route": "list", "city": "Pune", "page_size": "5"}],
    )
    assert (
        request_log.compute_search_results(
            requests_df, read_table(spark, tables, "stored_leads")
        ).count()
        == 5
    )
    (fanned_out_df,) = captured_dfs
    assert fanned_out_df.count() < 30 and not re.search(
        "Join|startup_name", plan_of(fanned_out_df)
    )


def test_small_batch_anti_join_does_not_shuffle_large_table(spark, tables):
    stored_df = read_table(spark, tables, "stored_leads")
    batch_df = spark.sql(
        "SELECT explode(array(:known, 'new')) AS id", {"known": stored_df.first().id}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        unmatched_df = anti_join_table(batch_df, stored_df, "id")
        assert re.search("BroadcastHashJoin .*LeftSemi", plan_of(unmatched_df))
        assert_same_rows(unmatched_df, [("new",)])


@pytest.mark.parametrize(
    "query",
    [
        scraping.extract_records,
        cleaning.clean_records,
        cleaning.legacy_rule_differences,
        quality.source_quality_report,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, small_tables, capsys, query):
    query(spark, small_tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )
