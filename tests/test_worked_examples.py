"""Test ties, nulls and boundary values on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from dealsift.queries import archive, dashboard, market, quality, scoring, scraping
from dealsift.schemas import INPUT_TABLES
from dealsift.sources.tables import table_path
from tests.support import assert_same_rows, write_parquet


def day(day_of_year):
    return date(2025, 12, 31) + timedelta(day_of_year)


def timestamp_at_minute(minute):
    return datetime(2026, 4, 12) + timedelta(minutes=minute)


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given input tables to Parquet and runs a query on them."""

    def run_query(query, **tables):
        for table_name, records in tables.items():
            write_parquet(
                table_path(tmp_path, table_name), INPUT_TABLES[table_name], records
            )
        return query(spark, tmp_path)

    return run_query


HISTORY = rows(
    "id startup_name date_published funding_round funding_amount_usd_mn date_was_estimated",
    ("b", "Acme  Pay", day(1), "Angel", 9.0, False),
    ("a", " acme\xa0pay", day(1), "Seed", 1.0, None),
    ("c", "ACME PAY", day(11), "Series A", 4.0, False),
    ("d", "Acme Pay", day(12), "Bridge", 7.0, True),
    ("e", "Acme Pay", day(31), None, None, False),
    ("f", "Acme Pay", None, "Growth", 5.0, False),
    ("g", "Bolt", day(1), "Seed", None, False),
    ("h", "Bolt", day(6), "Series A", 3.0, False),
    ("i", "Unknown Startup", day(1), "Seed", 1.0, False),
)


def test_block_sessions_split_on_gaps_over_sixty_minutes(run):
    fetches = [
        (1, 403, 0),
        (1, 200, 30),
        (2, 429, 60),
        (2, 403, 60),
        (2, 200, 60),
        (3, None, 90),
        (3, 403, 120.01),
    ]
    pages = [
        {
            "run_id": run_id,
            "status": status,
            "fetched_at": timestamp_at_minute(minute),
            "source": "wire",
        }
        for run_id, status, minute in fetches
    ]
    expected = [
        ("wire", timestamp_at_minute(0), timestamp_at_minute(60), 3, 2, 2),
        ("wire", timestamp_at_minute(120.01), timestamp_at_minute(120.01), 1, 1, 0),
    ]
    assert_same_rows(run(scraping.site_block_spells, fetched_pages=pages), expected)


def test_change_history_includes_only_overwritten_values(run):
    def make_raw_file(file_id, minute, *records):
        content = json.dumps([{"article_url": "u", **record} for record in records])
        return {
            "file_id": file_id,
            "written_at": timestamp_at_minute(minute),
            "content": content,
        }

    files = [
        make_raw_file(1, 9, {"a": "old", "b": 2}),
        make_raw_file(2, 5, {"a": "old", "b": None}, {"a": None, "b": None}, {}),
    ]
    archive_rows = [{"article_url": "u", "doc": '{"a": "old"}'}]
    actual_df = run(
        archive.archive_change_history, raw_files=files, raw_archive=archive_rows
    )
    expected = [
        ("a", 2, 2, "old", None),
        ("a", 1, 1, None, "old"),
        ("b", 1, 1, None, "2"),
    ]
    assert_same_rows(actual_df.drop("article_url", "written_at"), expected)


def test_reconciliation_does_not_flag_empty_archive_fields_as_changed(run):
    leads = rows(
        "id article_url startup_name funding_round",
        ("2", "same", "Other", "Seed"),
        ("1", "same", "Acme", "Seed"),
        ("3", "revised", "Acme", None),
        ("4", "lead", "Acme", None),
        ("5", None, "Acme", None),
    )
    documents = rows(
        "article_url doc",
        ("same", '{"startup_name": "Acme", "funding_round": ""}'),
        (
            "revised",
            '{"startup_name": "acme", "funding_round": "Seed", "funding_amount": null}',
        ),
        ("document", "{}"),
    )
    expected = [
        ("same", "1", "same", False, False, False),
        ("revised", "3", "changed", True, False, True),
    ]
    expected += [
        ("lead", "4", "lead_only", None, None, None),
        ("document", None, "archive_only", None, None, None),
    ]
    assert_same_rows(
        run(
            archive.archive_lead_reconciliation,
            stored_leads=leads,
            raw_archive=documents,
        ),
        expected,
    )


def test_round_history_deduplicates_by_company_and_date(run):
    expected = [
        ("acme pay", 1, "a", day(1), "Seed", 1.0, None, None, 1.0),
        ("acme pay", 2, "c", day(11), "Series A", 4.0, "Seed", 10, 5.0),
        ("acme pay", 3, "e", day(31), None, None, "Series A", 20, 5.0),
        ("bolt", 1, "g", day(1), "Seed", None, None, None, 0.0),
        ("bolt", 2, "h", day(6), "Series A", 3.0, "Seed", 5, 3.0),
    ]
    assert_same_rows(run(market.company_round_history, stored_leads=HISTORY), expected)


def test_round_transitions_interpolate_median_gap(run):
    expected = [
        ("Seed", "Series A", 2, 2, 1.0, 7.5, 4.0),
        ("Series A", "Undisclosed", 1, 1, 1.0, 20.0, None),
    ]
    assert_same_rows(run(market.round_transitions, stored_leads=HISTORY), expected)


def test_new_leads_match_only_strictly_earlier_history(run):
    new_leads = rows(
        "id startup_name date_published",
        ("1", "acme pay", day(11)),
        ("2", "Acme Pay", day(13)),
        ("3", "Acme Pay", None),
        ("4", "unknown startup", day(9)),
    )
    expected = [("1", 2, "a", "Seed", 1.0, 10), ("2", 4, "d", "Bridge", 7.0, 1)]
    expected += [(lead_id, 0, None, None, None, None) for lead_id in "34"]
    assert_same_rows(
        run(
            market.match_new_leads_to_history,
            stored_leads=HISTORY,
            cleaned_leads=new_leads,
        ),
        expected,
    )


def test_portfolios_deduplicate_investor_names_and_break_sector_ties(run):
    leads = rows(
        "investor_names sector funding_amount_usd_mn date_published",
        ("Unknown, Alpha,, ALPHA ", "SaaS", 2.0, day(3)),
        ("Beta,alpha", "", None, None),
        (None, "SaaS", 9.0, day(1)),
    )
    expected = [
        ("alpha", 2, 1, 2.0, 2, "Other", day(3), day(3)),
        ("beta", 1, 1, 0.0, 1, "Other", None, None),
    ]
    assert_same_rows(run(market.investor_portfolios, stored_leads=leads), expected)


def test_source_overlap_counts_neither_source_as_first_on_timestamp_tie(run):
    records = rows(
        "record_id source startup_name date_published scraped_at",
        (1, "wire", "Acme", "2026-04-01", timestamp_at_minute(1)),
        (2, "wire", "Acme", "2026-04-01", timestamp_at_minute(9)),
        (3, "desk", "Acme", "1 April 2026", timestamp_at_minute(5)),
        (4, "wire", "Bolt", "2026-04-01", timestamp_at_minute(5)),
        (5, "desk", "Bolt", "2026-04-01", timestamp_at_minute(5)),
        (6, "desk", "Bolt", "2026-04-02", timestamp_at_minute(5)),
        (7, "wire", "Bolt", "yesterday", timestamp_at_minute(5)),
    )
    actual_df = run(
        quality.source_overlap,
        raw_records=records,
        news_sites=[{"source": "wire", "fallback_source": "desk"}],
    )
    assert_same_rows(
        actual_df,
        [("wire", "desk", 2, 1.0, 1, True), ("desk", "wire", 2, 2 / 3, 0, False)],
    )


def test_rolling_sums_use_seven_and_thirty_day_windows(run):
    leads = rows(
        "date_published funding_amount_usd_mn",
        (day(1), 2.0),
        (day(1), None),
        (day(31), 0.5),
        (None, 9.0),
    )
    no_deal_rows = [(day(n), 0, 0.0, 2.0 * (n <= 7), 2.0, 2.0) for n in range(2, 31)]
    expected = [
        (day(1), 2, 2.0, 2.0, 2.0, 2.0),
        *no_deal_rows,
        (day(31), 1, 0.5, 0.5, 0.5, 2.5),
    ]
    assert_same_rows(run(dashboard.funding_trend_rolling, stored_leads=leads), expected)


def test_tied_sectors_share_rank_and_missing_months_count_as_zero_deals(run):
    leads = rows(
        "sector date_published funding_amount_usd_mn",
        ("SaaS", day(1), 1.0),
        ("SaaS", day(31), 4.0),
        (None, day(2), None),
        ("", day(3), None),
        ("Media", day(4), 2.0),
        ("SaaS", day(32), 3.0),
        ("Media", day(60), 1.0),
    )
    expected = [
        ("SaaS", day(1), 2, 5.0, 2.5, 0, 0.4, 1),
        ("Other", day(1), 2, 0.0, None, 0, 0.4, 1),
        ("Media", day(1), 1, 2.0, 2.0, 0, 0.2, 3),
        ("SaaS", day(32), 1, 3.0, 3.0, 2, 1.0, 1),
        ("Media", day(60), 1, 1.0, 1.0, 0, 1.0, 1),
    ]
    assert_same_rows(
        run(dashboard.sector_monthly_momentum, stored_leads=leads), expected
    )


def test_consolidation_does_not_overwrite_known_values_with_placeholders(run):
    records = rows(
        "record_id scraped_at article_url startup_name funding_amount funding_round city date_published",
        (1, timestamp_at_minute(5), "u", "Acme", "Undisclosed", "Seed", " n/a", "soon"),
        (
            2,
            timestamp_at_minute(1),
            "u",
            "Acme",
            "$2 Mn",
            "Angel",
            "Bengaluru",
            "2026-01-03",
        ),
        (
            3,
            timestamp_at_minute(5),
            "v",
            "Acme",
            None,
            " Bridge ",
            "UNKNOWN",
            "3 January 2026",
        ),
    )
    actual_df = run(
        quality.consolidate_announcements,
        raw_records=records + records[:1],
        news_sites=[],
    )
    assert_same_rows(
        actual_df, [(1, 3, "Acme", 2.0, "Bridge", None, None, "Bangalore", day(3), 3)]
    )


def test_amount_outliers_exceed_one_hundred_times_the_median(run):
    amounts = [
        (None, 1.0),
        ("", 1.0),
        ("Undisclosed", 1.0),
        (None, 3.0),
        (None, 200.0),
        ("", 201.0),
    ]
    amounts += [(None, 0.0), (None, -5.0), (None, None), ("Seed", 9000.0)]
    leads = rows(
        "id funding_round funding_amount_usd_mn",
        *[(str(n), *lead) for n, lead in enumerate(amounts)],
    )
    assert_same_rows(
        run(quality.amount_outliers, stored_leads=leads),
        [("5", "Undisclosed", None, 201.0, 2.0, 100.5)],
    )


def test_republished_leads_keep_earliest_record_per_normalized_url(run):
    leads = rows(
        "id article_url scraped_at",
        ("a", "https://www.x.example/p//?from=/q", None),
        ("c", "http://x.example/p#top", timestamp_at_minute(1)),
        ("b", "x.example/p", timestamp_at_minute(1)),
        ("d", "x.example/P", timestamp_at_minute(0)),
        ("e", "https://?q", timestamp_at_minute(0)),
        ("f", "/", timestamp_at_minute(0)),
        ("g", None, timestamp_at_minute(0)),
    )
    expected = [(lead_id, "x.example/p", "b", lead_id == "b", 3) for lead_id in "abc"]
    assert_same_rows(run(quality.republished_leads, stored_leads=leads), expected)


def test_source_quality_treats_listing_url_as_missing_and_allows_negative_lag(run):
    records = rows(
        "record_id scraped_at source article_url funding_amount date_published sector city",
        (
            1,
            timestamp_at_minute(0),
            None,
            "https://x.example",
            "$2 Mn",
            "2026-04-08",
            "fintech",
            "Pune",
        ),
        (2, timestamp_at_minute(0), "", "u", "Undisclosed", "2026-04-13", None, None),
        (3, timestamp_at_minute(0), "wire", "", None, "soon", "fintech", "Pune"),
    )
    sites = rows("source base_url", ("x", "https://x.example"))
    actual_df = run(
        quality.source_quality_report,
        raw_records=records + records[:1],
        news_sites=sites,
    )
    assert_same_rows(
        actual_df,
        [("Unknown", 2, 1, 1, 0, 1, 1, 1.5), ("wire", 1, 1, 1, 1, 0, 0, None)],
    )


def test_co_investor_overlap_uses_jaccard_similarity(run):
    leads = rows(
        "id investor_names funding_amount_usd_mn",
        ("1", "Oak,\xa0ELM ,oak,,Unknown", 2.0),
        ("2", "elm, oak", None),
        ("3", "Elm, Ash", None),
        ("4", "Oak", 9.0),
        ("5", None, 9.0),
    )
    expected = [("elm", "oak", 2, 2.0, 2 / 4), ("ash", "elm", 1, 0.0, 1 / 3)]
    assert_same_rows(run(market.co_investor_pairs, stored_leads=leads), expected)


def test_field_profile_groups_by_type_and_ignores_nested_fields(run):
    documents = [
        {"city": "", "City": {"city": 1}},
        {"city": "Pune"},
        {"city": None},
        {},
    ]
    archive_rows = rows(
        "article_url doc loaded_at",
        *[
            (str(n), json.dumps(doc), timestamp_at_minute(n))
            for n, doc in enumerate(documents)
        ],
    )
    expected = [
        (
            "city",
            "string",
            2,
            0.5,
            1,
            timestamp_at_minute(0),
            timestamp_at_minute(1),
            True,
        ),
        (
            "city",
            "null",
            1,
            0.25,
            0,
            timestamp_at_minute(2),
            timestamp_at_minute(2),
            True,
        ),
        (
            "City",
            "object",
            1,
            0.25,
            0,
            timestamp_at_minute(0),
            timestamp_at_minute(0),
            False,
        ),
    ]
    assert_same_rows(
        run(archive.archive_field_profile, raw_archive=archive_rows), expected
    )


def test_lead_with_missing_dimension_counts_only_when_that_filter_is_unset(run):
    leads = rows(
        "sector city funding_amount_usd_mn lead_score days_since_funding",
        ("SaaS", "", 2.0, 4, 7),
        ("SaaS", "Pune", None, None, -1),
        (None, None, 3.0, 1, 8),
    )
    expected = [
        ("", "", "", "", 3, 5.0, 2.5, 2),
        ("SaaS", "", "", "", 2, 2.0, 4.0, 2),
        ("", "", "Pune", "", 1, 0.0, 0.0, 1),
        ("SaaS", "", "Pune", "", 1, 0.0, 0.0, 1),
    ]
    assert_same_rows(run(dashboard.dashboard_by_filter, stored_leads=leads), expected)


def test_drift_buckets_have_inclusive_upper_bounds(run):
    column_names = "sector funding_round funding_amount_usd_mn days_since_funding"
    stored_leads = rows(column_names, (None, None, 1.0, 30), ("", None, 10.0, 90))
    new_leads = rows(column_names, ("Other", None, None, 31))
    expected = [
        ("sector", "Other", 1, 1, 0.5, 1.0),
        ("sector", "", 1, 0, 0.5, 0.0),
        ("funding_round", "Undisclosed", 2, 1, 1.0, 1.0),
        ("amount", "1 to 10", 2, 0, 1.0, 0.0),
        ("amount", "missing", 0, 1, 0.0, 1.0),
        ("age", "to 30", 1, 0, 0.5, 0.0),
        ("age", "31 to 90", 1, 1, 0.5, 1.0),
    ]
    assert_same_rows(
        run(
            scoring.feature_drift_report,
            stored_leads=stored_leads,
            cleaned_leads=new_leads,
        ),
        expected,
    )


def test_clusters_match_on_url_or_name_and_date_ignoring_placeholders(run):
    records = rows(
        "record_id article_url startup_name date_published",
        (4, "u", "Acme", "soon"),
        (2, "u", "Acme Pay", "2026-01-03"),
        (3, "v", "Acme Pay", "3 January 2026"),
        (5, "https://x.example", "Acme", "soon"),
        (6, "https://x.example", "Unknown", "2026-01-03"),
        (7, None, "Unknown", "2026-01-03"),
    )
    sites = rows("source base_url", ("x", "https://x.example"))
    actual_df = run(
        quality.announcement_clusters,
        raw_records=records + records[:1],
        news_sites=sites,
    )
    assert_same_rows(
        actual_df, [(2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
    )


def test_class_weights_are_inversely_proportional_to_label_frequency(run):
    high_priority_lead = {"id": "h", "funding_amount_usd_mn": 11.0, "sector": "SaaS"}
    weights_df = run(
        scoring.class_weights,
        cleaned_leads=[high_priority_lead, *rows("id", "a", "b", "c")],
    )
    assert_same_rows(weights_df, [("High", 1, 2.0), ("Low", 3, 2 / 3)])


def test_null_priority_is_reported_as_unknown_class_with_zero_support(run):
    leads = rows(
        "id funding_amount_usd_mn sector lead_priority",
        ("high", 11.0, "SaaS", "HIGH"),
        *[
            (f"low {n}", None, None, priority)
            for n, priority in enumerate(["High", "low", None])
        ],
    )
    assert_same_rows(
        run(scoring.stored_priority_report, stored_leads=leads),
        [
            ("High", 1, 2, 1, 1 / 2, 1.0, 2 / 3, 0.5),
            ("Low", 3, 1, 1, 1.0, 1 / 3, 1 / 2, 0.5),
            ("Unknown", 0, 1, 0, 0.0, 0.0, 0.0, 0.5),
            ("macro avg", 4, 4, 2, 1 / 2, 4 / 9, 7 / 18, 0.5),
            ("weighted avg", 4, 4, 2, 7 / 8, 1 / 2, 13 / 24, 0.5),
        ],
    )


def test_syndicate_links_require_at_least_three_shared_deals(run):
    investor_lists = [
        "b, A",
        "a,B,b",
        " a ,b,Unknown",
        *["b,c"] * 3,
        *["c,d"] * 2,
        None,
    ]
    leads = [
        {"id": str(index), "investor_names": names}
        for index, names in enumerate(investor_lists)
    ]
    expected = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)]
    assert_same_rows(run(market.investor_syndicates, stored_leads=leads), expected)
