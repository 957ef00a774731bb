"""Tests for card parsing, field extraction and crawl selection. The malformed markup is synthetic test data."""

import json
import time
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower

from dealsift import rules, schemas
from dealsift.functions import card_fields, markup
from dealsift.operators import cards, crawls, extraction
from dealsift.plans import scrape
from dealsift.queries import scraping
from dealsift.queries.workspace import RUN_TIME
from dealsift.sources.tables import read_table
from dealsift.sources.versions import REPORT, VersionedFolder
from tests import tree_scraper
from tests.awkward_tables import MARKUP
from tests.support import (
    assert_column_results,
    assert_same_rows,
    collect_dicts,
    make_df,
    table_rows,
)

CARD_QUERIES = [
    scraping.split_cards,
    scraping.extract_names,
    scraping.extract_amounts,
    scraping.extract_rounds,
    scraping.extract_sectors,
    scraping.extract_investors,
    scraping.extract_cities,
    scraping.extract_dates,
    scraping.resolve_urls,
    scraping.extract_records,
]
PAGE = {
    "run_id": 1,
    "crawl_role": "primary",
    "source": "wire",
    "base_url": "https://wire.example/deals",
    "status": 200,
}
CARD = """<article><h2>Acme Pay - Funding | Wire</h2><span class="badge">Payments</span>
<p>On Jan 15, 2024 investors, in Pune, put ₹5 Cr in a Series A led by Alpha, Beta and Gamma. Mumbai is next.</p>
<a href="/acme-🚀"></a></article>"""


def make_pages_df(spark, *page_overrides):
    rows = [
        PAGE | {"fetch_id": page_no, "page_no": page_no} | overrides
        for page_no, overrides in enumerate(page_overrides, 1)
    ]
    return make_df(spark, schemas.FETCHED_PAGES, rows)


def read(html, column="card_text"):
    return [
        card[markup.CARD_COLUMNS.index(column)] for card in markup.parse_cards(html)
    ]


@pytest.mark.parametrize("query", CARD_QUERIES, ids=lambda query: query.__name__)
def test_card_queries_match_reference_tree_parser(spark, any_tables, query):
    assert_same_rows(
        query(spark, any_tables),
        tree_scraper.extract_all_records(table_rows(any_tables, "fetched_pages")),
    )


def test_crawl_summary_and_source_selection_match_reference(spark, any_tables):
    pages = [
        page
        for page in table_rows(any_tables, "fetched_pages")
        if page["crawl_role"] in crawls.SITE_ROLES
    ]
    assert_same_rows(
        scraping.crawl_summary(spark, any_tables), tree_scraper.crawls(pages).values()
    )
    assert_same_rows(
        scraping.select_source(spark, any_tables),
        tree_scraper.runs(pages, crawls.SITE_ROLES),
    )


@pytest.mark.parametrize(
    "query, roles",
    [
        (scraping.scrape_to_raw_snapshots, crawls.SITE_ROLES),
        (scraping.browser_pages_to_raw_snapshots, ["browser"]),
    ],
)
def test_snapshots_match_reference(spark, any_tables, query, roles):
    expected = tree_scraper.snapshots(table_rows(any_tables, "fetched_pages"), roles)
    assert expected
    assert_same_rows(query(spark, any_tables), expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP), max_size=40).map("".join))
def test_cards_from_random_markup_match_reference_tree_parser(html):
    expected = list(tree_scraper.extract_page_records(PAGE | {"html": html}))
    for column in ("card_text", "h2", "h3", "href", "page_title"):
        assert read(html, column) == [record[column] for record in expected]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(alphabet="<>/!-=\"'&#;x1 ap[?", max_size=60))
def test_parser_tolerates_fuzzed_markup(fuzzed_markup):
    assert len(read(f"<article>{fuzzed_markup}")) == 1


@pytest.mark.parametrize(
    "html, texts",
    [
        (None, []),
        ("<div class=feed>no cards</div>", []),
        ("<div><article>a<article>b</div>c", ["a b", "b"]),
        ("<div class='card'>a</div><article>b</article>", ["b"]),
        ("<div title='card'>a</div><p class='card'>b</p>", []),
        ("<article>a</span>b<!-- x -->c</article>", ["ab c"]),
        ("<article>cut <a href='/x", ["cut"]),
        ("<article>cut <!-- <article>", ["cut"]),
        ("<article>cut <script>x = '<article>", ["cut"]),
        ("<article/>outside", [""]),
    ],
)
def test_parses_malformed_markup(html, texts):
    assert read(html) == texts


def test_query_parameters_are_not_decoded_as_html_entities():
    assert read("<article><a href='/x?a=1&region=2&copy=3&amp;b=&#233;'>", "href") == [
        "/x?a=1&region=2&copy=3&b=é"
    ]


@pytest.mark.parametrize(
    "filler", ["<p>x", "</i>x", "<a b='", "<", "<b class=tag>x", "&", "&#" + "9" * 50]
)
def test_parsing_time_is_linear_for_pathological_markup(filler):
    start_time = time.process_time()
    assert len(read("<article>" + filler * 100_000)) == 1
    assert time.process_time() - start_time < 10


def test_parser_tolerates_oversized_numeric_character_references():
    assert len(read(f"<article>&#{'9' * 5000};<a href='&#{'9' * 5000};'>")) == 1


def test_parses_page_with_truncated_utf8_sequence(spark):
    truncated_pages = make_pages_df(spark, {}).withColumn(
        "html", lit("<article>5 ₹".encode()[:-1]).cast("string")
    )
    assert (
        cards.split_cards(truncated_pages).first().card_text
        == "5 \N{REPLACEMENT CHARACTER}"
    )
    assert cards.count_cards(truncated_pages).first().records == 1


def test_large_outputs_are_split_into_batches(spark, monkeypatch):
    monkeypatch.setattr(cards, "MAX_BATCH_CHARACTERS", 10)
    cards_df = cards.split_cards(
        make_pages_df(spark, {"html": "<article>word" * 20}, {"html": "<article>end"})
    )
    expected = [
        (1, 21 - word_count, " ".join(["word"] * word_count))
        for word_count in range(1, 21)
    ] + [(2, 1, "end")]
    assert_same_rows(cards_df.select("fetch_id", "card_pos", "card_text"), expected)


def test_extracts_money_mentions(spark):
    cases = {
        "₹40 crore": "₹ 40 cr",
        "about $5M.": "$ 5",
        "investors, then us$ 1,200.": "us$ 1,200.",
        "bonus$7 bn": "$ 7 bn",
        "in 3 quarters 2 at best": "Undisclosed",
        "Rs.12Lakh": "Rs. 12 Lakh",
    }
    assert_column_results(spark, card_fields.money_mention, cases)


def test_funding_round_precedence_follows_keyword_order(spark):
    cases = {
        "Angel, then Seed": "Seed",
        "pre-series b": "Series B",
        "seedling Ventures": "Undisclosed",
        "éseed": "Undisclosed",
    }
    assert_column_results(
        spark,
        lambda text: card_fields.find_first_keyword(
            lower(text), rules.FUNDING_ROUNDS, "Undisclosed"
        ),
        cases,
    )


def test_extracts_fields_at_end_of_long_card(spark):
    html = f"<article>{'word, ' * 200_000} $5 Mn Seed in Kochi led by {'A, ' * 20_000} Z</article>"
    (record,) = collect_dicts(
        extraction.extract_records(
            cards.split_cards(make_pages_df(spark, {"html": html}))
        )
    )
    assert (record["funding_amount"], record["funding_round"], record["city"]) == (
        "$ 5 Mn",
        "Seed",
        "Kochi",
    )
    assert record["investor_names"] == "A, " * 20_000 + "Z"


@pytest.mark.parametrize(
    "legacy, facts",
    [
        (
            False,
            [
                "₹ 5 Cr",
                "Series A",
                "Payments",
                "Alpha, Beta, Gamma",
                "Mumbai",
                "Jan 15, 2024",
            ],
        ),
        (
            True,
            [
                "rs ,",
                "Undisclosed",
                "Payments",
                "Alpha, Beta and Gamma. Mumbai is next.",
                "Unknown",
                None,
            ],
        ),
    ],
)
def test_current_and_legacy_extraction(spark, legacy, facts):
    records = extraction.extract_records(
        cards.split_cards(make_pages_df(spark, {"html": CARD})), legacy
    )
    assert list(records.select(*schemas.RAW_FIELDS).first()) == [
        "Acme Pay",
        *facts,
        "https://wire.example/acme-🚀",
        "wire",
    ]


def test_legacy_differences_report_counts_mismatches_by_source_and_field(
    spark, awkward_tables
):
    cards_df = cards.split_cards(
        cards.filter_served_pages(read_table(spark, awkward_tables, "fetched_pages"))
    )
    current, legacy = (
        collect_dicts(
            extraction.extract_records(cards_df, use_legacy).orderBy(*scraping.CARD_KEY)
        )
        for use_legacy in (False, True)
    )
    expected = Counter(
        (current_row["source"], field)
        for current_row, legacy_row in zip(current, legacy)
        for field in current_row
        if current_row[field] != legacy_row[field]
    )
    report = scraping.legacy_extraction_differences(spark, awkward_tables).collect()
    assert (
        Counter({(row.source, row.field): row.differing for row in report}) == expected
    )
    assert {row.source: row.cards for row in report} == Counter(
        record["source"] for record in current
    )


def test_pages_after_blocked_request_are_ignored(spark):
    pages = make_pages_df(
        spark,
        *[{"status": status, "html": CARD} for status in (200, 500, 429, 200, 403)],
    )
    summary = crawls.summarize_crawls(
        crawls.get_attempted_pages(pages, cards.count_cards(pages))
    )
    assert_same_rows(summary, [(1, "primary", "wire", 3, 1, 1, 1, 1)])
    assert_same_rows(
        crawls.select_source(summary), [(1, "fallback", "blocked", None, 0, 3, 1, 2)]
    )


def test_rerun_replaces_snapshots(spark, tmp_path):
    output = VersionedFolder(spark, tmp_path)
    first_version = scrape.write_snapshots(
        make_pages_df(spark, {"html": CARD * 5}), output, RUN_TIME
    )
    lines = [
        line
        for file in Path(first_version.path(scrape.RECORDS)).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["pos"] for line in lines) == [1, 2, 3, 4, 5]
    assert all("₹" in line and "🚀" in line for line in lines)

    scrape.write_snapshots(make_pages_df(spark, {"html": CARD * 4}), output, RUN_TIME)
    assert scrape.read_snapshots(output.latest()).isEmpty()
    assert_same_rows(
        output.latest().read(REPORT), [(1, "fallback", "too_few", None, 0, 1, 1, 0)]
    )


@pytest.mark.parametrize("legacy, written", [(False, None), (True, "2026-04-25")])
def test_missing_date_is_filled_only_in_legacy_mode(spark, tmp_path, legacy, written):
    pages = make_pages_df(spark, {"html": "<article>Acme</article>" * 5})
    output = VersionedFolder(spark, tmp_path)
    records = scrape.read_snapshots(
        scrape.write_snapshots(pages, output, RUN_TIME, legacy=legacy)
    )
    assert_same_rows(records.select("date_published"), [(written,)] * 5)
