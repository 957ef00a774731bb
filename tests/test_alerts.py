"""Tests for saved-search alerts and the outbox, using hand-computed expected results."""

from datetime import date, datetime

from dealsift import schemas
from dealsift.operators.alerts import build_daily_alerts, extract_saved_searches
from dealsift.plans.outbox import Outbox
from dealsift.sources.stores import Store
from tests.support import assert_same_rows, make_df, stop_before_commit, write_parquet


def search(request_id, day, hour, **filters):
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 4, day, hour),
        "route": "list",
        **filters,
    }


def lead(lead_id, day, hour, score=8, **overrides):
    record = {
        "id": lead_id,
        "scraped_at": datetime(2026, 4, day, hour),
        "lead_score": score,
        "lead_priority": "High",
    }
    return record | {"city": "Pune"} | overrides


def test_alerts_include_matching_high_priority_leads_since_first_request(spark):
    requests = [
        search(5, 12, 9, city="Pune", min_score="7up"),
        search(3, 13, 0, city="Pune", min_score="7", sector=""),
    ]
    requests += [
        search(6, 13, 12, min_score="high"),
        search(7, 12, 0, lead_priority="Low"),
    ]
    requests += [
        search(8, 12, 0, city="pune"),
        requests[0],
        search(1, 1, 0) | {"route": "lookup"},
    ]
    leads = [
        lead("too early", 12, 8),
        lead("on time", 12, 9, funding_amount_usd_mn=1.5),
        lead("weak", 12, 10, score=6),
    ]
    leads += [
        lead("unscored", 14, 1, score=None),
        lead("elsewhere", 14, 1, city=None, funding_amount_usd_mn=4.0),
    ]
    leads += [
        lead("best", 14, 2, score=9),
        lead("dated", 14, 2, date_published=date(2026, 4, 1)),
        lead("zed", 14, 3),
    ]
    leads += [lead("not high", 14, 4, lead_priority="HIGH")]
    searches_df = extract_saved_searches(
        make_df(spark, schemas.SEARCH_REQUESTS, requests)
    )
    assert_same_rows(
        build_daily_alerts(
            searches_df, make_df(spark, schemas.LEAD, leads), listed_leads=2
        ),
        [
            (3, date(2026, 4, 12), 1, 1.5, ["on time"]),
            (3, date(2026, 4, 14), 3, 0.0, ["best", "zed"]),
            (6, date(2026, 4, 14), 5, 4.0, ["unscored", "best"]),
        ],
    )


def test_outbox_records_each_alert_exactly_once(spark, tmp_path):
    def update_outbox(*requests):
        alerts = outbox.update(
            make_df(spark, schemas.SEARCH_REQUESTS, requests)
        ).collect()
        return sorted(
            (alert.search_id, alert.alert_date.day, alert.lead_ids) for alert in alerts
        )

    write_parquet(
        tmp_path / "old.parquet", schemas.LEAD, [lead("stored before", 12, 5)]
    )
    leads_table = Store(spark, tmp_path / "store", str(tmp_path / "old.parquet")).leads
    outbox = Outbox(str(tmp_path / "outbox"), leads_table)
    first_request = search(5, 12, 0)
    leads_table.append(
        make_df(spark, schemas.LEAD, [lead("a", 12, 6), lead("b", 13, 6)])
    )
    with stop_before_commit(outbox.alerts):
        update_outbox(first_request)
    assert (
        update_outbox(first_request)
        == update_outbox(first_request)
        == [(5, 12, ["a"]), (5, 13, ["b"])]
    )
    assert len(list(outbox.alerts.history())) == 1

    leads_table.append(make_df(spark, schemas.LEAD, [lead("c", 13, 7)]))
    expected = [(5, 12, ["a"]), (5, 13, ["b", "c"]), (9, 13, ["b", "c"])]
    assert update_outbox(search(4, 12, 0), search(9, 13, 0, city="Pune")) == expected
    assert outbox.alerts.scan([outbox.alerts.latest()]).count() == 2
