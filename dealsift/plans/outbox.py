"""Maintains saved searches and their alert outbox. Does not send alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealsift import schemas
from dealsift.operators import alerts
from dealsift.sources.scratch import materialize, temporary_results
from dealsift.sources.versions import APPEND, KeyedTable, Table


class Outbox:
    """Stores saved ``searches`` and their ``alerts`` for leads appended to a lead table.

    A search keeps its original id and start time. Alerts have one row per search and day, upserted when that day has
    new leads, so reruns create no duplicates. Each commit label checkpoints the last processed lead and search
    versions, so an interruption loses no alerts and the next run resumes from the earliest changed day.
    """

    def __init__(self, root: str, leads: Table):
        self._leads = leads
        self.searches = KeyedTable(
            leads.spark,
            f"{root}/searches",
            alerts.SAVED_SEARCH_SCHEMA,
            alerts.SEARCH_KEY,
        )
        self.alerts = KeyedTable(
            leads.spark, f"{root}/alerts", alerts.ALERT_SCHEMA, alerts.ALERT_KEY
        )

    def update(self, requests: DataFrame) -> DataFrame:
        """Save new searches from a request log, update the alerts, and return all alerts."""
        with temporary_results():
            self._save_new_searches(requests)
            self._alert_open_days()
        return self.alerts.read()

    def _save_new_searches(self, requests: DataFrame) -> None:
        new_searches = alerts.extract_saved_searches(requests).join(
            self.searches.read(), list(alerts.SEARCH_KEY), "left_anti"
        )
        if not (new_searches := materialize(new_searches)).isEmpty():
            self.searches.upsert(new_searches)

    def _alert_open_days(self) -> None:
        checkpoint = next(
            (
                version.label
                for version in self.alerts.history()
                if version.mode == APPEND
            ),
            "0-0",
        )
        leads_version, searches_version = map(int, checkpoint.split("-"))
        label = (
            f"{_last_append_version(self._leads)}-{_last_append_version(self.searches)}"
        )
        new_leads = self._leads.appended(schemas.LEAD, after=leads_version).select(
            "scraped_at"
        )
        new_searches = self.searches.appended(
            alerts.SAVED_SEARCH_SCHEMA, after=searches_version
        ).select("since")
        if (
            start_date := new_leads.union(new_searches)
            .agg(F.min("scraped_at").cast("date"))
            .first()[0]
        ):
            recent_leads = self._leads.appended(schemas.LEAD).filter(
                col("scraped_at") >= start_date
            )
            self.alerts.upsert(
                alerts.build_daily_alerts(
                    materialize(self.searches.read()), recent_leads
                ),
                label,
            )


def _last_append_version(table: Table) -> int:
    return next(
        (version.number for version in table.history() if version.mode == APPEND), 0
    )
