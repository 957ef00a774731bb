"""Persistent state shared between jobs, stored under one root directory."""

from pyspark.sql import SparkSession

from dealsift import schemas
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.versions import KeyedTable, VersionedFolder


class Store:
    """Storage for the lead table, raw archive, saved models, and the stage outputs and manifest of refresh runs.

    A missing table starts empty, or is seeded from the Parquet data at ``initial_leads`` or ``initial_archive``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_leads: str | None = None,
        initial_archive: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.leads = LeadTable(spark, f"{self.root}/leads")
        self.archive = KeyedTable(
            spark, f"{self.root}/archive", schemas.ARCHIVE, ["article_url"]
        )
        self.runs = KeyedTable(
            spark, f"{self.root}/runs", schemas.FINISHED_RUN, ["run_id"]
        )
        self.models = VersionedFolder(spark, f"{self.root}/models")
        self.snapshots = VersionedFolder(spark, f"{self.root}/snapshots")
        self.scored = VersionedFolder(spark, f"{self.root}/scored")
        self.reports = VersionedFolder(spark, f"{self.root}/reports")
        if initial_leads:
            self.leads.start_from(initial_leads)
        if initial_archive:
            self.archive.start_from(initial_archive)
