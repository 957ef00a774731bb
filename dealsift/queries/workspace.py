"""Default run times and scratch output locations shared by the predefined queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from dealsift.sources.scratch import new_scratch_path
from dealsift.sources.stores import Store
from dealsift.sources.tables import table_path
from dealsift.sources.versions import VersionedFolder

# Fixed defaults keep results reproducible. Every query that uses one takes it as an argument.
RUN_TIME = datetime(2026, 4, 25, 18, 30)
RUN_DATE = RUN_TIME.date()
MAINTENANCE_DATE = date(2026, 4, 12)


def new_output(spark: SparkSession, name: str) -> VersionedFolder:
    return VersionedFolder(spark, new_scratch_path(spark, name))


def new_store(
    spark: SparkSession, tables: str, leads: bool = False, archive: bool = False
) -> Store:
    """Create a scratch store, optionally seeded with the stored ``leads`` and raw ``archive`` from ``tables``."""
    initial_leads_path = table_path(tables, "stored_leads") if leads else None
    initial_archive_path = table_path(tables, "raw_archive") if archive else None
    return Store(
        spark,
        new_scratch_path(spark, "store"),
        initial_leads_path,
        initial_archive_path,
    )
