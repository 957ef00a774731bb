"""Publish lead exports for the sales teams and metrics for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame

from dealsift import schemas
from dealsift.operators import dashboard
from dealsift.operators.reports import export_rows
from dealsift.sources.csv_files import read_csv, write_csv
from dealsift.sources.json_files import write_json_lines
from dealsift.sources.scratch import materialize
from dealsift.sources.versions import VersionedFolder

FIGURES, DOCUMENT = "figures", "dashboard.json"


def export_name(export_date: date) -> str:
    return f"startup_funding_{export_date.isoformat()}.csv"


def export_leads(
    leads: DataFrame, output: VersionedFolder, export_date: date
) -> DataFrame:
    """Commit the leads to a dated folder of fully quoted CSV files and read them back.

    Reading the files in filename order preserves the sort order of the lead list.
    """
    with output.commit() as version:
        path = version.path(export_name(export_date))
        write_csv(export_rows(leads), path, quote_all=True)
    return read_csv(output.spark, path, schemas.EXPORTED_LEAD)


def publish_dashboard(leads: DataFrame, output: VersionedFolder) -> DataFrame:
    """Commit the dashboard as a metrics table and a single JSON document, and return the metrics.

    The leads are scanned once, so all metrics reflect the same snapshot of the table.
    """
    aggregates = materialize(dashboard.aggregate_by_dimension(leads))
    with output.commit() as version:
        metrics = version.write(
            FIGURES, dashboard.compute_dashboard_metrics(aggregates)
        )
        write_json_lines(
            dashboard.build_dashboard_document(metrics), version.path(DOCUMENT)
        )
    return metrics
