"""Cleans raw snapshots and writes the resulting leads as CSV."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealsift import schemas
from dealsift.functions.dates import truncate_to_second
from dealsift.operators import snapshots
from dealsift.operators.cleaning import clean_records, build_cleaning_report
from dealsift.scaling.concurrency import run_concurrently
from dealsift.sources.csv_files import read_csv, write_csv
from dealsift.sources.scratch import materialize
from dealsift.sources.versions import QUARANTINE, REPORT, Version, VersionedFolder

LEADS = "leads"


def validate_snapshots(files: DataFrame, output: VersionedFolder) -> DataFrame:
    """Quarantine unreadable files and return the status and element counts of every file."""
    file_report = materialize(
        snapshots.build_file_report(
            snapshots.split_snapshots(files), "written_at", "content", "file_name"
        )
    )
    with output.commit() as version:
        version.write(QUARANTINE, snapshots.find_unreadable_files(file_report))
    return file_report.drop("written_at", "content", "file_name")


def read_snapshot_records(files: DataFrame, output: VersionedFolder) -> DataFrame:
    """Return the snapshot records and commit a report of the files that contain none."""
    elements = materialize(snapshots.split_snapshots(files))
    with output.commit() as version:
        version.write(
            REPORT, snapshots.build_file_report(elements).filter(col("objects") == 0)
        )
    return snapshots.extract_snapshot_records(elements).drop("written_at", "file_name")


def clean_files(elements: DataFrame, legacy: bool = False) -> DataFrame:
    """Clean each snapshot file as a separate batch, using its write time as the run time."""
    records = snapshots.extract_snapshot_records(elements)
    return clean_records(
        records,
        truncate_to_second(col("written_at")),
        ["pos"],
        ["file_id", "file_name"],
        legacy,
    )


def clean_runs(
    records: DataFrame, run_time: datetime, legacy: bool = False
) -> DataFrame:
    """Clean the records of each crawl run as a separate batch."""
    return clean_records(records, run_time, ["pos"], ["run_id"], legacy)


def clean_snapshots_to_csv(
    files: DataFrame, output: VersionedFolder, legacy: bool = False
) -> Version:
    """Commit the cleaned leads from readable files with a per-file report, and quarantine the remaining files."""
    elements = materialize(snapshots.split_snapshots(files))
    with output.commit() as version:
        quarantine = {QUARANTINE: snapshots.find_unreadable_files(elements)}
        _write_cleaned(
            version,
            clean_files(elements, legacy).drop("file_name"),
            "file_id",
            **quarantine
        )
    return version


def clean_runs_to_csv(
    records: DataFrame,
    output: VersionedFolder,
    run_time: datetime,
    legacy: bool = False,
) -> Version:
    """Commit the cleaned leads from the scrape job's snapshots with a per-run report."""
    with output.commit() as version:
        _write_cleaned(version, clean_runs(records, run_time, legacy), "run_id")
    return version


def read_cleaned_files(version: Version) -> DataFrame:
    """Read the leads committed by ``clean_snapshots_to_csv``, including ``file_id`` and ``pos``."""
    return read_csv(version.spark, version.path(LEADS), schemas.FILE_LEAD)


def _write_cleaned(
    version: Version, cleaned: DataFrame, batch: str, **parts: DataFrame
) -> None:
    leads = materialize(cleaned)
    run_concurrently(
        version.spark,
        lambda: write_csv(leads.drop("copies"), version.path(LEADS)),
        lambda: version.write_all(
            {REPORT: build_cleaning_report(leads, [batch]), **parts}
        ),
    )
