"""Rewrites the lead table as sorted files with min/max statistics and an index, which queries use for data skipping.

Leads loaded afterwards are stored in separate versions, which every query scans until the table is reindexed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit, regexp_extract

from dealsift import schemas
from dealsift.functions.leads import storage_order
from dealsift.operators.search import Filters, filter_leads
from dealsift.scaling.ordering import with_running_sum
from dealsift.scaling.sizing import estimated_bytes
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.scratch import temporary_results
from dealsift.sources.versions import ROWS, Table, Version

RANGES, INDEX = "ranges", "index"
RANGE_COLUMNS = ("sector", "lead_score", "date_published", "lead_priority")
INDEX_COLUMNS = ("id", "article_url")
FILE_BYTES = 256 * 1024 * 1024


def index_leads(table: LeadTable, num_files: int | None = None) -> Version:
    """Commit all leads in storage order, split evenly into ``num_files`` files (default: about ``FILE_BYTES`` each).

    The version also stores per-file min/max statistics and a sorted index that maps each id and URL to its file.
    """
    leads = table.read()
    num_files = num_files or estimated_bytes(leads) // FILE_BYTES + 1
    with temporary_results(), table.revise("indexed") as version:
        numbered = with_running_sum(
            leads, [], storage_order(), lit(1), "before", "total"
        )
        partition_id = call_function(
            "div", col("before") * least(lit(num_files), "total"), col("total")
        )
        partitioned = numbered.repartitionById(
            num_files, partition_id.cast("int")
        ).sortWithinPartitions(*storage_order())
        version.write(ROWS, partitioned.select(*schemas.LEAD_FIELDS))

        written = read_indexed_leads(version)
        bounds = [
            agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
            for name in RANGE_COLUMNS
            for agg_fn in (F.min, F.max)
        ]
        file_stats = written.groupBy("file_no", "file_name").agg(
            count("*").alias("leads"), *bounds
        )
        entries = (
            written.unpivot("file_no", list(INDEX_COLUMNS), "column", "value")
            .dropna()
            .distinct()
        )
        version.write_all(
            {RANGES: file_stats, INDEX: entries.orderBy("column", "value")}
        )
    return version


def read_indexed_leads(version: Version) -> DataFrame:
    """Read the leads committed by ``index_leads``, adding each row's 1-based ``file_no`` and its ``file_name``."""
    file_name = col("_metadata.file_name")
    file_no = regexp_extract(file_name, "part-([0-9]+)", 1).cast("int") + 1
    return version.read(ROWS, schemas.LEAD).select(
        "*", file_no.alias("file_no"), file_name.alias("file_name")
    )


def matching_leads(table: Table, filters: Filters) -> DataFrame:
    """Return the leads that match the filters, using min/max statistics to skip files."""
    may_match = (
        lit(True)
        if filters.min_score is None
        else col("max_lead_score") >= filters.min_score
    )
    for name in ("sector", "lead_priority"):
        if filter_value := getattr(filters, name):
            may_match &= lit(filter_value).between(
                col(f"min_{name}"), col(f"max_{name}")
            )
    versions = table.current()
    if not _is_indexed(versions):
        return filter_leads(table.scan(versions), filters)
    return filter_leads(
        _read_selected_files(
            table, versions, versions[-1].read(RANGES).filter(may_match)
        ),
        filters,
    )


def lookup_leads(table: Table, column: str, value: str) -> DataFrame:
    """Look up leads by exact match on one of ``INDEX_COLUMNS``, using the index to skip files."""
    if column not in INDEX_COLUMNS:
        raise ValueError(f"Leads are looked up by {' or '.join(INDEX_COLUMNS)}.")
    versions = table.current()
    predicate = col(column) == value
    if not _is_indexed(versions):
        return table.scan(versions).filter(predicate)
    entries = (
        versions[-1]
        .read(INDEX)
        .filter((col("column") == column) & (col("value") == value))
    )
    return _read_selected_files(
        table, versions, versions[-1].read(RANGES).join(entries, "file_no", "left_semi")
    ).filter(predicate)


def _is_indexed(versions: list[Version]) -> bool:
    return bool(versions) and versions[-1].has(INDEX)


def _read_selected_files(
    table: Table, versions: list[Version], selected_files: DataFrame
) -> DataFrame:
    """Read ``selected_files`` from the indexed version, plus all leads loaded since indexing."""
    *later_versions, indexed_version = versions
    paths = [
        f"{indexed_version.path(ROWS)}/{row.file_name}"
        for row in selected_files.select("file_name").collect()
    ]
    unindexed_leads = table.scan(later_versions)
    return (
        unindexed_leads.unionByName(
            table.spark.read.schema(table.schema).parquet(*paths)
        )
        if paths
        else unindexed_leads
    )
