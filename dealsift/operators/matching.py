"""Record linkage for raw records that describe the same event but are missed by exact deduplication."""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    rint,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift import rules
from dealsift.functions.amounts import normalize_amount, to_usd_millions_with_rates
from dealsift.functions.anchors import ReportGroup, MatchTolerance, assign_to_anchors
from dealsift.functions.dates import parse_iso_date, read_news_date
from dealsift.functions.names import INVESTOR_PLACEHOLDERS, investor_list
from dealsift.functions.text import null_if_empty, normalize_whitespace, strip
from dealsift.operators.cleaning import (
    ANNOUNCEMENT_KEY,
    normalize_amounts,
    normalize_cities,
    normalize_sectors,
)
from dealsift.operators.quality import article_url_or_null, startup_name_or_null
from dealsift.operators.resolution import resolve_company_names
from dealsift.scaling import bloom
from dealsift.scaling.barriers import method_break
from dealsift.scaling.graphs import (
    connected_components,
    label_clusters,
    with_group_representative,
)
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

# Maximum days spanned by a deal's reports, and maximum days between the anchor and a report with no amount.
MAX_SPAN_DAYS, MAX_VAGUE_DAYS = 7, 3
# Relative tolerance against the anchor's amount, to allow for rounding and exchange rates.
AMOUNT_TOLERANCE = 0.06
LEVELS_PER_TOLERANCE = 12

# Announcement attributes, and the lowercase placeholders that are treated as missing values.
ATTRIBUTE_COLUMNS = (
    "startup_name",
    "funding_amount_usd_mn",
    "funding_round",
    "sector",
    "investor_names",
    "city",
    "date_published",
)
UNKNOWN_TEXTS = ("", rules.UNKNOWN.lower(), rules.UNDISCLOSED.lower(), "n/a")

_CELLS_PER_BATCH = 10_000


def cluster_announcements(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each record's cluster id and size, linking records transitively by URL or by name and date."""
    keyed = raw.select(
        "record_id",
        article_url_or_null(sites).alias("link"),
        startup_name_or_null().alias("name"),
        read_news_date(col("date_published")).alias("day"),
    ).distinct()
    name_date_key = when(isnotnull("name") & isnotnull("day"), struct("name", "day"))
    records = materialize(
        keyed.select("record_id", "link", name_date_key.alias("story"))
    )
    linked = with_group_representative(
        with_group_representative(records, "link", "record_id", "a"),
        "story",
        "record_id",
        "b",
    )
    linked = materialize(
        linked.select(
            "record_id", "a", "b", coalesce("a", "b", "record_id").alias("node")
        )
    )
    clustered = label_clusters(
        linked.select("record_id", "node"), "node", linked.select("a", "b"), "record_id"
    )
    return clustered.select("record_id", "cluster_id", "cluster_size")


def consolidate_announcements(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge each cluster from ``cluster_announcements`` into one row with the latest non-null ``ATTRIBUTE_COLUMNS``.

    ``recovered`` counts the attributes missing from the cluster's first record and filled from another. Each attribute
    is computed as an aggregate, so a very large cluster never has to be collected.
    """

    def null_if_unknown(text: Column) -> Column:
        return when(~lower(text).isin(*UNKNOWN_TEXTS), text)

    records = raw.drop("batch_id", "article_url", "source").distinct()
    cleaned = normalize_cities(
        method_break(normalize_sectors(normalize_amounts(records)))
    )
    attributes = cleaned.withColumns(
        {
            **{
                name: null_if_unknown(strip(col(name)))
                for name in ("startup_name", "funding_round", "investor_names", "city")
            },
            "sector": nullif("sector", lit(rules.OTHER_SECTOR)),
            "date_published": read_news_date(col("date_published")),
        }
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in ATTRIBUTE_COLUMNS)
    recency = struct("scraped_at", "record_id")
    clusters = attributes.join(cluster_announcements(raw, sites), "record_id").groupBy(
        "cluster_id"
    )
    merged = clusters.agg(
        count("*").alias("records"),
        *[
            max_by(name, when(isnotnull(name), recency)).alias(name)
            for name in ATTRIBUTE_COLUMNS
        ],
        min_by(non_null_count, "record_id").alias("known_at_first"),
    )
    return merged.withColumn("recovered", non_null_count - col("known_at_first")).drop(
        "known_at_first"
    )


def group_deals(
    raw: DataFrame,
    max_span_days: int = MAX_SPAN_DAYS,
    tolerance: float = AMOUNT_TOLERANCE,
    rates: Mapping[str, float] = rules.USD_RATES,
) -> DataFrame:
    """Assign a ``deal_id``, the deal's smallest ``record_id``, to each record that names a company.

    A deal's reports resolve to the same company, span at most ``max_span_days`` and name at most one funding stage.
    Each is matched to the deal's anchor, its earliest complete report. Amounts, converted using ``rates``, must match
    the anchor's within roughly ``tolerance``. A report whose investors are disjoint from the anchor's belongs to a
    separate deal, along with all such reports transitively linked to it by shared investors. Reports without a
    parseable date fall back to their scrape date.

    Reports are first pre-aggregated into *cells* by company, day, stage and amount bucket. The data a task holds per
    company is therefore bounded by the date range, regardless of the number of reports.
    """
    reports = materialize(_reports(raw, tolerance, rates))
    limits = MatchTolerance(
        max_span_days, min(MAX_VAGUE_DAYS, max_span_days), LEVELS_PER_TOLERANCE
    )
    anchored = skew_join(
        reports,
        materialize(_assign_anchors(reports, limits)),
        ["cell"],
        row_key=["record_id"],
    )
    day = date_from_unix_date("cell.day")
    anchored = anchored.withColumns(
        {"company": col("cell.company"), "date_published": day}
    )

    report_names = col("investor_names")
    anchor_names = col("backer_names")
    investors, anchor_investors = (
        investor_list(names, (*INVESTOR_PLACEHOLDERS, "n/a"))
        for names in (report_names, anchor_names)
    )
    is_disjoint = (
        (report_names != anchor_names)
        & ~arrays_overlap(investors, anchor_investors)
        & (size(anchor_investors) > 0)
    )
    output_cols = [
        "record_id",
        "source",
        "startup_name",
        "company",
        "date_published",
        "funding_amount_usd_mn",
    ]
    anchored = materialize(
        anchored.select(
            *output_cols, "anchor", when(is_disjoint, investors).alias("own_backers")
        )
    )

    # Only anchors with at least one investor mismatch need their reports regrouped.
    has_investor_mismatch = size("own_backers") > 0
    to_regroup, unaffected = bloom.split(
        anchored, anchored.where(has_investor_mismatch), "anchor"
    )
    secondary_deal = when(
        has_investor_mismatch, coalesce("side_deal", "record_id")
    ).alias("side_deal")
    keyed = to_regroup.join(_find_secondary_deals(anchored), "record_id", "left")
    keyed = materialize(
        keyed.select(*output_cols, struct("anchor", secondary_deal).alias("deal"))
    )
    regrouped = materialize(
        with_group_representative(keyed, "deal", "record_id", "deal_id").select(
            "deal_id", *output_cols
        )
    )
    return regrouped.union(unaffected.select("anchor", *output_cols))


def find_reworded_announcements(raw: DataFrame) -> DataFrame:
    """Return the reports of deals published on multiple sites that exact deduplication would count more than once."""
    reports = group_deals(raw)
    site = null_if_empty(lower(normalize_whitespace(col("source"))))
    # Prefilter single-source deals so that only their source is shuffled, not their full rows.
    sources = reports.groupBy("deal_id").agg(
        (F.min("source") < F.max("source")).alias("differ")
    )
    reports = materialize(
        bloom.apply_bloom_filter(
            reports, materialize(sources.where("differ")), "deal_id"
        )
    )
    deals = reports.groupBy("deal_id").agg(
        count("*").alias("reports"),
        count_distinct(site).alias("sites"),
        count_distinct(*ANNOUNCEMENT_KEY).alias("exact_announcements"),
    )
    reworded_deals = materialize(
        deals.where((col("sites") > 1) & (col("exact_announcements") > 1))
    )
    return skew_join(reports, reworded_deals, ["deal_id"], row_key=["record_id"])


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate rows. Only rows with a repeated id are shuffled; the rest are re-read from ``records``."""
    keyed = records.withColumn("_id", zeroifnull("record_id"))
    duplicate_ids = materialize(keyed.groupBy("_id").count().where(col("count") > 1))
    possible_duplicates, unique_records = bloom.split(keyed, duplicate_ids, "_id")
    return unique_records.drop("_id").unionByName(
        materialize(possible_duplicates.drop("_id").distinct())
    )


def _reports(raw: DataFrame, tolerance: float, rates: Mapping[str, float]) -> DataFrame:
    """Add each record's ``cell`` key. Amounts and dates are parsed before the company name join to keep it narrow."""
    records = _deduplicate_records(
        raw.drop("batch_id", "sector", "city", "article_url")
    )
    normalized = method_break(
        records.withColumn("funding_amount", normalize_amount(col("funding_amount")))
    )
    converted = normalized.withColumn(
        "funding_amount_usd_mn",
        to_usd_millions_with_rates(col("funding_amount"), rates),
    )

    raw_date = col("date_published")
    amount = col("funding_amount_usd_mn")
    iso_date = parse_iso_date(regexp_extract(raw_date, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0))
    stage = lower(normalize_whitespace(col("funding_round")))
    parsed = method_break(converted).withColumns(
        {
            "date_published": coalesce(
                read_news_date(raw_date), iso_date, col("scraped_at").cast("date")
            ),
            "stage": when(
                stage.isin([name.lower() for name in rules.FUNDING_ROUNDS]), stage
            ),
        }
    )
    resolved = skew_join(
        parsed, resolve_company_names(records), ["startup_name"], row_key=["record_id"]
    )
    amount_bucket = (
        rint(log(amount) / math.log1p(tolerance) * LEVELS_PER_TOLERANCE)
        .cast("long")
        .alias("level")
    )
    cell = struct(
        "company", unix_date("date_published").alias("day"), "stage", amount_bucket
    )
    return resolved.select(
        "record_id",
        "source",
        "startup_name",
        amount,
        "investor_names",
        cell.alias("cell"),
    )


def _find_secondary_deals(anchored: DataFrame) -> DataFrame:
    """Return ``(record_id, side_deal)`` for reports that conflict with the same anchor and share an investor."""
    exploded = anchored.select(
        "record_id", "anchor", explode("own_backers").alias("investor")
    )
    linked = with_group_representative(
        exploded.withColumn("backing", struct("anchor", "investor")),
        "backing",
        "record_id",
        "b",
    )
    return connected_components(linked.select(col("record_id").alias("a"), "b")).toDF(
        "record_id", "side_deal"
    )


def _assign_anchors(reports: DataFrame, limits: MatchTolerance) -> DataFrame:
    """Map each ``cell`` to its ``anchor`` (the smallest id assigned to it) and that anchor's ``backer_names``."""
    schema = StructType.fromDDL(
        "company string, day int, stage string, level long, anchor long, backer_names string"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_company(company: str, rows: Iterable[tuple]) -> Iterator[tuple]:
        investors_by_cell = {ReportGroup(*cell): names for _, *cell, names in rows}
        min_id_by_anchor = {}
        for cell, anchor in sorted(
            assign_to_anchors(investors_by_cell, limits),
            key=lambda pair: pair[0].first_id,
        ):
            min_id = min_id_by_anchor.setdefault(anchor, cell.first_id)
            yield company, cell.day, cell.stage, cell.level, min_id, investors_by_cell[
                anchor
            ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        assignments = (
            cell
            for group in groupby(rows, itemgetter(0))
            for cell in process_company(*group)
        )
        while chunk := list(islice(assignments, _CELLS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    cells = reports.select("*", "cell.*").groupBy("company", "day", "stage", "level")
    cells = cells.agg(
        F.min("record_id").alias("first_id"),
        count("*").alias("reports"),
        min_by("investor_names", "record_id").alias("backer_names"),
    )
    by_company = cells.select(
        "company", *ReportGroup._fields, "backer_names"
    ).repartition("company")
    anchored = by_company.sortWithinPartitions("company").mapInArrow(
        process_partition, schema
    )
    return anchored.select(
        struct("company", "day", "stage", "level").alias("cell"),
        "anchor",
        "backer_names",
    )
