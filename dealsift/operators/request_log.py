"""Batch evaluation of logged search and lookup requests using only equi-joins.

A request's four text filters, with the empty string for an unset one, form a *filter key* that identifies a list of
leads. A lead matches at most sixteen keys, one per subset of unset filters, so leads and requests are joined on that
key instead of being compared pairwise. Lists are sorted by score, so ``min_score`` only truncates a list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from dealsift import rules
from dealsift.functions.leads import lead_sort_order
from dealsift.functions.numbers import zero_if_null, read_leading_integer
from dealsift.operators.search import RANK_COLUMNS, page_count
from dealsift.scaling.ordering import with_position
from dealsift.scaling.skew import prefilter_by_broadcast, skew_join
from dealsift.sources.scratch import materialize

FILTER_KEY = rules.FILTER_COLUMNS
# A cell is a contiguous range of a lead list: the leads with the same score and publication month.
CELL_KEY = (*FILTER_KEY, "cell")
RESULT_COLUMNS = ("id", "startup_name", "lead_score", "date_published")

# Number of range bins per lead list, used to find the cells that overlap the requested pages.
NUM_RANGE_BINS = 4096
# Sentinel for both an unset ``min_score`` and a null score, so that a single comparison implements the filter.
NO_SCORE = -(2**40)


def explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching filter key. A null or empty value matches only an unset filter."""
    unset = lit("")
    for name in FILTER_KEY:
        filter_values = when(col(name) != "", array(unset, name)).otherwise(
            array(unset)
        )
        df = df.withColumn(name, explode(filter_values))
    return df


def search_filters() -> list[Column]:
    """Return a request's filter key and ``min_score`` columns, parsed the same way as in the service."""
    min_score = coalesce(read_leading_integer(col("min_score")), lit(NO_SCORE)).alias(
        "min_score"
    )
    return [*[coalesce(name, lit("")).alias(name) for name in FILTER_KEY], min_score]


def parse_search_requests(request_log: DataFrame) -> DataFrame:
    """Return the distinct search requests in a log, with parameters parsed the same way as in the service."""

    def parse_int_param(name: str, default: int) -> Column:
        return coalesce(read_leading_integer(col(name)), lit(default))

    page_size = least(
        greatest(parse_int_param("page_size", rules.DEFAULT_PAGE_SIZE), lit(1)),
        lit(rules.MAX_PAGE_SIZE),
    )
    searches = request_log.filter(col("route") == "list").select(
        "request_id",
        *search_filters(),
        greatest(parse_int_param("page", 1), lit(1)).alias("page"),
        page_size.alias("page_size"),
    )
    return searches.distinct()


def summarize_searches(request_log: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the match count, effective page and page size, and page count for each search."""
    requests = parse_search_requests(request_log)
    score_counts = _count_leads_per_filter(
        leads.groupBy(*FILTER_KEY, "lead_score").count(), requests, "lead_score"
    )
    with_totals = skew_join(
        requests,
        _count_matches(requests, score_counts),
        [*FILTER_KEY, "min_score"],
        row_key=["request_id"],
    )
    total_pages = page_count(col("total"), col("page_size")).alias("total_pages")
    return with_totals.select("request_id", "total", "page", "page_size", total_pages)


def compute_search_results(request_log: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per search and lead on the requested page, with the lead's ``pos`` among all matches.

    Cell offsets are computed from counts alone. Only leads in cells that overlap a requested page are replicated per
    filter key and sorted, using just their ranking columns. Identical searches are evaluated once.
    """
    requests = materialize(parse_search_requests(request_log))
    cell = struct(
        "lead_score", trunc("date_published", "month").alias("date_published")
    )
    keyed_leads = leads.select(
        struct(*FILTER_KEY).alias("own_values"), cell.alias("cell"), *RANK_COLUMNS
    )
    base_cells = materialize(keyed_leads.groupBy("own_values", "cell").count()).select(
        "*", "own_values.*"
    )
    # Window partitions stay small: a filter key has few cells, however many leads it matches.
    preceding_window = (
        Window.partitionBy(*FILTER_KEY)
        .orderBy(*lead_sort_order()[:2])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cells = _count_leads_per_filter(base_cells, requests, "cell").select("*", "cell.*")
    cells = materialize(
        cells.withColumn("before", zero_if_null(F.sum("leads").over(preceding_window)))
    )

    search_key = [*FILTER_KEY, "min_score", "page", "page_size"]
    slots = materialize(
        _explode_page_slots(
            requests.select(*search_key).distinct(), _count_matches(requests, cells)
        )
    )
    pruned_cells = materialize(_prune_cells(cells, slots))
    cell_filters = skew_join(
        explode_filter_combinations(base_cells),
        pruned_cells,
        CELL_KEY,
        row_key=["own_values"],
    )
    cell_filters = cell_filters.groupBy("own_values", "cell").agg(
        collect_list(struct(*FILTER_KEY, "before")).alias("lists")
    )
    candidates = materialize(
        skew_join(
            keyed_leads,
            materialize(cell_filters),
            ["own_values", "cell"],
            row_key=["id"],
        )
    )
    exploded = candidates.select(*RANK_COLUMNS, inline("lists"))
    ranked = with_position(
        exploded, [*FILTER_KEY, "before"], lead_sort_order()[1:], "in_cell"
    )
    ranked = ranked.select(
        *FILTER_KEY, (col("before") + col("in_cell")).alias("place"), *RANK_COLUMNS
    )

    page_rows = materialize(
        skew_join(slots, ranked, [*FILTER_KEY, "place"], row_key=search_key)
    )
    names = prefilter_by_broadcast(leads.select("id", "startup_name"), page_rows, "id")
    page_rows = skew_join(page_rows, names, ["id"], row_key=search_key)
    pages = page_rows.groupBy(*search_key).agg(
        collect_list(struct("pos", *RESULT_COLUMNS)).alias("page_of_leads")
    )
    return skew_join(requests, pages, search_key, row_key=["request_id"]).select(
        "request_id", inline("page_of_leads")
    )


def compute_lookup_results(request_log: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per lookup: status 200 with the lead's columns, or status 404 with nulls."""
    lookups = (
        request_log.filter(col("route") == "lookup")
        .select("request_id", "lead_id")
        .distinct()
    )
    requested_leads = prefilter_by_broadcast(
        leads.withColumn("lead_id", col("id")), lookups, "lead_id"
    )
    joined = skew_join(
        lookups, requested_leads, ["lead_id"], "left", row_key=["request_id"]
    )
    return joined.select(
        "request_id",
        when(isnull("id"), 404).otherwise(200).alias("status"),
        *leads.columns,
    )


def _count_leads_per_filter(
    counts: DataFrame, requests: DataFrame, group_column: str
) -> DataFrame:
    """Count ``leads`` per requested filter key and ``group_column``. Only pre-aggregated counts are exploded."""
    requested = skew_join(
        explode_filter_combinations(counts),
        requests,
        FILTER_KEY,
        "left_semi",
        row_key=[group_column, "count"],
    )
    return requested.groupBy(*FILTER_KEY, group_column).agg(
        F.sum("count").alias("leads")
    )


def _count_matches(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``total`` matches, leads ``skipped`` before them, and ``list_size`` per filter key and ``min_score``.

    Unscored leads sort first, and any ``min_score`` skips them. Requested thresholds are unioned with the
    observed scores, so that a running sum counts the leads at or above each.
    """
    is_unscored = col("min_score") == NO_SCORE
    scores = counts.select(
        *FILTER_KEY, coalesce("lead_score", lit(NO_SCORE)).alias("min_score"), "leads"
    )
    thresholds = requests.select(*FILTER_KEY, "min_score", lit(0).alias("leads"))
    histogram = (
        scores.unionByName(thresholds)
        .groupBy(*FILTER_KEY, "min_score")
        .agg(F.sum("leads").alias("leads"))
    )
    filter_window = Window.partitionBy(*FILTER_KEY)
    unscored_count = F.sum(when(is_unscored, col("leads")).otherwise(0)).over(
        filter_window
    )
    return histogram.select(
        *FILTER_KEY,
        "min_score",
        F.sum("leads").over(filter_window.orderBy(desc("min_score"))).alias("total"),
        when(is_unscored, 0).otherwise(unscored_count).alias("skipped"),
        F.sum("leads").over(filter_window).alias("list_size"),
    )


def _explode_page_slots(searches: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Explode each search into one row per ``pos`` on its page, with ``place`` as the position in the full list."""
    with_counts = skew_join(
        searches,
        match_counts,
        [*FILTER_KEY, "min_score"],
        row_key=["page", "page_size"],
    )
    page_end = col("page").cast("long") * col("page_size")
    first_pos = page_end - col("page_size") + 1
    last_pos = least(page_end, "total")
    slots = with_counts.withColumn(
        "pos", explode(when(first_pos <= last_pos, sequence(first_pos, last_pos)))
    )
    list_position = col("skipped") + col("pos")
    return slots.select(
        *searches.columns,
        "pos",
        list_position.alias("place"),
        _range_bin(list_position).alias("stripe"),
    )


def _prune_cells(cells: DataFrame, slots: DataFrame) -> DataFrame:
    """Keep cells that share a filter key and range bin with a slot: all required cells, plus a few false positives."""
    with_size = cells.withColumn(
        "list_size", F.sum("leads").over(Window.partitionBy(*FILTER_KEY))
    )
    bins = sequence(
        _range_bin(col("before") + 1), _range_bin(col("before") + col("leads"))
    )
    join_key = [*FILTER_KEY, "stripe"]
    overlapping = with_size.withColumn("stripe", explode(bins)).join(
        slots.select(*join_key).distinct(), join_key, "left_semi"
    )
    return overlapping.select(*CELL_KEY, "before").distinct()


def _range_bin(place: Column) -> Column:
    return floor(place / col("list_size") * NUM_RANGE_BINS)
