"""Crawl statistics from the fetch log, and selection of the crawl that supplies each run's records.

A *crawl* is the set of pages sharing a ``run_id`` and ``crawl_role``, ordered by ``page_no`` and ``fetch_id``. A run
crawls its primary site, then the fallback site if that fails, and renders pages in a browser if it crashes.
These operators take a *page log*: the fetch log with each page's ``records`` count instead of its ``html``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    min_by,
    struct,
    when,
)

from dealsift import rules
from dealsift.functions.dates import truncate_to_hour
from dealsift.functions.numbers import zero_if_null
from dealsift.functions.text import case_when
from dealsift.scaling.ordering import with_running_sum
from dealsift.scaling.sizing import fits_broadcast
from dealsift.scaling.skew import skew_join
from dealsift.schemas import RAW_FIELDS

PRIMARY = "primary"
FALLBACK = "fallback"
BROWSER = "browser"
SITE_ROLES = (PRIMARY, FALLBACK)
ALL_ROLES = (PRIMARY, FALLBACK, BROWSER)

CRAWL_KEY = ("run_id", "crawl_role")
PAGE_ORDER = ("page_no", "fetch_id")
BROWSER_PREFIX = "browser-"


def is_blocked() -> Column:
    """Return whether the site blocked the request. A null status yields false, not null."""
    return coalesce(col("status").isin(*rules.BLOCK_STATUSES), lit(False))


def is_served() -> Column:
    """Return whether the response status is OK."""
    return col("status").eqNullSafe(rules.STATUS_OK)


def filter_by_roles(pages: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Filter pages to the given crawl roles."""
    return pages.filter(col("crawl_role").isin(*roles))


def mark_pages_to_parse(pages: DataFrame) -> DataFrame:
    """Add a ``to_parse`` flag for served or rendered pages that cannot be skipped based on status alone.

    Skips pages after a block, all pages of a blocked primary crawl, and the site crawls of runs that fell back to
    a browser. If the affected runs are too many to broadcast, their pages are parsed anyway, which is cheaper than
    shuffling the HTML of all pages.
    """
    role = col("crawl_role")
    sort_key = struct(*PAGE_ORDER)
    is_parseable = (role == BROWSER) | role.isin(*SITE_ROLES) & is_served()
    browser_or_blocked = pages.filter((role == BROWSER) | is_blocked()).select(
        *CRAWL_KEY, *PAGE_ORDER
    )
    if not fits_broadcast(browser_or_blocked):
        return pages.withColumn("to_parse", is_parseable)
    runs = browser_or_blocked.groupBy("run_id").agg(
        *[F.min(when(role == name, sort_key)).alias(name) for name in ALL_ROLES]
    )
    is_unblocked = when(role == PRIMARY, isnull(PRIMARY)).otherwise(
        isnull(FALLBACK) | (sort_key < col(FALLBACK))
    )
    is_eligible = (role == BROWSER) | (isnull(BROWSER) & is_unblocked)
    return (
        pages.join(broadcast(runs), "run_id", "left")
        .withColumn("to_parse", is_parseable & is_eligible)
        .drop(*ALL_ROLES)
    )


def build_page_log(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Build the page log from ``pages`` and their previously extracted ``records``."""
    counts = records.groupBy("fetch_id").agg(count("*").alias("records"))
    fetch_log = pages.select(*CRAWL_KEY, *PAGE_ORDER, "source", "status")
    return fetch_log.join(counts, "fetch_id", "left").withColumn(
        "records", zero_if_null("records")
    )


def get_attempted_pages(pages: DataFrame, page_log: DataFrame) -> DataFrame:
    """Return ``page_log`` rows up to and including each crawl's first block in ``pages``, with an ``outcome``.

    The outcome is successful, blocked or failed. Browser fetches have no status, so they are never blocked
    and count as successful when they yield records.
    """
    is_browser = col("crawl_role") == BROWSER
    sort_key = struct(*PAGE_ORDER)
    first_blocks = (
        pages.filter(is_blocked() & ~is_browser)
        .groupBy(*CRAWL_KEY)
        .agg(F.min(sort_key).alias("_first_block"))
    )
    joined = skew_join(page_log, first_blocks, CRAWL_KEY, "left", row_key=["fetch_id"])
    attempted_pages = joined.filter(
        isnull("_first_block") | (sort_key <= col("_first_block"))
    ).drop("_first_block")
    is_successful = when(is_browser, col("records") > 0).otherwise(is_served())
    outcome = case_when(
        [(is_successful, "successful"), (is_blocked() & ~is_browser, "blocked")],
        "failed",
    )
    return attempted_pages.withColumn("outcome", outcome)


def summarize_crawls(attempted_pages: DataFrame) -> DataFrame:
    """Return each crawl's source site, page counts by outcome and record count."""
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("successful", "blocked", "failed")
    ]
    return attempted_pages.groupBy(*CRAWL_KEY).agg(
        min_by("source", struct(*PAGE_ORDER)).alias("source"),
        count("*").alias("attempted"),
        *outcome_counts,
        F.sum("records").alias("records"),
    )


def select_source(
    summary: DataFrame, min_records: int = rules.MIN_PRIMARY_RECORDS
) -> DataFrame:
    """Select the crawl that supplies each run's records, and report the reason and page counts.

    The fallback replaces a primary crawl that was blocked or found too few records, even if the fallback
    is empty. A browser crawl, if present in the summary, takes precedence over both.
    """

    def get_crawl_stats(role: str) -> Column:
        return F.max(
            when(col("crawl_role") == role, struct(*summary.drop(*CRAWL_KEY).columns))
        ).alias(role)

    runs = summary.groupBy("run_id").agg(*map(get_crawl_stats, ALL_ROLES))
    reasons = [
        (isnotnull(BROWSER), "crashed"),
        (col("primary.blocked") > 0, "blocked"),
        (col("primary.records") >= min_records, "ok"),
    ]
    runs = runs.withColumn("reason", case_when(reasons, "too_few"))

    def select_by_reason(
        browser: Column | str, primary: Column | str, fallback: Column | str
    ) -> Column:
        reason = col("reason")
        return (
            when(reason == "crashed", browser)
            .when(reason == "ok", primary)
            .otherwise(fallback)
        )

    def count_pages(metric: str) -> Column:
        browser, primary, fallback = (
            zero_if_null(f"{role}.{metric}") for role in (BROWSER, PRIMARY, FALLBACK)
        )
        return select_by_reason(browser, primary, primary + fallback)

    selected_crawl = select_by_reason(col(BROWSER), col(PRIMARY), col(FALLBACK))
    return runs.select(
        "run_id",
        select_by_reason(BROWSER, PRIMARY, FALLBACK).alias("used_role"),
        "reason",
        selected_crawl["source"].alias("source_used"),
        zero_if_null(selected_crawl["records"]).alias("records"),
        count_pages("attempted").alias("pages_attempted"),
        count_pages("successful").alias("pages_successful"),
        (count_pages("attempted") - count_pages("successful")).alias("pages_failed"),
    )


def select_run_records(
    records: DataFrame, attempted_pages: DataFrame, selected_sources: DataFrame
) -> DataFrame:
    """Return the records of each run's selected crawl, with a 1-based ``pos`` in page and card order.

    Only pages are ranked. A record's position is the number of records on earlier pages plus its own
    ``card_pos``, which avoids sorting the wide record rows.
    """
    selected_crawls = selected_sources.select(
        "run_id", col("used_role").alias("crawl_role")
    )
    non_empty_pages = attempted_pages.filter(col("records") > 0).select(
        *CRAWL_KEY, *PAGE_ORDER, "records"
    )
    pages = skew_join(
        non_empty_pages, selected_crawls, CRAWL_KEY, "left_semi", row_key=["fetch_id"]
    )
    offsets = with_running_sum(
        pages, ["run_id"], PAGE_ORDER, col("records"), "records_before"
    )
    prefix = when(col("crawl_role") == BROWSER, BROWSER_PREFIX).otherwise("")
    joined = records.join(offsets, "fetch_id").withColumn(
        "source", concat(prefix, "source")
    )
    return joined.select(
        "run_id",
        (col("records_before") + col("card_pos")).cast("int").alias("pos"),
        *RAW_FIELDS,
    )


def hourly_health(pages: DataFrame) -> DataFrame:
    """Compute total fetches, counts by outcome and the block rate per site and clock hour. Supports streaming."""
    hourly_counts = pages.groupBy(
        "source", truncate_to_hour(col("fetched_at")).alias("hour_start")
    ).agg(
        count("*").alias("fetches"),
        count_if(is_served()).alias("successful"),
        count_if(is_blocked()).alias("blocked"),
        count_if(~is_served() & ~is_blocked()).alias("failed"),
    )
    return hourly_counts.withColumn("block_rate", col("blocked") / col("fetches"))


def sessionize_blocks(pages: DataFrame) -> DataFrame:
    """Sessionize each site's blocked requests with a one-hour maximum gap and count pages served per session.

    All blocks in a clock hour belong to one session, and a session has blocks in every hour it spans.
    Sessionization therefore needs only one row per site and hour, regardless of a site's fetch volume.
    """
    fetches = pages.filter(is_blocked() | is_served()).withColumn(
        "hour", truncate_to_hour(col("fetched_at"))
    )
    hourly_blocks = fetches.filter(is_blocked()).groupBy("source", "hour")
    hourly_blocks = hourly_blocks.agg(
        F.min("fetched_at").alias("first_block"),
        F.max("fetched_at").alias("last_block"),
    )

    source_window = Window.partitionBy("source").orderBy("hour")
    gap = col("first_block") - lag("last_block").over(source_window)
    hourly_blocks = hourly_blocks.withColumn(
        "spell", count_if(gap > make_dt_interval(hours=lit(1))).over(source_window)
    )
    session_window = Window.partitionBy("source", "spell")
    session_bounds = hourly_blocks.select(
        "source",
        "hour",
        F.min("first_block").over(session_window).alias("started_at"),
        F.max("last_block").over(session_window).alias("ended_at"),
    )

    session_fetches = skew_join(
        fetches, session_bounds, ["source", "hour"], row_key=["fetch_id"]
    )
    session_fetches = session_fetches.filter(
        col("fetched_at").between(col("started_at"), col("ended_at"))
    )
    return session_fetches.groupBy("source", "started_at", "ended_at").agg(
        count_if(is_blocked()).alias("blocks"),
        count_distinct(when(is_blocked(), col("run_id"))).alias("runs"),
        count_if(is_served()).alias("pages_served"),
    )
