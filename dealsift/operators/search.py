"""Lead search: filtering, sorting, pagination and lookup by id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, ceil, col, count, greatest, lit, row_number

from dealsift import rules
from dealsift.functions.leads import lead_sort_order
from dealsift.functions.text import default_if_empty
from dealsift.scaling.ordering import with_position

RANK_COLUMNS = ("lead_score", "date_published", "id")

# Pages up to this position use a per-partition top-K. Deeper pages require numbering all rows.
MAX_TOP_ROWS = 10_000


@dataclass(frozen=True)
class Filters:
    """Search criteria. Text filters match exactly; an empty or absent filter is ignored."""

    sector: str | None = None
    funding_round: str | None = None
    city: str | None = None
    lead_priority: str | None = None
    min_score: int | None = None


class Page:
    """A page of the lead list. The page number is at least 1 and the size is clamped to the allowed range."""

    def __init__(self, number: int = 1, size: int = rules.DEFAULT_PAGE_SIZE):
        self.number = max(number, 1)
        self.size = min(max(size, 1), rules.MAX_PAGE_SIZE)
        self.last_pos = self.number * self.size
        self.first_pos = self.last_pos - self.size + 1


def page_count(total: Column, page_size: Column | int) -> Column:
    """Return the number of pages needed for ``total`` matches, with a minimum of one."""
    return greatest(ceil(total / page_size), lit(1))


def filter_leads(leads: DataFrame, filters: Filters) -> DataFrame:
    """Return the leads that match all active filters. Each predicate is pushed down to the scan."""
    for name in rules.FILTER_COLUMNS:
        if filter_value := getattr(filters, name):
            leads = leads.filter(col(name) == filter_value)
    return (
        leads
        if filters.min_score is None
        else leads.filter(col("lead_score") >= filters.min_score)
    )


def get_leads_page(
    leads: DataFrame, page: Page, max_top_rows: int = MAX_TOP_ROWS
) -> DataFrame:
    """Return one page of leads, with their overall ``pos`` as the first column. A page past the end is empty."""
    is_on_page = col("pos").between(page.first_pos, page.last_pos)
    if page.last_pos <= max_top_rows:
        top_leads = leads.orderBy(*lead_sort_order()).limit(page.last_pos)
        page_rows = top_leads.withColumn(
            "pos", row_number().over(Window.orderBy(*lead_sort_order())).cast("long")
        ).filter(is_on_page)
    else:
        positions = (
            with_position(leads.select(*RANK_COLUMNS), [], lead_sort_order())
            .filter(is_on_page)
            .select("id", "pos")
        )
        page_rows = leads.join(broadcast(positions), "id").orderBy("pos")
    return page_rows.select("pos", *leads.columns)


def summarize_page(leads: DataFrame, page: Page) -> DataFrame:
    """Return a single row with the lead count, page number, page size and page count."""
    return leads.agg(
        count("*").alias("total"),
        lit(page.number).alias("page"),
        lit(page.size).alias("page_size"),
        page_count(count("*"), page.size).alias("total_pages"),
    )


def search_leads(leads: DataFrame, filters: Filters, page: Page) -> DataFrame:
    """Return one page of matching leads, with the ``total`` match count and ``total_pages`` on each row."""
    matches = filter_leads(leads, filters)
    page_rows = get_leads_page(matches, page).withColumn(
        "total", matches.agg(count("*")).scalar()
    )
    return page_rows.withColumn("total_pages", page_count(col("total"), page.size))


def get_lead_by_id(leads: DataFrame, lead_id: str) -> DataFrame:
    """Return the lead with exactly this id, or an empty DataFrame."""
    return leads.filter(col("id") == lead_id)


def paginate_all(
    leads: DataFrame, page_size: int = rules.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return every lead's ``pos``, ``page`` and ``pos_on_page`` in the unfiltered list."""
    ranked = with_position(
        leads.select("id", "lead_score", "date_published"), [], lead_sort_order()
    )
    pos = col("pos")
    return ranked.withColumns(
        {
            "page": ceil(pos / page_size),
            "pos_on_page": ((pos - 1) % page_size + 1).cast("int"),
        }
    )


def top_leads_per_segment(
    leads: DataFrame, min_score: int = 1, top: int = rules.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the ``top`` leads per sector and city, with the number of qualifying leads in each segment."""
    segment_key = ["sector", "city"]
    output_columns = [
        "id",
        "startup_name",
        "lead_score",
        "date_published",
        "funding_amount_usd_mn",
    ]
    qualified = filter_leads(leads, Filters(min_score=min_score)).withColumns(
        {
            "sector": default_if_empty("sector", rules.OTHER_SECTOR),
            "city": default_if_empty("city", rules.UNKNOWN),
        }
    )
    # The row number limit is also applied before the shuffle, so each task emits at most ``top`` rows per segment.
    pos = row_number().over(
        Window.partitionBy(*segment_key).orderBy(*lead_sort_order())
    )
    top_leads = qualified.select(
        *segment_key, pos.alias("pos"), *output_columns
    ).filter(col("pos") <= top)
    return top_leads.join(
        qualified.groupBy(*segment_key).agg(count("*").alias("segment_leads")),
        segment_key,
    )
