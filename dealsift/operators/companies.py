"""Per-company funding history.

Leads are aggregated to one row per company and day before any window function runs. This bounds each window
partition by the number of dates, even if a single company accounts for a third of all leads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    lag,
    last,
    row_number,
    struct,
    when,
)

from dealsift import rules
from dealsift.functions.names import company_key
from dealsift.functions.numbers import zero_if_null
from dealsift.functions.text import default_if_empty
from dealsift.scaling.barriers import filter_without_pushdown
from dealsift.scaling.ordering import exact_medians
from dealsift.scaling.skew import first_per_key, skew_join
from dealsift.sources.scratch import materialize

COMPANY_DAY_KEY = ("company", "date_published")
DEAL_COLUMNS = ("id", "funding_round", "funding_amount_usd_mn")


def build_round_history(leads: DataFrame) -> DataFrame:
    """Number each company's announcements by date and add the previous round and cumulative funding.

    Same-day leads are deduplicated, keeping the smallest id. Leads with estimated dates are excluded.
    """
    dated_leads = leads.filter(~col("date_was_estimated").eqNullSafe(True))
    company_window = Window.partitionBy("company").orderBy("date_published")
    return _aggregate_company_days(dated_leads).select(
        "company",
        row_number().over(company_window).alias("round_no"),
        "id",
        "date_published",
        "funding_round",
        "funding_amount_usd_mn",
        lag("funding_round").over(company_window).alias("previous_round"),
        lag("funding_amount_usd_mn").over(company_window).alias("previous_amount"),
        datediff("date_published", lag("date_published").over(company_window)).alias(
            "days_since_previous"
        ),
        zero_if_null(F.sum("funding_amount_usd_mn").over(company_window)).alias(
            "raised_to_date"
        ),
    )


def summarize_round_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency, median duration and median step-up ratio of each funding stage transition."""
    group_keys = ["from_round", "to_round"]
    previous_amount = col("previous_amount")
    amount = col("funding_amount_usd_mn")
    transitions = history.filter(col("round_no") > 1).select(
        default_if_empty("previous_round", rules.UNDISCLOSED).alias("from_round"),
        default_if_empty("funding_round", rules.UNDISCLOSED).alias("to_round"),
        "company",
        col("days_since_previous").cast("double").alias("days"),
        when((previous_amount > 0) & (amount > 0), amount / previous_amount).alias(
            "step_up"
        ),
    )
    transitions = materialize(transitions)
    counts = transitions.groupBy(*group_keys).agg(
        count("*").alias("transitions"), count_distinct("company").alias("companies")
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_round")
    )

    measures = ["days", "step_up"]
    medians = exact_medians(
        transitions.unpivot(group_keys, measures, "measure", "value"),
        [*group_keys, "measure"],
        "value",
        "median",
    )
    medians = medians.groupBy(*group_keys).agg(
        *[
            F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
            for name in measures
        ]
    )
    return counts.withColumn("share", share).join(medians, group_keys)


def match_to_history(new_leads: DataFrame, stored_leads: DataFrame) -> DataFrame:
    """For each new lead, count the same company's earlier stored leads and return the latest one.

    This is an as-of join, implemented as a union and a window over company days to avoid joining each lead
    to its company's full history.
    """
    keyed_leads = new_leads.select(
        "id", company_key(col("startup_name")).alias("company"), "date_published"
    )
    history = _aggregate_company_days(stored_leads).select(
        *COMPANY_DAY_KEY, "leads", struct(*DEAL_COLUMNS, "date_published").alias("deal")
    )
    lookup_keys = _with_company_and_date(keyed_leads.drop("id")).distinct()
    # Lookup rows have a null lead count and sort first within a day, so same-day deals are not matched.
    as_of_window = Window.partitionBy("company").orderBy(
        "date_published", asc_nulls_first("leads")
    )
    timeline = history.unionByName(lookup_keys, allowMissingColumns=True).withColumns(
        {
            "earlier_leads": F.sum("leads").over(as_of_window),
            "previous": last("deal", ignorenulls=True).over(as_of_window),
        }
    )
    matches = timeline.filter(isnull("leads") & isnotnull("previous")).drop(
        "leads", "deal"
    )
    return skew_join(
        keyed_leads, matches, COMPANY_DAY_KEY, "left", row_key=["id"]
    ).select(
        "id",
        zero_if_null("earlier_leads").alias("earlier_leads"),
        col("previous.id").alias("previous_id"),
        col("previous.funding_round").alias("previous_round"),
        col("previous.funding_amount_usd_mn").alias("previous_amount"),
        datediff("date_published", "previous.date_published").alias("days_between"),
    )


def _with_company_and_date(df: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        df.filter(isnotnull("date_published")), isnotnull("company")
    )


def _aggregate_company_days(leads: DataFrame) -> DataFrame:
    """Return the ``DEAL_COLUMNS`` of the lead with the smallest id and the ``leads`` count per company and day."""
    keyed_leads = leads.select(
        company_key(col("startup_name")).alias("company"),
        "date_published",
        *DEAL_COLUMNS,
    )
    return first_per_key(
        _with_company_and_date(keyed_leads),
        COMPANY_DAY_KEY,
        ["id"],
        count("*").alias("leads"),
    )
