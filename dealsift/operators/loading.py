"""Type coercion, constraint validation and deduplication for the insert-only lead table."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count_if,
    every,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    split,
    when,
)

from dealsift import rules
from dealsift.functions.leads import (
    NUMERIC_COLUMNS,
    cast_lead_columns,
    cast_numeric_column,
)
from dealsift.functions.text import null_if_empty
from dealsift.scaling.sizing import fits_broadcast
from dealsift.scaling.skew import (
    first_per_key,
    anti_join_table,
    prefilter_by_batch,
    skew_join,
)

LINE_KEY = ("line_id", "load_id")

Check = tuple[str, str, Column]


def coerce_leads(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Cast the sixteen string columns of the CSV lines to their types. Empty or unparseable values become null.

    The estimated flag defaults to false and ``scraped_at`` defaults to ``run_time``. Fractional values in integer
    columns are truncated.
    """
    return lines.withColumns(cast_lead_columns(run_time))


def check_constraints(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per CSV line, column and violated rule: required, too_long, not_a_number or duplicate_id."""
    required = [
        (name, "required", isnull(null_if_empty(name)))
        for name in rules.REQUIRED_COLUMNS
    ]
    numeric = [
        (
            name,
            "not_a_number",
            isnull(cast_numeric_column(name))
            & ~col(name).rlike(r"(?i)\A *+(nan)? *\z"),
        )
        for name in NUMERIC_COLUMNS
    ]
    conflicts = _find_conflicting_ids(lines, existing).withColumns(
        {"column_name": lit("id"), "rule": lit("duplicate_id")}
    )
    return _find_violations(
        lines, LINE_KEY, [*required, *_length_checks(), *numeric]
    ).unionByName(conflicts)


def find_length_violations(leads: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the too_long violations with their ``key_cols``. Cleaned leads cannot violate any other rule."""
    return _find_violations(leads, key_cols, _length_checks())


def filter_accepted_batches(
    df: DataFrame,
    violations: DataFrame,
    batch_key: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Return the rows of batches with no violations. Loading a batch is all-or-nothing."""
    return skew_join(
        df, violations.select(*batch_key), batch_key, "left_anti", row_key=row_key
    )


def filter_rejected_batches(
    df: DataFrame,
    violations: DataFrame,
    batch_key: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Return all rows of batches with at least one violation."""
    return skew_join(
        df, violations.select(*batch_key), batch_key, "left_semi", row_key=row_key
    )


def select_new_leads(
    candidates: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the leads to insert: the first candidate by ``order_by`` for each article whose URL and id are new.

    Leads without a URL are deduplicated by id alone, so null URLs never conflict with one another. Candidates
    with the same id must have the same URL, which ``check_constraints`` and ``assign_ids`` both ensure.
    """
    dedup_key = coalesce(concat(lit("url "), "article_url"), concat(lit("id "), "id"))
    keyed = candidates.withColumn("_identity", dedup_key)
    deduplicated = first_per_key(keyed, ["_identity"], order_by)
    new_leads = anti_join_table(
        deduplicated,
        existing.withColumn("_identity", dedup_key),
        "_identity",
        drawn_from=keyed,
    )
    return anti_join_table(new_leads, existing, "id", drawn_from=candidates).select(
        *candidates.columns
    )


def build_load_report(
    df: DataFrame, violations: DataFrame, inserted: DataFrame, batch_key: Sequence[str]
) -> DataFrame:
    """Count ``rows_in`` per batch, and how many were ``inserted``, ``skipped`` as duplicates or ``rejected``."""
    parts = {"rows_in": df, "violations": violations, "inserted": inserted}
    tagged = [
        part.select(*batch_key, lit(name).alias("part")) for name, part in parts.items()
    ]
    counts = reduce(DataFrame.unionByName, tagged).groupBy(*batch_key)
    counts = counts.agg(*[count_if(col("part") == name).alias(name) for name in parts])
    rejected = when(col("violations") > 0, col("rows_in")).otherwise(0)
    skipped = col("rows_in") - col("inserted") - rejected
    return counts.select(
        *batch_key,
        "rows_in",
        "inserted",
        skipped.alias("skipped"),
        rejected.alias("rejected"),
    )


def _length_checks() -> list[Check]:
    return [
        (name, "too_long", length(col(name).cast("string")) > limit)
        for name, limit in rules.LENGTH_LIMITS.items()
    ]


def _find_violations(
    df: DataFrame, key_cols: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    labels = [when(is_violated, f"{name} {rule}") for name, rule, is_violated in checks]
    invalid_rows = df.filter(
        reduce(operator.or_, (is_violated for _, _, is_violated in checks))
    )
    violations = invalid_rows.select(
        *key_cols, explode(array(*labels)).alias("found")
    ).filter(isnotnull("found"))
    parts = split("found", " ")
    return violations.select(
        *key_cols, parts[0].alias("column_name"), parts[1].alias("rule")
    )


def _find_conflicting_ids(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Find lines whose id is already used with a different URL by an existing lead or an earlier line.

    Starting at the line that introduces an id's second URL, every line with that id conflicts with an earlier one,
    so no pairwise comparison is needed. Existing leads have a null line id and sort first.
    """
    incoming = lines.select(
        *LINE_KEY, "id", null_if_empty("article_url").alias("article_url")
    ).filter(col("id") != "")
    existing_urls = prefilter_by_batch(
        existing.select("id", "article_url"), incoming, "id"
    )
    urls = incoming.unionByName(existing_urls, allowMissingColumns=True).groupBy(
        "id", "article_url"
    )
    urls = urls.agg(
        when(every(isnotnull("line_id")), F.min("line_id")).alias("first_line")
    )
    # The row number filter acts as a window group limit, so each task emits at most two URLs per id.
    url_rank = row_number().over(
        Window.partitionBy("id").orderBy(asc_nulls_first("first_line"))
    )
    second_urls = (
        urls.withColumn("arrival", url_rank)
        .filter(col("arrival") == 2)
        .select("id", "first_line")
    )
    if not fits_broadcast(second_urls):
        # The optimizer underestimates narrow projections of wide tables and would otherwise broadcast `incoming`.
        second_urls = second_urls.hint("merge")
    conflicts = skew_join(incoming, second_urls, ["id"], row_key=["line_id"])
    return conflicts.filter(col("line_id") >= col("first_line")).select(*LINE_KEY)
