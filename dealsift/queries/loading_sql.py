"""DuckDB SQL reference implementations of the ``loading`` queries."""

from dealsift import rules
from dealsift.queries.cleaning_sql import SNAPSHOT_STATUSES, cleaned_leads_sql
from dealsift.queries.search_sql import MATCH_CONDITION, REQUESTS
from dealsift.queries.shared_sql import (
    LEAD_COLUMNS,
    LIST_ORDER,
    RUN_TIME,
    TOO_LONG,
    label,
)
from dealsift.schemas import LEAD_FIELDS


def _parse_number_sql(column: str) -> str:
    is_numeric = (
        rf"regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_numeric} AND isfinite(TRY_CAST({column} AS DOUBLE)), TRY_CAST({column} AS DOUBLE), NULL)"


_NUMBERS = {
    "funding_amount_usd_mn": _parse_number_sql("funding_amount_usd_mn"),
    "days_since_funding": f"TRY_CAST(trunc({_parse_number_sql('days_since_funding')}) AS INT)",
    "lead_score": f"TRY_CAST(trunc({_parse_number_sql('lead_score')}) AS INT)",
}
_LINES = f"""(SELECT line_id, load_id, {", ".join(f"nullif({c}, '') AS {c}" for c in LEAD_FIELDS)} FROM staged_leads)"""

TYPED_LINES = rf"""
SELECT * REPLACE (
    {", ".join(f"{parse_expr} AS {name}" for name, parse_expr in _NUMBERS.items())},
    if(regexp_full_match(date_published, ' *\d{{4}}-\d\d-\d\d *') AND date_published NOT LIKE '%0000%',
       TRY_CAST(date_published AS DATE), NULL) AS date_published,
    coalesce(lower(trim(date_was_estimated, ' ')) IN ('true', '1'), false) AS date_was_estimated,
    coalesce(if(regexp_full_match(scraped_at, ' *\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d *'),
                TRY_CAST(trim(scraped_at, ' ') AS TIMESTAMP), NULL), {RUN_TIME}) AS scraped_at
) FROM {_LINES}
"""

_CHECKS = [
    *[(name, "required", f"{name} IS NULL") for name in rules.REQUIRED_COLUMNS],
    *[
        (name, "too_long", f"length({name}) > {limit}")
        for name, limit in rules.LENGTH_LIMITS.items()
    ],
    *[
        (
            name,
            "not_a_number",
            f"{parse_expr} IS NULL AND lower(trim({name}, ' ')) NOT IN ('', 'nan')",
        )
        for name, parse_expr in _NUMBERS.items()
    ],
    (
        "id",
        "duplicate_id",
        """EXISTS (FROM stored_leads s WHERE s.id = l.id AND s.article_url IS DISTINCT FROM l.article_url)
        OR EXISTS (FROM lines e WHERE e.id = l.id AND e.line_id < l.line_id
                   AND e.article_url IS DISTINCT FROM l.article_url)""",
    ),
]

VIOLATIONS = f"WITH lines AS {_LINES}\n" + "\nUNION ALL ".join(
    f"SELECT line_id, load_id, '{name}' AS column_name, '{rule}' AS rule FROM lines l WHERE {violation_condition}"
    for name, rule, violation_condition in _CHECKS
)

_OUTCOMES = f"""
WITH checked AS (SELECT *, load_id IN (SELECT load_id FROM ({VIOLATIONS})) AS is_rejected FROM ({TYPED_LINES})),
holders AS (
    SELECT id, article_url, line_id FROM checked WHERE NOT is_rejected
    UNION ALL SELECT id, article_url, -9223372036854775808 FROM stored_leads
)
SELECT *, CASE
    WHEN is_rejected THEN 'rejected'
    WHEN EXISTS (FROM holders h WHERE h.id = l.id AND h.line_id < l.line_id) THEN 'skipped'
    WHEN EXISTS (FROM holders h WHERE h.article_url = l.article_url AND h.line_id < l.line_id) THEN 'skipped'
    ELSE 'inserted' END AS outcome
FROM checked l
"""

LOADED_LEADS = f"FROM stored_leads UNION ALL SELECT {LEAD_COLUMNS} FROM ({_OUTCOMES}) WHERE outcome = 'inserted'"

LOAD_COUNTS = f"""
SELECT load_id, count(*) AS rows_in, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'rejected') AS rejected
FROM ({_OUTCOMES}) GROUP BY load_id
"""

_FILTERS = ", ".join(
    [*(f"nullif({name}, '') AS {name}" for name in rules.FILTER_COLUMNS), "min_score"]
)

DAILY_ALERTS = f"""
SELECT search_id, scraped_at::DATE AS alert_date, count(*) AS leads,
       coalesce(sum(funding_amount_usd_mn), 0) AS total_funding, list(id ORDER BY {LIST_ORDER})[:20] AS lead_ids
FROM (SELECT {_FILTERS}, min(request_id) AS search_id, min(requested_at) AS since FROM {REQUESTS} GROUP BY ALL) r
JOIN (FROM ({_OUTCOMES}) WHERE outcome = 'inserted' AND lead_priority = 'High') l ON scraped_at >= since AND {MATCH_CONDITION}
GROUP BY search_id, alert_date
"""

STORE_LOAD_COUNTS = f"""
SELECT 'leads' AS store, load_id AS batch_id, rows_in, inserted AS written, skipped, rejected FROM ({LOAD_COUNTS})
UNION ALL SELECT 'archive', file_id, elements, with_url, elements - with_url, 0 FROM ({SNAPSHOT_STATUSES})
"""

_CLEANED_BY_DAY = cleaned_leads_sql(
    "dated",
    "run_date + TIME '18:30:00'",
    ["run_date", "batch_id", "record_id"],
    "record_id",
    "run_date, batch_id",
)

DAILY_RUNS = f"""
WITH dated AS (SELECT *, scraped_at::DATE AS run_date FROM raw_records),
checked AS (
    SELECT *, count(*) FILTER ({TOO_LONG}) OVER (PARTITION BY run_date, batch_id) > 0 AS is_rejected
    FROM ({_CLEANED_BY_DAY})
), outcomes AS (
    SELECT *, NOT is_rejected AND (article_url IS NULL OR (
        row_number() OVER (PARTITION BY article_url, is_rejected ORDER BY run_date, record_id) = 1
        AND NOT EXISTS (FROM stored_leads s WHERE s.article_url = j.article_url)
    )) AS is_inserted
    FROM checked j
), runs AS (
    SELECT run_date, (SELECT count(DISTINCT record_id) FROM dated d WHERE d.run_date = o.run_date) AS records,
           count(*) AS cleaned, count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_inserted) AS inserted
    FROM outcomes o GROUP BY run_date
)
SELECT *, cleaned - rejected - inserted AS skipped,
       (SELECT count(*) FROM stored_leads) + (sum(inserted) OVER (ORDER BY run_date))::BIGINT AS table_rows
FROM runs
"""

REFRESHED_AGES = f"""
SELECT id, days_since_funding AS old_days, age AS days_since_funding, age <= 7 AS is_new_this_week,
       {label("l.days_since_funding")} AS old_label, {label("age")} AS new_label
FROM (SELECT *, coalesce(DATE '2026-04-12' - date_published, 999)::INT AS age FROM stored_leads) l
"""

PUBLISHED_LEADS = f"SELECT {LEAD_COLUMNS} FROM stored_leads"
