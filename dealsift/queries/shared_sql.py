"""DuckDB SQL fragments shared by the reference queries."""

from dealsift import rules
from dealsift.schemas import LEAD_FIELDS

RUN_TIME = "TIMESTAMP '2026-04-25 18:30:00'"
LEAD_COLUMNS = ", ".join(LEAD_FIELDS)
LIST_ORDER = "lead_score DESC NULLS FIRST, date_published DESC NULLS FIRST, id"
SECTOR_OR_OTHER = "coalesce(nullif(sector, ''), 'Other')"

_SPACE = r"[\t-\r\x85\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def normalize_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({trim_sql(expr)}, '{_SPACE}+', ' ', 'g')"


def rule_points_sql(age_expr: str = "days_since_funding") -> dict[str, str]:
    return {
        "amount_points": """CASE WHEN funding_amount_usd_mn > 10 THEN 4
                                 WHEN funding_amount_usd_mn >= 1 THEN 2 ELSE 0 END""",
        "recency_points": f"CASE WHEN {age_expr} <= 30 THEN 3 WHEN {age_expr} <= 90 THEN 1 ELSE 0 END",
        "sector_points": "CASE WHEN sector IN ('Fintech', 'SaaS', 'Healthtech', 'AI/ML') THEN 3 ELSE 0 END",
        "round_points": """CASE WHEN funding_round IN ('Series A', 'Series B', 'Series C') THEN 2
                                WHEN funding_round IN ('Seed', 'Angel') THEN 1 ELSE 0 END""",
    }


def label(age_expr: str = "days_since_funding") -> str:
    total_points = " + ".join(rule_points_sql(age_expr).values())
    return f"CASE WHEN {total_points} >= 7 THEN 'High' WHEN {total_points} >= 4 THEN 'Medium' ELSE 'Low' END"


def json_text_sql(expr: str) -> str:
    return f"if(json_type({expr}) IN ('VARCHAR', 'NULL'), {expr} ->> '$', json_normalize({expr})::VARCHAR)"


def json_fields_sql(json_expr: str, field_names) -> str:
    return ", ".join(
        json_text_sql(f"({json_expr} -> '$.{name}')") + f" AS {name}"
        for name in field_names
    )


COMPANY = f"nullif(nullif(nullif(lower({normalize_whitespace_sql('startup_name')}), ''), 'unknown'), 'unknown startup')"

TOO_LONG = " OR ".join(
    f"length({name}::VARCHAR) > {limit}"
    for name, limit in rules.LENGTH_LIMITS.items()
    if name != "id"
)

# CTEs for the snapshot files with their validation status, and the array elements of the valid files. NaN and
# trailing commas need an explicit check because DuckDB accepts them but standard JSON does not.
SNAPSHOTS = r"""
files AS MATERIALIZED (
    SELECT *, CASE
        WHEN content IS NULL THEN 'missing'
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(content) THEN 'malformed'
        WHEN regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN 'malformed'
        WHEN json_type(content) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(content) = 0 THEN 'no_records'
        ELSE 'ok' END AS status
    FROM raw_files
), elements AS MATERIALIZED (
    SELECT file_id, written_at, e.key::INT + 1 AS pos, e.value AS doc, e.type = 'OBJECT' AS is_object,
           if(json_type(e.value, '$.article_url') = 'VARCHAR', nullif(e.value ->> '$.article_url', ''), NULL) AS url
    FROM files, json_each(if(status = 'ok', content, '[]')) e
)"""
