"""DuckDB reference SQL for the ``search`` queries, using a brute-force match of every request against every lead."""

from dealsift import rules
from dealsift.queries.shared_sql import LEAD_COLUMNS, LIST_ORDER, SECTOR_OR_OTHER
from dealsift.schemas import EXPORTED_LEAD

MATCHING_LEADS = f"SELECT {LEAD_COLUMNS} FROM stored_leads WHERE sector = 'Fintech' AND lead_score >= 5"

SEARCH_PAGE = f"""
SELECT row_number() OVER (ORDER BY {LIST_ORDER}) AS pos, *, count(*) OVER () AS total,
       (count(*) OVER () + 19) // 20 AS total_pages
FROM ({MATCHING_LEADS}) QUALIFY pos <= 20
"""


def _parse_integer_sql(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?\d+)', 1) AS INT)"


REQUESTS = f"""(
    SELECT DISTINCT * REPLACE (
        {_parse_integer_sql('min_score')} AS min_score, greatest({_parse_integer_sql('page')}, 1) AS page,
        least(greatest(coalesce({_parse_integer_sql('page_size')}, 20), 1), 100) AS page_size
    ) FROM search_requests WHERE route = 'list'
)"""
MATCH_CONDITION = " AND ".join(
    ["(min_score IS NULL OR lead_score >= min_score)"]
    + [
        f"(coalesce(r.{name}, '') = '' OR r.{name} = l.{name})"
        for name in rules.FILTER_COLUMNS
    ]
)

SEARCH_RESULTS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {LIST_ORDER}) AS pos,
       id, startup_name, lead_score, date_published
FROM {REQUESTS} r JOIN stored_leads l ON {MATCH_CONDITION}
QUALIFY (pos - 1) // page_size + 1 = page
"""

SEARCH_TOTALS = f"""
SELECT request_id, count(id) AS total, page, page_size, greatest((total + page_size - 1) // page_size, 1) AS total_pages
FROM {REQUESTS} r LEFT JOIN stored_leads l ON {MATCH_CONDITION} GROUP BY request_id, page, page_size
"""

LOOKUP_RESULTS = """
SELECT DISTINCT request_id, if(id IS NULL, 404, 200) AS status, l.*
FROM search_requests LEFT JOIN stored_leads l ON id = lead_id WHERE route = 'lookup'
"""

ALL_PAGES = f"""
SELECT *, (pos + 19) // 20 AS page, ((pos - 1) % 20 + 1)::INT AS pos_on_page
FROM (SELECT id, lead_score, date_published, row_number() OVER (ORDER BY {LIST_ORDER}) AS pos FROM stored_leads)
"""

SEGMENT_PAGES = f"""
SELECT sector, city, (row_number() OVER (PARTITION BY sector, city ORDER BY {LIST_ORDER}))::INT AS pos,
       id, startup_name, lead_score, date_published, funding_amount_usd_mn,
       count(*) OVER (PARTITION BY sector, city) AS segment_leads
FROM (SELECT * REPLACE ({SECTOR_OR_OTHER} AS sector, coalesce(nullif(city, ''), 'Unknown') AS city) FROM stored_leads)
WHERE lead_score >= 1 QUALIFY pos <= 20
"""

REPORT_ROWS = f"""
SELECT id, startup_name, article_url, {SECTOR_OR_OTHER} AS sector,
       coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round,
       coalesce(round(printf('%.22f', funding_amount_usd_mn)::DECIMAL(38, 22), 2)::VARCHAR, '-') AS amount_text,
       coalesce(nullif(investor_names, ''), 'Unknown') AS investor_names, coalesce(nullif(city, ''), 'Unknown') AS city,
       coalesce(date_published::VARCHAR, '-') AS date_text, coalesce(lead_score, 0) AS lead_score,
       coalesce(nullif(lead_priority, ''), 'Unknown') AS lead_priority,
       CASE WHEN lead_score >= 7 THEN 'high' WHEN lead_score >= 4 THEN 'medium' ELSE 'low' END AS score_band,
       if(lower(lead_priority) IN ('high', 'medium', 'low'), lower(lead_priority), 'unknown') AS priority_band
FROM stored_leads
"""

EXPORTED_ROWS = rf"""
SELECT {", ".join(f"coalesce({name}::VARCHAR, '') AS {name}" for name in EXPORTED_LEAD.names)}
FROM (
    SELECT * REPLACE (
        regexp_replace(funding_amount_usd_mn::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0*$', '') AS funding_amount_usd_mn
    ) FROM stored_leads
)
"""
