"""DuckDB reference SQL for the ``scraping`` queries. Those that parse HTML are tested against a tree parser instead."""

BLOCKED_PERIODS = """
WITH blocks AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at) + INTERVAL 60 MINUTE AS is_new
    FROM fetched_pages WHERE status IN (403, 429)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY source ORDER BY fetched_at) AS spell FROM blocks
), spells AS (
    SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS blocks,
           count(DISTINCT run_id) AS runs
    FROM numbered GROUP BY source, spell
)
SELECT *, (
    SELECT count(*) FROM fetched_pages p
    WHERE p.source = s.source AND status = 200 AND fetched_at BETWEEN started_at AND ended_at
) AS pages_served
FROM spells s
"""
