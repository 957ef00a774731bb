"""DuckDB SQL reference implementations of the ``dashboard`` queries."""

from dealsift.queries.shared_sql import SECTOR_OR_OTHER

HEADLINE_METRICS = """
    count(*) AS total_startups, coalesce(sum(funding_amount_usd_mn), 0) AS total_funding_usd_mn,
    coalesce(avg(lead_score), 0) AS avg_lead_score, count(*) FILTER (days_since_funding <= 7) AS new_this_week"""

HEADLINE_TOTALS = f"""
SELECT {HEADLINE_METRICS}, (
    SELECT coalesce(max(leads), 0)
    FROM (SELECT count(*) AS leads FROM stored_leads WHERE lower(lead_priority) = 'high' GROUP BY lead_priority)
) AS high_priority
FROM stored_leads
"""


def _ranked_counts_sql(column: str, alias: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST))::INT AS pos, {column} AS {alias},
           count(*) AS leads
    FROM stored_leads GROUP BY {column}"""


TOP_SECTORS = f"{_ranked_counts_sql('sector', 'sector')} QUALIFY pos <= 10"
TOP_CITIES = f"{_ranked_counts_sql('city', 'city')} QUALIFY pos <= 10"
PRIORITY_DISTRIBUTION = _ranked_counts_sql("lead_priority", "priority")

FUNDING_TREND = """
SELECT (row_number() OVER (ORDER BY date_published NULLS LAST))::INT AS pos, date_published,
       coalesce(sum(funding_amount_usd_mn), 0) AS total_funding
FROM stored_leads GROUP BY date_published QUALIFY pos <= 60
"""

ALL_METRICS = f"""
SELECT section, 1 AS pos, NULL::VARCHAR AS label, value
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({HEADLINE_TOTALS})) ON COLUMNS(*) INTO NAME section VALUE value)
UNION ALL SELECT 'top_sectors', * FROM ({TOP_SECTORS})
UNION ALL SELECT 'top_cities', * FROM ({TOP_CITIES})
UNION ALL SELECT 'priority_distribution', * FROM ({PRIORITY_DISTRIBUTION})
UNION ALL SELECT 'funding_trend', pos, date_published::VARCHAR, total_funding FROM ({FUNDING_TREND})
"""

FILTER_OPTIONS = """
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY value))::INT AS pos, value
FROM (
    SELECT DISTINCT unnest(['sectors', 'funding_rounds', 'cities', 'lead_priorities']) AS list_name,
                    unnest([sector, funding_round, city, lead_priority]) AS value
    FROM stored_leads
) WHERE value IS NOT NULL
"""

METRICS_BY_FILTER = f"""
SELECT coalesce(l.sector, '') AS sector, coalesce(l.funding_round, '') AS funding_round, coalesce(l.city, '') AS city,
       coalesce(l.lead_priority, '') AS lead_priority, {HEADLINE_METRICS}
FROM stored_leads l GROUP BY CUBE (l.sector, l.funding_round, l.city, l.lead_priority)
HAVING count(*) > 0
   AND (grouping(l.sector) = 1 OR l.sector <> '') AND (grouping(l.funding_round) = 1 OR l.funding_round <> '')
   AND (grouping(l.city) = 1 OR l.city <> '') AND (grouping(l.lead_priority) = 1 OR l.lead_priority <> '')
"""

ROLLING_FUNDING = """
WITH calendar AS (
    SELECT unnest(generate_series(min(date_published), max(date_published), INTERVAL 1 DAY))::DATE AS date_published
    FROM stored_leads
), daily AS (
    SELECT date_published, count(id) AS deals, coalesce(sum(funding_amount_usd_mn), 0) AS total_funding
    FROM calendar LEFT JOIN stored_leads USING (date_published) GROUP BY ALL
)
SELECT *, sum(total_funding) OVER (ORDER BY date_published ROWS 6 PRECEDING) AS funding_7d,
          sum(total_funding) OVER (ORDER BY date_published ROWS 29 PRECEDING) AS funding_30d,
          sum(total_funding) OVER (ORDER BY date_published) AS funding_to_date
FROM daily
"""

MONTHLY_MOMENTUM = f"""
WITH months AS (
    SELECT {SECTOR_OR_OTHER} AS sector, date_trunc('month', date_published)::DATE AS month_start, count(*) AS deals,
           coalesce(sum(funding_amount_usd_mn), 0) AS total_funding, median(funding_amount_usd_mn) AS median_amount
    FROM stored_leads WHERE date_published IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(p.deals, 0) AS previous_deals,
       m.deals / sum(m.deals) OVER (PARTITION BY m.month_start) AS deal_share,
       (rank() OVER (PARTITION BY m.month_start ORDER BY m.deals DESC))::INT AS deal_rank
FROM months m LEFT JOIN months p ON p.sector = m.sector AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""
