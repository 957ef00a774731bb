"""DuckDB reference SQL for the ``market`` queries."""

from dealsift.queries.shared_sql import COMPANY, SECTOR_OR_OTHER, trim_sql

INVESTMENTS = f"""investments AS (
    SELECT id, lower({trim_sql('name')}) AS investor, min(nth) AS nth, funding_amount_usd_mn AS amount,
           {SECTOR_OR_OTHER} AS sector, date_published
    FROM (
        SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS nth
        FROM (SELECT *, string_split(investor_names, ',') AS names FROM stored_leads)
    )
    WHERE investor NOT IN ('', 'unknown') GROUP BY ALL
)"""

_NETWORK = f"""{INVESTMENTS}, network AS MATERIALIZED (
    SELECT a.investor AS a, b.investor AS b, count(*) AS shared_deals, coalesce(sum(a.amount), 0) AS shared_funding
    FROM investments a JOIN investments b ON a.id = b.id AND a.investor <> b.investor GROUP BY ALL
)"""

PORTFOLIOS = f"""
WITH {INVESTMENTS}
SELECT investor, count(*) AS deals, count(*) FILTER (is_first) AS first_named,
       coalesce(sum(amount), 0) AS total_funding,
       count(DISTINCT sector) AS sectors, first(sector ORDER BY in_sector DESC, sector) AS top_sector,
       min(date_published) AS first_deal, max(date_published) AS last_deal
FROM (
    SELECT *, nth = min(nth) OVER (PARTITION BY id) AS is_first,
           count(*) OVER (PARTITION BY investor, sector) AS in_sector
    FROM investments
) GROUP BY investor
"""

CO_INVESTORS = f"""
WITH {_NETWORK}, totals AS (SELECT investor, count(*) AS deals FROM investments GROUP BY ALL)
SELECT a AS investor_a, b AS investor_b, shared_deals, shared_funding,
       shared_deals / (x.deals + y.deals - shared_deals) AS overlap
FROM network JOIN totals x ON x.investor = a JOIN totals y ON y.investor = b WHERE a < b
"""

SYNDICATES = f"""
WITH RECURSIVE {_NETWORK}, links AS (FROM network WHERE shared_deals >= 3), reached AS (
    SELECT DISTINCT investor, investor AS origin FROM investments
    UNION SELECT b, origin FROM reached JOIN links ON a = investor WHERE origin < b
)
SELECT investor, min(origin) AS syndicate, count(*) OVER (PARTITION BY min(origin)) AS members,
       (SELECT count(*) FROM links WHERE a = investor) AS links
FROM reached GROUP BY investor
"""

INFLUENCE = f"""
WITH RECURSIVE {_NETWORK},
shares AS MATERIALIZED (SELECT a, b, shared_deals / sum(shared_deals) OVER (PARTITION BY a) AS share FROM network),
steps AS (
    SELECT 0 AS step, a AS investor, count(*) AS partners, 1 / count(*) OVER () AS influence, count(*) OVER () AS n
    FROM network GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15::DOUBLE / n + 0.85 * sum(influence * share), n
    FROM steps JOIN shares ON a = investor WHERE step < 20 GROUP BY step, b, n
)
SELECT investor, partners, influence FROM steps WHERE step = 20
"""

COMPANY_HISTORIES = f"""
SELECT company, (row_number() OVER in_turn)::INT AS round_no, id, date_published, funding_round, funding_amount_usd_mn,
       lag(funding_round) OVER in_turn AS previous_round,
       (date_published - lag(date_published) OVER in_turn)::INT AS days_since_previous,
       coalesce(sum(funding_amount_usd_mn) OVER in_turn, 0) AS raised_to_date
FROM (
    SELECT DISTINCT ON (company, date_published) *, {COMPANY} AS company FROM stored_leads
    WHERE company IS NOT NULL AND date_published IS NOT NULL AND date_was_estimated IS NOT TRUE
    ORDER BY company, date_published, id
)
WINDOW in_turn AS (PARTITION BY company ORDER BY date_published)
"""

STAGE_TRANSITIONS = f"""
WITH history AS ({COMPANY_HISTORIES}), moves AS (
    SELECT coalesce(nullif(a.funding_round, ''), 'Undisclosed') AS from_round,
           coalesce(nullif(b.funding_round, ''), 'Undisclosed') AS to_round, a.company, b.days_since_previous AS days,
           a.funding_amount_usd_mn AS earlier, b.funding_amount_usd_mn AS later
    FROM history a JOIN history b ON a.company = b.company AND a.round_no + 1 = b.round_no
)
SELECT from_round, to_round, count(*) AS transitions, count(DISTINCT company) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY from_round) AS share, median(days) AS median_days,
       median(later / earlier) FILTER (earlier > 0 AND later > 0) AS median_step_up
FROM moves GROUP BY from_round, to_round
"""

EARLIER_LEADS = f"""
SELECT n.id, count(s.id) OVER (PARTITION BY n.id) AS earlier_leads, s.id AS previous_id,
       s.funding_round AS previous_round, s.funding_amount_usd_mn AS previous_amount,
       (n.date_published - s.date_published)::INT AS days_between
FROM (SELECT *, {COMPANY} AS company FROM cleaned_leads) n
LEFT JOIN (SELECT *, {COMPANY} AS company FROM stored_leads) s
    ON s.company = n.company AND s.date_published < n.date_published
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY s.date_published DESC, s.id) = 1
"""

# Exact baseline for validating the approximate distinct counts of companies and investors.
EXACT_DISTINCT_COUNTS = f"""
WITH {INVESTMENTS},
leads AS (SELECT id, unnest([{SECTOR_OR_OTHER}, '']) AS sector, {COMPANY} AS company FROM stored_leads)
SELECT l.sector, count(DISTINCT id) AS lead_count, count(DISTINCT company) AS companies,
       count(DISTINCT investor) AS investors
FROM leads l LEFT JOIN investments USING (id) GROUP BY ALL
"""
