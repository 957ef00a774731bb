"""DuckDB reference SQL for the output of the ``streams`` queries after all input has been processed."""

from dealsift.queries.archive_sql import FIELD_VERSIONS, IS_LAST_VERSION
from dealsift.queries.cleaning_sql import CLEANED_SNAPSHOTS, FILLED_NAME, PARSED_DATE
from dealsift.queries.dashboard_sql import HEADLINE_METRICS
from dealsift.queries.shared_sql import TOO_LONG

# Excludes the score and priority, which are predicted by the random forest.
INGESTED_LEADS = f"""
SELECT * EXCLUDE (lead_score, lead_priority)
FROM (FROM ({CLEANED_SNAPSHOTS}) QUALIFY count(*) FILTER ({TOO_LONG}) OVER (PARTITION BY file_id) = 0)
ANTI JOIN stored_leads USING (article_url)
QUALIFY article_url IS NULL OR row_number() OVER (PARTITION BY article_url ORDER BY file_id, pos) = 1
"""

LATEST_FIELDS = f"""
WITH {FIELD_VERSIONS}
SELECT article_url, field, value, file_id,
       coalesce(max(written_at) OVER (PARTITION BY article_url), loaded_at) AS loaded_at
FROM versions QUALIFY {IS_LAST_VERSION}
"""

ANNOUNCEMENT_OCCURRENCES = f"""
SELECT {FILLED_NAME} AS startup_name, coalesce({PARSED_DATE}, scraped_at::DATE) AS date_published,
       min(record_id) AS first_record_id, first(article_url ORDER BY record_id) AS article_url,
       count(DISTINCT record_id) AS sightings, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM raw_records GROUP BY 1, 2
"""

TOTALS_BY_DIMENSION = f"""
SELECT * RENAME (total_startups AS lead_count, total_funding_usd_mn AS total_funding) FROM (
    SELECT dimension, coalesce(value, '') AS label, {HEADLINE_METRICS}
    FROM (
        SELECT *, unnest(['sector', 'city', 'lead_priority', 'date_published', 'all']) AS dimension,
                  unnest([sector, city, lead_priority, date_published::VARCHAR, '']) AS value
        FROM stored_leads
    ) GROUP BY 1, 2
)
"""

HOURLY_HEALTH = """
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (status = 200) AS successful, count(*) FILTER (status IN (403, 429)) AS blocked,
       fetches - successful - blocked AS failed, blocked / fetches AS block_rate
FROM fetched_pages GROUP BY 1, 2
"""
