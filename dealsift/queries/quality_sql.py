"""DuckDB reference SQL for the ``quality`` queries."""

from dealsift.queries.cleaning_sql import CITY, PARSED_DATE, amount_sql, sector_sql
from dealsift.queries.shared_sql import trim_sql

AMOUNT_OUTLIERS = """
SELECT *, median(funding_amount_usd_mn) OVER (PARTITION BY funding_round) AS round_median,
       funding_amount_usd_mn / round_median AS times_median
FROM (
    SELECT id, coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round,
           funding_amount_raw, funding_amount_usd_mn
    FROM stored_leads WHERE funding_amount_usd_mn > 0
) QUALIFY times_median > 100
"""

REPUBLISHED_LEADS = r"""
SELECT id, address, first(id) OVER (PARTITION BY address ORDER BY scraped_at NULLS LAST, id) AS kept_id,
       id = kept_id AS is_kept, count(*) OVER (PARTITION BY address) AS copies
FROM (
    SELECT *, split_part(split_part(article_url, '?', 1), '#', 1) AS bare,
           rtrim(regexp_replace(regexp_replace(bare, '^https?://', ''), '^www\.', ''), '/') AS address
    FROM stored_leads
) WHERE address <> '' QUALIFY copies > 1
"""

_HAS_LINK = "coalesce(article_url, '') <> '' AND article_url NOT IN (SELECT base_url FROM news_sites)"

ANNOUNCEMENT_CLUSTERS = f"""
WITH RECURSIVE records AS (SELECT DISTINCT *, {PARSED_DATE} AS day FROM raw_records), links AS MATERIALIZED (
    SELECT a.record_id AS a, b.record_id AS b FROM records a JOIN records b USING (article_url) WHERE {_HAS_LINK}
    UNION SELECT a.record_id, b.record_id FROM records a JOIN records b USING (startup_name, day)
    WHERE startup_name NOT IN ('', 'Unknown')
), reached AS (
    SELECT record_id, record_id AS origin FROM records
    UNION SELECT b, origin FROM reached JOIN links ON a = record_id WHERE origin < b
)
SELECT record_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY record_id
"""

SOURCE_QUALITY = f"""
SELECT coalesce(nullif(source, ''), 'Unknown') AS source, count(*) AS records,
       count(*) FILTER (NOT ({_HAS_LINK})) AS without_link, count(*) FILTER ({amount_sql()} IS NULL) AS without_amount,
       count(*) FILTER (day IS NULL) AS without_date, count(*) FILTER ({sector_sql()} = 'Other') AS without_sector,
       count(*) FILTER ({CITY} = 'Unknown') AS without_city, median(scraped_at::DATE - day) AS median_lag_days
FROM (SELECT DISTINCT *, {PARSED_DATE} AS day FROM raw_records) GROUP BY 1
"""

SOURCE_OVERLAP = f"""
WITH carried AS (
    SELECT source, startup_name, day, min(scraped_at) AS since, count(*) OVER (PARTITION BY source) AS carried
    FROM (SELECT *, {PARSED_DATE} AS day FROM raw_records)
    WHERE source <> '' AND startup_name NOT IN ('', 'Unknown') AND day IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.source, b.source AS other_source, count(*) AS shared, count(*) / min(a.carried) AS coverage,
       count(*) FILTER (a.since < b.since) AS seen_first,
       EXISTS (FROM news_sites s WHERE s.source = a.source AND s.fallback_source = b.source) AS is_fallback
FROM carried a JOIN carried b USING (startup_name, day) WHERE a.source <> b.source GROUP BY a.source, b.source
"""


def _null_if_placeholder_sql(expr: str) -> str:
    return f"if(lower({expr}) IN ('', 'unknown', 'undisclosed', 'n/a'), NULL, {expr})"


_FACTS = {
    "startup_name": _null_if_placeholder_sql(trim_sql("startup_name")),
    "funding_amount_usd_mn": amount_sql(),
    "funding_round": _null_if_placeholder_sql(trim_sql("funding_round")),
    "sector": f"nullif({sector_sql()}, 'Other')",
    "investor_names": _null_if_placeholder_sql(trim_sql("investor_names")),
    "city": _null_if_placeholder_sql(CITY),
    "date_published": PARSED_DATE,
}
_LATEST = "last({0} ORDER BY scraped_at, record_id) FILTER ({0} IS NOT NULL) AS {0}"
_RECOVERED = "(count({0}) > 0 AND first({0} ORDER BY record_id) IS NULL)::INT"

CONSOLIDATED_ANNOUNCEMENTS = f"""
SELECT cluster_id, count(*) AS records, {", ".join(map(_LATEST.format, _FACTS))},
       {" + ".join(map(_RECOVERED.format, _FACTS))} AS recovered
FROM (
    SELECT record_id, scraped_at, {", ".join(f"{expr} AS {name}" for name, expr in _FACTS.items())}
    FROM (SELECT DISTINCT * FROM raw_records)
) JOIN ({ANNOUNCEMENT_CLUSTERS}) USING (record_id)
GROUP BY cluster_id
"""
