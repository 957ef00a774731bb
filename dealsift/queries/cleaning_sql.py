"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

from dealsift import rules
from dealsift.queries.shared_sql import (
    RUN_TIME,
    SNAPSHOTS,
    json_fields_sql,
    normalize_whitespace_sql,
    trim_sql,
)
from dealsift.schemas import RAW_FIELDS


def amount_sql(column: str = "funding_amount", legacy: bool = False) -> str:
    text = f"replace(lower({column}), ',', '')"
    text = text if legacy else f"replace({text}, 'rs.', 'rs')"
    usd_pattern, inr_pattern = (
        ("[$]", "₹|inr|rs") if legacy else ("[$]|usd", r"₹|inr|(^|\PL)rs")
    )
    return f"""printf('%.2f', TRY_CAST(regexp_extract({text}, '[0-9.]+') AS DOUBLE) * CASE
        WHEN regexp_matches({text}, '{usd_pattern}') THEN if(regexp_matches({text}, 'bn|billion'), 1000, 1)
        WHEN {text} LIKE '%lakh%' AND {text} NOT LIKE '%cr%' THEN NULL
        WHEN regexp_matches({text}, '{inr_pattern}') THEN 0.12::DOUBLE END)::DOUBLE"""


def sector_sql(column: str = "sector", legacy: bool = False) -> str:
    def build_match_condition(keyword: str) -> str:
        if keyword in rules.WHOLE_WORD_SECTOR_KEYS and not legacy:
            return rf"list_contains(regexp_extract_all(lower({column}), '[\pL\pN_]+'), '{keyword}')"
        return (
            "false"
            if legacy and keyword == "hospitality"
            else f"contains(lower({column}), '{keyword}')"
        )

    when_clauses = " ".join(
        f"WHEN {build_match_condition(keyword)} THEN '{sector}'"
        for sector, keywords in rules.SECTOR_RULES
        for keyword in keywords
    )
    return f"CASE {when_clauses} ELSE 'Other' END"


_DATE_TEXT = rf"""regexp_replace(
    lower({normalize_whitespace_sql('date_published')}),
    '^(\d+-\d+-\d+)t(2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d(z|[+-](2[0-3]|[01]\d):?[0-5]\d)?$', '\1')"""

PARSED_DATE = rf"""CASE
    WHEN regexp_full_match({_DATE_TEXT}, '\d{{4}}-\d\d?-\d\d?|([a-z]+ \d\d?, |\d\d? [a-z]+ |\d\d?/\d\d?/)\d{{4}}')
         AND {_DATE_TEXT} NOT LIKE '%0000%'
    THEN try_strptime(
        {_DATE_TEXT}, ['%Y-%m-%d', '%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y', '%d/%m/%Y', '%m/%d/%Y']
    )::DATE END"""

CITY = f"""CASE coalesce({trim_sql('city')}, '')
    WHEN '' THEN 'Unknown' WHEN 'Bengaluru' THEN 'Bangalore' WHEN 'Gurugram' THEN 'Gurgaon'
    WHEN 'New Delhi' THEN 'Delhi' WHEN 'Delhi NCR' THEN 'Delhi' WHEN 'NCR' THEN 'Delhi' ELSE {trim_sql('city')} END"""

FILLED_NAME = "coalesce(nullif(startup_name, ''), 'Unknown Startup')"


def cleaned_leads_sql(
    records: str,
    run_time: str,
    position_columns: list[str],
    order: str,
    batch: str = "0",
) -> str:
    """Build SQL that cleans records and keeps the first by ``order`` per announcement and batch.

    The query returns ``position_columns`` followed by the lead columns.
    """
    key_exprs = [
        f"{name}::VARCHAR"
        for name in [*position_columns, "startup_name", "date_published", "article_url"]
    ]
    hash_inputs = ", ".join([*(f"strlen({expr})" for expr in key_exprs), *key_exprs])
    return f"""
    SELECT {', '.join(position_columns)}, sha256(concat_ws(' ', {hash_inputs})) AS id, startup_name, funding_amount_raw,
           funding_amount_usd_mn, funding_round, sector, investor_names, city, date_published,
           (run_time::DATE - date_published)::INT AS days_since_funding, date_was_estimated, article_url, source,
           0 AS lead_score, 'Unknown' AS lead_priority, run_time AS scraped_at
    FROM (
        SELECT {', '.join(position_columns)}, {run_time} AS run_time, {FILLED_NAME} AS startup_name,
               nullif(funding_amount, '') AS funding_amount_raw, {amount_sql()} AS funding_amount_usd_mn,
               coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round, {sector_sql()} AS sector,
               coalesce(nullif(investor_names, ''), 'Unknown') AS investor_names, {CITY} AS city,
               coalesce({PARSED_DATE}, ({run_time})::DATE) AS date_published,
               {PARSED_DATE} IS NULL AS date_was_estimated,
               nullif(article_url, '') AS article_url, nullif(source, '') AS source
        FROM {records}
    )
    QUALIFY row_number() OVER (PARTITION BY {batch}, startup_name, date_published ORDER BY {order}) = 1"""


SNAPSHOT_STATUSES = f"""
WITH {SNAPSHOTS}
SELECT file_id, status, count(pos) AS elements, count(*) FILTER (is_object) AS objects, count(url) AS with_url
FROM files LEFT JOIN elements USING (file_id) GROUP BY ALL
"""

SNAPSHOT_RECORDS = f"""
WITH {SNAPSHOTS}
SELECT file_id, pos, {json_fields_sql('doc', RAW_FIELDS)} FROM elements WHERE is_object
"""

CLEANED_SNAPSHOTS = cleaned_leads_sql(
    f"({SNAPSHOT_RECORDS}) JOIN raw_files USING (file_id)",
    "date_trunc('second', written_at)",
    ["file_id", "pos"],
    order="pos",
    batch="file_id",
)

AMOUNTS = f"""
SELECT record_id, funding_amount AS funding_amount_raw, {amount_sql()} AS funding_amount_usd_mn FROM raw_records
"""

DATES = f"""
SELECT record_id, coalesce(parsed, {RUN_TIME}::DATE) AS date_published, parsed IS NULL AS date_was_estimated
FROM (SELECT record_id, {PARSED_DATE} AS parsed FROM raw_records)
"""

SECTORS = f"SELECT record_id, {sector_sql()} AS sector FROM raw_records"

CITIES = f"SELECT record_id, {CITY} AS city FROM raw_records"

FILLED_RECORDS = f"""
SELECT record_id, {FILLED_NAME} AS startup_name, nullif(funding_amount, '') AS funding_amount,
       coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round, nullif(sector, '') AS sector,
       coalesce(nullif(investor_names, ''), 'Unknown') AS investor_names, coalesce(nullif(city, ''), 'Unknown') AS city,
       nullif(date_published, '') AS date_published, nullif(article_url, '') AS article_url,
       nullif(source, '') AS source
FROM raw_records
"""

DEDUP_RESULTS = f"""
SELECT *, min(record_id) OVER same AS kept_record_id, record_id = min(record_id) OVER same AS is_kept,
       count(*) OVER same AS copies
FROM (
    SELECT DISTINCT record_id, {FILLED_NAME} AS startup_name,
                    coalesce({PARSED_DATE}, {RUN_TIME}::DATE) AS date_published
    FROM raw_records
)
WINDOW same AS (PARTITION BY startup_name, date_published)
"""

CLEANED_RECORDS = cleaned_leads_sql(
    "raw_records", RUN_TIME, ["record_id"], order="record_id"
)

CLEANING_COUNTS = f"""
SELECT batch_id, rows_in, rows_in - count(*) AS duplicates_dropped, count(*) AS rows_out,
       count(funding_amount_usd_mn) AS amounts_known, count(*) FILTER (date_was_estimated) AS dates_estimated
FROM ({cleaned_leads_sql("raw_records", RUN_TIME, ["batch_id", "record_id"], order="record_id", batch="batch_id")})
JOIN (SELECT batch_id, count(*) AS rows_in FROM raw_records GROUP BY ALL) USING (batch_id)
GROUP BY batch_id, rows_in
"""

LEGACY_DIFFERENCES = f"""
SELECT field, raw_value, legacy_value, current_value, count(DISTINCT record_id) AS records
FROM (
    SELECT record_id, 'funding_amount' AS field, funding_amount AS raw_value,
           printf('%.2f', {amount_sql(legacy=True)}) AS legacy_value, printf('%.2f', {amount_sql()}) AS current_value
    FROM raw_records
    UNION ALL SELECT record_id, 'sector', sector, {sector_sql(legacy=True)}, {sector_sql()} FROM raw_records
)
WHERE legacy_value IS DISTINCT FROM current_value GROUP BY ALL
"""
