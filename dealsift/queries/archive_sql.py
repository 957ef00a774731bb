"""DuckDB SQL reference implementations of the ``archive`` queries."""

from dealsift.queries.cleaning_sql import cleaned_leads_sql
from dealsift.queries.shared_sql import (
    RUN_TIME,
    SNAPSHOTS,
    json_fields_sql,
    json_text_sql,
)
from dealsift.schemas import RAW_FIELDS

# Value history of each archived document field. Values from the initial archive have a null file_id.
FIELD_VERSIONS = f"""{SNAPSHOTS}, versions AS (
    SELECT article_url, f.key AS field, file_id, pos, written_at, {json_text_sql('f.value')} AS value, loaded_at
    FROM (
        SELECT url AS article_url, doc::VARCHAR AS doc, file_id, pos, written_at FROM elements WHERE url IS NOT NULL
        UNION ALL BY NAME FROM raw_archive
    ), json_each(doc) f
    WHERE f.key <> 'loaded_at'
)"""
IS_LAST_VERSION = """row_number() OVER (
    PARTITION BY article_url, field ORDER BY written_at DESC NULLS LAST, file_id DESC, pos DESC) = 1"""

MERGED_FIELDS = f"""
WITH {FIELD_VERSIONS}
SELECT article_url, field, value,
       if(count(file_id) OVER (PARTITION BY article_url) > 0, {RUN_TIME}, loaded_at) AS loaded_at
FROM versions QUALIFY {IS_LAST_VERSION}
"""

OVERWRITTEN_VALUES = f"""
WITH {FIELD_VERSIONS}
SELECT article_url, field, file_id, pos, written_at, lag(value) OVER in_turn AS old_value, value AS new_value
FROM versions
WINDOW in_turn AS (PARTITION BY article_url, field ORDER BY written_at NULLS FIRST, file_id, pos)
QUALIFY row_number() OVER in_turn > 1 AND old_value IS DISTINCT FROM new_value
"""

_DOCUMENT_FIELDS = json_fields_sql(
    "doc", [name for name in RAW_FIELDS if name != "article_url"]
)
_RECORDS = f"(SELECT article_url, loaded_at, {_DOCUMENT_FIELDS} FROM raw_archive)"

REBUILT_LEADS = f"""
SELECT * EXCLUDE (loaded_at, lead_score, lead_priority, scraped_at),
       EXISTS (FROM stored_leads s WHERE s.article_url = c.article_url) AS is_stored
FROM ({cleaned_leads_sql(_RECORDS, "loaded_at", ["loaded_at"], order="loaded_at, article_url")}) c
"""

FIELD_PROFILE = f"""
SELECT f.key AS field,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(f.type)
            ELSE 'number' END AS json_type,
       count(*) AS documents, count(*) / (SELECT count(*) FROM raw_archive) AS share,
       count(*) FILTER (f.value::VARCHAR = '""') AS empty_strings,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, field IN {RAW_FIELDS} AS is_expected
FROM raw_archive, json_each(doc) f GROUP BY 1, 2
"""

RECONCILIATION = f"""
WITH leads AS (
    SELECT DISTINCT ON (article_url) * FROM stored_leads WHERE article_url IS NOT NULL ORDER BY article_url, id
), compared AS (
    SELECT article_url, id,
           coalesce(a.startup_name, '') <> '' AND a.startup_name IS DISTINCT FROM l.startup_name AS name_changed,
           coalesce(funding_amount, '') <> '' AND funding_amount IS DISTINCT FROM funding_amount_raw AS amount_changed,
           coalesce(a.funding_round, '') <> '' AND a.funding_round IS DISTINCT FROM l.funding_round AS round_changed
    FROM leads l JOIN {_RECORDS} a USING (article_url)
)
SELECT article_url, id AS lead_id, if(name_changed OR amount_changed OR round_changed, 'changed', 'same') AS status,
       name_changed, amount_changed, round_changed
FROM compared
UNION ALL SELECT article_url, id, 'lead_only', NULL, NULL, NULL FROM leads ANTI JOIN raw_archive USING (article_url)
UNION ALL SELECT article_url, NULL, 'archive_only', NULL, NULL, NULL
FROM raw_archive ANTI JOIN leads USING (article_url)
"""
