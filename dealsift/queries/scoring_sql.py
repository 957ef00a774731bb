"""DuckDB reference SQL for the ``scoring`` queries that involve no randomness."""

from dealsift.queries.shared_sql import label, rule_points_sql

RULE_LABELS = f"""
SELECT id, {", ".join(f"{expr} AS {name}" for name, expr in rule_points_sql().items())},
       {" + ".join(rule_points_sql())} AS points, {label()} AS label
FROM cleaned_leads
"""

CLASS_WEIGHTS = f"""
SELECT label, count(*) AS lead_count, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({RULE_LABELS}) GROUP BY label
"""


def _encoded_features_sql(fit_table: str) -> str:
    category_columns = (
        "coalesce(sector, 'Other') AS s, coalesce(funding_round, 'Undisclosed') AS r"
    )
    return f"""
    SELECT id, 'sector_' || s AS sector_feature, 'round_' || r AS round_feature,
           [coalesce(funding_amount_usd_mn, 0), coalesce(days_since_funding, 999)]
               || list_transform(sectors, lambda level: (level = s)::DOUBLE)
               || list_transform(stages, lambda level: (level = r)::DOUBLE) AS features,
           NOT list_contains(sectors, s) AS sector_unseen, NOT list_contains(stages, r) AS round_unseen
    FROM (SELECT *, {category_columns} FROM cleaned_leads), (
        SELECT coalesce(list(DISTINCT s ORDER BY s), []) AS sectors, coalesce(list(DISTINCT r ORDER BY r), []) AS stages
        FROM (SELECT {category_columns} FROM {fit_table})
    )"""


ENCODED_FEATURES = f"SELECT id, sector_feature, round_feature, features FROM ({_encoded_features_sql('cleaned_leads')})"

ALIGNED_FEATURES = f"SELECT id, features, sector_unseen, round_unseen FROM ({_encoded_features_sql('stored_leads')})"

STORED_PRIORITY_AGREEMENT = f"""
WITH leads AS (
    SELECT {label()} AS truth,
           CASE lower(lead_priority) WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low'
                ELSE 'Unknown' END AS guess
    FROM stored_leads
), counts AS (
    SELECT label, count(*) FILTER (truth = label) AS support, count(*) FILTER (guess = label) AS predicted,
           count(*) FILTER (truth = label AND guess = label) AS correct
    FROM (SELECT truth AS label FROM leads UNION SELECT guess FROM leads) JOIN leads ON label IN (truth, guess)
    GROUP BY label
), classes AS (
    SELECT *, if(correct = 0, 0, correct / predicted) AS "precision", if(correct = 0, 0, correct / support) AS recall,
           if(correct = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM counts
)
SELECT *, (SELECT avg((truth = guess)::INT) FROM leads) AS accuracy FROM (
    SELECT * FROM classes
    UNION ALL
    SELECT kind, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
           sum(w * "precision") / sum(w), sum(w * recall) / sum(w), sum(w * f1) / sum(w)
    FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS kind, unnest([1, support]) AS w FROM classes)
    GROUP BY kind
)
"""

FEATURE_DRIFT = """
WITH levels AS (
    SELECT is_new, unnest(['sector', 'funding_round', 'amount', 'age']) AS feature, unnest([
        coalesce(sector, 'Other'),
        coalesce(funding_round, 'Undisclosed'),
        CASE WHEN funding_amount_usd_mn IS NULL THEN 'missing' WHEN funding_amount_usd_mn < 1 THEN 'under 1'
             WHEN funding_amount_usd_mn <= 10 THEN '1 to 10' ELSE 'over 10' END,
        CASE WHEN days_since_funding IS NULL THEN 'missing' WHEN days_since_funding <= 30 THEN 'to 30'
             WHEN days_since_funding <= 90 THEN '31 to 90' ELSE 'over 90' END
    ]) AS level
    FROM (SELECT *, false AS is_new FROM stored_leads UNION ALL SELECT *, true FROM cleaned_leads)
)
SELECT feature, level, count(*) FILTER (NOT is_new) AS stored_count, count(*) FILTER (is_new) AS new_count,
       stored_count / (SELECT greatest(count(*), 1) FROM stored_leads) AS stored_share,
       new_count / (SELECT greatest(count(*), 1) FROM cleaned_leads) AS new_share
FROM levels GROUP BY feature, level
"""
