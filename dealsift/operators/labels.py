"""Rule-based sales labels, used as a proxy for real outcomes when training the scorer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, when

from dealsift import rules
from dealsift.functions.text import case_when

HIGH, MEDIUM, LOW = rules.PRIORITIES


def rule_points(age_col: str = "days_since_funding") -> dict[str, Column]:
    """Return the point expressions for a lead's amount, recency, sector and funding stage. Nulls score zero."""
    amount = col("funding_amount_usd_mn")
    days = col(age_col)
    stage = col("funding_round")
    points = {
        "amount_points": when(amount > rules.LARGE_DEAL, 4).when(
            amount >= rules.MEDIUM_DEAL, 2
        ),
        "recency_points": when(days <= rules.FRESH_DAYS, 3).when(
            days <= rules.RECENT_DAYS, 1
        ),
        "sector_points": when(col("sector").isin(*rules.FAVOURED_SECTORS), 3),
        "round_points": when(stage.isin(*rules.SCALING_STAGES), 2).when(
            stage.isin(*rules.EARLY_STAGES), 1
        ),
    }
    return {name: expr.otherwise(0) for name, expr in points.items()}


def priority_for(points: Column) -> Column:
    """Map rule points or a score to High, Medium or Low."""
    return (
        when(points >= rules.HIGH_FROM, HIGH)
        .when(points >= rules.MEDIUM_FROM, MEDIUM)
        .otherwise(LOW)
    )


def normalize_priority(text: Column) -> Column:
    """Match the text case-insensitively to High, Medium or Low, defaulting to Unknown."""
    return case_when(
        ((lower(text) == name.lower(), name) for name in rules.PRIORITIES),
        rules.UNKNOWN,
    )


def rule_label(age_col: str = "days_since_funding") -> Column:
    """Return a lead's rule-based priority, reading its age from ``age_col``."""
    return priority_for(sum(rule_points(age_col).values()))


def add_rule_labels(leads: DataFrame) -> DataFrame:
    """Add the four point components, their total as ``points``, and the resulting ``label``."""
    components = rule_points()
    scored = leads.withColumns(components).withColumn(
        "points", sum(map(col, components))
    )
    return scored.withColumn("label", priority_for(col("points")))
