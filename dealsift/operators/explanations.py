"""Lead score explanations: exact Shapley values of the four input features for the probability of High.

A *coalition* is a subset of features that take the lead's values, while the rest take the baseline's. Each of the
sixteen coalitions is encoded as a bitmask, and a Shapley value is a weighted sum of marginal contributions to them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from dealsift import rules, schemas
from dealsift.operators.features import (
    FEATURE_INPUTS,
    numeric_features,
    sector_level,
    stage_level,
)
from dealsift.operators.scorer import LeadScorer
from dealsift.scaling.sizing import shuffle_partitions
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

# Both tuples follow the order of ``FEATURE_INPUTS``. The baseline lead uses each feature's missing-value default.
EFFECT_COLUMNS = ("amount_effect", "age_effect", "sector_effect", "round_effect")
BASELINE_LEAD = (0.0, rules.UNKNOWN_AGE, rules.OTHER_SECTOR, rules.UNDISCLOSED)
NUM_COALITIONS = 2 ** len(EFFECT_COLUMNS)

EXPLANATION_SCHEMA = schemas.columns(
    id=schemas.TEXT,
    **dict.fromkeys(("p_high", "p_base", *EFFECT_COLUMNS), schemas.DOUBLE)
)


def explain_scores(leads: DataFrame, scorer: LeadScorer) -> DataFrame:
    """Return each lead's ``p_high``, the baseline ``p_base``, and the ``EFFECT_COLUMNS`` that sum to their difference.

    A feature's effect is its marginal contribution when baseline values are replaced by the lead's one at a time,
    averaged over all permutations. Each distinct combination of feature values is explained only once.
    """
    features = map(
        Column.alias,
        (*numeric_features(), sector_level(), stage_level()),
        FEATURE_INPUTS,
    )
    lead_profiles = leads.select("id", struct(*features).alias("profile"))
    # A profile's coalitions are exploded and aggregated in one task; too few partitions would limit scoring parallelism.
    profiles = (
        lead_profiles.select("profile")
        .distinct()
        .repartition(shuffle_partitions(leads.sparkSession), "profile")
    )
    coalitions = profiles.withColumn(
        "blend", explode(sequence(lit(0), lit(NUM_COALITIONS - 1)))
    )
    for bit, (name, baseline) in enumerate(zip(FEATURE_INPUTS, BASELINE_LEAD)):
        in_coalition = bit_get("blend", lit(bit)) == 1
        coalitions = coalitions.withColumn(
            name, when(in_coalition, col("profile")[name]).otherwise(baseline)
        )

    probs_by_coalition = sort_array(collect_list(struct("blend", "p_high")))[
        "p_high"
    ].alias("p")
    scored = scorer.score(coalitions).groupBy("profile").agg(probs_by_coalition)
    probs = col("p")
    effects = [
        _shapley_value(probs, 1 << bit).alias(name)
        for bit, name in enumerate(EFFECT_COLUMNS)
    ]
    explanations = materialize(
        scored.select(
            "profile",
            probs[NUM_COALITIONS - 1].alias("p_high"),
            probs[0].alias("p_base"),
            *effects
        )
    )
    return skew_join(lead_profiles, explanations, ["profile"], row_key=["id"]).select(
        *EXPLANATION_SCHEMA.names
    )


def _shapley_value(probs: Column, feature_mask: int) -> Column:
    def shapley_weight(coalition: int) -> float:
        return 1 / (
            len(EFFECT_COLUMNS)
            * math.comb(len(EFFECT_COLUMNS) - 1, coalition.bit_count())
        )

    without_feature = [
        mask for mask in range(NUM_COALITIONS) if not mask & feature_mask
    ]
    return sum(
        shapley_weight(mask) * (probs[mask | feature_mask] - probs[mask])
        for mask in without_feature
    )
