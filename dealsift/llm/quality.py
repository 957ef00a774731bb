"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Each path from the root of a shallow tree to one of its nodes is a rule: a conjunction of thresholds on text statistics.
Lasso-regularized logistic regression selects and weights a few of those rules, and the model is applied as a single
column expression.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, expr, struct, when

from dealsift.llm.corpus import labelled_sample
from dealsift.llm.text_statistics import STATISTICS, text_statistics
from dealsift.sources.scratch import materialize, temporary_results

MAX_TRAINING_ROWS = 30_000
TREES, TREE_DEPTH, SPLIT_CANDIDATES = 24, 3, 256
LASSO_PENALTY, LASSO_STEPS = 5e-4, 60
SEED = 0

_BRANCH = re.compile(
    r"^ {4}( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class ThresholdCondition(NamedTuple):
    """The predicate ``statistic > threshold`` or ``statistic <= threshold``. ``str()`` renders it as SQL."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[ThresholdCondition, ...]


class RuleEnsemble(NamedTuple):
    """A model whose log-odds of good quality are the intercept plus the weights of the matching rules.

    A text with no words always scores 0, because its all-zero statistics would otherwise look like clean prose.
    """

    intercept: float
    weights: dict[Rule, float]

    def compile(self) -> Column:
        """Return the probability of good quality as a single expression over the ``STATISTICS`` columns."""
        terms = [
            f"if({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        log_odds = expr(" + ".join([f"{self.intercept!r}D", *terms]))
        return when(col("words") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [f"{weight:+.2f} if {_rule_to_sql(rule)}" for rule, weight in ranked]


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = LASSO_PENALTY,
) -> RuleEnsemble:
    """Fit a model on up to ``max_training_rows`` rows sampled from ``labels`` (``doc_id``; ``label`` 1 good, 0 bad).

    Features come from the text only; other columns are ignored. Rows with a null id or any other label are dropped,
    and ids are deduplicated. Unless both classes are present, the model has no rules and scores every text containing
    a word with the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = labelled_sample(
        docs, labels.filter(col("label").isin(0, 1)), max_training_rows
    )
    with temporary_results():
        features = _with_text_statistics(sample).select(
            "row.doc_id", "row.label", *STATISTICS
        )
        # Sort the bounded sample in one partition, because the forest's sampling depends on partitioning and row order.
        examples = materialize(features.repartition(1).sortWithinPartitions("doc_id"))
        n_rows, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        rules = _candidate_rules(examples) if 0 < n_positive < n_rows else []
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )
        return _fit_lasso(examples, rules, penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, where ``score`` is the probability that its full text is good quality.

    Texts with no words, including null and empty ones, score 0. Identical texts get identical scores, other columns
    are ignored, and empty input returns no rows.
    """
    return _with_text_statistics(docs).select(
        "row.doc_id", model.compile().alias("score")
    )


def keep_good_documents(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``. Preserves all columns and does not shuffle."""
    return (
        _with_text_statistics(docs).filter(model.compile() >= min_score).select("row.*")
    )


def parse_forest_rules(
    debug_string: str, statistics: Sequence[str] = STATISTICS
) -> list[Rule]:
    """Parse distinct rules from a forest's ``toDebugString``, keeping each statistic's tightest bound per side."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in _BRANCH.findall(debug_string):
        path[len(indent) :] = [
            ThresholdCondition(
                statistics[int(feature)], comparison == ">", float(threshold)
            )
        ]
        rules.add(
            tuple(
                sorted(
                    {(bound.statistic, bound.above): bound for bound in path}.values()
                )
            )
        )
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _candidate_rules(examples: DataFrame) -> list[Rule]:
    features = array_to_vector(array(*STATISTICS))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=SPLIT_CANDIDATES, seed=SEED
    )
    return parse_forest_rules(
        forest.fit(examples.select("label", features.alias("features"))).toDebugString
    )


def _fit_lasso(examples: DataFrame, rules: list[Rule], penalty: float) -> RuleEnsemble:
    """Fit the rule weights. Examples with the same label and matches become one weighted row, preserving the loss."""
    rule_matches = expr(f"array({', '.join(map(_rule_to_sql, rules))})").alias("met")
    patterns = (
        examples.select("label", rule_matches)
        .groupBy("label", "met")
        .count()
        .repartition(1)
    )
    features = array_to_vector(col("met").cast("array<double>")).alias("features")
    weighted = materialize(
        patterns.sortWithinPartitions("label", "met").select("label", "count", features)
    )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=LASSO_STEPS,
        tol=1e-5,
        weightCol="count",
    )
    model = lasso.fit(weighted)
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"), text_statistics("text").alias("found")
    ).select("row", "found.*")


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
