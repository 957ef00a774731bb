"""Tests for text statistics, forest rule extraction and held-out ensemble accuracy. Low-quality texts are synthetic."""

import math

import numpy as np
import pytest

from dealsift.llm import quality
from dealsift.llm.quality import (
    ThresholdCondition,
    fit_rule_ensemble,
    keep_good_documents,
    score_quality,
    parse_forest_rules,
)
from dealsift.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.support import evaluate_column_function, plan_of

FOREST_DEBUG_STRING = """RandomForestClassificationModel: numTrees=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 0.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""


def generate_sample_text(doc_id):
    """Generate a sample text. Every fourth ID gets low-quality text, cycling through three kinds of corruption."""
    text = generate_text(doc_id, 30 + doc_id % 70)
    if doc_id % 4:
        return text
    return [text.upper(), text.replace(" ", "### "), f"{text[:9]} " * 40][doc_id % 3]


def test_text_statistics_for_short_empty_and_null_text(spark):
    actual, *empty_results = evaluate_column_function(
        spark, text_statistics, ["Go go go go 42 #\nlonger.\nlonger.", "", None]
    )
    expected = [
        1 / 32,
        2 / 32,
        7 / 32,
        2 / 32,
        1 / 32,
        7,
        22 / 7,
        5 / 7,
        4 / 7,
        4 / 7,
        4 / 7,
        1 / 7,
        7 / 3,
        1 / 3,
    ]
    assert actual.asDict() == pytest.approx(
        dict(zip(STATISTICS, expected, strict=True))
    )
    assert not any(value for statistics in empty_results for value in statistics)


def test_parses_each_tree_path_into_a_rule():
    at_most_low = ThresholdCondition("x", False, 1e-4)
    above_low = ThresholdCondition("x", True, 1e-4)
    at_most_high = ThresholdCondition("x", False, 5.0)
    above_high = ThresholdCondition("x", True, 5.0)
    assert parse_forest_rules(FOREST_DEBUG_STRING, ["x"]) == [
        (at_most_low,),
        (at_most_high,),
        (above_high,),
        (at_most_high, above_low),
    ]


def test_sparse_rule_ensemble_classifies_held_out_documents(spark):
    train_df = make_documents_df(
        spark,
        [(doc_id, generate_sample_text(doc_id)) for doc_id in range(240)]
        + EDGE_CASE_DOCUMENTS,
    )
    labels_df = make_labels_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(240)]
        + [(1, 1), (-1, 0), (None, 0), (-2, None), (-3, 7)],
    )
    model = fit_rule_ensemble(train_df, labels_df, max_training_rows=200)
    assert 0 < len(model.weights) == len(model.describe()) < 40
    assert (
        fit_rule_ensemble(
            train_df.repartition(2), labels_df.repartition(2), max_training_rows=200
        )
        == model
    )

    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_sample_text(doc_id)) for doc_id in range(1000, 1200)]
        + EDGE_CASE_DOCUMENTS,
    )
    scores = score_quality(docs_df, model).collect()
    for (_, score), (features,) in zip(
        scores, docs_df.select(text_statistics("text")).collect(), strict=True
    ):
        active_weights = [
            w
            for rule, w in model.weights.items()
            if all(
                (features[name] > threshold) == above for name, above, threshold in rule
            )
        ]
        assert score == pytest.approx(
            bool(features.words)
            / (1 + math.exp(-model.intercept - sum(active_weights)))
        )
    assert (
        sum(
            (score >= 0.5) == (doc_id % 4 > 0)
            for doc_id, score in scores
            if (doc_id or 0) > 0
        )
        >= 197
    )
    assert [score for doc_id, score in scores if doc_id in (-1, -2, -3, -4)] == [
        0,
        0,
        0,
        0,
    ]

    filtered_df = keep_good_documents(docs_df, model)
    assert plan_of(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(filtered_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


def test_lasso_matches_reference_proximal_gradient_descent(spark):
    rng, penalty = np.random.default_rng(5), 0.02
    features = rng.random((400, 3))
    rules = [
        (ThresholdCondition("x", True, 0.5),),
        (ThresholdCondition("x", True, 0.2), ThresholdCondition("y", False, 0.6)),
        (ThresholdCondition("z", True, 0.5),),
    ]
    rule_matches = np.column_stack(
        [
            features[:, 0] > 0.5,
            (features[:, 0] > 0.2) & (features[:, 1] <= 0.6),
            features[:, 2] > 0.5,
        ]
    )
    labels = rng.random(400) < 1 / (1 + np.exp(1 - rule_matches @ [3, -2, 0]))
    weights, intercept = np.zeros(3), 0.0
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-intercept - rule_matches @ weights)) - labels
        updated_weights = weights - errors @ rule_matches / 400
        intercept = intercept - errors.mean()
        weights = np.sign(updated_weights) * np.maximum(
            abs(updated_weights) - penalty, 0
        )

    rows = [(int(label), *row) for label, row in zip(labels, features.tolist())]
    model = quality._fit_lasso(
        spark.createDataFrame(rows, "label int, x double, y double, z double"),
        rules,
        penalty,
    )
    assert weights[2] == 0 and list(model.weights) == rules[:2]
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [intercept, *weights[:2]], abs=0.01
    )


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 0.5)]
)
def test_keeps_all_documents_with_words_when_labels_are_uninformative(
    spark, known, score
):
    docs_df = make_documents_df(spark, [(1, "same"), (2, "same"), (3, None)])
    model = fit_rule_ensemble(docs_df, make_labels_df(spark, known))
    scored_rows = score_quality(keep_good_documents(docs_df, model), model).collect()
    assert [row.score for row in scored_rows] == pytest.approx([score] * 2)
    assert keep_good_documents(make_documents_df(spark, []), model).collect() == []
