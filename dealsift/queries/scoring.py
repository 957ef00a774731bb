"""Queries that label, encode and score leads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealsift.operators import evaluation, features, labels, sampling
from dealsift.operators.explanations import EXPLANATION_SCHEMA
from dealsift.operators.levels import LevelDictionary
from dealsift.operators.scorer import PROBABILITY_COLUMNS, train_model
from dealsift.plans import maintain, score
from dealsift.queries.workspace import MAINTENANCE_DATE, new_output, new_store
from dealsift.sources.scratch import new_scratch_path
from dealsift.sources.tables import empty_table, read_table


def train_and_score_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a random forest on the cleaned leads, score them with the saved model, and write to CSV."""
    models = new_output(spark, "models")
    output = new_output(spark, "scored")
    return score.read_scored(
        score.score_to_csv(_read_cleaned_leads(spark, tables), models, output)
    )


def score_with_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict class probabilities and scores for the cleaned leads with a saved model trained on the stored leads."""
    scorer = score.train_or_reuse(
        _read_stored_leads(spark, tables), new_output(spark, "models"), evaluate=False
    )
    return scorer.score(_read_cleaned_leads(spark, tables)).select(
        "id", *PROBABILITY_COLUMNS, "lead_priority", "lead_score"
    )


def explain_lead_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contributions of amount, age, sector and funding round to each lead's probability of High.

    The result is empty if there are too few leads to train a model.
    """
    leads_df = _read_cleaned_leads(spark, tables)
    models = new_output(spark, "models")
    training_result = train_model(leads_df)
    if training_result is None:
        return empty_table(spark, EXPLANATION_SCHEMA)
    score.save_model(training_result, models, evaluate=False)
    return score.write_explanations(leads_df, models, new_output(spark, "explanations"))


def retrain_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Score each daily batch with a model trained on it, falling back to the most recent earlier model."""
    return score.retrain_per_batch(
        _read_cleaned_leads(spark, tables), new_scratch_path(spark, "daily-models")
    ).read()


def rescore_aged_leads(
    spark: SparkSession, tables: str, run_date: date = MAINTENANCE_DATE
) -> DataFrame:
    """Rescore the stored leads using their age as of ``run_date``, and return the old and new results."""
    store = new_store(spark, tables, leads=True)
    return maintain.rescore(store.leads, store.models, run_date).select(
        "id",
        "days_since_funding",
        "old_score",
        "old_priority",
        "p_high",
        "lead_score",
        "lead_priority",
    )


def rule_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rule-based points and resulting label for each cleaned lead."""
    return labels.add_rule_labels(_read_cleaned_leads(spark, tables)).select(
        "id", *labels.rule_points(), "points", "label"
    )


def encode_features(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an encoder on the cleaned leads, save its feature names, and encode the leads as feature arrays."""
    leads_df = _read_cleaned_leads(spark, tables)
    encoder = LevelDictionary.fit(leads_df, new_scratch_path(spark, "feature-names"))
    return encoder.encode(leads_df).select(
        "id", "sector_feature", "round_feature", "features"
    )


def align_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the cleaned leads as feature arrays using an encoder fitted on the stored leads."""
    encoder = LevelDictionary.fit(
        _read_stored_leads(spark, tables), new_scratch_path(spark, "feature-names")
    )
    return encoder.encode(_read_cleaned_leads(spark, tables)).select(
        "id", "features", "sector_unseen", "round_unseen"
    )


def split_train_test(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each cleaned lead to the training or holdout set."""
    return sampling.split_train_test(
        _read_cleaned_leads(spark, tables).select(
            "id", labels.rule_label().alias("label")
        )
    )


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute balanced class weights for the cleaned leads."""
    return sampling.compute_class_weights(
        labels.add_rule_labels(_read_cleaned_leads(spark, tables))
    )


def holdout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Train a random forest and report its precision, recall and accuracy on the holdout set.

    The result is empty if there are too few leads to train a model.
    """
    training_result = train_model(_read_cleaned_leads(spark, tables))
    return (
        evaluation.evaluate_holdout(training_result)
        if training_result
        else empty_table(spark, evaluation.CLASSIFICATION_REPORT_SCHEMA)
    )


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Train a random forest and return its ten most important features.

    The result is empty if there are too few leads to train a model.
    """
    training_result = train_model(_read_cleaned_leads(spark, tables))
    if training_result is None:
        return empty_table(spark, evaluation.FEATURE_IMPORTANCES_SCHEMA)
    return training_result.scorer.feature_importances(spark)


def stored_priority_report(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the stored priorities against the rule-based labels."""
    return evaluation.evaluate_stored_priorities(_read_stored_leads(spark, tables))


def feature_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare feature distributions between the stored and new leads."""
    return features.compute_feature_drift(
        _read_stored_leads(spark, tables), _read_cleaned_leads(spark, tables)
    )


def _read_cleaned_leads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cleaned_leads")


def _read_stored_leads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_leads")
