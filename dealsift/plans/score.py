"""Train, save and apply the lead scoring model."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealsift import schemas
from dealsift.operators.evaluation import evaluate_holdout
from dealsift.operators.explanations import explain_scores
from dealsift.operators.features import FEATURE_INPUTS
from dealsift.operators.scorer import (
    MIN_TRAINING_ROWS,
    LeadScorer,
    ModelError,
    TrainingResult,
    train_model,
)
from dealsift.scaling.concurrency import run_concurrently
from dealsift.sources.csv_files import read_csv, write_csv
from dealsift.sources.scratch import materialize, temporary_results
from dealsift.sources.tables import conform_schema
from dealsift.sources.versions import (
    APPEND,
    REPORT,
    ROWS,
    Table,
    Version,
    VersionedFolder,
)

MODEL = "model"
IMPORTANCES = "importances"
LEADS = "leads"

SCORED_LEAD = schemas.combine(schemas.LEAD, schemas.columns(p_high=schemas.DOUBLE))
BATCH_SCORE = schemas.columns(
    id=schemas.TEXT,
    batch_date=schemas.DATE,
    model_date=schemas.DATE,
    p_high=schemas.DOUBLE,
    lead_priority=schemas.TEXT,
    lead_score=schemas.INT,
)

Result = TypeVar("Result")

log = logging.getLogger(__name__)


def save_model(
    training_result: TrainingResult,
    models: VersionedFolder,
    label: str | None = None,
    evaluate: bool = True,
) -> Version:
    """Commit a model, including its holdout report and top ten feature importances if ``evaluate`` is set."""
    return _commit_model(
        training_result, models, label, evaluate, once_saved=lambda version: version
    )


def load_model(models: VersionedFolder, version: Version | None = None) -> LeadScorer:
    """Load the given model version, or the latest by default. Raises ``ModelError`` if it is missing or malformed."""
    version = version or next(models.history(), None)
    if version is None:
        raise ModelError(
            f"No model is saved in {models.root}, and training one takes {MIN_TRAINING_ROWS} leads."
        )
    return LeadScorer.load(models.spark, version.path(MODEL))


def train_or_reuse(
    leads: DataFrame,
    models: VersionedFolder,
    label: str | None = None,
    evaluate: bool = True,
    use: Callable[[LeadScorer], object] = lambda scorer: None,
) -> LeadScorer:
    """Train, save and reload a model, falling back to the latest saved model if there are too few leads.

    A model already saved under ``label`` by an interrupted run is reused. The ``use`` callback receives the model as
    soon as it is loaded, while a new model is still being evaluated. Commit the callback's output only after this
    function returns.
    """

    def load_and_apply(version: Version | None) -> LeadScorer:
        scorer = load_model(models, version)
        use(scorer)
        return scorer

    version = models.find(label) if label else None
    if version is None:
        if training_result := train_model(leads):
            return _commit_model(
                training_result, models, label, evaluate, once_saved=load_and_apply
            )
        log.warning(
            "Fewer than %d leads: reusing the last saved model.", MIN_TRAINING_ROWS
        )
    return load_and_apply(version)


def score_to_csv(
    leads: DataFrame,
    models: VersionedFolder,
    output: VersionedFolder,
    train: bool = True,
) -> Version:
    """Score leads with a model trained on them or the latest saved model, and commit them as loader-compatible CSV."""
    with output.commit() as version:

        def write_scored_leads(scorer: LeadScorer) -> None:
            write_csv(
                scorer.score(leads).select(*SCORED_LEAD.names), version.path(LEADS)
            )

        if train:
            train_or_reuse(leads, models, use=write_scored_leads)
        else:
            write_scored_leads(load_model(models))
    return version


def read_scored(version: Version) -> DataFrame:
    """Read the scored leads committed by ``score_to_csv``."""
    return read_csv(version.spark, version.path(LEADS), SCORED_LEAD)


def write_explanations(
    leads: DataFrame, models: VersionedFolder, output: VersionedFolder
) -> DataFrame:
    """Commit and return feature contributions to each lead's High-priority probability, using the latest saved model."""
    with temporary_results(), output.commit() as version:
        return version.write(ROWS, explain_scores(leads, load_model(models)))


def daily_model_folder(spark: SparkSession, root: str, day: date) -> VersionedFolder:
    """Return the folder where ``retrain_per_batch`` stores the model for the given day."""
    return VersionedFolder(spark, f"{root}/models/{day.isoformat()}")


def retrain_per_batch(leads: DataFrame, root: str) -> Table:
    """Score each daily batch with its own model, falling back to the latest earlier model if the batch is too small.

    The models are independent, so they are trained concurrently. Each model and each day's scores are committed
    separately under ``root``, so a restart skips completed work. Batches with no available model get null
    scores. Returns the scores table.
    """
    spark = leads.sparkSession
    scores = Table(spark, f"{root}/scores", BATCH_SCORE)
    dated_leads = leads.select(
        "id", *FEATURE_INPUTS, col("scraped_at").cast("date").alias("batch_date")
    )
    # Partition by date so that each training job reads only its own partition.
    partitioned_leads = materialize(dated_leads, partition_by=["batch_date"])
    completed_dates = {
        date.fromisoformat(version.label)
        for version in scores.history()
        if version.mode == APPEND
    }
    pending_dates = sorted(
        {
            row.batch_date
            for row in partitioned_leads.select("batch_date").distinct().collect()
        }
        - completed_dates
    )
    batches = {
        day: partitioned_leads.filter(col("batch_date") == day) for day in pending_dates
    }

    def train_daily_model(day: date) -> LeadScorer | None:
        models = daily_model_folder(spark, root, day)
        training_result = train_model(batches[day]) if models.is_empty() else None
        if training_result:
            save_model(training_result, models, evaluate=False)
        return training_result and training_result.scorer

    scorers = dict(
        zip(
            pending_dates,
            run_concurrently(
                spark, *[partial(train_daily_model, day) for day in pending_dates]
            ),
        )
    )
    model_dates = [
        day
        for day in (*completed_dates, *pending_dates)
        if not daily_model_folder(spark, root, day).is_empty()
    ]
    for day, batch in batches.items():
        if model_date := max(
            (candidate for candidate in model_dates if candidate <= day), default=None
        ):
            scorer = scorers.get(model_date) or load_model(
                daily_model_folder(spark, root, model_date)
            )
            batch = scorer.score(batch).withColumn("model_date", lit(model_date))
        else:
            log.error(
                "The batch of %s is too small to train on, and there is no earlier model.",
                day,
            )
        scores.append(conform_schema(batch, BATCH_SCORE), day.isoformat())
    return scores


def _commit_model(
    training_result: TrainingResult,
    models: VersionedFolder,
    label: str | None,
    evaluate: bool,
    once_saved: Callable[[Version], Result],
) -> Result:
    """Save the model and call ``once_saved`` while evaluation runs concurrently. Commit when both tasks finish."""
    spark = models.spark
    scorer = training_result.scorer
    with models.commit(label) as version:

        def save() -> Result:
            scorer.save(spark, version.path(MODEL))
            return once_saved(version)

        def write_evaluation() -> None:
            if evaluate:
                version.write_all(
                    {
                        REPORT: evaluate_holdout(training_result),
                        IMPORTANCES: scorer.feature_importances(spark),
                    }
                )

        result, _ = run_concurrently(spark, save, write_evaluation)
    return result
