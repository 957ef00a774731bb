"""Training, scoring and persistence for the lead-priority random forest.

The forest is trained on rule-based labels, so its accuracy measures agreement with the rules, not lead
quality.
"""

import math
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, inline, lit, rint, struct

from dealsift import rules
from dealsift.functions.text import case_when
from dealsift.operators.features import FEATURE_INPUTS, FeatureLayout
from dealsift.operators.labels import rule_label
from dealsift.operators.levels import LevelDictionary, WideLayout
from dealsift.operators.sampling import (
    SEED,
    TrainTestSplit,
    balanced_weight,
    plan_split,
)
from dealsift.scaling.barriers import method_break
from dealsift.scaling.concurrency import run_concurrently

TREES, DEPTH = 100, 5
MIN_TRAINING_ROWS = 10
# Candidate thresholds per numeric feature: enough for tree splits to closely match the rule thresholds.
BINS = 128
# Training uses one task for up to this many leads, and k tasks for k * k times as many.
MAX_SINGLE_TASK_LEADS = 400

PROBABILITY_COLUMNS = tuple(f"p_{priority.lower()}" for priority in rules.PRIORITIES)

Layout = FeatureLayout | WideLayout


class ModelError(RuntimeError):
    """Raised when the model is missing or malformed and a new one cannot be trained."""


@dataclass(frozen=True)
class LeadScorer:
    """A trained forest with the feature layout that it was trained on."""

    layout: Layout
    forest: RandomForestClassificationModel

    @classmethod
    def of(
        cls, layout: Layout, forest: RandomForestClassificationModel
    ) -> "LeadScorer":
        """Build a scorer on the features with nonzero importance. Every split lowers impurity, so no others are read."""
        return cls(layout.used_at(forest.featureImportances.indices.tolist()), forest)

    def score(self, leads: DataFrame) -> DataFrame:
        """Add ``PROBABILITY_COLUMNS`` and set ``lead_priority`` and ``lead_score``, without a shuffle.

        The priority is the most probable class. The score is ten times the probability of High,
        rounded half to even. Also supports streaming DataFrames.
        """
        encoded = self.layout.with_vectors(method_break(leads), "_features")
        predictions = self.forest.transform(encoded).withColumn(
            "_votes", vector_to_array(col("_votes"))
        )
        scored = predictions.withColumns(
            {
                name: col("_votes")[index]
                for index, name in enumerate(PROBABILITY_COLUMNS)
            }
        )
        scored = method_break(scored.drop("_features", "_votes"))
        max_probability = greatest(*PROBABILITY_COLUMNS)
        priority = case_when(
            zip(
                (col(name) == max_probability for name in PROBABILITY_COLUMNS),
                rules.PRIORITIES,
            )
        )
        output_columns = {
            "lead_priority": priority,
            "lead_score": rint(col("p_high") * 10).cast("int"),
        }
        return scored.withColumns(output_columns)

    def feature_importances(self, spark: SparkSession, top: int = 10) -> DataFrame:
        """Return the ``top`` features ranked by impurity-based importance."""
        importances = self.forest.featureImportances
        named_importances = [
            (name, float(importances[index]))
            for index, name in self.layout.names_to_rank(top).items()
        ]
        ranked = sorted(named_importances, key=lambda item: (-item[1], item[0]))[:top]
        rows = [struct(*map(lit, (pos, *item))) for pos, item in enumerate(ranked, 1)]
        return (
            spark.range(1, numPartitions=1)
            .select(inline(array(*rows)))
            .toDF("pos", "feature", "importance")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest and its ordered feature names to a new directory."""
        self.forest.write().session(spark).save(f"{path}/forest")
        self.layout.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeadScorer":
        """Load a model written by ``save``. Raises ``ModelError`` if it is missing or malformed."""
        try:
            layout = WideLayout.load(spark, path) or FeatureLayout.load(spark, path)
            forest = (
                RandomForestClassificationModel.read()
                .session(spark)
                .load(f"{path}/forest")
            )
        except (Py4JJavaError, PySparkException, ValueError) as error:
            raise ModelError(f"The model at {path} is missing or malformed.") from error
        if layout.width != forest.numFeatures:
            raise ModelError(f"The feature names at {path} do not describe its forest.")
        return cls.of(layout, forest)


@dataclass(frozen=True)
class TrainingResult:
    """A trained scorer and the held-out leads with their rule-based ``label``."""

    scorer: LeadScorer
    held_out: DataFrame


def train_model(leads: DataFrame, seed: int = SEED) -> TrainingResult | None:
    """Fit the forest to the rule-based labels of 80% of the leads. Return None if there are too few leads."""
    labelled = leads.select("id", *FEATURE_INPUTS, rule_label().alias("label"))
    split, layout = run_concurrently(
        leads.sparkSession,
        lambda: plan_split(labelled, seed),
        lambda: FeatureLayout.fit_if_small(leads),
    )
    if split.rows < MIN_TRAINING_ROWS:
        return None
    layout = layout or WideLayout(LevelDictionary.fit(leads))
    estimator = RandomForestClassifier(
        numTrees=TREES,
        maxDepth=DEPTH,
        maxBins=BINS,
        featureSubsetStrategy="sqrt",
        seed=seed,
        featuresCol="_features",
        labelCol="class",
        weightCol="weight",
        probabilityCol="_votes",
    )
    forest = estimator.fit(_build_training_examples(labelled, split, layout))
    # Disable the unused output columns, since each would traverse all trees again.
    forest = forest.setRawPredictionCol("").setPredictionCol("")
    return TrainingResult(
        LeadScorer.of(layout, forest), labelled.filter(split.held_out())
    )


def _build_training_examples(
    labelled: DataFrame, split: TrainTestSplit, layout: Layout
) -> DataFrame:
    """Build the training set, with one class-weighted example per lead.

    Bootstrap samples are drawn per partition, so partitioning and row order must depend only on the data. This
    keeps the model reproducible across Spark settings, reruns and executor failures.
    """
    class_counts = split.train_counts
    label = col("label")
    weight = case_when(
        (
            label == name,
            balanced_weight(size, len(class_counts), sum(class_counts.values())),
        )
        for name, size in class_counts.items()
    )
    class_index = case_when(
        (label == name, float(index)) for index, name in enumerate(rules.PRIORITIES)
    )
    num_partitions = math.ceil(math.sqrt(split.rows / MAX_SINGLE_TASK_LEADS))
    partition_key = ["id", *FEATURE_INPUTS]
    encoded = layout.with_vectors(labelled.filter(~split.held_out()), "_features")
    examples = encoded.repartition(num_partitions, *partition_key).sortWithinPartitions(
        *partition_key
    )
    # Declare all classes so that any class absent from the training set gets probability 0.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(rules.PRIORITIES)}}
    return examples.select(
        "_features",
        class_index.alias("class", metadata=label_metadata),
        weight.alias("weight"),
    )
