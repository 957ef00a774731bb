"""Classification metrics for predicted lead priorities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from dealsift.functions.numbers import divide_or_zero
from dealsift.operators.labels import normalize_priority, rule_label
from dealsift.operators.scorer import TrainingResult
from dealsift.schemas import DOUBLE, INT, LONG, TEXT, columns

COUNT_COLUMNS = ("support", "predicted", "correct")
METRIC_COLUMNS = ("precision", "recall", "f1")

CLASSIFICATION_REPORT_SCHEMA = columns(
    label=TEXT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    **dict.fromkeys(METRIC_COLUMNS, DOUBLE),
    accuracy=DOUBLE
)
FEATURE_IMPORTANCES_SCHEMA = columns(pos=INT, feature=TEXT, importance=DOUBLE)


def classification_report(
    df: DataFrame, true_label: Column, prediction: Column
) -> DataFrame:
    """Compute per-class counts, precision, recall and F1, plus macro and weighted averages and accuracy.

    ``df`` is scanned once; all later steps operate on per-class aggregates.
    """
    confusion_matrix = df.groupBy(
        true_label.alias("truth"), prediction.alias("prediction")
    ).count()
    cells = confusion_matrix.withColumn(
        "label", explode(array_distinct(array("truth", "prediction")))
    )
    is_actual = col("truth") == col("label")
    is_predicted = col("prediction") == col("label")
    conditions = dict(
        zip(COUNT_COLUMNS, (is_actual, is_predicted, is_actual & is_predicted))
    )
    class_metrics = cells.groupBy("label").agg(
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    class_metrics = class_metrics.withColumns(
        {
            "precision": divide_or_zero("correct", "predicted"),
            "recall": divide_or_zero("correct", "support"),
            "f1": divide_or_zero(2 * col("correct"), col("support") + col("predicted")),
        }
    )

    def average_metrics(label: str, weight: Column) -> Column:
        metrics = [
            divide_or_zero(F.sum(col(name) * weight), F.sum(weight)).alias(name)
            for name in METRIC_COLUMNS
        ]
        return struct(
            lit(label).alias("label"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            *metrics
        )

    averages = array(
        average_metrics("macro avg", lit(1)),
        average_metrics("weighted avg", col("support")),
    )
    report = class_metrics.agg(
        when(
            count("*") > 0,
            concat(collect_list(struct(*class_metrics.columns)), averages),
        ).alias("lines"),
        divide_or_zero(F.sum("correct"), F.sum("support")).alias("accuracy"),
    )
    return report.select(inline("lines"), "accuracy")


def evaluate_holdout(training: TrainingResult) -> DataFrame:
    """Evaluate the random forest against the rule-based labels of the holdout set."""
    return classification_report(
        training.scorer.score(training.held_out), col("label"), col("lead_priority")
    )


def evaluate_stored_priorities(leads: DataFrame) -> DataFrame:
    """Evaluate the priorities stored by earlier models against the rule-based labels."""
    return classification_report(
        leads, rule_label(), normalize_priority(col("lead_priority"))
    )
