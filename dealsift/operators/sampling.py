"""Train/test splitting and class weights for labelled leads."""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from dealsift.functions.text import case_when

SEED = 42
TEST_SHARE = 0.2
STRATIFY_ABOVE = 15

_BUCKET_BITS = 14
_BUCKET_SHIFT = 63 - _BUCKET_BITS


@dataclass(frozen=True)
class TrainTestSplit:
    """A hash-based split: a lead is held out if the hash of its id is below the cutoff for its ``label``.

    Applying the split is just a filter, so it needs no shuffle and is deterministic regardless of
    row order or task retries.
    """

    seed: int
    cutoffs: dict[str, int]
    train_counts: dict[str, int]
    rows: int

    def held_out(self) -> Column:
        cutoff = case_when(
            (
                (col("label") == label, threshold)
                for label, threshold in self.cutoffs.items()
            ),
            0,
        )
        return _sampling_hash(self.seed) < cutoff


def plan_split(
    labelled: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE
) -> TrainTestSplit:
    """Find the cutoffs that hold out ``test_share`` of each label, using a histogram of the sampling hashes.

    Ranking each label's leads would sort a third of the table in one task. The histogram has a fixed
    number of buckets, fine enough that the nearest bucket edge is off by only a row or 0.01%.
    """
    bucket = shiftright(_sampling_hash(seed), _BUCKET_SHIFT).alias("bucket")
    histogram = labelled.groupBy("label", bucket).count()
    label_window = Window.partitionBy("label")
    rows_below = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    edges = histogram.withColumns(
        {"below": rows_below, "size": F.sum("count").over(label_window)}
    )
    split_error = F.abs(col("below") - test_share * col("size"))
    best_edges = (
        edges.groupBy("label", "size")
        .agg(F.min(struct(split_error, "bucket", "below")).alias("edge"))
        .collect()
    )

    num_rows = sum(row.size for row in best_edges)
    if num_rows <= STRATIFY_ABOVE:
        return _plan_unstratified_split(labelled, seed, test_share)
    cutoffs = {row.label: row.edge.bucket << _BUCKET_SHIFT for row in best_edges}
    return TrainTestSplit(
        seed,
        cutoffs,
        {row.label: row.size - row.edge.below for row in best_edges},
        num_rows,
    )


def split_train_test(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column: test for a random 20% of each label, otherwise train. Single-lead classes go to train."""
    return labelled.withColumn(
        "split", when(plan_split(labelled, seed).held_out(), "test").otherwise("train")
    )


def balanced_weight(class_size, num_classes, num_rows):
    """Return the sample weight that gives every class the same total weight. Accepts numbers or columns."""
    return num_rows / (num_classes * class_size)


def compute_class_weights(labelled: DataFrame) -> DataFrame:
    """Return the lead count and balanced class weight for each label."""
    counts = labelled.groupBy("label").agg(count("*").alias("lead_count"))
    num_classes = counts.agg(count("*")).scalar()
    num_rows = counts.agg(F.sum("lead_count")).scalar()
    return counts.withColumn(
        "weight", balanced_weight(col("lead_count"), num_classes, num_rows)
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "id"), 1)


def _plan_unstratified_split(
    labelled: DataFrame, seed: int, test_share: float
) -> TrainTestSplit:
    """Hold out the leads with the lowest hashes when there are too few to stratify (at most ``STRATIFY_ABOVE``)."""
    leads = sorted(labelled.select(_sampling_hash(seed), "label").collect())
    class_sizes = Counter(label for _, label in leads)
    test_size = math.ceil(round(len(leads) * test_share, 9))
    held_out = [(id_hash, label) for id_hash, label in leads if class_sizes[label] > 1][
        :test_size
    ]
    train_counts = class_sizes - Counter(label for _, label in held_out)
    return TrainTestSplit(
        seed,
        {label: id_hash + 1 for id_hash, label in held_out},
        dict(train_counts),
        len(leads),
    )
