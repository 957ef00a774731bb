"""Tunes the pruning thresholds and the calibration slope of the toxicity models on a validation set.

N-grams are counted once. Each candidate keeps a subset of the n-grams kept by the least strict one, so all candidates
are estimated from the same counts and scored in a single pass over the validation set.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from dealsift.llm.kneser_ney import CLASSES, KneserNeyPair
from dealsift.llm.phrase_orders import WordNgramModel

RATE_RATIOS = (16, 8, 4)
# G-test critical values for p = 1e-5 and p = 1e-3.
G_STATISTIC_THRESHOLDS = (19.51, 10.83)
MIN_NGRAM_LENGTHS = (5, 4, 3)
# On separable data the slope would diverge, and even a tiny margin would flip the prediction. The decision threshold
# is therefore at least this fraction of the 10th-percentile margin of the detected toxic texts.
DECIDING_SHARES = (1 / 2, 1 / 4)

_BISECTION_STEPS = 40

Models = tuple[KneserNeyPair, WordNgramModel]


class PruningParams(NamedTuple):
    """Thresholds for keeping an n-gram: minimum rate ratio between the classes, G statistic and length in bytes."""

    rate_ratio: float
    evidence: float
    shortest_bytes: int

    def keeps_phrase(self, ngram: Row) -> bool:
        return ngram.rate_ratio >= self.rate_ratio and ngram.evidence >= self.evidence

    def keeps_bytes(self, ngram: Row) -> bool:
        return self.keeps_phrase(ngram) and not 0 <= ngram.gram < 256 ** (
            self.shortest_bytes - 1
        )


PRUNING_GRID = tuple(
    PruningParams(*values)
    for values in product(RATE_RATIOS, G_STATISTIC_THRESHOLDS, MIN_NGRAM_LENGTHS)
)


class CandidateNgrams(NamedTuple):
    """The byte and word n-grams kept by at least one pruning setting, with context and single-byte counts."""

    byte_ngrams: list[Row]
    context_counts: Mapping[int, list[int]]
    byte_counts: Mapping[int, list[int]]
    phrases: list[Row]

    def models(self, pruning: PruningParams) -> Models:
        retained_rows = filter(pruning.keeps_bytes, self.byte_ngrams)
        retained_ngrams = [
            (row.gram, row.context, row.shorter, row.counts) for row in retained_rows
        ]
        ngrams, counts, totals = (
            np.array(
                [row[name] for row in self.phrases if pruning.keeps_phrase(row)],
                np.int64,
            ).reshape(-1, width)
            for name, width in (
                ("words", 3),
                ("counts", CLASSES),
                ("exposures", CLASSES),
            )
        )
        byte_model = KneserNeyPair.estimate(
            retained_ngrams, self.context_counts, self.byte_counts
        )
        return byte_model, WordNgramModel.estimate(
            ngrams.view(np.uint64).T, counts, totals
        )


class Trial(NamedTuple):
    """Validation results for one hyperparameter setting: misclassification count and sum of squared errors."""

    mistakes: int
    squared_error: float
    pruning: PruningParams
    deciding_share: float


def rank_trials(
    pruning_grid: Sequence[PruningParams], margins: np.ndarray, labels: np.ndarray
) -> list[Trial]:
    """Rank all trials, best first, given a column of validation ``margins`` per pruning setting. The sort is stable."""
    trials = []
    for (pruning, trial_margins), threshold_fraction in product(
        zip(pruning_grid, margins.T), DECIDING_SHARES
    ):
        intercept, slope = calibrate(trial_margins, labels, threshold_fraction)
        scores = _logistic(intercept + slope * trial_margins)
        # Round so that floating-point noise from the row order cannot break ties between equally good settings.
        squared_error = round(float(np.square(scores - labels).sum()), 6)
        trials.append(
            Trial(
                int(((scores >= 0.5) != labels).sum()),
                squared_error,
                pruning,
                threshold_fraction,
            )
        )
    return sorted(trials, key=lambda trial: (trial.mistakes, trial.squared_error))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, threshold_fraction: float
) -> tuple[float, float]:
    """Return the intercept (log-odds among texts with margin <= 0) and the bounded slope that minimizes logistic loss.

    The loss is convex in the slope, so bisection finds the root of its derivative.
    """
    baseline_labels = labels[margins <= 0]
    detected_margins = margins[(margins > 0) & (labels == 1)]
    intercept = math.log(
        (baseline_labels.sum() + 1) / (len(baseline_labels) - baseline_labels.sum() + 2)
    )
    if not len(detected_margins):
        return intercept, 0.0
    low = 0.0
    high = max(-intercept, 1) / (
        threshold_fraction * float(np.quantile(detected_margins, 0.1))
    )
    for _ in range(_BISECTION_STEPS):
        slope = (low + high) / 2
        low, high = (
            (slope, high)
            if margins @ (_logistic(intercept + slope * margins) - labels) < 0
            else (low, slope)
        )
    return intercept, low


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
