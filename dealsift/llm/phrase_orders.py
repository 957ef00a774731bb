"""Word bigram and trigram orders of the two Kneser-Ney models, which back off to the character-level models.

Words are identified by their hashes. An n-gram is a triple ``(word[i - 2], word[i - 1], word[i])``, with ``NO_WORD``
as the first element for bigrams. N-grams never cross text boundaries.
"""

from collections import Counter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from dealsift.llm.arrays import mix64, concat_ranges
from dealsift.llm.kneser_ney import CLASSES, DISCOUNT
from dealsift.llm.words import Words

NO_WORD = 0
ORDERS = (2, 3)


def word_ngrams(
    hashes: np.ndarray, words: Words, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-word positions of all n-grams of the given order, and a matrix with one n-gram per column."""
    positions = concat_ranges(
        words.offsets[:-1] + order - 1, np.maximum(words.counts - order + 1, 0)
    )
    first = (
        hashes[positions - 2]
        if order == 3
        else np.full(len(positions), NO_WORD, np.uint64)
    )
    return positions, np.stack([first, hashes[positions - 1], hashes[positions]])


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    return (mix64(ngrams[0]) + ngrams[1]).view(np.int64)


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    return (mix64(context_keys(ngrams)) + ngrams[2]).view(np.int64)


class WordNgramModel(NamedTuple):
    """Interpolated word n-gram model whose lowest order is the character-level model.

    P(word | context) = own[n-gram] + backoff[context] * P(word | shorter context)

    ``own`` and ``backoff`` have one row per class, and a final column of defaults for keys missing from their index.
    """

    grams: pd.Index
    own: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, context_counts: np.ndarray
    ) -> Self:
        """Fit the model from informative ``ngrams`` (one per column) and their counts and context counts (one per row).

        A trigram keeps its count minus the discount. Only the remainder goes to its bigram, which therefore gets a
        continuation count (distinct preceding words) rather than a raw frequency.
        """
        bigrams = ngrams * np.array([[0], [1], [1]], np.uint64)
        is_trigram = ngrams[0] != NO_WORD
        adjusted_counts = counts.astype(np.float64)
        totals = context_counts.astype(np.float64)
        for table, keys in (
            (adjusted_counts, ngram_keys(bigrams)),
            (totals, context_keys(bigrams)),
        ):
            trigram_mass = Counter()
            for key, discounted_count in zip(
                keys[is_trigram], np.maximum(counts[is_trigram] - DISCOUNT, 0)
            ):
                trigram_mass[key] += discounted_count
            for row in np.flatnonzero(~is_trigram):
                table[row] -= trigram_mass[keys[row]]

        discounted_probs = np.maximum(adjusted_counts - DISCOUNT, 0) / np.maximum(
            totals, DISCOUNT
        )
        contexts, context_indices = np.unique(context_keys(ngrams), return_inverse=True)
        backoff = np.ones((len(contexts) + 1, CLASSES))
        np.subtract.at(backoff, context_indices, discounted_probs)
        return cls(
            pd.Index(ngram_keys(ngrams)),
            np.vstack([discounted_probs, np.zeros(CLASSES)]).T,
            pd.Index(contexts),
            backoff.T,
        )

    def log_probabilities(self, words: Words, char_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's per-class log probability given its context, backing off to ``char_log_probs``."""
        if self.grams.empty:
            return char_log_probs
        result = char_log_probs.copy()
        hashes = words.hashes()
        with np.errstate(divide="ignore"):
            log_discounted = np.log(self.own)
            log_backoff = np.log(self.backoff)
        for order in ORDERS:
            positions, ngrams = word_ngrams(hashes, words, order)
            context_indices = self.contexts.get_indexer(context_keys(ngrams))
            is_known = context_indices >= 0
            ngram_indices = self.grams.get_indexer(ngram_keys(ngrams[:, is_known]))
            positions = positions[is_known]
            result[:, positions] = np.logaddexp(
                log_discounted[:, ngram_indices],
                log_backoff[:, context_indices[is_known]] + result[:, positions],
            )
        return result
