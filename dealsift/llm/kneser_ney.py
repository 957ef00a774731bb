"""Two byte-level interpolated Kneser-Ney word models, one per class, with partially shared counts.

A word is encoded as its UTF-8 bytes with a space on either side. Each byte is predicted from the full word prefix,
backing off to the last ``ORDER - 1`` bytes and then to successively shorter contexts. N-grams of up to ``ORDER`` bytes
are packed into an integer key, with the predicted byte least significant. Longer prefixes are keyed by a negative hash.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from dealsift.llm.arrays import to_bytes_and_offsets, mix64, concat_ranges, run_sums

ORDER = 5
DISCOUNT = 0.75
CLASSES = 2


class NgramLevel(NamedTuple):
    """The n-grams of one order: their end positions, keys, context keys and lower-order backoff keys."""

    places: np.ndarray
    grams: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray


class WordBytes(NamedTuple):
    """The symbols to predict: each word's bytes followed by a terminating space."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        data, offsets = to_bytes_and_offsets(words)
        symbols = np.insert(np.frombuffer(data, np.uint8), offsets[1:], ord(" "))
        return cls(symbols.astype(np.int64), offsets + np.arange(len(offsets)))

    def levels(self) -> Iterator[NgramLevel]:
        """Yield the n-grams of each order from 1 to ``ORDER``, followed by the longer word prefixes."""
        prefix_lengths = concat_ranges(
            np.ones(len(self.offsets) - 1, np.int64), np.diff(self.offsets)
        )
        positions = np.arange(len(self.symbols))
        ngrams = np.zeros_like(self.symbols)
        for lag in range(ORDER + 1):
            has_context = prefix_lengths[positions] >= lag
            positions = positions[has_context]
            lower_order = ngrams[has_context]
            if lag < ORDER:
                # Before the first word, the index wraps around to the last symbol, which is also a space.
                ngrams = lower_order | self.symbols[positions - lag] << 8 * lag
                yield NgramLevel(positions, ngrams, ngrams >> 8, lower_order)
        sums = np.cumsum(mix64(np.append(0, prefix_lengths << 8 | self.symbols))).view(
            np.int64
        )
        base = sums[positions + 1 - prefix_lengths[positions]]
        sign = np.iinfo(np.int64).min
        yield NgramLevel(
            positions,
            (sums[positions + 1] - base) | sign,
            (sums[positions] - base) | sign,
            lower_order,
        )


class KneserNeyPair(NamedTuple):
    """P(byte | context) = own[n-gram] + backoff[context] * P(byte | shorter context), with ``shared`` as the base case.

    ``own`` and ``backoff`` have one row per class. Their last column holds the default for keys missing from the index.
    """

    grams: pd.Index
    own: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray
    shared: np.ndarray

    @classmethod
    def estimate(
        cls,
        discriminative_ngrams: Iterable[tuple[int, int, int, list[int]]],
        context_counts: Mapping[int, list[int]],
        byte_counts: Mapping[int, list[int]],
    ) -> Self:
        """Estimate both models from ``(ngram, context, lower_order, counts)`` tuples, context counts and byte counts.

        As in Kneser-Ney smoothing, lower orders count only the mass passed down by higher orders. A discriminative
        n-gram passes down the discount, so its suffix is counted once per context. Other n-grams are too rare or too
        balanced to separate the classes and pass down their full count. The base distribution pools the remaining
        mass across both classes.
        """
        longest_first = sorted(
            discriminative_ngrams, key=lambda entry: (entry[0] > 0, -entry[0])
        )
        remaining = {
            ngram: np.array(counts, np.float64)
            for ngram, *_, counts in (*byte_counts.items(), *longest_first)
        }
        totals = {
            context: np.array(context_counts[context], np.float64)
            for _, context, *_ in longest_first
        }
        discounted_probs = {}
        backoff = {context: np.ones(CLASSES) for context in totals}
        for ngram, context, lower_order, _ in longest_first:
            discounted_counts = np.maximum(remaining[ngram] - DISCOUNT, 0)
            discounted_probs[ngram] = discounted_counts / np.maximum(
                totals[context], DISCOUNT
            )
            backoff[context] -= discounted_probs[ngram]
            remaining[ngram] -= discounted_counts
            for suffix in {
                lower_order % 256**order for order in range(1, ORDER + 1)
            } - {0}:
                for table, key in ((remaining, suffix), (totals, suffix >> 8)):
                    if key in table:
                        table[key] -= discounted_counts

        pooled_counts = np.ones(256)
        pooled_counts[list(byte_counts)] += [
            remaining[byte].sum() for byte in byte_counts
        ]
        return cls(
            pd.Index(list(discounted_probs), np.int64),
            np.column_stack([*discounted_probs.values(), np.zeros(CLASSES)]),
            pd.Index(list(backoff), np.int64),
            np.column_stack([*backoff.values(), np.ones(CLASSES)]),
            pooled_counts / pooled_counts.sum(),
        )

    def probabilities(
        self, word_bytes: WordBytes, levels: list[NgramLevel] | None = None
    ) -> np.ndarray:
        """Return the probability of each symbol given its prefix, per class. See ``known_levels``."""
        probs = np.tile(self.shared[word_bytes.symbols], (CLASSES, 1))
        for level in levels or word_bytes.levels():
            context_ids = self.contexts.get_indexer(level.contexts)
            known = np.flatnonzero(context_ids >= 0)
            positions = level.places[known]
            context_ids = context_ids[known]
            ngram_ids = self.grams.get_indexer(level.grams[known])
            for class_probs, discounted_probs, backoff in zip(
                probs, self.own, self.backoff
            ):
                class_probs[positions] = (
                    discounted_probs[ngram_ids]
                    + backoff[context_ids] * class_probs[positions]
                )
        return probs

    def log_likelihoods(
        self, word_bytes: WordBytes, levels: list[NgramLevel] | None = None
    ) -> list[np.ndarray]:
        """Return the natural log probability of each word, per class."""
        return [
            run_sums(np.log(row), word_bytes.offsets)
            for row in self.probabilities(word_bytes, levels)
        ]


def known_levels(
    word_bytes: WordBytes, models: Iterable[KneserNeyPair]
) -> list[NgramLevel]:
    """Filter to n-grams whose context occurs in any model. The rest have no effect, so models can share the result."""
    contexts = pd.Index(np.concatenate([pair.contexts for pair in models])).unique()
    matches = (
        (level, np.flatnonzero(contexts.get_indexer(level.contexts) >= 0))
        for level in word_bytes.levels()
    )
    return [
        NgramLevel(*(values[known] for values in level)) for level, known in matches
    ]
