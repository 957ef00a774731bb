"""A word-level suffix array over one corpus shard, with vectorized search for all suffixes of the query texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from dealsift.llm.arrays import offsets_to_run_ids, concat_ranges
from dealsift.llm.words import Words


class Matches(NamedTuple):
    """Query ``suffixes`` whose first ``length`` words match, each with its suffix array range ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, mask: np.ndarray) -> "Matches":
        return Matches(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )


class SuffixArray:
    """A generalized suffix array. Each text ends with a unique terminator, so matches never cross text boundaries.

    Positions count both words and terminators from the start of the shard. Text ``i`` starts at ``offsets[i]``.
    """

    def __init__(self, words: Words):
        terminators = len(words.vocabulary) + np.arange(len(words.counts))
        self._vocabulary = words.vocabulary
        self._symbols = np.insert(
            words.ids.astype(np.int64), words.offsets[1:], terminators
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.order = sort_suffixes(self._symbols)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def places(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard position of every occurrence and the query suffix that it matches."""
        counts = matches.high - matches.low
        return self.order[concat_ranges(matches.low, counts)], np.repeat(
            matches.suffixes, counts
        )

    def search(self, queries: Words, exhaustive_length: int) -> Iterator[Matches]:
        """Yield the matches of every query suffix, extending them one word at a time until none remain.

        Each step narrows a suffix's range with two binary searches. Beyond ``exhaustive_length``, a suffix is
        pruned if all its occurrences are contained in longer matches of the preceding suffix.
        """
        query_symbols = (
            pc.index_in(queries.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[queries.ids]
        )
        ends = queries.offsets[1:][offsets_to_run_ids(queries.offsets)]
        suffixes = np.flatnonzero(query_symbols >= 0)
        matches = Matches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
        )
        while len(matches.suffixes):
            extended = self._extended(
                matches.only(
                    matches.suffixes + matches.length < ends[matches.suffixes]
                ),
                query_symbols,
            )
            if matches.length == exhaustive_length:
                uncovered_counts = np.zeros(len(query_symbols) + 1, np.int64)
                uncovered_counts[matches.suffixes] = matches.high - matches.low
                uncovered_counts[extended.suffixes + 1] -= extended.high - extended.low
                extended = extended.only(uncovered_counts[extended.suffixes] > 0)
            matches = extended
            yield matches

    def _extended(self, matches: Matches, query_symbols: np.ndarray) -> Matches:
        next_symbols = query_symbols[matches.suffixes + matches.length]
        low = self._first_at_least(
            next_symbols, matches.length, matches.low, matches.high
        )
        high = self._first_at_least(next_symbols + 1, matches.length, low, matches.high)
        return Matches(matches.length + 1, matches.suffixes, low, high).only(low < high)

    def _first_at_least(
        self, symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for the next symbol's lower bound in ranges that share a prefix of length ``depth``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self._symbols[self.order[middle] + depth] < symbols[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be below ``len(symbols)``, the last unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys = symbols * size + np.roll(symbols, -1)
    depth = 2
    while len(tied):
        key_order = np.argsort(keys)
        starts = order[tied] = order[tied[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, starts = tied[is_tied], starts[is_tied]
        keys = rank[starts] * size + rank[starts + depth]
        depth = 2 * depth
    return order
