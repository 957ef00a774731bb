"""Prefilters benchmark items to those that may share a word window with a shard. Runtime scales with shard size."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from dealsift.llm.arrays import mix64, offsets_to_run_ids, concat_ranges
from dealsift.llm.words import Words


class WindowPrefilter(NamedTuple):
    """An index of sorted window ``hashes``, the ``items`` that contain them, and the distinct window ``lengths``.

    Equal words have equal hashes, so there are no false negatives. Candidates must be verified by an exact search.
    """

    hashes: np.ndarray
    items: np.ndarray
    lengths: frozenset[int]

    @classmethod
    def of(cls, items: Words, window_size: int) -> Self:
        item_ids = offsets_to_run_ids(items.offsets).astype(np.int32)
        lengths = np.minimum(items.counts, window_size)
        hashes = np.zeros(len(item_ids), np.uint64)
        is_start = np.zeros(len(item_ids), bool)
        for length, window_hashes in _iter_window_hashes(
            items, int(lengths.max(initial=0))
        ):
            has_length = lengths == length
            starts = concat_ranges(
                items.offsets[:-1][has_length], items.counts[has_length] - length + 1
            )
            hashes[starts], is_start[starts] = window_hashes[starts], True
        order = np.argsort(hashes[is_start])
        return cls(
            hashes[is_start][order],
            item_ids[is_start][order],
            frozenset(np.unique(lengths).tolist()),
        )

    def suspects(self, shard: Words) -> np.ndarray:
        """Return the sorted indices of the candidate items for ``shard``."""
        candidates = [self.items[:0]]
        for length, hashes in _iter_window_hashes(shard, max(self.lengths, default=0)):
            if length in self.lengths:
                hashes = np.sort(hashes)
                positions = np.minimum(
                    np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
                )
                starts = np.unique(positions[self.hashes[positions] == hashes])
                ends = np.searchsorted(self.hashes, self.hashes[starts], side="right")
                candidates.append(self.items[concat_ranges(starts, ends - starts)])
        return np.unique(np.concatenate(candidates))


def _iter_window_hashes(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length from 1 to ``max_length``, with the window hash at every start position."""
    word_hashes = words.hashes()
    window_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max_length + 1):
        window_hashes = mix64(window_hashes[:-1] + word_hashes[length - 1 :])
        yield length, window_hashes
