"""Best-fit-decreasing bin packing (as in Ding et al., "Fewer truncations improve language modeling", 2024)."""

from collections import defaultdict
from collections.abc import Sequence


class OpenBins:
    """Open bins indexed by free space. A segment tree finds the best fit in O(log capacity) steps.

    Leaf ``r`` stores ``r`` if some bin has exactly that much free space, else 0. Parents store their children's maximum.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_index: int, free_space: int) -> None:
        self._bins[free_space].append(bin_index)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``size`` and return its index and free space, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        bin_index = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_index, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Sizes must be between 1 and ``capacity``; ties are placed in input order."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bin_index, free_space = open_bins.take_tightest(sizes[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            open_bins.add(bin_index, free_space - sizes[item])
    return bins
