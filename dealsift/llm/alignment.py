"""Edit distance algorithms: banded pairwise (Ukkonen, 1985) and bit-parallel one-to-many (Myers, 1999)."""

from collections.abc import Sequence

import numpy as np

from dealsift.llm.arrays import lengths_to_offsets, offsets_to_run_ids, run_sums

_UNREACHED = -(2**40)


def max_allowed_edits(max_length: int | np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum number of edits for which ``1 - edits / max_length`` is at least ``similarity``."""
    return np.floor((1 - similarity) * max_length + 1e-6).astype(np.int64)


def banded_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two arrays, or None if it exceeds ``max_edits``.

    For each edit count, this tracks the furthest position in ``a`` reached on every diagonal. The band covers only the
    diagonals that are reachable with that many edits and can still reach the end with the remaining ones. Running time
    is therefore quadratic in the distance rather than in the lengths.
    """
    target = len(b) - len(a)
    if abs(target) > max_edits:
        return None
    center = max_edits + 1
    diagonals = np.arange(-center, center + 1)
    last_row = np.minimum(len(a), len(b) - diagonals)
    furthest = np.full(len(diagonals), _UNREACHED)
    furthest[center] = -1
    for edits in range(max_edits + 1):
        budget = max_edits - edits
        low = center + max(-edits, target - budget, -len(a))
        high = center + min(edits, target + budget, len(b)) + 1
        rows = np.maximum(
            np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1,
            furthest[low - 1 : high - 1],
        )
        furthest[low:high] = np.minimum(rows, last_row[low:high])
        in_bounds = low + np.flatnonzero(rows < last_row[low:high])
        rows = furthest[in_bounds]
        for diagonal in in_bounds[a[rows] == b[rows + diagonals[in_bounds]]].tolist():
            row = furthest[diagonal]
            furthest[diagonal] += _common_prefix_length(
                a[row:], b[row + diagonal - center :]
            )
        if furthest[center + target] == len(a):
            return edits
    return None


def edit_distances(a: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
    """Return the Levenshtein distance from ``a`` to each of ``others``, in time independent of the distances.

    ``others`` are packed into one big integer, with a bit per symbol and a guard bit per sequence to stop carries. The
    bits encode the +1 and -1 vertical deltas in a column of the distance matrices, and each symbol of ``a`` advances one
    column. Memory use is one bit per pair of symbols compared. A prefix or suffix common to all sequences is skipped.
    """
    for _ in ("start", "end"):
        prefix_length = min(_common_prefix_length(a, other) for other in others)
        a, others = a[prefix_length:][::-1], [
            other[prefix_length:][::-1] for other in others
        ]
    offsets = lengths_to_offsets([len(other) for other in others])
    flat = np.concatenate(others)
    positions = np.arange(len(flat)) + offsets_to_run_ids(offsets)
    n_bytes = (len(flat) + len(others)) // 8 + 1

    def build_masks(
        count: int, mask_index: np.ndarray | int, bits: np.ndarray
    ) -> list[int]:
        table = np.zeros((count, n_bytes), np.uint8)
        np.bitwise_or.at(
            table, (mask_index, bits >> 3), (1 << (bits & 7)).astype(np.uint8)
        )
        return [int.from_bytes(row.tobytes(), "little") for row in table]

    def count_set_bits(mask: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(mask.to_bytes(n_bytes, "little"), np.uint8), bitorder="little"
        )
        return run_sums(bits[positions], offsets, np.int64)

    symbols, symbol_ids = np.unique(a, return_inverse=True)
    is_in_a = np.isin(flat, symbols)
    match_masks = build_masks(
        len(symbols), np.searchsorted(symbols, flat[is_in_a]), positions[is_in_a]
    )
    (valid_mask,), (start_mask,) = build_masks(1, 0, positions), build_masks(
        1, 0, offsets[:-1] + np.arange(len(others))
    )
    vert_pos, vert_neg = valid_mask, 0
    for symbol_id in symbol_ids.tolist():
        diag_zero = match_masks[symbol_id] | vert_neg
        diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos
        horiz_pos = (vert_neg | (valid_mask ^ (diag_zero | vert_pos))) << 1 | start_mask
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | (valid_mask ^ (diag_zero | horiz_pos))) & valid_mask
        vert_neg = horiz_pos & diag_zero & valid_mask
    return len(a) + count_set_bits(vert_pos) - count_set_bits(vert_neg)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length, start, step = min(len(a), len(b)), 0, 256
    while start < length:
        end = min(start + step, length)
        mismatches = a[start:end] != b[start:end]
        first = mismatches.argmax()
        if mismatches[first]:
            return start + first
        start, step = end, 4 * step
    return length
