"""An inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords. Two codebooks of ``k`` entries
therefore partition the space into ``k * k`` cells.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealsift.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges

KMEANS_STEPS = 12
BLOCK_ROWS = 2048


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert finite vectors to float64 matrix rows, truncated or zero-padded to ``dimensions`` and L2-normalized."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dimensions).all():
        return _normalize_rows(values.reshape(-1, dimensions).astype(np.float64))
    rows = offsets_to_run_ids(lengths_to_offsets(lengths))
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    in_bounds = columns < dimensions
    matrix = np.zeros((len(vectors), dimensions))
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return _normalize_rows(matrix)


class MultiIndex(NamedTuple):
    """The codebooks for the two vector halves, with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> Self:
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(_kmeans(half, min(num_codewords, len(sample)), rng) for half in halves)
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield cell IDs for all vectors at once, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, each grid row is an ascending sequence. The sequences are merged
        through a priority queue of their heads, where only the first ``n`` rows can hold the ``n``-th nearest cell.
        """
        half_dists = [
            _distances(half, codebook)
            for half, codebook in zip(np.array_split(vectors, 2, axis=1), self)
        ]
        rows, columns = (
            np.argsort(distances, axis=1, kind="stable") for distances in half_dists
        )
        row_dists, column_dists = (
            np.sort(distances, axis=1) for distances in half_dists
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_ids = np.arange(len(vectors))
        heads = np.zeros_like(rows)
        queue = row_dists + column_dists[:, :1]
        for step in range(self.cells):
            row = queue[:, : step + 1].argmin(axis=1)
            column = heads[vector_ids, row]
            yield rows[vector_ids, row] * len(self.second) + columns[vector_ids, column]
            heads[vector_ids, row] = column + 1
            queue[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return one row per vector with its ``num_probes`` nearest cells. The first is the vector's assigned cell."""
        return np.vstack(
            [
                np.column_stack(list(islice(self.traverse(block), num_probes)))
                for block in _split_into_blocks(vectors)
            ]
        )

    def probes_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the probes needed to reach ``recall`` for neighbours exactly at the ``cosine`` threshold."""
        vectors = sample[rng.integers(len(sample), size=BLOCK_ROWS)]
        noise = rng.standard_normal(vectors.shape)
        orthogonal = _normalize_rows(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        target_cells = next(
            self.traverse(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)
        )
        hits = 0
        for num_probes, cells in enumerate(self.traverse(vectors), 1):
            hits += np.count_nonzero(cells == target_cells)
            if hits >= recall * len(vectors):
                return num_probes
        return self.cells


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Prescaling by a power of two is exact and avoids overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(BLOCK_ROWS, len(vectors), BLOCK_ROWS))


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, omitting the point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(
    points: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), num_codewords, replace=False)]
    for _ in range(KMEANS_STEPS):
        nearest = np.concatenate(
            [
                _distances(block, codebook).argmin(axis=1)
                for block in _split_into_blocks(points)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=num_codewords)[:, None]
        np.add.at(sums, nearest, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
