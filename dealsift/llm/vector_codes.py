"""Int8 vector quantization, with a proven bound on the resulting error in cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealsift.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

MAX_CODE = 127


def encode_directions(vectors: pa.Array) -> pa.Array:
    """Quantize finite, non-zero vectors to int8, scaling each so that its largest magnitude is ``MAX_CODE``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return to_binary_array(
        np.rint(values / max_abs * MAX_CODE).astype(np.int8), offsets
    )


def may_reach_similarity(
    codes: pa.Array | pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask that is False only for pairs guaranteed to be below ``min_cosine``.

    All codes must have the same length. Quantization error is at most half a step per component, so each vector lies
    in a ball around its code. The angle between two codes therefore exceeds the angle between the original vectors by
    at most the sum of the angular radii of those balls.
    """
    matrix = (
        np.frombuffer(to_bytes_and_offsets(codes)[0], np.int8)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    dimensions = matrix.shape[1]
    max_angle_error = math.asin(min(math.sqrt(dimensions) / 2 / norms.min(), 1))
    threshold = math.cos(min(math.acos(min_cosine) + 2 * max_angle_error, math.pi))
    unit_vectors = (matrix / norms).astype(np.float32)
    return (
        unit_vectors[left] @ unit_vectors[right].T
        >= threshold - (dimensions + 2) * np.finfo(np.float32).eps
    )
