"""Vectorized word tokenization, and helpers for processing text batches in size-bounded chunks."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dealsift.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

CHUNK_BYTES = 2 * 1024 * 1024


def bytes_in(character_class: bytes) -> bytes:
    """Return the byte values matched by a regex character class."""
    return b"".join(re.findall(character_class, bytes(range(256))))


WHITE_SPACE = bytes_in(rb"[\x20\x09-\x0D]")
NOT_ALPHANUMERIC = bytes_in(rb"[^0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def take(self, text_indices: np.ndarray) -> "Words":
        """Select the texts at ``text_indices`` and drop unused words from the vocabulary."""
        counts = self.offsets[text_indices + 1] - self.offsets[text_indices]
        used_ids, ids = np.unique(
            self.ids[concat_ranges(self.offsets[text_indices], counts)],
            return_inverse=True,
        )
        return Words(ids, lengths_to_offsets(counts), self.vocabulary.take(used_ids))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike ids, hashes are stable across batches."""
        data, offsets = to_bytes_and_offsets(self.vocabulary)
        positions = concat_ranges(
            np.ones(len(self.vocabulary), np.int64), np.diff(offsets)
        )
        byte_hashes = mix64(positions << 8 | np.frombuffer(data, np.uint8))
        return mix64(run_sums(byte_hashes, offsets, np.uint64))[self.ids]


def is_one_of(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(value in members for value in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize ``texts`` on ASCII ``separators``, lowercasing ASCII letters only."""
    data, text_offsets = to_bytes_and_offsets(texts)
    in_word = np.pad(~is_one_of(data, separators), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    words = to_binary_array(
        data.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        words.dictionary,
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that each chunk, excluding its last row, has under ``chunk_bytes`` in ``column``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _pieces(batch[column], chunk_bytes)
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF, processing each batch one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in _pieces(texts, chunk_bytes)]
        )

    return arrow_udf(apply, result_type)(text)


def _pieces(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])
