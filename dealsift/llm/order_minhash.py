"""Order MinHash sketches of texts (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

A text is represented as a sequence of k-mers (shingles of k words). Each k-mer is labelled with its occurrence index,
so repetitions matter. Each band samples the few labelled k-mers with the lowest hashes and keeps them in text order.
Two texts therefore share a band only if those k-mers have matching occurrence indices and appear in the same order.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from dealsift.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    to_struct_array,
)
from dealsift.llm.words import NOT_ALPHANUMERIC, apply_text_udf, split_words

SKETCH_PIECE_BYTES = 512 * 1024

_BAND_BYTES = 8
_WORD_CODE = np.dtype("<u4")
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class SketchSettings:
    """Order MinHash parameters.

    With the defaults, 95% of long texts share a band with a copy that has a fifth of its words changed at random.
    Recall is nearly 100% if a seventh of the words are changed, or a fifth in one contiguous span.
    """

    kmer_words: int = 5
    samples: int = 2
    bands: int = 80


class Kmers(NamedTuple):
    """Hashed k-mers for a batch of texts. A text with fewer than k words, even zero, has one k-mer of all its words."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, encoded_texts: pa.Array | pa.ChunkedArray, kmer_words: int) -> Self:
        """Build k-mers from the output of ``encode_words``."""
        data, offsets = to_bytes_and_offsets(encoded_texts)
        offsets = offsets // _WORD_CODE.itemsize
        padded = np.insert(
            np.frombuffer(data, _WORD_CODE), np.repeat(offsets[1:], kmer_words), 0
        )
        window_hashes = np.zeros(len(padded), np.uint64)
        for shift in range(kmer_words):
            window_hashes = mix64(window_hashes[: len(padded) - shift] + padded[shift:])
        counts = np.maximum(np.diff(offsets) - kmer_words + 1, 1)
        return cls(
            window_hashes[
                concat_ranges(
                    offsets[:-1] + kmer_words * np.arange(len(counts)), counts
                )
            ],
            lengths_to_offsets(counts),
        )

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def labelled(self) -> np.ndarray:
        """Hash each k-mer together with the number of its earlier occurrences in the same text."""
        keys = self.hashes + offsets_to_run_ids(self.offsets).astype(np.uint64)
        sorted_keys = np.sort(keys)
        is_repeated = pc.is_in(
            pa.array(keys),
            pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]),
        )
        repeated = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
        repeated = repeated[np.argsort(keys[repeated], kind="stable")]
        labelled = self.hashes.copy()
        labelled[repeated] += mix64(
            np.arange(len(repeated)) - np.searchsorted(keys[repeated], keys[repeated])
        )
        return mix64(labelled)


def encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as the 32-bit hashes of its words, ignoring ASCII case and punctuation."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    return to_binary_array(
        words.hashes().astype(_WORD_CODE), words.offsets * _WORD_CODE.itemsize
    )


def band_buckets(kmers: Kmers, settings: SketchSettings) -> np.ndarray:
    """Return a matrix of band hashes with one row per text and one column per band."""
    labelled = kmers.labelled() & _HIGH_32_BITS_MASK
    positions = np.arange(len(kmers.hashes), dtype=np.uint64)
    buckets, sort_keys = [], np.empty_like(positions)
    for multiplier in mix64(np.arange(1, settings.bands + 1)) | 1:
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        np.multiply(labelled, multiplier, out=sort_keys)
        sort_keys |= positions
        sampled = []
        for _ in range(settings.samples):
            sampled.append(
                np.minimum.reduceat(sort_keys, kmers.offsets[:-1]) & ~_HIGH_32_BITS_MASK
            )
            sort_keys[sampled[-1]] |= _HIGH_32_BITS_MASK
        bucket = multiplier
        for sample_positions in np.sort(sampled, axis=0):
            bucket = mix64(bucket + kmers.hashes[sample_positions])
        buckets.append(bucket)
    return np.column_stack(buckets).view(np.int64)


def sketch(text: Column | str, settings: SketchSettings = SketchSettings()) -> Column:
    """Return a struct column of the text's k-mer count (``kmers``) and its eight-byte band hashes (``bands``)."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        kmers = Kmers.of(encode_words(texts), settings.kmer_words)
        offsets = np.arange(len(texts) + 1) * settings.bands * _BAND_BYTES
        return to_struct_array(
            kmers=np.diff(kmers.offsets),
            bands=to_binary_array(band_buckets(kmers, settings).tobytes(), offsets),
        )

    return apply_text_udf(
        sketch_chunk, "kmers long, bands binary", text, SKETCH_PIECE_BYTES
    )


def explode_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
    """Explode ``sketch`` into one row per band, replacing it with the bucket id in ``bucket_col``."""
    with_bands = df.withColumn("_bands", col("sketch.bands")).drop("sketch")
    exploded = with_bands.withColumn(
        "_start", explode(sequence(lit(1), length("_bands"), lit(_BAND_BYTES)))
    )
    band = substring("_bands", col("_start"), _BAND_BYTES)
    return exploded.withColumn(bucket_col, xxhash64(band)).drop("_bands", "_start")
