"""Surface-level text statistics that separate prose from low-quality text in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dealsift.llm.arrays import (
    to_bytes_and_offsets,
    mix64,
    offsets_to_run_ids,
    run_sums,
    to_struct_array,
)
from dealsift.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    bytes_in,
    is_one_of,
    apply_text_udf,
    split_words,
)

# Each statistic is the fraction of a text's bytes that belong to the given byte class.
BYTE_RATIO_CLASSES = {
    "upper_case_share": bytes_in(rb"[A-Z]"),
    "digit_share": bytes_in(rb"[0-9]"),
    "white_space_share": WHITE_SPACE,
    "sentence_end_share": b".!?",
    "symbol_share": bytes_in(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
STATISTICS = (
    *BYTE_RATIO_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)
SHORT_WORD_BYTES = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the whole text. All fields are 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    words = split_words(texts, NOT_ALPHANUMERIC)
    lines = split_words(texts, b"\r\n")
    word_ids = words.ids
    text_ids = offsets_to_run_ids(words.offsets)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[word_ids]

    repeated_words, top_word_counts = _count_repeats(text_ids, word_ids, len(texts))
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    hashes = words.hashes()
    trigrams = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    in_same_text = text_ids[:-2] == text_ids[2:]
    repeated_trigrams, _ = _count_repeats(
        text_ids[2:][in_same_text], trigrams[in_same_text] >> 24, len(texts)
    )
    repeated_lines, _ = _count_repeats(
        offsets_to_run_ids(lines.offsets), lines.ids, len(texts)
    )

    n_bytes, n_words, n_lines = (
        np.maximum(count, 1) for count in (np.diff(offsets), words.counts, lines.counts)
    )
    class_positions = {
        name: np.flatnonzero(is_one_of(data, members))
        for name, members in BYTE_RATIO_CLASSES.items()
    }
    return to_struct_array(
        **{
            name: np.diff(np.searchsorted(positions, offsets)) / n_bytes
            for name, positions in class_positions.items()
        },
        words=words.counts.astype(np.float64),
        mean_word_bytes=run_sums(word_bytes, words.offsets) / n_words,
        short_word_share=run_sums(word_bytes <= SHORT_WORD_BYTES, words.offsets)
        / n_words,
        top_word_share=top_word_counts / n_words,
        repeated_word_share=repeated_words / n_words,
        stutter_share=np.bincount(
            text_ids[1:][is_adjacent_repeat], minlength=len(texts)
        )
        / n_words,
        repeated_trigram_share=repeated_trigrams / n_words,
        words_per_line=words.counts / n_lines,
        repeated_line_share=repeated_lines / n_lines,
    )


def _count_repeats(
    text_ids: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of 40-bit values that duplicate an earlier one and the highest value frequency."""
    keys, counts = np.unique(
        text_ids << 40 | values.astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, counts - 1, texts), max_counts
