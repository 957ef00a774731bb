"""Tests that batched word splitting matches applying a regular expression to each text."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, chunk_batches, split_words
from tests.llm.corpus import alphanumeric_words, lower_ascii


def unpack_words(words):
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9_ \n\x0b\x1c É🚀")))
def test_split_words_matches_regex(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    assert unpack_words(split_words(batch, NOT_ALPHANUMERIC)) == [
        alphanumeric_words(text) for text in texts
    ]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)) for text in texts]
    assert unpack_words(split_words(batch, WHITE_SPACE)) == expected


def test_word_hashes_are_consistent_across_batches():
    first, second = (
        split_words(pa.array([text]), WHITE_SPACE).hashes()
        for text in ("ab ba AB a", "x ba")
    )
    assert (
        first[0] == first[2] and first[1] == second[1] and len({*first, *second}) == 4
    )


def test_chunk_batches_bounds_chunk_size_and_preserves_all_rows():
    texts = ["x" * size for size in (3, 3, 50, 0, 3, 3, 3)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([pa.record_batch({"text": texts})], "text", 10)
    ]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[:-1])) < 10 for chunk in chunks
    )
