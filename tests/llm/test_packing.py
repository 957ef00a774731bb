"""Tests for best-fit-decreasing sequence packing and lossless round trips through the written files."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.llm.best_fit import best_fit_decreasing
from dealsift.llm.byte_pairs import BytePairVocabulary
from dealsift.llm.packing import as_matrix, pack_documents, write_packed
from dealsift.llm.queries import BPE_VOCABULARY_FILE
from dealsift.llm.tokenizer_files import tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return BytePairVocabulary.load(tokenizer_file(BPE_VOCABULARY_FILE, tokenizers))


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return vocabulary.batch_encoder(), vocabulary.encoding()


def validate_and_extract_segments(packed_table, pad_id):
    """Validate each row's lengths, positions and padding, and yield its segments as ``(doc_id, offset, token_ids)``."""
    for row, token_ids, positions in zip(
        packed_table.to_pylist(),
        as_matrix(packed_table),
        as_matrix(packed_table, "position_ids"),
    ):
        bounds = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert (
            (bounds[0], bounds[-1]) == (0, n_tokens)
            and (token_ids[n_tokens:] == pad_id).all()
            and not positions[n_tokens:].any()
        )
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds[:-1], bounds[1:], strict=True
        ):
            assert (positions[start:end] == np.arange(end - start)).all()
            yield doc_id, offset, tuple(token_ids[start:end].tolist())


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 40))
def test_segment_tree_best_fit_matches_linear_scan(sizes, capacity):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert sorted(
        capacity - sum(sizes[item] for item in items) for items in bins
    ) == sorted(remaining_capacities)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("as'1.  \n\t  é🚀"), min_size=1))
def test_batch_encoding_matches_per_text_encoding(encoders, texts):
    encode_batch, encoding = encoders
    token_ids, offsets = encode_batch(pa.array(texts))
    expected = [[*encoding.encode_ordinary(text), encoding.n_vocab] for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_long_whitespace_run_round_trips(encoders):
    encode_batch, encoding = encoders
    text = "a" + " " * 1_200_000 + "b"
    assert encoding.decode(encode_batch(pa.array([text]))[0][:-1].tolist()) == text


@pytest.mark.parametrize(
    "text",
    [
        "information," * 30_000,
        "a" + "\n" * 30_001 + "b",
        "é" + "\xa0\n" * 9000 + " b" + "\n" * 10_000,
        "\n" * 10_000 + "b",
    ],
    ids=["no white space", "odd run", "two runs", "at the limit"],
)
def test_long_span_encoding_matches_reference_tokenizer(encoders, text):
    encode_batch, encoding = encoders
    assert encode_batch(pa.array([text]))[0][:-1].tolist() == encoding.encode_ordinary(
        text
    )


def test_documents_round_trip_through_written_sequences(
    spark, vocabulary, encoders, tmp_path
):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(0, "<|endoftext|>")]
        + [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 200)]
    )
    write_packed(
        pack_documents(make_documents_df(spark, rows), vocabulary, 256, 1_000_000),
        str(tmp_path / "packed"),
    )
    packed_table = pq.read_table(tmp_path / "packed")
    end_id = vocabulary.end_id
    tokenized_docs = [
        (doc_id, [*encoders[1].encode_ordinary(text or ""), end_id])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, tuple(ids[i : i + 256]))
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 256)
    ]
    assert Counter(validate_and_extract_segments(packed_table, end_id)) == Counter(
        expected
    )

    sequences_by_shard = defaultdict(list)
    for row in packed_table.select(["shard", "sequence"]).to_pylist():
        sequences_by_shard[row["shard"]].append(row["sequence"])
    assert len(sequences_by_shard) > 1 and all(
        sorted(indices) == list(range(len(indices)))
        for indices in sequences_by_shard.values()
    )


def test_packing_is_efficient_and_independent_of_partitioning(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(900)]
    )
    packed_rows = sorted(pack_documents(docs_df, vocabulary, 256, 150_000).collect())
    assert sum(row.n_tokens for row in packed_rows) > 0.98 * 256 * len(packed_rows)
    assert (
        sorted(
            pack_documents(docs_df.repartition(2), vocabulary, 256, 150_000).collect()
        )
        == packed_rows
    )


def test_packing_handles_large_token_ids_and_empty_input(spark):
    large_vocabulary = BytePairVocabulary(
        {bytes([value]): 70_000 + value for value in range(256)}
    )
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a")]), large_vocabulary, 3
    )
    assert as_matrix(packed_df.toArrow()).tolist() == [[70_097, 70_256, 70_256]]
    assert (
        pack_documents(make_documents_df(spark, []), large_vocabulary).collect() == []
    )
