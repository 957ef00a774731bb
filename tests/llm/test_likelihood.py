"""Test the lattice against an enumeration of all segmentations, and document scores against reference counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from dealsift.llm.lattice import SegmentationLattice, PieceModel, PieceTrie
from dealsift.llm.likelihood import score_documents
from dealsift.llm.queries import PIECE_VOCABULARY
from dealsift.llm.tokenizer_files import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    lower_ascii,
    generate_text,
)

MODEL = PieceModel.from_scores(
    {
        b" ": -2,
        b"a": -2,
        b"b": -3,
        b" a": -1.5,
        b"ab": -2.5,
        b"bab": -1,
        "é".encode(): -6,
    }
)
WORDS = [b"a", b"abab", b"babab", "éaß".encode(), b"zz"]


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for index, piece in enumerate(MODEL.pieces):
        if remaining.startswith(piece):
            yield from (
                [index, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def build_lattice(words):
    return SegmentationLattice(
        pa.array(words, pa.binary()), PieceTrie(MODEL.pieces), MODEL.log_weights
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = [
        sum(
            math.exp(MODEL.log_weights[path].sum())
            for path in enumerate_segmentations(b" " + word)
        )
        for word in WORDS
    ]
    assert build_lattice(WORDS).log_probabilities() == pytest.approx(
        np.log(probabilities)
    )


def test_expected_piece_counts_weight_segmentations_by_posterior():
    expected = np.zeros(len(MODEL.log_weights))
    for count, word in enumerate(WORDS, 1):
        paths = list(enumerate_segmentations(b" " + word))
        weights = np.exp([MODEL.log_weights[path].sum() for path in paths])
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(expected, path, count * posterior)
    assert build_lattice(WORDS).expected_uses(np.arange(1, 6)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_scores_match_reference_for_any_broadcast_size(spark, broadcast_words):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 30).title()) for doc_id in range(30)
    ]
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), None] for _, text in rows
    ]
    held_out_mask = [doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for is_held_out, tokens in zip(held_out_mask, tokenized_docs)
        if not is_held_out
        for token in tokens
    )
    words = sorted({token for tokens in tokenized_docs for token in tokens if token})
    log_probs = dict(
        zip(words, build_lattice([word.encode() for word in words]).log_probabilities())
    )
    log_probs[None] = MODEL.log_weights[-1]
    expected = [
        (
            (
                str(doc_id),
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
            math.fsum(map(log_probs.get, tokens)) / math.log(10),
        )
        for smoothed_total in [counts.total() + 0.1 * (len(counts) + 1)]
        for (doc_id, _), is_held_out, tokens in zip(rows, held_out_mask, tokenized_docs)
    ]
    scored_rows = score_documents(
        make_documents_df(spark, rows),
        MODEL,
        col("doc_id") % 3 == 0,
        0,
        broadcast_words,
    ).collect()
    actual = sorted(((str(row.doc_id), *row[1:5]), *row[5:]) for row in scored_rows)
    assert [row[0] for row in actual] == [row[0] for row in sorted(expected)]
    assert np.allclose(
        [row[1:] for row in actual], [row[1:] for row in sorted(expected)], rtol=1e-9
    )


def test_adaptation_improves_held_out_score_without_data_leakage(spark, tokenizers):
    model = PieceModel.load(tokenizer_file(PIECE_VOCABULARY, tokenizers))
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    rows = [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(-1, 20)]

    def score_held_out_doc(corpus, steps):
        scored_df = score_documents(
            make_documents_df(spark, corpus), model, col("doc_id") < 0, steps
        )
        return scored_df.filter("doc_id = -1").first().score

    adapted_score = score_held_out_doc(rows, 2)
    assert score_held_out_doc(rows, 0) < 1.3 * adapted_score
    assert score_held_out_doc([*rows, (-2, "qq " * 50_000)], 2) == pytest.approx(
        adapted_score
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(make_documents_df(spark, []), MODEL, lit(False)).collect() == []
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, None)]), MODEL, lit(True)
    ).collect()
    assert tuple(row) == (1, True, 1, 0, 0, 0.0, pytest.approx(-3))
