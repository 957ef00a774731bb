"""Score documents by their marginal probability under a subword unigram model.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. Pieces never cross word
boundaries, so a text's lattice is the concatenation of its word lattices, and the forward algorithm runs once per
distinct word in the corpus. The most frequent words are looked up in a size-limited broadcast table and the rest
through a join, so no word is dropped and frequent words do not become hot keys.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from dealsift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_sums,
    to_struct_array,
)
from dealsift.llm.corpus import working_space
from dealsift.llm.lattice import SegmentationLattice, PieceModel, PieceTrie
from dealsift.llm.words import WHITE_SPACE, chunk_batches, apply_text_udf, split_words
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

BASE_SMOOTHING = 0.1
# Strength of the prior given by the vocabulary's original scores, as a pseudo-count of training pieces.
PRIOR_PIECES = 10_000
BROADCAST_WORDS = 300_000
BROADCAST_WORD_BYTES = 64
TEXT_PIECE_BYTES = 6 * 1024 * 1024
LATTICE_PIECE_BYTES = 256 * 1024

_MEASURES = ("n_known", "base_score", "score")


class _TrainingTotals(NamedTuple):
    """Counts of texts, tokens and distinct tokens in the training set, including end-of-text tokens."""

    texts: int
    tokens: int
    distinct: int

    def base_score(self, count: Column) -> Column:
        return log10(
            (count + BASE_SMOOTHING)
            / (self.tokens + BASE_SMOOTHING * (self.distinct + 1))
        )


def score_documents(
    docs_df: DataFrame,
    model: PieceModel,
    held_out: Column,
    adaptation_steps: int = 2,
    max_broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``held_out`` and the following columns.

    * ``score``: log10 probability of the text, marginalized over all segmentations into the model's pieces. The
      vocabulary is fixed. Piece weights are first adapted to the rows that are not ``held_out``, using
      ``adaptation_steps`` iterations of expectation maximization; with 0 steps the original scores are used.
    * ``base_score``: baseline log10 probability under a word unigram model of those rows with add-0.1 smoothing.
    * ``n_tokens``: number of words plus the end-of-text token.
    * ``n_known``: number of those tokens seen in training.
    * ``train_tokens``: total number of training tokens.

    Null or empty text is scored as just the end-of-text token, and long texts cannot underflow. A null ``held_out``
    is treated as true. Duplicate rows are each counted and scored. Without training rows, all tokens are unknown and
    the original scores are used. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = docs_df.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    with working_space(docs_df.sparkSession) as persist_result:
        counts_df = materialize(_word_counts(texts_df))
        totals, is_frequent = _summarize(
            counts_df, texts_df.filter(~col("held_out")).count(), max_broadcast_words
        )
        trie = PieceTrie(model.pieces)
        log_weights = _fit_adapted_weights(
            counts_df, trie, model.log_weights, totals.texts, adaptation_steps
        )
        words_df = materialize(
            _word_scores(counts_df, trie, log_weights, totals, is_frequent)
        )
        end_of_text = {
            "n_known": lit(int(totals.texts > 0)),
            "base_score": totals.base_score(lit(totals.texts)),
            "score": lit(float(log_weights[-1]) / math.log(10)),
        }
        scored_df = _sum_over_words(texts_df, words_df).withColumns(
            {name: col(name) + end_of_text[name] for name in _MEASURES}
        )
        return persist_result(
            scored_df.select(
                "doc_id",
                "held_out",
                (col("n_words") + 1).alias("n_tokens"),
                col("n_known").cast("long"),
                lit(totals.tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
            )
        )


def _word_counts(texts_df: DataFrame) -> DataFrame:
    """Count each ``word`` in the full corpus (``occurrences``) and in the training set (``count``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", TEXT_PIECE_BYTES):
            words = split_words(batch["text"], WHITE_SPACE)
            in_training = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), words.counts
            )
            train_counts = np.bincount(
                words.ids[in_training], minlength=len(words.vocabulary)
            )
            yield pa.record_batch(
                {
                    "word": words.vocabulary,
                    "occurrences": np.bincount(words.ids),
                    "count": train_counts,
                }
            )

    partial_df = texts_df.select("held_out", "text").mapInArrow(
        count_words, "word binary, occurrences long, count long"
    )
    return partial_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count")
    )


def _summarize(
    counts_df: DataFrame, num_texts: int, max_broadcast_words: int
) -> tuple[_TrainingTotals, Column]:
    """Return the training totals and a predicate selecting at most ``max_broadcast_words`` most frequent words."""
    band = floor(4 * log2("occurrences"))
    histogram_df = counts_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        count_if(col("count") > 0).alias("known"),
    )
    bands = sorted(histogram_df.collect(), reverse=True)
    cumulative_words = accumulate(row.words for row in bands)
    broadcast_bands = [
        row.band
        for row, num_words in zip(bands, cumulative_words)
        if num_words <= max_broadcast_words
    ]
    totals = _TrainingTotals(
        num_texts,
        sum(row.tokens for row in bands) + num_texts,
        sum(row.known for row in bands) + (num_texts > 0),
    )
    return totals, (band >= min(broadcast_bands, default=math.inf)) & (
        length("word") <= BROADCAST_WORD_BYTES
    )


def _fit_adapted_weights(
    counts_df: DataFrame,
    trie: PieceTrie,
    log_prior: np.ndarray,
    num_texts: int,
    steps: int,
) -> np.ndarray:
    log_weights = log_prior
    for _ in range(steps):
        piece_counts = PRIOR_PIECES * np.exp(log_prior) + _expected_piece_counts(
            counts_df, trie, log_weights
        )
        piece_counts[-1] += num_texts
        log_weights = np.log(piece_counts / piece_counts.sum())
    return log_weights


def _expected_piece_counts(
    counts_df: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count in the training set. Each task emits at most one row per piece."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for batch in chunk_batches(batches, "word", LATTICE_PIECE_BYTES):
            piece_counts += SegmentationLattice(
                batch["word"], trie, log_weights
            ).expected_uses(batch["count"].to_numpy())
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    partial_df = (
        counts_df.filter(col("count") > 0)
        .select("word", "count")
        .mapInArrow(count_pieces, "piece long, uses double")
    )
    totals = partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )


def _word_scores(
    counts_df: DataFrame,
    trie: PieceTrie,
    log_weights: np.ndarray,
    totals: _TrainingTotals,
    is_frequent: Column,
) -> DataFrame:
    """Compute each word's per-occurrence contribution to the document metrics."""

    def compute_log10_probs(words: pa.Array) -> pa.Array:
        return pa.array(
            SegmentationLattice(words, trie, log_weights).log_probabilities()
            / math.log(10)
        )

    return counts_df.select(
        "word",
        is_frequent.alias("frequent"),
        (col("count") > 0).cast("double").alias("n_known"),
        totals.base_score(col("count")).alias("base_score"),
        apply_text_udf(
            compute_log10_probs, "double", "word", LATTICE_PIECE_BYTES
        ).alias("score"),
    )


def _sum_over_words(texts_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the sum of each metric over its words."""
    frequent_lookup = (
        words_df.filter("frequent").drop("frequent").toArrow().combine_chunks()
    )
    frequent_lookup = texts_df.sparkSession.sparkContext.broadcast(frequent_lookup)

    def sum_frequent_words(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        entries = frequent_lookup.value.take(
            pc.index_in(words.vocabulary, frequent_lookup.value["word"])
        )
        is_rare = entries["word"].is_null().to_numpy()[words.ids]
        return to_struct_array(
            n_words=words.counts,
            **{
                name: run_sums(
                    entries[name].fill_null(0).to_numpy()[words.ids], words.offsets
                )
                for name in _MEASURES
            },
            rare=to_list_array(
                words.vocabulary.take(words.ids[is_rare]),
                lengths_to_offsets(is_rare)[words.offsets],
            ),
        )

    schema = "n_words long, n_known double, base_score double, score double, rare array<binary>"
    partial_df = texts_df.select(
        "doc_id",
        "held_out",
        apply_text_udf(sum_frequent_words, schema, "text", TEXT_PIECE_BYTES).alias(
            "sums"
        ),
    )
    partial_df = materialize(
        partial_df.select(
            "doc_id", "held_out", "sums.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_df = partial_df.select("row", explode("rare").alias("word"))
    joined_df = skew_join(
        rare_df, words_df.filter(~col("frequent")), ["word"], row_key=["row"]
    )
    rare_sums_df = joined_df.groupBy("row").agg(
        struct(*[F.sum(name).alias(name) for name in _MEASURES]).alias("rest")
    )
    total_cols = {
        name: col(name) + coalesce(col("rest")[name], lit(0.0)) for name in _MEASURES
    }
    return (
        partial_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .withColumns(total_cols)
        .drop("row", "rest")
    )
