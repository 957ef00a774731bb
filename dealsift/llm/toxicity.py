"""Scores toxicity by comparing a text's likelihood under Kneser-Ney models of toxic and non-toxic text.

The models predict each word from the previous two, so they detect threats made of harmless words. They back off to
byte n-grams, so they also detect inflected and concatenated insults not seen in training.
An n-gram gets class-specific counts only if the labels show that its usage differs significantly between classes.
Rarer n-grams fall back to counts shared by both models, so rare words alone do not make a text score as toxic.
The pruning thresholds are tuned on a validation split of the training sample, never on texts outside it.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from dealsift.llm.alignment import max_allowed_edits, banded_distance
from dealsift.llm.arrays import (
    to_list_array,
    offsets_to_run_ids,
    run_sums,
    to_struct_array,
)
from dealsift.llm.corpus import labelled_sample, working_space
from dealsift.llm.kneser_ney import (
    CLASSES,
    KneserNeyPair,
    NgramLevel,
    WordBytes,
    known_levels,
)
from dealsift.llm.order_minhash import (
    Kmers,
    SketchSettings,
    encode_words,
    sketch,
    explode_buckets,
)
from dealsift.llm.phrase_orders import (
    ORDERS,
    WordNgramModel,
    context_keys,
    ngram_keys,
    word_ngrams,
)
from dealsift.llm.toxicity_tuning import (
    PRUNING_GRID,
    CandidateNgrams,
    Models,
    PruningParams,
    Trial,
    calibrate,
    rank_trials,
)
from dealsift.llm.words import (
    NOT_ALPHANUMERIC,
    chunk_batches,
    apply_text_udf,
    split_words,
)
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
COPY_SIMILARITY = 0.8
# Counting n-grams uses over 100 bytes of memory per byte of text.
COUNTING_CHUNK_BYTES = 768 * 1024
# G-test critical value at p = 0.05. An n-gram's document frequencies must pass this test, so that a single long text
# cannot make it significant.
MIN_DOC_G_STATISTIC = 3.84
# A phrase found in fewer toxic texts than this is treated as a quotation or noise rather than a common expression.
MIN_PHRASE_DOC_FREQUENCY = 3
# One in this many examples is held out for validation.
VALIDATION_EVERY = 4

# An example's cell is its label, plus ``CLASSES`` in the validation split. Per-cell counts serve tuning and the refit.
_CELLS = 2 * CLASSES
_TEXT_BITS = 32


class ToxicityModel(NamedTuple):
    """A classifier whose log-odds are ``intercept`` plus ``slope`` times the difference in mean log-likelihood.

    ``trials`` holds the hyperparameter settings evaluated on the validation split, with the selected one first.
    """

    models: KneserNeyPair
    phrases: WordNgramModel
    intercept: float
    slope: float
    trials: Sequence[Trial] = ()

    def log_likelihoods(self, text: Column | str = "text") -> Column:
        """Return a struct of ``ordinary`` and ``toxic`` per-byte log-likelihoods; both are 0 if there are no words."""
        byte_models = self.models
        phrase_model = self.phrases

        def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
            ordinary, toxic = next(
                _log_likelihoods_per_byte(texts, [(byte_models, phrase_model)])
            )
            return to_struct_array(ordinary=ordinary, toxic=toxic)

        return apply_text_udf(
            compute_log_likelihoods, "ordinary double, toxic double", text
        )

    def margin(self, text: Column | str = "text") -> Column:
        """Return the per-byte log-likelihood ratio of the toxic model to the non-toxic model."""
        likelihoods = self.log_likelihoods(text)
        return likelihoods["toxic"] - likelihoods["ordinary"]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. A null text or one without words has margin 0."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.margin(text)))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    prunings: Sequence[PruningParams] = PRUNING_GRID,
) -> ToxicityModel:
    """Fit on a sample of up to ``max_training_rows`` of ``labels_df`` (``doc_id``; ``label`` 1 toxic, 0 non-toxic).

    Each setting in ``prunings`` is trained on three quarters of the sample and validated on the rest. The best one
    (the first, in a tie) is then refitted on the full sample.

    Every significant n-gram gets class-specific counts, so only the sample size bounds the model size. Text is the
    only feature; other columns are ignored. Rows with a null id or any other label are dropped, and repeated ids,
    exact duplicates and near-duplicates count once. If either class is missing, every text is scored with the
    smoothed toxic class prior, which is 1/3 when there are no labels.
    """
    with working_space(docs_df.sparkSession):
        sample_df = materialize(
            labelled_sample(
                docs_df, labels_df.where(col("label").isin(0, 1)), max_training_rows
            )
        )
        is_validation = (
            pmod(xxhash64(lit("validation"), "doc_id"), lit(VALIDATION_EVERY)) == 0
        )
        examples_df = sample_df.join(
            broadcast(materialize(_find_near_duplicates(sample_df))),
            "doc_id",
            "left_anti",
        )
        examples_df = examples_df.withColumn(
            "cell", col("label").cast("int") + CLASSES * is_validation.cast("int")
        )
        byte_ngrams_df = materialize(_count_ngrams(examples_df))
        phrases_df = materialize(_count_phrases(examples_df))
        doc_counts = np.reshape(
            examples_df.agg(
                *[count_if(col("cell") == n) for n in range(_CELLS)]
            ).first(),
            (2, -1),
        )
        min_pruning = PruningParams(*map(min, zip(*prunings)))

        def select_candidates(n_splits: int) -> CandidateNgrams:
            byte_stats = (
                _sum_by_class(byte_ngrams_df, n_splits, "counts", "texts"),
                doc_counts[:n_splits].sum(axis=0).tolist(),
            )
            toxic_phrases = _select_toxic_phrases(
                _sum_by_class(phrases_df, n_splits, "counts", "exposures"), min_pruning
            )
            return CandidateNgrams(
                *_select_byte_ngrams(*byte_stats, min_pruning), toxic_phrases
            )

        candidate_models = list(map(select_candidates(n_splits=1).models, prunings))
        trials = rank_trials(
            prunings,
            *_compute_margins(examples_df.where(is_validation), candidate_models),
        )
        best_models = select_candidates(n_splits=2).models(trials[0].pruning)
        margins, true_labels = _compute_margins(examples_df, [best_models])
        return ToxicityModel(
            *best_models,
            *calibrate(margins[:, 0], true_labels, trials[0].deciding_share),
            trials,
        )


def _log_likelihoods_per_byte(
    texts: pa.Array, models: Sequence[Models]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the non-toxic and toxic per-byte log-likelihoods of all texts for each entry in ``models``."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    word_bytes = WordBytes.of(words.vocabulary)
    levels = known_levels(word_bytes, (byte_models for byte_models, _ in models))
    lengths = np.maximum(
        run_sums(np.diff(word_bytes.offsets)[words.ids], words.offsets), 1
    )
    for byte_models, phrase_model in models:
        byte_log_probs = np.stack(byte_models.log_likelihoods(word_bytes, levels)).take(
            words.ids, axis=1
        )
        yield tuple(
            run_sums(row, words.offsets) / lengths
            for row in phrase_model.log_probabilities(words, byte_log_probs)
        )


def _compute_margins(
    examples_df: DataFrame, models: Sequence[Models]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a margin matrix with one row per example and one column per entry in ``models``, and the labels."""

    def score_batch(texts: pa.Array) -> pa.Array:
        margins = np.column_stack(
            [
                toxic - ordinary
                for ordinary, toxic in _log_likelihoods_per_byte(texts, models)
            ]
        )
        return to_list_array(margins.ravel(), np.arange(len(texts) + 1) * len(models))

    scored = examples_df.select(
        apply_text_udf(score_batch, "array<double>", "text"),
        col("label").cast("double"),
    ).toArrow()
    return (
        scored[0].combine_chunks().flatten().to_numpy().reshape(-1, len(models)),
        scored[1].to_numpy(),
    )


def _find_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Return the ids of near-duplicates of a same-class text with a smaller id, which would inflate the evidence."""

    @arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, originals: pa.Array) -> pa.Array:
        left = Kmers.of(texts, 1)
        right = Kmers.of(originals, 1)
        limits = max_allowed_edits(
            np.maximum(np.diff(left.offsets), np.diff(right.offsets)), COPY_SIMILARITY
        ).tolist()
        distances = (
            banded_distance(left.of_text(i), right.of_text(i), limit)
            for i, limit in enumerate(limits)
        )
        return pa.array([distance is not None for distance in distances], pa.bool_())

    sketches_df = sample_df.select(
        "doc_id",
        "label",
        sketch("text", SketchSettings(samples=2, bands=8)).alias("sketch"),
    )
    buckets_df = materialize(explode_buckets(sketches_df, "bucket"))
    leaders_df = buckets_df.groupBy("label", "bucket").agg(
        F.min("doc_id").alias("leader")
    )
    joined_df = skew_join(
        buckets_df, leaders_df, ["label", "bucket"], row_key=["doc_id"]
    )
    pairs_df = materialize(
        joined_df.where(col("doc_id") != col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    candidate_ids_df = broadcast(
        pairs_df.select(explode(array("doc_id", "leader")).alias("doc_id")).distinct()
    )
    encoded_words = apply_text_udf(encode_words, "binary", "text").alias("words")
    words_df = materialize(
        sample_df.join(candidate_ids_df, "doc_id", "left_semi").select(
            "doc_id", encoded_words
        )
    )
    text_pairs_df = skew_join(
        words_df.join(pairs_df, "doc_id"),
        words_df.toDF("leader", "original"),
        ["leader"],
        row_key=["doc_id"],
    )
    return (
        text_pairs_df.where(is_near_duplicate("words", "original"))
        .select("doc_id")
        .distinct()
    )


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Compute ``counts`` and document frequency (``texts``) per byte n-gram and cell. A word counts once per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", COUNTING_CHUNK_BYTES):
            words = split_words(chunk["text"], NOT_ALPHANUMERIC)
            word_ids, text_ids, _ = _count_id_text_pairs(
                words.ids, offsets_to_run_ids(words.offsets)
            )
            word_bytes = WordBytes.of(words.vocabulary.take(word_ids))
            byte_text_ids = np.repeat(text_ids, np.diff(word_bytes.offsets))
            for level in word_bytes.levels():
                yield _count_level_ngrams(
                    level, byte_text_ids[level.places], chunk["cell"].to_numpy()
                )

    def sum_per_cell(name: str) -> Column:
        return array(*[F.sum(f"{name}_{cell}") for cell in range(_CELLS)]).alias(name)

    count_cols = [
        f"{name}_{cell}" for name in ("counts", "texts") for cell in range(_CELLS)
    ]
    schema = ", ".join(
        f"{name} long" for name in ("gram", "context", "shorter", *count_cols)
    )
    partial_counts_df = examples_df.select("cell", "text").mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("gram", "context", "shorter").agg(
        sum_per_cell("counts"), sum_per_cell("texts")
    )


def _count_id_text_pairs(
    ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (id, text id) pairs and their occurrence counts."""
    pairs, occurrences = np.unique(
        ids.astype(np.int64) << _TEXT_BITS | text_ids, return_counts=True
    )
    return pairs >> _TEXT_BITS, pairs & 2**_TEXT_BITS - 1, occurrences


def _count_level_ngrams(
    level: NgramLevel, text_ids: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    ngrams = pa.array(level.grams).dictionary_encode()
    positions = np.empty(len(ngrams.dictionary), np.int64)
    positions[ngrams.indices.to_numpy()] = np.arange(len(ngrams))
    ngram_ids, pair_text_ids, occurrences = _count_id_text_pairs(
        ngrams.indices.to_numpy(), text_ids
    )
    count_cols = {
        f"{name}_{cell}": np.bincount(
            ngram_ids, weight * (cells[pair_text_ids] == cell)
        ).astype(np.int64)
        for name, weight in (("counts", occurrences), ("texts", 1))
        for cell in range(_CELLS)
    }
    key_cols = {
        "gram": ngrams.dictionary,
        "context": level.contexts[positions],
        "shorter": level.shorter[positions],
    }
    return pa.record_batch(key_cols | count_cols)


def _sum_by_class(counts_df: DataFrame, n_splits: int, *columns: str) -> DataFrame:
    """Sum per-cell arrays into per-class arrays over the training split (``n_splits=1``) or all examples (2)."""

    def sum_cells(name: str) -> Column:
        return array(
            *[
                sum(col(name)[n] for n in range(label, n_splits * CLASSES, CLASSES))
                for label in (0, 1)
            ]
        )

    return counts_df.withColumns({name: sum_cells(name) for name in columns})


def _select_byte_ngrams(
    counts_df: DataFrame, doc_counts: Sequence[int], pruning: PruningParams
) -> tuple[list[Row], dict, dict]:
    """Return the significant byte n-grams, their context counts, and the byte unigram counts."""
    byte_counts = dict(
        counts_df.where(col("context") == 0).select("gram", "counts").collect()
    )
    totals = [
        sum(per_class[label] for per_class in byte_counts.values())
        for label in range(CLASSES)
    ]
    if not all(totals):
        return [], {}, byte_counts
    rates = [col("counts")[label] / total for label, total in enumerate(totals)]
    candidates_df = counts_df.where(
        (array_max("texts") > 1)
        & (_g_statistic("texts", doc_counts) >= MIN_DOC_G_STATISTIC)
    )
    significant_df = materialize(
        _filter_significant_ngrams(
            candidates_df.drop("texts"),
            greatest(*rates),
            least(*rates),
            totals,
            pruning,
        )
    )
    context_groups = counts_df.join(
        broadcast(significant_df.select("context")), "context", "left_semi"
    ).groupBy("context")
    context_counts_df = context_groups.agg(
        array(*[F.sum(col("counts")[label]) for label in range(CLASSES)])
    )
    return significant_df.collect(), dict(context_counts_df.collect()), byte_counts


def _select_toxic_phrases(counts_df: DataFrame, pruning: PruningParams) -> list[Row]:
    """Return the word n-grams whose last word, given its context, is significantly more likely in toxic texts."""
    (ordinary, toxic), exposures = (
        [col(name)[label] for label in range(CLASSES)]
        for name in ("counts", "exposures")
    )
    frequent_df = counts_df.where(toxic >= MIN_PHRASE_DOC_FREQUENCY)
    significant_df = _filter_significant_ngrams(
        frequent_df, toxic * exposures[0], ordinary * exposures[1], exposures, pruning
    )
    return sorted(significant_df.collect(), key=lambda row: row.gram)


def _filter_significant_ngrams(
    ngrams_df: DataFrame,
    high_rate: Column,
    low_rate: Column,
    exposures: Sequence[int | Column],
    pruning: PruningParams,
) -> DataFrame:
    """Add ``rate_ratio`` and ``evidence`` (the G statistic), and keep the n-grams that meet both thresholds."""
    rate_ratio = coalesce(try_divide(high_rate, low_rate), lit(np.inf))
    scored_df = ngrams_df.withColumns(
        {"rate_ratio": rate_ratio, "evidence": _g_statistic("counts", exposures)}
    )
    return scored_df.where(
        (col("rate_ratio") >= pruning.rate_ratio)
        & (col("evidence") >= pruning.evidence)
    )


def _count_phrases(examples_df: DataFrame) -> DataFrame:
    """Compute ``counts`` and context counts (``exposures``) per word n-gram and cell.

    Only n-grams found in several toxic texts are counted in the non-toxic ones. Each counts once per text.
    """

    def extract_ngram_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams, _ in _iter_word_ngrams(batches):
            yield pa.record_batch({"gram": ngram_keys(ngrams)})

    toxic_df = (
        examples_df.where(col("label") == 1)
        .select("cell", "text")
        .mapInArrow(extract_ngram_keys, "gram long")
    )
    frequent_df = (
        toxic_df.groupBy("gram")
        .count()
        .where(col("count") >= MIN_PHRASE_DOC_FREQUENCY)
        .select("gram")
    )
    counts_df = materialize(
        _count_by_key(examples_df, ngram_keys, frequent_df)
    ).withColumnRenamed("key", "gram")
    exposures_df = _count_by_key(
        examples_df, context_keys, counts_df.select("context").distinct()
    )
    return counts_df.join(
        exposures_df.select("context", col("counts").alias("exposures")), "context"
    )


def _iter_word_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct word n-grams as matrix columns, along with that text's cell for each n-gram."""
    for chunk in chunk_batches(batches, "text"):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        hashes = words.hashes()
        text_ids = offsets_to_run_ids(words.offsets)
        for order in ORDERS:
            positions, ngrams = word_ngrams(hashes, words, order)
            first_idx = np.unique(
                ngram_keys(ngrams) + text_ids[positions], return_index=True
            )[1]
            yield ngrams[:, first_idx], chunk["cell"].to_numpy()[
                text_ids[positions[first_idx]]
            ]


def _count_by_key(
    examples_df: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray], keys: DataFrame
) -> DataFrame:
    """Return the n-gram ``counts`` for each of ``keys``, with the ``words`` and ``context`` of one matching n-gram."""
    key_index = pd.Index(keys.toArrow()[0].to_numpy())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, cells in _iter_word_ngrams(batches):
            key_ids = key_index.get_indexer(key_fn(ngrams))
            hits = np.flatnonzero(key_ids >= 0)
            _, first_idx, counts = np.unique(
                key_ids[hits] * _CELLS + cells[hits],
                return_index=True,
                return_counts=True,
            )
            matched = ngrams[:, hits[first_idx]]
            words = to_list_array(
                matched.T.ravel().view(np.int64),
                np.arange(len(first_idx) + 1) * len(matched),
            )
            columns = [
                key_fn(matched),
                context_keys(matched),
                words,
                cells[hits[first_idx]].astype(np.int64),
                counts,
            ]
            yield pa.record_batch(
                columns, ["key", "context", "words", "label", "count"]
            )

    schema = "key long, context long, words array<long>, cell long, count long"
    cell_sums = [
        F.sum(when(col("cell") == cell, col("count")).otherwise(0))
        for cell in range(_CELLS)
    ]
    key_groups = (
        examples_df.select("cell", "text")
        .mapInArrow(count_partition, schema)
        .groupBy("key", "context")
    )
    return key_groups.agg(
        F.min("words").alias("words"), array(*cell_sums).alias("counts")
    )


def _g_statistic(column: str, exposures: Sequence[int | Column]) -> Column:
    """Compute the G statistic for the null hypothesis that both classes have the same rate, given their exposures."""
    observed = [col(column)[label] for label in range(CLASSES)]
    expected = [
        sum(observed) * try_divide(lit(exposure), lit(sum(exposures)))
        for exposure in exposures
    ]
    return sum(
        when(obs > 0, 2 * obs * log(obs / exp)).otherwise(0.0)
        for obs, exp in zip(observed, expected)
    )
