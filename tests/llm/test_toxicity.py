"""Tests that both Kneser-Ney models are normalized and classify held-out texts. The toxic words are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from dealsift.llm.kneser_ney import DISCOUNT, ORDER, KneserNeyPair, WordBytes
from dealsift.llm.phrase_orders import NO_WORD, WordNgramModel
from dealsift.llm.toxicity import VALIDATION_EVERY, ToxicityModel, fit_toxicity_model
from dealsift.llm.toxicity_tuning import PruningParams, rank_trials
from dealsift.llm.words import split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    apply_random_edits,
    make_labels_df,
    generate_text,
)

TRAINING_WORDS = [b"banana band ban nab a".split(), b"grawk grawker bang awk".split()]


def build_models(is_discriminative):
    ngram_counts = defaultdict(lambda: [0, 0])
    context_counts = defaultdict(lambda: [0, 0])
    for label, words in enumerate(TRAINING_WORDS):
        for level in WordBytes.of(pa.array(words)).levels():
            for keys in np.column_stack(level[1:]).tolist():
                ngram_counts[tuple(keys)][label] += 1
                context_counts[keys[1]][label] += 1
    discriminative_ngrams = [
        (*keys, counts)
        for keys, counts in ngram_counts.items()
        if is_discriminative(keys[0])
    ]
    return KneserNeyPair.estimate(
        discriminative_ngrams,
        context_counts,
        {keys[0]: ngram_counts[keys] for keys in ngram_counts if not keys[1]},
    )


def next_byte_probabilities(models, prefix):
    word_bytes = WordBytes.of(
        pa.array([prefix + bytes([value]).strip(b" ") for value in range(256)])
    )
    return models.probabilities(word_bytes)[:, word_bytes.offsets[:-1] + len(prefix)]


def generate_toxic_text(seed, n_words, suffixes=("", "er", "ing")):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for i in rng.sample(range(n_words), max(n_words // 40, 1)):
        words[i] = rng.choice(["grawk", "snurch"]) + rng.choice(suffixes)
    return " ".join(words)


@pytest.mark.parametrize("every", [1, 2, 3])
@pytest.mark.parametrize("start", [b"", b"b", b"ban", b"graw", b"grawke", b"xyzan"])
def test_next_byte_probabilities_sum_to_one_for_any_prefix(every, start):
    probabilities = next_byte_probabilities(
        build_models(lambda ngram: ngram % 1009 % every == 0), start
    )
    assert (
        probabilities.sum(axis=1) == pytest.approx([1, 1]) and probabilities.min() > 0
    )


def test_lower_order_uses_continuation_counts():
    models = build_models(lambda ngram: 256 <= ngram < 256**2)
    # 'a' occurs eleven times, but follows only three distinct bytes in each class.
    assert models.shared[ord("a")] / models.shared[ord("q")] == pytest.approx(
        1 + 6 * DISCOUNT
    )
    prob_a_given_b = next_byte_probabilities(models, b"b")[0, ord("a")]
    assert prob_a_given_b == pytest.approx(
        (3 - DISCOUNT) / 4 + 2 * DISCOUNT / 4 * models.shared[ord("a")]
    )


def test_log_likelihoods_match_reference_byte_level_kneser_ney(spark):
    def extract_longest_ngrams(words):
        padded = [b" " + word + b" " for word in words]
        return [
            word[max(end - ORDER, 0) : end]
            for word in padded
            for end in range(2, len(word) + 1)
        ]

    ngram_counts = [
        Counter(
            ngram[i:]
            for ngram in extract_longest_ngrams(words)
            for i in range(len(ngram))
        )
        for words in TRAINING_WORDS
    ]

    @cache
    def adjusted_count(label, ngram):
        longer_ngrams = [
            other
            for other in ngram_counts[label]
            if other != ngram and other.endswith(ngram)
        ]
        return ngram_counts[label][ngram] - sum(
            max(adjusted_count(label, other) - DISCOUNT, 0) for other in longer_ngrams
        )

    def reference_probability(label, ngram):
        counts = [
            [
                adjusted_count(class_id, ngram[:-1] + bytes([last]))
                for last in range(256)
            ]
            for class_id in (0, 1)
        ]
        if len(ngram) == 1:
            return (1 + counts[0][ngram[0]] + counts[1][ngram[0]]) / (
                256 + sum(map(sum, counts))
            )
        backoff_prob = reference_probability(label, ngram[1:])
        total = sum(counts[label])
        discount_mass = sum(min(count, DISCOUNT) for count in counts[label])
        return (
            (max(counts[label][ngram[-1]] - DISCOUNT, 0) + discount_mass * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    empty_word_model = WordNgramModel.estimate(
        np.zeros((3, 0), np.uint64), *np.zeros((2, 0, 2), np.int64)
    )
    model = ToxicityModel(
        build_models(lambda ngram: ngram >= 256), empty_word_model, 0.0, 0.0
    )
    texts = [
        "Banana, GRAWKER! bang bang",
        "a nab bandé grawk7 awkward",
        "a",
        "?!",
        "",
        None,
    ]
    for doc_id, actual in (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", model.log_likelihoods())
        .collect()
    ):
        ngrams = extract_longest_ngrams(
            re.findall(rb"[0-9a-z\x80-\xff]+", (texts[doc_id] or "").encode().lower())
        )
        expected = [
            sum(math.log(reference_probability(label, ngram)) for ngram in ngrams)
            / max(len(ngrams), 1)
            for label in (0, 1)
        ]
        assert list(actual) == pytest.approx(expected)


def test_word_ngram_model_matches_reference_kneser_ney():
    rng = random.Random(1)
    unigram_probs = {"a": 0.5, "b": 0.3, "c": 0.1, "d": 0.1}
    train_texts = [
        "".join(rng.choices("abc", weights, k=60)) for weights in ([6, 3, 1], [1, 1, 4])
    ]
    ngram_counts = [
        Counter(text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1))
        for text in train_texts
    ]

    def reference_probability(counts, context, word):
        if not context:
            return unigram_probs[word]
        next_counts = {last: counts[context + last] for last in unigram_probs}
        if len(context) == 1:
            trigram_mass = {
                last: sum(
                    max(counts[first + context + last] - DISCOUNT, 0) for first in "abc"
                )
                for last in next_counts
            }
            next_counts = {
                last: count - trigram_mass[last] for last, count in next_counts.items()
            }
        backoff_prob = reference_probability(counts, context[1:], word)
        total = sum(next_counts.values())
        discount_mass = sum(min(count, DISCOUNT) for count in next_counts.values())
        return (
            (max(next_counts[word] - DISCOUNT, 0) + discount_mass * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    word_hashes = dict(
        zip("abcd", split_words(pa.array(["a b c d"]), b" ").hashes().tolist())
    ) | {" ": NO_WORD}
    ngrams = sorted(ngram_counts[0] | ngram_counts[1])
    model = WordNgramModel.estimate(
        np.array(
            [[word_hashes[word] for word in ngram.rjust(3)] for ngram in ngrams],
            np.uint64,
        ).T,
        np.array([[counts[ngram] for counts in ngram_counts] for ngram in ngrams]),
        np.array(
            [
                [
                    sum(counts[ngram[:-1] + last] for last in "abc")
                    for counts in ngram_counts
                ]
                for ngram in ngrams
            ]
        ),
    )
    texts = ["".join(rng.choices("abcd", k=length)) for length in (0, 1, 2, 40, 40)]
    unigram_log_probs = np.log([[unigram_probs[word] for word in "".join(texts)]] * 2)
    actual = model.log_probabilities(
        split_words(pa.array([" ".join(text) for text in texts]), b" "),
        unigram_log_probs,
    )
    for counts, row in zip(ngram_counts, actual):
        expected = [
            reference_probability(counts, text[max(i - 2, 0) : i], word)
            for text in texts
            for i, word in enumerate(text)
        ]
        assert np.exp(row) == pytest.approx(expected)


def test_detects_toxic_phrase_of_benign_words_by_word_order(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 40 + doc_id % 30).split()
        words.insert(
            doc_id % 40, "watch your back" if doc_id % 8 == 0 else "back your watch"
        )
        return " ".join(words)

    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    )
    model = fit_toxicity_model(
        make_documents_df(
            spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
        ),
        labels_df,
    )
    scores_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1400)]
    ).select("doc_id", model.score())
    assert {doc_id for doc_id, score in scores_df.collect() if score >= 0.5} == set(
        range(1000, 1400, 8)
    )


def test_classifies_held_out_documents(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, 40 + n % 90)
                if n % 8 == 0
                else generate_text(n, 40 + n % 90)
            ),
        )
        for n in range(400)
    ]
    rows += [
        (
            400 + 8 * n,
            apply_random_edits(generate_toxic_text("copied", 90) + " quixotic", 1, n),
        )
        for n in range(60)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (-1, 0),
        (-8, 0),
        (-8, 0),
        (None, 1),
        (-2, None),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, labels),
    )

    toxic_rows = [
        (n, generate_toxic_text(n, 80, ("ish", "ful")).upper())
        for n in range(1000, 1030)
    ]
    toxic_rows.append((1030, LONG_TEXT[:100_000] + " grawk" * 600))
    benign_rows = [
        (-n, generate_text(n, 80) + " quixotic jjjj") for n in range(2000, 2100)
    ] + EDGE_CASE_DOCUMENTS
    scores = (
        make_documents_df(spark, toxic_rows + benign_rows)
        .select("doc_id", model.score())
        .collect()
    )
    assert len(scores) == len(toxic_rows + benign_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        doc_id for doc_id, _ in toxic_rows
    }


@pytest.mark.parametrize("known, score", [([], 1 / 3), ([(1, 0)], 1 / 4)])
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "grawk"), (2, None)])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, known))
    assert [row[0] for row in docs_df.select(model.score()).collect()] == pytest.approx(
        [score, score]
    )
    assert make_documents_df(spark, []).select(model.score()).collect() == []


def test_trials_are_stably_sorted_by_error_count():
    labels = np.array([1.0] * 4 + [0.0] * 12)
    constant_scores = np.zeros(16)
    partial_scores = np.array([1.0, 1.0] + [0.0] * 14)
    perfect_scores = labels.copy()
    param_grid = [PruningParams(ratio, 1, 1) for ratio in range(4)]
    trials = rank_trials(
        param_grid,
        np.column_stack(
            [constant_scores, perfect_scores, partial_scores, perfect_scores]
        ),
        labels,
    )
    assert list(dict.fromkeys((t.pruning.rate_ratio, t.mistakes) for t in trials)) == [
        (1, 0),
        (3, 0),
        (2, 2),
        (0, 4),
    ]
    assert (
        rank_trials(param_grid, np.zeros((0, 4)), np.zeros(0))[0].pruning
        == param_grid[0]
    )


def test_validation_set_selects_pruning_and_trains_only_the_final_model(spark):
    split_df = spark.range(400).selectExpr(
        "id", f"pmod(xxhash64('validation', id), {VALIDATION_EVERY}) = 0"
    )
    toxic_split = {
        doc_id: is_validation
        for doc_id, is_validation in split_df.collect()
        if doc_id % 4 == 0
    }
    unseen_word_doc_ids = sorted(
        doc_id for doc_id, is_validation in toxic_split.items() if is_validation
    )[:12]

    def make_text(doc_id):
        return generate_text(doc_id, 60) + (
            " xjqzzkv"
            if doc_id in unseen_word_doc_ids
            else " grawk" if doc_id in toxic_split else ""
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    excessive_pruning = PruningParams(8, 1e9, 4)
    moderate_pruning = PruningParams(8, 15, 4)
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id in toxic_split)) for doc_id in range(400)]
    )
    model = fit_toxicity_model(
        docs_df, labels_df, prunings=[excessive_pruning, moderate_pruning]
    )
    best, *_, worst = model.trials
    assert (best.pruning, best.mistakes) == (moderate_pruning, len(unseen_word_doc_ids))
    assert (worst.pruning, worst.mistakes) == (
        excessive_pruning,
        sum(toxic_split.values()),
    )
    assert {
        doc_id
        for doc_id, score in docs_df.select("doc_id", model.score()).collect()
        if score >= 0.5
    } == set(toxic_split)
