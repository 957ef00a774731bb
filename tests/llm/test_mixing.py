"""Test that sampling rates meet domain targets in expectation, or minimize squared error for infeasible targets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dealsift.llm.mixing import (
    FEATURES,
    SMOOTHING,
    ConvergenceError,
    apply_mixture,
    fit_domain_classifier,
    fit_rates,
    plan_mixture,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    table,
)


def generate_domain_text(domain, seed, n_words):
    return " ".join(domain + word[:2] for word in generate_text(seed, n_words).split())


def make_domain_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.string())


def test_expected_token_counts_match_domain_targets(spark):
    domains = ["web"] * 300 + ["code"] * 60 + ["law"] * 40
    rows = [
        (doc_id, generate_domain_text(domain, doc_id, 40 + doc_id % 21))
        for doc_id, domain in enumerate(domains)
    ]
    rows.append((999, "webba codeba"))
    docs_df = make_documents_df(spark, rows)
    labels_df = make_domain_labels_df(spark, list(enumerate(domains))[::2])
    plan_df = plan_mixture(
        docs_df, labels_df, {"web": 1, "code": 1, "absent": 5}, scale=0.5
    )
    plan_rows = plan_df.collect()

    source_tokens = Counter()
    for (_, text), domain in zip(rows, domains):
        source_tokens[domain] += len(text.split())
    balanced_target = (source_tokens["web"] + source_tokens["code"]) / 4
    for domain, target in {
        "web": balanced_target,
        "code": balanced_target,
        "absent": 0,
        "": source_tokens["law"] / 2,
    }.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in plan_rows
        )
        assert expected_tokens == pytest.approx(target, rel=1e-3)
    assert 0.05 < max(plan_rows).posterior["code"] < 0.95
    assert all(abs(row.copies - row.rate) < 1 for row in plan_rows)

    mixed_df = apply_mixture(docs_df, plan_df)
    sample_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs_df.columns and sample_counts == {
        row.doc_id: row.copies for row in plan_rows if row.copies
    }
    assert sum(
        len(rows[n][1].split()) * sample_counts[n] for n in range(300)
    ) == pytest.approx(balanced_target, rel=0.25)


def make_soft_memberships_df(spark, probabilities):
    rows = [(1, 100, [prob, 1 - prob]) for prob in probabilities]
    return table(
        spark,
        rows,
        repeats=pa.int64(),
        n_tokens=pa.int64(),
        posterior=pa.list_(pa.float64()),
    )


def test_infeasible_targets_return_constrained_optimum_and_residuals(spark):
    probabilities = [0.9, 0.7, 0.4]
    result = fit_rates(make_soft_memberships_df(spark, probabilities), [0.0, 300.0])
    rates = np.array([row.rate for row in sorted(result.rated.collect(), reverse=True)])
    domain_tokens = 100 * np.array([[prob, 1 - prob] for prob in probabilities])
    grid = np.stack(np.meshgrid(*[np.linspace(0, 5, 51)] * 3), axis=-1).reshape(-1, 3)

    def weighted_squared_error(candidate_rates):
        return ((candidate_rates @ domain_tokens - [0, 300]) ** 2 / [200, 300]).sum(
            axis=-1
        )

    assert (
        rates == pytest.approx([0, 0, 3], abs=1e-3)
        and weighted_squared_error(rates) <= 1.0001 * weighted_squared_error(grid).min()
    )
    assert result.residuals == pytest.approx([120, -120], rel=1e-3)
    with pytest.raises(ConvergenceError):
        fit_rates(
            make_soft_memberships_df(spark, probabilities), [0.0, 300.0], max_steps=2
        )


def test_upsamples_rare_domain_to_half_of_mixture(spark):
    domains = ["web"] * 196 + ["law"] * 4
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_domain_text(domain, doc_id, 400))
            for doc_id, domain in enumerate(domains)
        ],
    )
    plan_rows = plan_mixture(
        docs_df,
        make_domain_labels_df(spark, list(enumerate(domains))),
        {"web": 1, "law": 1},
    ).collect()
    for domain in ("web", "law"):
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in plan_rows
        )
        assert expected_tokens == pytest.approx(40_000, rel=1e-3)
        assert plan_rows[0].residuals[domain] == pytest.approx(
            expected_tokens - 40_000, abs=1e-6
        )


def test_posteriors_match_reference_naive_bayes(spark):
    examples = [(0, "a a b"), (0, "A c"), (1, "b c c c")]
    classifier = fit_domain_classifier(
        table(spark, examples, label=pa.int32(), text=pa.string()), 2
    )
    (actual,) = classifier.memberships(
        make_documents_df(spark, [(1, "a c C unseen")])
    ).collect()

    def unnormalized_posterior(n_docs, n_words, a_count, c_count):
        likelihood = (
            (a_count + SMOOTHING)
            * (c_count + SMOOTHING) ** 2
            / (n_words + SMOOTHING * FEATURES) ** 3
        )
        return n_docs * likelihood ** (1 / 4**0.5)

    expected = np.array(
        [unnormalized_posterior(2, 5, 3, 1), unnormalized_posterior(1, 4, 0, 3)]
    )
    assert actual.posterior == pytest.approx(expected / expected.sum())


def test_unlabeled_edge_case_rows_are_counted_and_retained(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    plan_df = plan_mixture(
        docs_df,
        make_domain_labels_df(spark, [(None, "web"), (-1, None)]),
        {"web": 1},
        scale=2,
    )
    plan_rows = plan_df.collect()
    assert sum(row.repeats for row in plan_rows) == len(EDGE_CASE_DOCUMENTS) and {
        row.rate for row in plan_rows
    } == {2.0}
    assert sum(row.repeats * row.n_tokens for row in plan_rows) == 400_025
    assert Counter(
        apply_mixture(docs_df, plan_df).select("doc_id", "text").collect()
    ) == Counter(EDGE_CASE_DOCUMENTS * 2)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = make_domain_labels_df(spark, [])
    assert (
        apply_mixture(docs_df, plan_mixture(docs_df, labels_df, {"web": 1})).collect()
        == []
    )
    with pytest.raises(ValueError):
        plan_mixture(docs_df, labels_df, {"web": -1, "code": 2})
