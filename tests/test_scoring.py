"""Tests for labeling, the holdout split and the random forest.

The forest has no exact expected output, so its tests check invariants.
"""

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql.functions import avg, col, when

from dealsift import rules, schemas
from dealsift.operators import evaluation, features, labels, sampling
from dealsift.operators.explanations import (
    BASELINE_LEAD,
    EFFECT_COLUMNS,
    explain_scores,
)
from dealsift.operators.features import FEATURE_INPUTS, FeatureLayout
from dealsift.operators.levels import LevelDictionary, WideLayout
from dealsift.operators.scorer import (
    PROBABILITY_COLUMNS,
    LeadScorer,
    ModelError,
    train_model,
)
from dealsift.plans import maintain, score
from dealsift.queries import scoring
from dealsift.queries.workspace import MAINTENANCE_DATE
from dealsift.session import session_settings
from dealsift.sources.tables import read_table
from dealsift.sources.versions import REPORT, VersionedFolder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    make_df,
    plan_of,
    stop_before_commit,
    table_rows,
    write_parquet,
)


def make_leads_df(spark, count, **values):
    return make_df(
        spark, schemas.LEAD, [{"id": f"lead {i}", **values} for i in range(count)]
    )


def collect_rule_labels(leads):
    return dict(leads.select("id", labels.rule_label()).collect())


def assert_scores_match_rule_labels(scored, rule_labels):
    assert sorted(row["id"] for row in scored) == sorted(rule_labels)
    assert mean(row["lead_priority"] == rule_labels[row["id"]] for row in scored) >= 0.7
    assert all(row["lead_score"] == round(row["p_high"] * 10) for row in scored)
    assert all(row["lead_priority"] == "High" for row in scored if row["p_high"] > 0.5)
    high, medium, low = (
        mean(r["lead_score"] for r in scored if rule_labels[r["id"]] == label)
        for label in rules.PRIORITIES
    )
    assert high > medium > low


@pytest.fixture(scope="module")
def cleaned(spark, tables):
    return read_table(spark, tables, "cleaned_leads")


@pytest.fixture(scope="module")
def training(cleaned):
    return train_model(cleaned)


def test_rule_points_and_labels_at_threshold_boundaries(spark):
    cases = [
        (10.01, 30, "Fintech", "Series A", 12, "High"),
        (10.01, -2, "Other", "Series D", 7, "High"),
        (10.0, 31, "SaaS", "Pre-Seed", 6, "Medium"),
        (1.0, 90, "Other", "Angel", 4, "Medium"),
        (0.99, 91, "AI/ML", "Bridge", 3, "Low"),
        (None, None, None, None, 0, "Low"),
    ]
    leads = make_df(
        spark, schemas.LEAD, [dict(zip(FEATURE_INPUTS, case)) for case in cases]
    )
    assert_same_rows(
        labels.add_rule_labels(leads).select(*FEATURE_INPUTS, "points", "label"), cases
    )


@pytest.mark.parametrize(
    "sizes", [(16, 0, 0), (40, 7, 1), (399, 401, 2), (200_000, 3_000, 90)]
)
def test_stratified_split_holds_out_20_percent_per_label(spark, sizes):
    id_col = col("id")
    label = (
        when(id_col < sizes[0], "High")
        .when(id_col < sum(sizes[:2]), "Medium")
        .otherwise("Low")
    )
    leads = spark.range(sum(sizes)).select(id_col.cast("string"), label.alias("label"))
    holdout_counts = dict(
        sampling.split_train_test(leads)
        .filter("split = 'test'")
        .groupBy("label")
        .count()
        .collect()
    )
    for priority, size in zip(rules.PRIORITIES, sizes):
        assert abs(holdout_counts.get(priority, 0) - size / 5) <= max(2, 0.005 * size)
        assert size > 1 or priority not in holdout_counts


@pytest.mark.parametrize("size", [0, 1, 6, 10, 15])
def test_small_table_is_split_without_stratification(spark, size):
    leads = spark.range(size).select(
        col("id").cast("string"),
        when(col("id") == 0, "High").otherwise("Low").alias("label"),
    )
    holdout_labels = [
        row.label
        for row in sampling.split_train_test(leads).collect()
        if row.split == "test"
    ]
    assert holdout_labels == ["Low"] * (math.ceil(size / 5) if size > 1 else 0)


def test_split_is_independent_of_row_order_and_features(spark, tables, cleaned):
    split = scoring.split_train_test(spark, tables)
    shuffled = sampling.split_train_test(
        labels.add_rule_labels(cleaned.repartition(5).sortWithinPartitions("city"))
    )
    assert_same_rows(split, shuffled.select(*split.columns).collect())
    for predicate in (
        col("days_since_funding") < 10,
        col("funding_amount_usd_mn") < 2,
        col("sector") < "G",
    ):
        test_fractions = (
            shuffled.groupBy(predicate.eqNullSafe(True))
            .agg(avg((col("split") == "test").cast("int")))
            .collect()
        )
        assert all(0.14 < fraction < 0.26 for _, fraction in test_fractions)


def test_trains_and_scores_all_leads(spark, tables, cleaned):
    scored = scoring.train_and_score_leads(spark, tables)
    passthrough_df = cleaned.drop("lead_score", "lead_priority")
    assert_same_rows(scored.select(*passthrough_df.columns), passthrough_df.collect())
    assert_scores_match_rule_labels(collect_dicts(scored), collect_rule_labels(cleaned))
    assert (
        scored.select(*FEATURE_INPUTS).distinct().count()
        == scored.select(*FEATURE_INPUTS, "p_high").distinct().count()
    )


def test_scoring_to_csv_preserves_edge_case_leads(
    spark, awkward_tables, as_on_a_cluster
):
    scored = scoring.train_and_score_leads(spark, awkward_tables)
    assert_same_rows(
        scored.drop("lead_score", "lead_priority", "p_high"),
        table_rows(awkward_tables, "cleaned_leads"),
    )


def test_scores_with_model_trained_on_stored_leads(spark, tables, cleaned):
    scored = collect_dicts(scoring.score_with_saved_model(spark, tables))
    assert_scores_match_rule_labels(scored, collect_rule_labels(cleaned))
    for row in scored:
        assert sum(row[name] for name in PROBABILITY_COLUMNS) == pytest.approx(1)
        assert row[f"p_{row['lead_priority'].lower()}"] == max(
            row[name] for name in PROBABILITY_COLUMNS
        )


def test_rescoring_uses_current_lead_age(spark, tables):
    stored = read_table(spark, tables, "stored_leads")
    aged = maintain.with_current_ages(stored, MAINTENANCE_DATE)
    result = scoring.rescore_aged_leads(spark, tables)
    assert_scores_match_rule_labels(collect_dicts(result), collect_rule_labels(aged))
    expected = aged.select(
        "id", "days_since_funding", "lead_score", "lead_priority"
    ).collect()
    assert_same_rows(
        result.select("id", "days_since_funding", "old_score", "old_priority"), expected
    )


def test_holdout_report_counts_match_test_split(spark, tables):
    report = {row.label: row for row in scoring.holdout_report(spark, tables).collect()}
    holdout_counts = Counter(
        row.label
        for row in scoring.split_train_test(spark, tables).collect()
        if row.split == "test"
    )
    assert {
        label: report[label].support for label in rules.PRIORITIES
    } == holdout_counts
    assert (
        report["macro avg"].predicted
        == report["weighted avg"].support
        == holdout_counts.total()
    )
    assert (
        report["High"].accuracy
        == report["macro avg"].correct / holdout_counts.total()
        >= 0.7
    )


def test_classification_report_matches_hand_computed_metrics(spark):
    predictions = spark.createDataFrame(
        [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")], "truth string, guess string"
    )
    expected = [
        ("a", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 0.5),
        ("b", 1, 0, 0, 0.0, 0.0, 0.0, 0.5),
        ("c", 0, 1, 0, 0.0, 0.0, 0.0, 0.5),
        ("macro avg", 4, 4, 2, 2 / 9, 2 / 9, 2 / 9, 0.5),
        ("weighted avg", 4, 4, 2, 0.5, 0.5, 0.5, 0.5),
    ]
    report = evaluation.classification_report(predictions, col("truth"), col("guess"))
    assert_same_rows(report, expected)
    assert (
        report.schema.simpleString()
        == evaluation.CLASSIFICATION_REPORT_SCHEMA.simpleString()
    )


def test_amount_and_age_rank_in_top_five_features(spark, tables, training):
    ranked = sorted(scoring.feature_importances(spark, tables).collect())
    assert [row.pos for row in ranked] == list(range(1, 11))
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert {"funding_amount_usd_mn", "days_since_funding"} <= {
        row.feature for row in ranked[:5]
    }
    assert sum(
        row.importance
        for row in training.scorer.feature_importances(spark, top=999).collect()
    ) == pytest.approx(1)


def test_bootstrap_counts_every_lead_with_duplicate_features(spark):
    inputs_by_label = {
        "High": (50.0, 1, "Fintech", "Series A"),
        "Medium": (5.0, 60, "Media", "Seed"),
        "Low": (0.1, 400, "", ""),
    }
    rows = [
        {"id": f"{label} {n}", **dict(zip(FEATURE_INPUTS, inputs_by_label[label]))}
        for label in inputs_by_label
        for n in range(1000)
    ]
    leads = make_df(spark, schemas.LEAD, rows)
    p_high = dict(
        train_model(leads)
        .scorer.score(leads)
        .select(labels.rule_label(), "p_high")
        .distinct()
        .collect()
    )
    assert p_high["High"] >= 0.95 and max(p_high["Medium"], p_high["Low"]) <= 0.05


def test_model_is_independent_of_partitioning(spark, cleaned, training):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        retrained = train_model(cleaned.repartition(7))
    assert (
        retrained.scorer.forest.getNumTrees,
        retrained.scorer.forest.getMaxDepth(),
    ) == (100, 5)
    assert_same_rows(
        retrained.scorer.score(cleaned), training.scorer.score(cleaned).collect()
    )


def test_saved_model_reproduces_scores_and_is_reused_for_small_batches(
    spark, cleaned, training, tmp_path
):
    models = VersionedFolder(spark, tmp_path)
    small_batch = make_leads_df(
        spark,
        9,
        sector="Never seen",
        funding_round="",
        funding_amount_usd_mn=float("inf"),
    )
    with pytest.raises(ModelError):
        score.train_or_reuse(small_batch, models)

    saved = score.save_model(training, models)
    assert (saved.read(REPORT).count(), saved.read(score.IMPORTANCES).count()) == (
        5,
        10,
    )
    leads = cleaned.unionByName(small_batch)
    assert_same_rows(
        score.train_or_reuse(small_batch, models).score(leads),
        training.scorer.score(leads).collect(),
    )


def test_scores_are_not_published_before_model_commit(spark, tmp_path):
    leads, models, output = make_leads_df(spark, 12), *(
        VersionedFolder(spark, tmp_path / name) for name in "ab"
    )
    with stop_before_commit(models):
        score.score_to_csv(leads, models, output)
    assert models.is_empty() and output.is_empty()

    initial_scores = score.read_scored(
        score.score_to_csv(leads, models, output)
    ).collect()
    assert_same_rows(
        score.read_scored(score.score_to_csv(leads, models, output, train=False)),
        initial_scores,
    )
    assert len(initial_scores) == 12 and len(list(models.history())) == 1


@pytest.mark.parametrize(
    "names",
    ["{", "7", '["sector_x"]', json.dumps(FeatureLayout(("x",), ()).names), None],
)
def test_loading_malformed_model_raises(spark, training, tmp_path, names):
    # These malformed feature lists are synthetic test data.
    training.scorer.forest.save(str(tmp_path / "forest"))
    if names:
        Path(tmp_path, "features.json").write_text(names)
    with pytest.raises(ModelError):
        LeadScorer.load(spark, str(tmp_path))


def test_missing_classes_have_zero_probability(spark):
    leads = make_leads_df(spark, 10)
    scorer = train_model(leads).scorer
    results = (
        scorer.score(leads)
        .select(*PROBABILITY_COLUMNS, "lead_priority", "lead_score")
        .distinct()
    )
    assert_same_rows(results, [(0.0, 0.0, 1.0, "Low", 0)])
    assert {row.importance for row in scorer.feature_importances(spark).collect()} == {
        0.0
    }


def test_reports_are_empty_with_too_few_leads(spark, tmp_path):
    write_parquet(
        tmp_path / "cleaned_leads.parquet",
        schemas.LEAD,
        [{"id": str(i)} for i in range(9)],
    )
    assert (
        scoring.holdout_report(spark, tmp_path).collect()
        == scoring.feature_importances(spark, tmp_path).collect()
        == []
    )


def test_feature_layout_supports_high_cardinality_categories(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    leads = make_df(
        spark,
        schemas.LEAD,
        [{"id": str(n), "funding_round": f"stage {n:05}"} for n in range(25_000)],
    )
    layout = FeatureLayout.fit(leads)
    original_collect = type(leads).collect

    def collect_at_most_one_row(df):
        assert len(rows := original_collect(df)) <= 1
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(leads), "collect", collect_at_most_one_row)
        dictionary = LevelDictionary.fit(leads, str(tmp_path / "names"))
        encoded = dictionary.encode(leads.filter("id = '24999'")).first().features
    assert [
        row.name for row in dictionary.names.orderBy("place").collect()
    ] == layout.names
    assert len(layout.names) == len(encoded) == 25_003
    assert {name: value for name, value in zip(layout.names, encoded) if value} == {
        "days_since_funding": 999,
        "sector_Other": 1,
        "round_stage 24999": 1,
    }
    assert len(layout.with_vectors(leads, "vector").first().vector.values) == 3


def test_feature_effects_match_brute_force_shapley_values(spark, training):
    baseline = dict(zip(FEATURE_INPUTS, BASELINE_LEAD))
    cases = [
        (25.0, 3, "Fintech", "Series A"),
        (None, 60, "SaaS", None),
        (2.0, 999, "unseen", "Seed"),
        (None,) * 4,
    ]
    leads = [
        {"id": str(i), **dict(zip(FEATURE_INPUTS, case))}
        for i, case in enumerate(cases * 2)
    ]
    feature_orders = list(permutations(FEATURE_INPUTS))
    coalition_rows = [
        baseline
        | {name: lead[name] for name in order[:prefix_len]}
        | {"id": repr((lead["id"], order, prefix_len))}
        for lead in leads
        for order in feature_orders
        for prefix_len in range(5)
    ]
    p_high = dict(
        training.scorer.score(make_df(spark, schemas.LEAD, coalition_rows))
        .select("id", "p_high")
        .collect()
    )

    def build_expected_row(lead_id):
        def compute_marginal_contribution(order, name):
            return (
                p_high[repr((lead_id, order, order.index(name) + 1))]
                - p_high[repr((lead_id, order, order.index(name)))]
            )

        lead_and_baseline_probs = [
            p_high[repr((lead_id, feature_orders[0], prefix_len))]
            for prefix_len in (4, 0)
        ]
        return (
            lead_id,
            *lead_and_baseline_probs,
            *[
                mean(
                    compute_marginal_contribution(order, name)
                    for order in feature_orders
                )
                for name in FEATURE_INPUTS
            ],
        )

    explanations = explain_scores(make_df(spark, schemas.LEAD, leads), training.scorer)
    assert_same_rows(explanations, [build_expected_row(lead["id"]) for lead in leads])


def test_features_with_rule_points_have_higher_mean_effects(spark, tables, cleaned):
    rows = collect_dicts(
        scoring.explain_lead_scores(spark, tables).join(
            labels.add_rule_labels(cleaned), "id"
        )
    )
    assert len(rows) == cleaned.count() and len({row["p_base"] for row in rows}) == 1
    assert all(
        abs(row["p_base"] + sum(map(row.get, EFFECT_COLUMNS)) - row["p_high"]) < 1e-12
        for row in rows
    )
    for effect_col, points_col in zip(
        EFFECT_COLUMNS, ("amount_points", "recency_points", "sector_points")
    ):
        assert mean(row[effect_col] for row in rows if row[points_col]) > mean(
            row[effect_col] for row in rows if not row[points_col]
        )


def test_daily_batch_is_scored_with_latest_model_as_of_batch_date(
    spark, tables, cleaned
):
    rule_labels = collect_rule_labels(cleaned)
    batches = defaultdict(list)
    for row in collect_dicts(scoring.retrain_per_batch(spark, tables)):
        batches[row["batch_date"]].append(row)
    assert sum(map(len, batches.values())) == len(rule_labels)
    for batch_date, rows in batches.items():
        assert {row["model_date"] for row in rows} == {
            max(d for d in batches if d <= batch_date and len(batches[d]) >= 10)
        }
        if len(rows) >= 200:
            assert_scores_match_rule_labels(
                rows, {row["id"]: rule_labels[row["id"]] for row in rows}
            )


def test_daily_retraining_resumes_after_crash(spark, tmp_path, monkeypatch):
    days = [1] * 3 + [2] * 12 + [3] * 2
    leads = make_df(
        spark,
        schemas.LEAD,
        [
            {"id": str(n), "scraped_at": datetime(2026, 4, day)}
            for n, day in enumerate(days)
        ],
    )

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LeadScorer, "score", simulate_crash)
        score.retrain_per_batch(leads, str(tmp_path))
    monkeypatch.setattr("dealsift.sources.versions.MAX_VERSIONS", 2)
    score.retrain_per_batch(leads, str(tmp_path))
    scores = score.retrain_per_batch(leads, str(tmp_path)).read()
    second_day = date(2026, 4, 2)
    expected = [
        (date(2026, 4, 1), None, None, 3),
        (second_day, second_day, "Low", 12),
        (date(2026, 4, 3), second_day, "Low", 2),
    ]
    assert_same_rows(
        scores.groupBy("batch_date", "model_date", "lead_priority").count(), expected
    )
    assert [path.parent.name for path in tmp_path.glob("models/*/*")] == ["2026-04-02"]


def test_wide_layout_trains_same_model_as_in_memory_layout(
    spark, any_tables, tmp_path, monkeypatch
):
    training_leads, scoring_leads = (
        read_table(spark, any_tables, name)
        for name in ("stored_leads", "cleaned_leads")
    )
    in_memory_scorer = train_model(training_leads).scorer
    monkeypatch.setattr(features, "LEVELS_IN_MEMORY", 3)
    train_model(training_leads).scorer.save(spark, str(tmp_path / "model"))
    wide_scorer = LeadScorer.load(spark, str(tmp_path / "model"))

    assert isinstance(in_memory_scorer.layout, FeatureLayout) and isinstance(
        wide_scorer.layout, WideLayout
    )
    assert [
        row.name
        for row in wide_scorer.layout.dictionary.names.orderBy("place").collect()
    ] == in_memory_scorer.layout.names
    assert (
        wide_scorer.forest.toDebugString.splitlines()[1:]
        == in_memory_scorer.forest.toDebugString.splitlines()[1:]
    )
    scored = wide_scorer.score(scoring_leads)
    expected = in_memory_scorer.score(scoring_leads)
    assert scored.columns == expected.columns and "hashpartitioning" not in plan_of(
        scored
    )
    assert_same_rows(scored, expected.collect())
    for top_n in (10, in_memory_scorer.layout.width):
        assert_same_rows(
            wide_scorer.feature_importances(spark, top_n),
            in_memory_scorer.feature_importances(spark, top_n).collect(),
        )


def test_wide_layout_supports_forest_without_splits(spark, monkeypatch):
    monkeypatch.setattr(features, "LEVELS_IN_MEMORY", 1)
    leads = make_leads_df(spark, 12)
    scorer = train_model(leads).scorer
    assert scorer.layout.used == ()
    assert_same_rows(
        scorer.score(leads).select("lead_priority", "lead_score"), [("Low", 0)] * 12
    )
    assert_same_rows(
        scorer.feature_importances(spark, 1), [(1, "days_since_funding", 0.0)]
    )
