"""Tests for the fitted models against NumPy reference implementations and holdout data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ordermason.functions.frames import create_literal_df
from ordermason.ml import churn_odds, drift, evaluation, segments, tuning
from ordermason.ml.churn_model import score, train
from ordermason.ml.evaluation import measure
from ordermason.ml.model_store import ModelStore
from ordermason.operators.labels import labelled_features
from ordermason.plans import scoring
from ordermason.plans.features import compute_features
from ordermason.queries import churn, live
from ordermason.session import materialize
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.order_events import LiveChurnScores
from tests.support import (
    NO_COALESCE_CONF,
    TODAY,
    collect_by_key,
    order_change,
    contractor,
    collect_sorted_rows,
    settings,
)

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)


def collect_matrix(df, *columns: str) -> np.ndarray:
    return np.array(df.select(*columns).collect(), dtype=float)


def log_standardize(values: np.ndarray) -> np.ndarray:
    log_values = np.log1p(values)
    return (log_values - log_values.mean(axis=0)) / log_values.std(axis=0, ddof=1)


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.fixture(scope="module")
def inputs(spark, folders) -> Inputs:
    return Inputs(spark, folders["typical"])


@pytest.fixture(scope="module")
def examples(inputs):
    return materialize(scoring.build_labelled_examples(inputs, [JANUARY, APRIL], TODAY))


@pytest.fixture(scope="module")
def trained(spark, inputs):
    """Return a warehouse with a model trained on January, and its holdout predictions for April."""
    warehouse = Warehouse.scratch(spark)
    return warehouse, scoring.train_and_test_model(
        warehouse, inputs, JANUARY, APRIL, TODAY
    )


def test_model_beats_baselines_on_holdout_snapshot(trained, examples):
    warehouse, predictions = trained
    holdout_df = (
        examples.filter(col("event_time") == APRIL)
        .drop("churned")
        .join(predictions, "record_id")
    )
    churned, predicted, recency = collect_matrix(
        holdout_df, *predictions.columns[1:], "days_since_last_order"
    ).T
    base_rate = collect_matrix(
        examples.filter(col("event_time") == JANUARY), "churned"
    ).mean()

    assert roc_auc(churned, predicted) >= roc_auc(churned, recency)
    assert np.mean((churned - predicted) ** 2) < np.mean((churned - base_rate) ** 2)
    metrics = ModelStore(warehouse).measures()
    assert metrics["roc_auc"] == pytest.approx(roc_auc(churned, predicted), abs=1e-3)
    assert metrics["brier_score"] == pytest.approx(np.mean((churned - predicted) ** 2))


def test_orders_after_test_date_do_not_affect_predictions(trained, inputs):
    past_orders = inputs.orders().filter(col("created_date") <= APRIL)
    past_examples = labelled_features(
        inputs.current_contractors(), past_orders, [JANUARY, APRIL], TODAY
    )
    model = train(materialize(past_examples.filter(col("event_time") == JANUARY)))
    scored_df = score(model, past_examples.filter(col("event_time") == APRIL))
    expected = collect_by_key(trained[1], "record_id", "churn_probability")
    assert collect_by_key(scored_df, "record_id", "churn_probability") == pytest.approx(
        expected
    )


def test_split_with_label_leakage_is_rejected(warehouse, inputs):
    with pytest.raises(ValueError, match="leak"):
        scoring.train_and_test_model(warehouse, inputs, date(2024, 1, 3), APRIL, TODAY)
    assert tuning.time_splits([JANUARY, date(2024, 2, 1), APRIL]) == [(JANUARY, APRIL)]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class_and_has_no_odds_ratios(
    examples, label
):
    single_class_df = examples.filter(col("churned") == label)
    predicted = (
        score(train(single_class_df), examples).select("churn_probability").distinct()
    )
    assert predicted.collect() == [(label,)]
    assert churn_odds.odds_ratios(single_class_df).isEmpty()


def test_calibration_accumulates_from_highest_risk_bin(spark):
    pairs = [(1.0, 1), (0.9, 0), (0.55, 1), (0.0, 0)]
    rows = [
        {"churn_probability": probability, "churned": churned}
        for probability, churned in pairs
    ]
    scored_df = create_literal_df(spark, rows, "churn_probability double, churned int")
    assert evaluation.compute_calibration(scored_df).collect() == [
        (0.9, 2, 1, 0.95, 0.5, 0.5, 0.5),
        (0.5, 1, 1, 0.55, 1.0, 0.75, 1.0),
        (0.0, 1, 0, 0.0, 0.0, 1.0, 1.0),
    ]


def test_drift_is_reported_only_for_shifted_feature(examples):
    baseline_df = examples.filter(col("event_time") == APRIL)
    shifted_df = baseline_df.withColumns(
        {"event_time": lit(TODAY), "spend_l90d": baseline_df.spend_l90d * 100}
    )
    report = drift.feature_drift(baseline_df.union(shifted_df), APRIL, TODAY).filter(
        "stability_index > 0"
    )
    assert collect_sorted_rows(report, "feature", "status") == [
        ("spend_l90d", "drifted")
    ]


def test_scoring_ranks_by_spend_at_risk_and_overwrites_same_date(trained, inputs):
    warehouse, _ = trained
    for _ in range(2):
        scores = scoring.score_contractors(warehouse, inputs, TODAY).collect()

    assert (
        warehouse.read("curated", "churn_scores").count()
        == inputs.current_contractors().count()
    )
    scores.sort(key=lambda row: (-row.spend_at_risk, row.record_id))
    assert [row.risk_rank for row in scores] == list(range(1, len(scores) + 1))
    inactive_scores = [
        row.churn_probability for row in scores if row.days_since_last_order > 90
    ]
    active_scores = [
        row.churn_probability for row in scores if row.days_since_last_order <= 30
    ]
    assert np.mean(inactive_scores) > np.mean(active_scores)


@pytest.mark.parametrize(
    "query",
    [churn.churn_model_train, churn.churn_batch_scoring, churn.churn_scoring_stream],
)
def test_null_features_and_unknown_categories_still_get_a_probability(
    spark, folders, query
):
    predicted = collect_matrix(query(spark, folders["awkward"]), "churn_probability")
    assert predicted.size and ((0 <= predicted) & (predicted <= 1)).all()


def test_model_with_empty_training_set_is_saved_and_predicts_50_percent(
    warehouse, deliver
):
    inputs = deliver(raw_contractors=[contractor(signed_up="2024-02-01")])
    predictions = scoring.train_and_test_model(warehouse, inputs, JANUARY, APRIL, TODAY)
    assert collect_sorted_rows(predictions) == [("C1", 1, 0.5)]
    assert collect_sorted_rows(
        scoring.score_contractors(warehouse, inputs, TODAY), "risk_rank"
    ) == [(1,)]


def test_roc_auc_is_exact_for_nearly_equal_probabilities(spark):
    scored_df = spark.range(300).selectExpr(
        "int(id * 7919 % 300 < id) AS churned",
        "0.5D + id DIV 2 * 1e-9 AS churn_probability",
    )
    with settings(spark, NO_COALESCE_CONF):
        auc = measure(scored_df)["roc_auc"]
    assert auc == pytest.approx(
        roc_auc(*collect_matrix(scored_df, *scored_df.columns).T), abs=1e-12
    )


def test_live_scores_match_batch_scores_before_and_after_events(spark, trained, inputs):
    warehouse, _ = trained
    model = ModelStore(warehouse).load()
    live_scores = LiveChurnScores(warehouse, inputs, TODAY).catch_up()
    for column, features in (
        ("initial_probability", compute_features(inputs, TODAY)),
        ("churn_probability", live.online_features_stream(spark, inputs.folder)),
    ):
        expected = collect_by_key(
            score(model, features), "record_id", "churn_probability"
        )
        assert collect_by_key(live_scores, "record_id", column) == expected


def test_live_scoring_pins_model_until_next_day(warehouse, deliver, examples):
    inputs = deliver(raw_contractors=[contractor()])
    store = ModelStore(warehouse)
    store.save(train(examples.filter("churned = 0")), {})
    LiveChurnScores(warehouse, inputs, TODAY).catch_up()
    store.save(train(examples.filter("churned = 1")), {})
    deliver(order_changes=[order_change(1, "2024-06-30")])

    for day, probability in ((TODAY, 0), (date(2024, 7, 1), 1)):
        scores = LiveChurnScores(warehouse, inputs, day).catch_up()
        assert collect_sorted_rows(scores, "orders_l30d", "churn_probability") == [
            (1, probability)
        ]


def test_tuning_selects_candidate_with_lowest_validation_log_loss(warehouse, inputs):
    dates = scoring.matured_snapshot_dates(TODAY, 3)
    trials = scoring.tune_model(warehouse, inputs, dates, TODAY).collect()

    assert len(trials) == 2 * len(tuning.default_candidates())
    assert all((row.tested_on - row.trained_through).days >= 90 for row in trials)
    assert all(row.roc_auc > 0.7 for row in trials)
    best_candidate = min(trials, key=lambda row: row.mean_log_loss).candidate
    assert {row.candidate for row in trials if row.is_best} == {best_candidate}
    assert ModelStore(warehouse).measures()["candidate"] == best_candidate


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_odds_ratios_match_numpy_newton_solution(spark, folders, tables):
    feature_names = churn_odds.EXPLANATORY_FEATURES
    examples = scoring.build_labelled_examples(
        Inputs(spark, folders[tables]), [APRIL], TODAY
    )
    values = collect_matrix(examples, *feature_names, "churned")
    x = np.c_[log_standardize(values[:, :-1]), np.ones(len(values))]
    y = values[:, -1]
    weights = np.zeros(7)
    ridge = np.diag([0.01] * 6 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + ridge, gradient)

    odds_ratios = collect_by_key(
        churn.churn_odds_ratios(spark, folders[tables]), "term", "odds_ratio"
    )
    assert odds_ratios == pytest.approx(
        dict(zip([*feature_names, "intercept"], np.exp(weights))), rel=1e-11
    )


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_rfm_segments_have_lower_inertia_than_spend_quintiles(spark, folders, tables):
    result = churn.rfm_segments(spark, folders[tables]).orderBy(
        "spend_lifetime", "record_id"
    )
    values = collect_matrix(result, *result.columns[1:])
    points = log_standardize(values[:, :3])
    labels = values[:, 3].astype(int) - 1
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (np.diff(centroids[:, 2]) > 0).all()
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    quintile_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in np.array_split(points, 5)
    )
    assert ((points - centroids[labels]) ** 2).sum() <= quintile_inertia


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_fewer_distinct_points_than_clusters_get_one_segment_each(spark, kinds):
    features = spark.range(4 * kinds).selectExpr(
        "id AS record_id",
        "5 AS days_since_last_order",
        "1 AS orders_lifetime",
        "id DIV 4 AS spend_lifetime",
    )
    actual = collect_sorted_rows(
        segments.rfm_segments(features), "spend_lifetime", "segment"
    )
    assert actual == [(spend, spend + 1) for spend in range(kinds) for _ in range(4)]
