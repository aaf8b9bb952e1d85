"""Queries for churn prediction and analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermason.functions.dates import month_start
from ordermason.ml import churn_odds, drift, evaluation, segments
from ordermason.operators import activity
from ordermason.plans import scoring
from ordermason.plans.features import compute_features
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.order_events import LiveChurnScores


def churn_flag_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backtest the 60-day churn flag per plan on the last four month starts with mature labels."""
    inputs, (latest_date,) = Inputs(spark, data_dir), scoring.matured_snapshot_dates(
        as_of, 1
    )
    dates = [month_start(latest_date, offset) for offset in range(-3, 1)]
    return activity.churn_flag_backtest(
        inputs.orders(), inputs.current_contractors(), dates
    )


def churn_odds_ratios(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate churn odds ratios for recency, frequency, spend, cancellations, plan and tenure."""
    dates = scoring.matured_snapshot_dates(as_of, 1)
    return churn_odds.odds_ratios(
        scoring.build_labelled_examples(Inputs(spark, data_dir), dates, as_of)
    )


def churn_model_train(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Train on one snapshot and return probabilities and true labels for one a quarter later."""
    inputs, (train_date, test_date) = Inputs(
        spark, data_dir
    ), scoring.matured_snapshot_dates(as_of, 2)
    return scoring.train_and_test_model(
        Warehouse.scratch(spark), inputs, train_date, test_date, as_of
    )


def churn_calibration(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return observed churn and the share of total churn captured per predicted risk bin."""
    return evaluation.compute_calibration(churn_model_train(spark, data_dir, as_of))


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure the drift of each model feature between the training snapshot and ``as_of``."""
    inputs, (train_date,) = Inputs(spark, data_dir), scoring.matured_snapshot_dates(
        as_of, 1
    )
    return drift.feature_drift(
        compute_features(inputs, train_date, as_of), train_date, as_of
    )


def churn_model_tuning(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return candidate model metrics on three consecutive time-based splits, flagging the best."""
    inputs = Inputs(spark, data_dir)
    dates = scoring.matured_snapshot_dates(as_of, 4)
    return scoring.tune_model(Warehouse.scratch(spark), inputs, dates, as_of)


def churn_batch_scoring(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score all contractors with a saved model and rank them by spend at risk."""
    inputs = Inputs(spark, data_dir)
    return scoring.score_contractors(
        _warehouse_with_model(inputs, as_of), inputs, as_of
    )


def churn_scoring_stream(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each contractor's churn score before and after processing the order event stream."""
    inputs = Inputs(spark, data_dir)
    return LiveChurnScores(
        _warehouse_with_model(inputs, as_of), inputs, as_of
    ).catch_up()


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster contractors with purchases into five segments by recency, frequency and spend."""
    return segments.rfm_segments(compute_features(Inputs(spark, data_dir), as_of))


def _warehouse_with_model(inputs: Inputs, as_of: date) -> Warehouse:
    warehouse, (train_date,) = Warehouse.scratch(
        inputs.spark
    ), scoring.matured_snapshot_dates(as_of, 1)
    scoring.train_model(warehouse, inputs, train_date, as_of)
    return warehouse
