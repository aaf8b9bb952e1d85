"""Queries for churn features, labels and the feature store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermason.functions.dates import month_ends, weekly_dates
from ordermason.operators import labels
from ordermason.plans import features
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse

_BACKFILL_WEEKS = 26
_SNAPSHOT_MONTHS = 6


def churn_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute profile, recency, frequency, spend, trend and regularity features per contractor."""
    return features.store_features(
        Warehouse.scratch(spark), Inputs(spark, data_dir), as_of
    )


def churn_features_backfill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill point-in-time features for 26 weekly snapshots."""
    dates = weekly_dates(as_of, _BACKFILL_WEEKS)
    return features.backfill_features(
        Warehouse.scratch(spark), Inputs(spark, data_dir), dates
    )


def churn_labels(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Label churn (no completed order in the next 90 days) for the weekly backfill snapshots."""
    inputs = Inputs(spark, data_dir)
    dates = weekly_dates(as_of, _BACKFILL_WEEKS)
    return labels.churn_labels(inputs.contractors(as_of), inputs.orders(), dates, as_of)


def churn_training_set(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return point-in-time features and the label for each requested contractor and date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return features.store_history_training_set(warehouse, inputs, as_of)


def feature_store_daily_append(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the offline store after the last three daily runs and a rerun of the previous day."""
    inputs = Inputs(spark, data_dir)
    store = features.FeatureStore(Warehouse.scratch(spark))
    for days_ago in (2, 1, 0, 1):
        store.append(
            features.compute_features(inputs, as_of - timedelta(days=days_ago))
        )
    return store.read()


def feature_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from each contractor's latest row in the feature history."""
    history = Inputs(spark, data_dir).table("feature_history")
    return features.publish_latest_features(Warehouse.scratch(spark), history)


def feature_store_evolve(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Import the legacy feature history, then append a snapshot with the current, wider schema."""
    inputs = Inputs(spark, data_dir)
    store = features.FeatureStore(Warehouse.scratch(spark))
    store.import_history(inputs.table("feature_history"))
    store.append(features.compute_features(inputs, as_of))
    return store.read()


def feature_store_cycle(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the requested training set from the legacy history and six month-end snapshots."""
    inputs = Inputs(spark, data_dir).with_orders_cleaned()
    warehouse = Warehouse.scratch(spark)
    features.FeatureStore(warehouse).import_history(inputs.table("feature_history"))
    for snapshot_date in month_ends(as_of, _SNAPSHOT_MONTHS):
        features.add_snapshot(warehouse, inputs, snapshot_date)
    return features.store_training_set(warehouse, inputs, as_of)
