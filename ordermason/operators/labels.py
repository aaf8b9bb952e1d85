"""Churn labels, and training sets that join them to point-in-time features.

A contractor has churned after a date if no completed order follows within the horizon. The label is
null if the horizon extends past the last observed date and no such order has been seen yet.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    datediff,
    when,
)

from ordermason.domain import CHURN_DAYS
from ordermason.functions.dates import days_until
from ordermason.functions.frames import union_all
from ordermason.operators.as_of import as_of_join
from ordermason.operators.features import churn_features
from ordermason.operators.keys import get_latest_per_key, join_skewed, measure_at_dates
from ordermason.operators.orders import is_in_date_window, filter_revenue_orders

_REQUEST_KEY = ["record_id", "label_date"]


def churn_labels(
    contractors: DataFrame,
    orders: DataFrame,
    dates: Sequence[date],
    observed_through: date,
    horizon: int = CHURN_DAYS,
) -> DataFrame:
    """Compute ``churned`` (1, 0 or null) for each contractor id and snapshot date."""
    snapshots = measure_at_dates(
        contractors.select("contractor_id").distinct(),
        filter_revenue_orders(orders).filter(
            col("created_date").between(min(dates), observed_through)
        ),
        dates,
        came_back=lambda snapshot_date: bool_or(
            is_in_date_window(snapshot_date, 1, horizon)
        ),
    )
    return snapshots.select(
        col("contractor_id").alias("record_id"),
        "snapshot_date",
        _churn_label(col("came_back"), "snapshot_date", observed_through, horizon),
    )


def labelled_features(
    contractors: DataFrame,
    orders: DataFrame,
    dates: Sequence[date],
    observed_through: date,
) -> DataFrame:
    """Join features to labels for the contractors signed up by each snapshot date.

    Only snapshots whose churn horizon has been fully observed are included.
    """
    labels = churn_labels(
        contractors, orders, dates, observed_through
    ).withColumnRenamed("snapshot_date", "event_time")
    horizon_elapsed = days_until(observed_through, "event_time") >= CHURN_DAYS
    return (
        churn_features(contractors, orders, dates)
        .filter((col("days_on_platform") >= 0) & horizon_elapsed)
        .join(labels, ["record_id", "event_time"])
    )


def write_order() -> list[Column]:
    """Return write-order sort keys: imported rows by ``write_id``, then appended rows (null id)."""
    return [col("write_id").isNull(), col("write_id")]


def point_in_time_join(request_keys: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct ``record_id`` and ``label_date`` to its latest features as of that date.

    Multiple writes for the same day are deduplicated, keeping the last by :func:`write_order`.
    """
    daily_features = get_latest_per_key(
        history, ["record_id", "event_time"], write_order()
    )
    return as_of_join(
        request_keys, daily_features, ["record_id"], at="label_date", since="event_time"
    )


def training_set(
    requests: DataFrame,
    history: DataFrame,
    orders: DataFrame,
    observed_through: date,
    horizon: int = CHURN_DAYS,
) -> DataFrame:
    """Join each request to its churn label and the stored features as of its label date.

    Ids are matched without normalisation. Requests with a null id or date are kept, with null
    features and label. Request keys are deduplicated first, so a contractor's timeline has at most
    two rows per day.
    """
    request_keys = requests.select(*_REQUEST_KEY).dropna().distinct()
    is_retained = datediff("next_purchase", "label_date") <= horizon
    # Compute labels before joining features, so the large sort of purchase dates uses narrow rows.
    labels = _with_next_purchase(request_keys, orders, observed_through).select(
        *_REQUEST_KEY,
        _churn_label(is_retained, "label_date", observed_through, horizon)
    )
    feature_cols = history.drop("record_id", "write_id", "event_time").columns
    return join_skewed(
        requests, point_in_time_join(labels, history), _REQUEST_KEY
    ).select(*requests.columns, "write_id", "event_time", *feature_cols, "churned")


def _with_next_purchase(
    request_keys: DataFrame, orders: DataFrame, observed_through: date
) -> DataFrame:
    """Add the first date after ``label_date`` on which the contractor completed an order."""
    purchase_dates = (
        filter_revenue_orders(orders)
        .filter(col("created_date") <= observed_through)
        .select(
            col("contractor_id").alias("record_id"),
            col("created_date").alias("bought_on"),
        )
        .distinct()
    )
    # Sort by date descending. Requests sort first on ties, so the frame excludes same-day purchases.
    lookahead_window = (
        Window.partitionBy("record_id")
        .orderBy(
            coalesce("label_date", "bought_on").desc(), asc_nulls_first("bought_on")
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([request_keys, purchase_dates])
        .withColumn("next_purchase", F.min("bought_on").over(lookahead_window))
        .filter(col("bought_on").isNull())
    )


def _churn_label(
    is_retained: Column, date_col: str, observed_through: date, horizon: int
) -> Column:
    horizon_elapsed = days_until(observed_through, date_col) >= horizon
    return when(is_retained, 0).when(horizon_elapsed, 1).alias("churned")
