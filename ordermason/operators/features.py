"""Point-in-time churn features built from each contractor's profile and order history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from ordermason.functions.numbers import coalesce_zero, percentage, rounded_ratio
from ordermason.operators.order_history import (
    compute_daily_metrics,
    build_history_snapshot,
    build_history_snapshots,
)

# Default recency, in days, for a contractor with no orders.
NO_ORDER_RECENCY = 999


def churn_features(
    contractors: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build one feature row per contractor (``record_id``) and snapshot date (``event_time``).

    ``contractors`` must have one row per id. Each snapshot uses only orders dated on or before it,
    which prevents data leakage. Recency uses orders of any status, whereas counts, spend and gaps
    use completed orders. N-day windows are inclusive at both ends.
    """
    match sorted(set(dates)):
        case []:
            raise ValueError("At least one snapshot date is needed.")
        case [snapshot]:
            return build_features_from_history(
                build_history_snapshot(
                    contractors, compute_daily_metrics(orders), snapshot
                )
            )
        case snapshots:
            return build_features_from_history(
                build_history_snapshots(contractors, orders, snapshots)
            )


def build_features_from_history(history: DataFrame) -> DataFrame:
    """Derive features for each snapshot row from :mod:`ordermason.operators.order_history`."""
    tenure = datediff("event_time", "created_date")
    recency = coalesce(datediff("event_time", "last_placed"), lit(NO_ORDER_RECENCY))
    order_count = col("orders_lifetime")
    spend = col("spend_lifetime")
    cancellation_rate = percentage(col("cancelled_lifetime"), col("placed_lifetime"), 2)
    gap_mean, gap_stddev = _gap_statistics()
    return history.select(
        col("contractor_id").alias("record_id"),
        "event_time",
        "plan_type",
        "plan_tier",
        "region",
        tenure.alias("days_on_platform"),
        floor(tenure / 30).cast("int").alias("months_on_platform"),
        recency.alias("days_since_last_order"),
        "orders_l30d",
        "orders_l60d",
        "orders_l90d",
        order_count,
        "spend_l30d",
        "spend_l90d",
        spend,
        try_divide(spend.cast("double"), order_count).alias("avg_order_value_lifetime"),
        col("cancelled_lifetime").alias("cancelled_orders_lifetime"),
        coalesce_zero(cancellation_rate).alias("cancellation_rate_pct"),
        _delta_vs_previous_30_days("orders").alias("order_count_mom_delta"),
        _delta_vs_previous_30_days("spend").alias("spend_mom_delta"),
        gap_mean.alias("avg_days_between_orders"),
        gap_stddev.alias("stddev_days_between_orders"),
        rounded_ratio(col("orders_l30d"), order_count, 4).alias("orders_l30d_share"),
        rounded_ratio(col("spend_l90d"), spend, 4)
        .cast("double")
        .alias("spend_l90d_share"),
    )


def _delta_vs_previous_30_days(metric: str) -> Column:
    last_30_days = col(f"{metric}_l30d")
    return last_30_days - (col(f"{metric}_l60d") - last_30_days)


def _gap_statistics() -> tuple[Column, Column]:
    """Return the mean and sample standard deviation of the days between orders.

    Both are derived from the sum and sum of squares of the gaps. Same-day orders have a gap of 0,
    so they increase the gap count without changing either sum.
    """
    n_gaps = (col("orders_lifetime") - 1).cast("double")
    gap_sum = datediff("last_bought", "first_bought").cast("double")
    variance = (n_gaps * col("squared_gap_lifetime") - gap_sum * gap_sum) / (
        n_gaps * (n_gaps - 1)
    )
    return when(n_gaps >= 1, gap_sum / n_gaps), when(n_gaps >= 2, sqrt(variance))
