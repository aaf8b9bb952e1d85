"""Contractor purchase activity, lapsed contractors and activity status transitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_arrays,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from ordermason.domain import (
    ACTIVE_DAYS,
    ACTIVITY_STATUSES,
    CHURN_DAYS,
    CHURN_RISK_DAYS,
)
from ordermason.functions.dates import days_until, month_ends, month_start
from ordermason.functions.numbers import coalesce_zero
from ordermason.operators.keys import (
    join_skewed,
    measure_at_dates,
    sort_with_salted_ties,
)
from ordermason.operators.marts import activity_status
from ordermason.operators.orders import (
    is_in_date_window,
    filter_revenue_orders,
    aggregate_spend,
)


def monthly_activity(orders: DataFrame) -> DataFrame:
    """Return each contractor's months with purchases, flagging whether the prior month had any."""
    month = col("created_month")
    prev_active_month = lag(month).over(
        Window.partitionBy("contractor_id").orderBy(month)
    )
    return aggregate_spend(
        filter_revenue_orders(orders), "contractor_id", month
    ).select(
        "contractor_id",
        month.alias("activity_month"),
        col("order_count").alias("orders_in_month"),
        "spend",
        prev_active_month.eqNullSafe(add_months(month, -1)).alias(
            "active_previous_month"
        ),
    )


def lapsed_contractors(
    orders: DataFrame, contractors: DataFrame, as_of: date, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return contractors that purchased last calendar month but not in the last ``days`` days.

    The result is a call list, sorted by days since the last order in descending order. Contractors
    with a future-dated purchase are excluded.
    """
    last_month = month_start(as_of, -1)
    days_inactive = days_until(as_of, "last_order_date")
    lapsed = (
        filter_revenue_orders(orders)
        .filter(col("created_month") >= last_month)
        .groupBy("contractor_id")
        .agg(
            F.min("created_month").alias("since"),
            F.max("created_date").alias("last_order_date"),
        )
        .filter((col("since") == last_month) & (days_inactive >= days))
    )
    profiles = contractors.select(
        "contractor_id", "contractor_name", "region", "plan_type"
    )
    call_list = join_skewed(profiles, lapsed, ["contractor_id"], "inner").select(
        *profiles.columns,
        "last_order_date",
        days_inactive.alias("days_since_last_order"),
        activity_status(days_inactive).alias("activity_status"),
        lit(f"lapsed_last_{days}d").alias("flag"),
    )
    return sort_with_salted_ties(call_list, desc("days_since_last_order"))


def status_transitions(
    orders: DataFrame, contractors: DataFrame, as_of: date, months: int = 5
) -> DataFrame:
    """Count contractors by month end, plan and activity status transition.

    ``contractors`` must have one row per id. The report covers the last ``months`` complete months.
    """

    def days_inactive(day: date) -> Column:
        order_date = col("created_date")
        return days_until(day, F.max(when(order_date <= day, order_date)))

    snapshots = measure_at_dates(
        contractors.select("contractor_id", "plan_type"),
        filter_revenue_orders(orders),
        month_ends(as_of, months),
        idle_before=lambda day: days_inactive(month_start(day) - timedelta(days=1)),
        idle_after=days_inactive,
    )
    return snapshots.groupBy(
        col("snapshot_date").alias("month_end"),
        "plan_type",
        activity_status(col("idle_before")).alias("from_status"),
        activity_status(col("idle_after")).alias("to_status"),
    ).agg(count("*").alias("contractor_count"))


def status_forecast(transitions: DataFrame, months: int = 12) -> DataFrame:
    """Forecast the expected contractor count per plan and status for each month ahead.

    Uses a Markov chain. Monthly transition probabilities come from the pooled
    :func:`status_transitions`, and initial counts come from their latest month. A status never
    observed as a ``from_status`` is treated as an absorbing state.
    """
    is_latest = col("month_end") == F.max("month_end").over(
        Window.partitionBy("plan_type")
    )

    def sum_counts(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("contractor_count")))).cast(
            "double"
        )

    def prob(source: str, target: str) -> Column:
        is_source = col("from_status") == source
        is_target = col("to_status") == target
        observed_rate = try_divide(
            sum_counts(is_source & is_target), sum_counts(is_source)
        )
        return coalesce(observed_rate, lit(float(source == target)))

    initial = [
        sum_counts(col("is_latest") & (col("to_status") == s))
        for s in ACTIVITY_STATUSES
    ]
    matrix = [
        array(*[prob(s, t) for s in ACTIVITY_STATUSES]) for t in ACTIVITY_STATUSES
    ]
    chains = (
        transitions.withColumn("is_latest", is_latest)
        .groupBy("plan_type")
        .agg(array(*initial).alias("today"), array(*matrix).alias("inflows"))
    )
    expected_counts = aggregate(
        sequence(lit(1), "months_ahead"),
        "today",
        lambda counts, _: transform("inflows", lambda probs: _dot(counts, probs)),
    )
    counts_by_status = map_from_arrays(lit(list(ACTIVITY_STATUSES)), expected_counts)
    return chains.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(months)))
    ).select(
        "plan_type",
        "months_ahead",
        explode(counts_by_status).alias("activity_status", "expected_contractors"),
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def churn_flag_backtest(
    orders: DataFrame, contractors: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Backtest the churn-risk flag per date and plan, as a baseline for churn models.

    ``contractors`` must have one row per id. Each contractor is included from its sign-up date.
    """
    snapshots = measure_at_dates(
        contractors.select("contractor_id", "plan_type", "created_date"),
        filter_revenue_orders(orders),
        dates,
        bought_before=lambda day: bool_or(is_in_date_window(day, -CHURN_RISK_DAYS, 0)),
        bought_after=lambda day: bool_or(is_in_date_window(day, 1, CHURN_DAYS)),
    ).filter(col("created_date") <= col("snapshot_date"))
    flagged = ~col("bought_before").eqNullSafe(True)
    churned = ~col("bought_after").eqNullSafe(True)
    true_positives = count_if(flagged & churned)
    return snapshots.groupBy("snapshot_date", "plan_type").agg(
        true_positives.alias("true_positives"),
        count_if(flagged & ~churned).alias("false_positives"),
        count_if(~flagged & churned).alias("false_negatives"),
        count_if(~flagged & ~churned).alias("true_negatives"),
        try_divide(true_positives, count_if(flagged)).alias("flag_precision"),
        try_divide(true_positives, count_if(churned)).alias("flag_recall"),
    )
