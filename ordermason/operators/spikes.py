"""Detect spikes in contractor order volume.

All non-cancelled orders with a date are counted. Threshold comparisons use integer multiplication
instead of division, so rounding errors cannot flag a count that is exactly at the threshold.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from ordermason.functions.dates import month_start, week_start, weekly_dates
from ordermason.operators.keys import measure_at_dates
from ordermason.operators.orders import is_in_date_window

SPIKE_FACTOR = 3
# Weekly check: the number of weeks averaged for the baseline, and the minimum eligible baseline.
BASELINE_WEEKS = 12
MIN_WEEKLY_BASELINE = 2


def monthly_volume_spikes(
    orders: DataFrame,
    as_of: date,
    factor: int = SPIKE_FACTOR,
    baseline_months: int = 3,
    min_prior_orders: int = 2,
) -> DataFrame:
    """Return contractors whose order count in the ``as_of`` month exceeds ``factor`` x baseline.

    The baseline is the mean of the previous ``baseline_months`` months that had orders. Contractors
    with fewer than ``min_prior_orders`` earlier orders are excluded for insufficient history.
    """
    month = month_start(as_of)
    contractor_window = Window.partitionBy("contractor_id").orderBy("created_month")
    baseline_window = contractor_window.rowsBetween(-baseline_months, -1)
    history_window = contractor_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        orders.filter(~col("is_cancelled") & (col("created_month") <= month))
        .groupBy("contractor_id", "created_month")
        .agg(count("*").alias("month_orders"))
        .withColumns(
            {
                "recent_orders": F.sum("month_orders").over(baseline_window),
                "recent_months": count("*").over(baseline_window),
                "earlier_orders": F.sum("month_orders").over(history_window),
            }
        )
        .filter(
            (col("created_month") == month)
            & (col("earlier_orders") >= min_prior_orders)
        )
        .filter(
            col("month_orders") * col("recent_months") > col("recent_orders") * factor
        )
        .select(
            "contractor_id",
            "month_orders",
            try_divide("recent_orders", "recent_months").alias("baseline"),
        )
    )


def weekly_volume_spikes(
    orders: DataFrame, as_of: date, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return contractors whose order count in the ``as_of`` week exceeds ``factor`` x baseline.

    Weeks run from Monday to Sunday, and empty weeks count as zero in the baseline.
    """
    monday = week_start(as_of)
    baseline = col("earlier_orders") / BASELINE_WEEKS
    return (
        _filter_orders_for_weeks(orders, monday, weeks=1)
        .groupBy("contractor_id")
        .agg(
            _count_week_orders(monday).alias("week_orders"),
            _count_baseline_orders(monday).alias("earlier_orders"),
        )
        .filter(_is_eligible() & _is_spike(lit(factor)))
        .select(
            "contractor_id",
            "week_orders",
            baseline.alias("baseline"),
            (col("week_orders") / baseline).alias("spike_ratio"),
        )
    )


def spike_factor_backtest(
    orders: DataFrame,
    contractors: DataFrame,
    as_of: date,
    weeks: int = 26,
    factors: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Measure how often the weekly spike warning would have fired by region, plan and factor.

    ``contractors`` must have one row per id. The backtest covers the last ``weeks`` weeks up to
    ``as_of``.
    """
    week_starts = weekly_dates(week_start(as_of), weeks)
    eligible_weeks = measure_at_dates(
        contractors.select("contractor_id", "region", "plan_type"),
        _filter_orders_for_weeks(orders, week_starts[0], weeks),
        week_starts,
        week_orders=_count_week_orders,
        earlier_orders=_count_baseline_orders,
    ).filter(_is_eligible())
    is_flagged = _is_spike(col("factor"))
    return (
        eligible_weeks.withColumn("factor", explode(lit(list(factors))))
        .groupBy("region", "plan_type", "factor")
        .agg(
            count("*").alias("eligible_weeks"),
            count_if(is_flagged).alias("flagged_weeks"),
            count_distinct(when(is_flagged, col("contractor_id"))).alias(
                "flagged_contractors"
            ),
        )
        .withColumn("flag_rate", col("flagged_weeks") / col("eligible_weeks"))
    )


def _filter_orders_for_weeks(
    orders: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    in_date_range = is_in_date_window(first_monday, -7 * BASELINE_WEEKS, 7 * weeks - 1)
    return orders.filter(~col("is_cancelled") & in_date_range)


def _count_week_orders(monday: date) -> Column:
    return count_if(is_in_date_window(monday, 0, 6))


def _count_baseline_orders(monday: date) -> Column:
    return count_if(is_in_date_window(monday, -7 * BASELINE_WEEKS, -1))


def _is_eligible() -> Column:
    return col("earlier_orders") >= MIN_WEEKLY_BASELINE * BASELINE_WEEKS


def _is_spike(factor: Column) -> Column:
    return col("week_orders") * BASELINE_WEEKS > col("earlier_orders") * factor
