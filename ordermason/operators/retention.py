"""Cohort retention and repeat order metrics, based on each contractor's first completed order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    months_between,
    product,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from ordermason.functions.dates import days_until
from ordermason.functions.numbers import percentage, total
from ordermason.operators.orders import filter_revenue_orders, aggregate_spend

RETENTION_DAYS = (30, 60, 90)


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Return each buyer's first order date, cohort month and days until its first repeat order.

    A second order on the first day does not count as a repeat. All three columns are null for a
    contractor whose completed orders all have a null date.
    """
    order_dates = (
        orders.filter("is_completed").select("contractor_id", "created_date").distinct()
    )
    contractor_window = Window.partitionBy("contractor_id").orderBy(
        asc_nulls_last("created_date")
    )
    first_date = F.min("created_date")
    second_date = F.max("created_date")
    return (
        order_dates.withColumn("position", row_number().over(contractor_window))
        .filter(col("position") <= 2)
        .groupBy("contractor_id")
        .agg(
            first_date.alias("first_order_date"),
            trunc(first_date, "month").alias("cohort_month"),
            when(second_date > first_date, datediff(second_date, first_date)).alias(
                "days_to_repeat"
            ),
        )
    )


def retention_flags(
    orders: DataFrame, contractors: DataFrame, horizons: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return one row per buyer and plan, with a 0/1 flag for a repeat order within each horizon."""
    contractor_plans = contractors.select("contractor_id", "plan_type").distinct()
    flags = {
        f"retained_{days}d": when(col("days_to_repeat") <= days, 1).otherwise(0)
        for days in horizons
    }
    return contractor_plans.join(
        first_order_cohorts(orders), "contractor_id"
    ).withColumns(flags)


def retention_by_plan(
    orders: DataFrame, contractors: DataFrame, horizons: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return the percentage of buyers per plan that ordered again within each horizon.

    Recent buyers are included even if their horizon has not elapsed; :func:`repeat_order_curve`
    corrects for this censoring.
    """
    rates = [
        percentage(F.sum(f"retained_{days}d"), count("*")).alias(
            f"retention_{days}d_pct"
        )
        for days in horizons
    ]
    return (
        retention_flags(orders, contractors, horizons)
        .groupBy("plan_type")
        .agg(count("*").alias("cohort_size"), *rates)
        .orderBy(asc_nulls_last("plan_type"))
    )


def cohort_retention_matrix(orders: DataFrame) -> DataFrame:
    """Return active contractors, retention and spend by cohort and months since first order."""
    cohort_month = F.min("created_month").over(Window.partitionBy("contractor_id"))
    months_since = months_between("created_month", "cohort_month").cast("int")
    # Every cohort member is active in the first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_contractors").over(Window.partitionBy("cohort_month"))
    return (
        aggregate_spend(filter_revenue_orders(orders), "contractor_id", "created_month")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "created_month")
        .agg(count("*").alias("active_contractors"), total("spend").alias("spend"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "cohort_size",
            "active_contractors",
            percentage(col("active_contractors"), col("cohort_size")).alias(
                "retention_pct"
            ),
            "spend",
        )
    )


def repeat_order_curve(
    orders: DataFrame, contractors: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Return the Kaplan-Meier cumulative reorder probability by plan and days since first order.

    ``contractors`` must have one row per id. Contractors with no repeat order by ``as_of`` are
    right-censored: they are at risk only on the days for which they were observed.
    """
    observed_orders = filter_revenue_orders(orders).filter(col("created_date") <= as_of)
    duration = coalesce("days_to_repeat", days_until(as_of, "first_order_date"))
    outcomes = (
        first_order_cohorts(observed_orders)
        .join(contractors, "contractor_id")
        .groupBy("plan_type", least(duration, lit(horizon_days + 1)).alias("duration"))
        .agg(count("*").alias("members"), count("days_to_repeat").alias("repeated"))
    )
    days_remaining = col("duration") - col("day_no")
    daily_survival = coalesce(1 - try_divide("repeats", "waiting"), lit(1.0))
    cumulative_window = Window.partitionBy("plan_type").orderBy("day_no")
    return (
        outcomes.withColumn("day_no", explode(sequence(lit(1), lit(horizon_days))))
        .groupBy("plan_type", "day_no")
        .agg(
            F.sum(when(days_remaining >= 0, col("members")).otherwise(0)).alias(
                "waiting"
            ),
            F.sum(when(days_remaining == 0, col("repeated")).otherwise(0)).alias(
                "repeats"
            ),
        )
        .withColumn("retention", 1 - product(daily_survival).over(cumulative_window))
    )
