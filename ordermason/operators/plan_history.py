"""Contractor plan history (SCD Type 2), and revenue attributed to the plan at order time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from ordermason.functions.dates import month_label
from ordermason.functions.frames import union_all
from ordermason.functions.numbers import total
from ordermason.operators.as_of import ranged_as_of_join
from ordermason.operators.keys import get_latest_per_key, join_skewed
from ordermason.operators.orders import filter_revenue_orders, aggregate_spend
from ordermason.operators.ranges import assign_range_partitions
from ordermason.operators.staging import plan_tier

# Identifies the part of a contractor's timeline in one range partition of the sorted plan states.
_RANGE_KEY = ["contractor_id", "_range"]


def plan_history(contractors: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each contractor's plan history as versioned, contiguous, non-overlapping periods.

    ``contractors`` must have one row per id and supplies the initial plan (a null ``valid_from``).
    ``updates`` are cleaned account updates; only those that change the plan start a new period.

    Updates per contractor are unbounded, so changes are detected within each range partition and
    then merged across ranges using one summary row per contractor and range.
    """
    states = assign_range_partitions(
        _build_plan_states(contractors, updates), ["contractor_id", "valid_from"]
    )
    runs = _find_changes_within_ranges(states)
    return (
        runs.join(_compute_range_boundaries(runs), _RANGE_KEY)
        .filter((col("run_no") > 1) | ~col("continues"))
        .withColumn("valid_to", coalesce("next_in_stretch", "next_after_stretch"))
        .select(
            "contractor_id",
            (col("version_offset") + col("run_no")).cast("int").alias("version"),
            "plan_type",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def _build_plan_states(contractors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one plan per contractor and timestamp; the feed row's null timestamp sorts first."""
    deduplicated_updates = get_latest_per_key(
        updates.select("contractor_id", "updated_at", "update_id", "plan_type"),
        ["contractor_id", "updated_at"],
        ["update_id"],
    ).select("contractor_id", "plan_type", col("updated_at").alias("valid_from"))
    return union_all(
        [deduplicated_updates, contractors.select("contractor_id", "plan_type")]
    )


def _find_changes_within_ranges(states: DataFrame) -> DataFrame:
    """Return the first state and every subsequent plan change per contractor and range."""
    range_window = Window.partitionBy(*_RANGE_KEY).orderBy("valid_from")
    # Wrap the plan in a struct to distinguish a null plan from a missing previous row.
    plan = struct("plan_type")
    return (
        states.withColumn("starts_run", ~lag(plan).over(range_window).eqNullSafe(plan))
        .filter("starts_run")
        .withColumn("run_no", row_number().over(range_window))
        .withColumn("next_in_stretch", lead("valid_from").over(range_window))
    )


def _compute_range_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the values needed to merge a contractor's periods across ranges.

    Each range gets a flag for whether it continues the previous period, its version offset and the
    start of the first period after it.
    """
    range_summaries = runs.groupBy(*_RANGE_KEY).agg(
        count("*").alias("runs"),
        min_by(struct("plan_type"), "run_no").alias("opening"),
        max_by(struct("plan_type"), "run_no").alias("closing"),
        F.min("valid_from").alias("first_run_from"),
        F.min("next_in_stretch").alias("second_run_from"),
    )
    contractor_window = Window.partitionBy("contractor_id").orderBy("_range")
    lookahead_window = (
        Window.partitionBy("contractor_id")
        .orderBy(desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    cumulative_periods = F.sum(col("runs") - is_continuation.cast("int")).over(
        contractor_window
    )
    first_period_start = when(is_continuation, col("second_run_from")).otherwise(
        col("first_run_from")
    )
    return range_summaries.withColumn(
        "continues", lag("closing").over(contractor_window).eqNullSafe(col("opening"))
    ).select(
        *_RANGE_KEY,
        is_continuation,
        (cumulative_periods - col("runs")).alias("version_offset"),
        F.min(first_period_start).over(lookahead_window).alias("next_after_stretch"),
    )


def plan_migrations(history: DataFrame) -> DataFrame:
    """Count the monthly migrations between each pair of plans in a :func:`plan_history`.

    A migration is an ``upgrade`` or a ``downgrade`` if both plans have a tier, otherwise ``other``.
    """
    previous_plans = history.filter(~col("is_current")).selectExpr(
        "contractor_id", "version + 1 AS version", "plan_type AS from_plan"
    )
    old_tier = expr(plan_tier("from_plan"))
    new_tier = expr(plan_tier("to_plan"))
    direction = (
        when(least(old_tier, new_tier) == 0, "other")
        .when(new_tier > old_tier, "upgrade")
        .otherwise("downgrade")
    )
    return (
        history.withColumnRenamed("plan_type", "to_plan")
        .join(previous_plans, ["contractor_id", "version"])
        .groupBy(month_label("valid_from").alias("month"), "from_plan", "to_plan")
        .agg(
            direction.alias("direction"),
            count("*").alias("move_count"),
            count_distinct("contractor_id").alias("contractor_count"),
        )
    )


def revenue_by_plan_at_order(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly orders, buyers and spend by the plan in effect at order time.

    ``history`` is the output of :func:`plan_history`. An order at the exact timestamp of a change is
    attributed to the new plan, and an order outside all periods gets a null plan.
    """
    periods = history.select("contractor_id", "plan_type", "valid_from")
    months_with_change = periods.select(
        "contractor_id",
        trunc(to_date("valid_from"), "month").alias("created_month"),
        lit(True).alias("has_change"),
    ).distinct()
    # Only months with a plan change need exact timestamps; others aggregate to one row per contractor.
    as_of_time = when(col("has_change"), col("created_at")).otherwise(
        col("created_month")
    )
    flagged_orders = join_skewed(
        filter_revenue_orders(orders),
        months_with_change,
        ["contractor_id", "created_month"],
    )
    sales = aggregate_spend(
        flagged_orders, "contractor_id", "created_month", as_of_time.alias("moment")
    )
    return (
        ranged_as_of_join(sales, periods, ["contractor_id"], "moment", "valid_from")
        .groupBy("created_month", "plan_type")
        .agg(
            F.sum("order_count").alias("order_count"),
            count_distinct("contractor_id").alias("contractor_count"),
            total("spend").alias("spend"),
        )
    )
