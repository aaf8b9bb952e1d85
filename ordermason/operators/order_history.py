"""Point-in-time snapshots of each contractor's order history.

Both snapshot builders take one row per contractor and return one row per contractor and
``event_time``, with these columns:

* ``placed_lifetime`` and ``last_placed``, over orders of any status, and ``cancelled_lifetime``;
* over completed orders: ``orders_lifetime``, ``spend_lifetime``, their per-window equivalents,
  ``first_bought``, ``last_bought``, and ``squared_gap_lifetime``, the sum of squares of the days
  between consecutive orders.

Counts and sums are 0 without orders. N-day windows are inclusive at both ends. Orders are
pre-aggregated before the shuffle by contractor, so the data that a task receives per contractor is
bounded by the number of calendar days.
"""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    when,
    zip_with,
)

from ordermason.functions.frames import union_all
from ordermason.functions.numbers import MONEY_TOTAL, coalesce_zero, total
from ordermason.operators.keys import estimate_input_bytes, estimate_shuffle_partitions

WINDOW_DAYS = (30, 60, 90)

DAY_KEY = ("contractor_id", "day")
DAY_COUNTS = ("placed", "cancelled", "orders")

_LIFETIME_SUM_COLUMNS = (*DAY_COUNTS, "spend", "squared_gap")


def compute_daily_metrics(orders: DataFrame) -> DataFrame:
    """Return each order's contribution to its contractor's daily ``DAY_COUNTS`` and ``spend``."""
    return orders.selectExpr(
        "contractor_id",
        "created_date AS day",
        "1 AS placed",
        "int(is_cancelled) AS cancelled",
        "int(is_completed) AS orders",
        "if(is_completed, total_amount, NULL) AS spend",
    )


def build_history_snapshot(
    contractors: DataFrame, daily_metrics: DataFrame, snapshot: date
) -> DataFrame:
    """Build the order history for one snapshot date in a single aggregation.

    ``daily_metrics`` is the output of :func:`compute_daily_metrics`, optionally pre-aggregated.
    """
    purchase_date = when(col("orders") > 0, col("day"))
    sums = {
        **{f"{name}_lifetime": F.sum(name) for name in DAY_COUNTS},
        "spend_lifetime": total("spend"),
        # The set has at most one entry per calendar day, regardless of order volume.
        "squared_gap_lifetime": _sum_squared_gaps(
            sort_array(collect_set(purchase_date))
        ),
    }
    for days in WINDOW_DAYS:
        in_window = f"day >= date_sub(DATE '{snapshot}', {days})"
        sums[f"orders_l{days}d"] = _sum_where("orders", in_window)
        sums[f"spend_l{days}d"] = _sum_where("spend", in_window).cast(MONEY_TOTAL)
    history = (
        daily_metrics.filter(col("day") <= snapshot)
        .groupBy("contractor_id")
        .agg(
            *[metric.alias(name) for name, metric in sums.items()],
            F.max("day").alias("last_placed"),
            F.min(purchase_date).alias("first_bought"),
            F.max(purchase_date).alias("last_bought"),
        )
    )
    return (
        contractors.join(history, "contractor_id", "left")
        .fillna(0, list(sums))
        .withColumn("event_time", lit(snapshot))
    )


def build_history_snapshots(
    contractors: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build the order history for several ascending snapshot dates in one pass over the orders.

    Each metric is a running total across snapshots. A day's totals are added at the first snapshot
    on or after that day, and subtracted from a window at the first snapshot where they have expired.
    Each daily row is therefore processed at most four times, regardless of the backfill length.
    """
    day = col("day")
    boundaries = {"added_at": _first_snapshot_on_or_after(day, dates)}
    deltas = {
        name: _sum_where(name, "event_time = added_at")
        for name in _LIFETIME_SUM_COLUMNS
    }
    totals = {
        f"{name}_lifetime": _running_total(name) for name in _LIFETIME_SUM_COLUMNS
    }
    for days in WINDOW_DAYS:
        boundaries[f"left_{days}d_at"] = _first_snapshot_on_or_after(
            date_add(day, days + 1), dates
        )
        for name in ("orders", "spend"):
            expired_col = f"{name}_expired_{days}d"
            deltas[expired_col] = _sum_where(name, f"event_time = left_{days}d_at")
            totals[f"{name}_l{days}d"] = totals[f"{name}_lifetime"] - _running_total(
                expired_col
            )

    boundary_dates = array_distinct(array(*boundaries))
    snapshots = when(day.isNotNull(), boundary_dates).otherwise(lit(list(dates)))
    history = (
        _daily_order_totals(contractors, orders, dates)
        .withColumns(boundaries)
        .withColumn("event_time", explode(snapshots))
        .filter(col("event_time").isNotNull())
        .groupBy("contractor_id", "event_time")
        .agg(
            *[delta.alias(name) for name, delta in deltas.items()],
            F.max(day).alias("last_placed"),
            F.min("bought_on").alias("first_bought"),
            F.max("bought_on").alias("last_bought"),
        )
        .select(
            "contractor_id",
            "event_time",
            *[metric.alias(name) for name, metric in totals.items()],
            F.max("last_placed")
            .over(_cumulative_snapshot_window())
            .alias("last_placed"),
            F.min("first_bought")
            .over(_cumulative_snapshot_window())
            .alias("first_bought"),
            F.max("last_bought")
            .over(_cumulative_snapshot_window())
            .alias("last_bought"),
        )
    )
    return contractors.join(history, "contractor_id")


def _first_snapshot_on_or_after(day: Column, dates: Sequence[date]) -> Column:
    """Return the first of the ascending ``dates`` on or after ``day``, or null if there is none."""
    start_date = lit(dates[0])
    offsets = [(snapshot - dates[0]).days for snapshot in dates]
    ceiling_offsets = [
        offsets[bisect_left(offsets, offset)] for offset in range(offsets[-1] + 1)
    ]
    lookup = expr(f"array({', '.join(map(str, ceiling_offsets))})")
    return date_add(
        start_date, get(lookup, greatest(datediff(day, start_date), lit(0)))
    )


def _cumulative_snapshot_window() -> WindowSpec:
    window = Window.partitionBy("contractor_id").orderBy("event_time")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_total(metric: str) -> Column:
    return coalesce_zero(F.sum(metric).over(_cumulative_snapshot_window()))


def _sum_where(metric: str, condition: str) -> Column:
    """Sum matching rows, avoiding the decimal arithmetic ``sum(when(...))`` does on the rest."""
    return expr(f"sum({metric}) FILTER (WHERE {condition})")


def _sum_squared_gaps(dates: Column) -> Column:
    """Sum the squared gaps, in days, between consecutive dates in a sorted array."""
    gaps = zip_with(
        F.slice(dates, 2, size(dates)), dates, lambda curr, prev: datediff(curr, prev)
    )
    zero = lit(0).cast("bigint")
    return aggregate(
        gaps, zero, lambda acc, gap: acc + coalesce_zero(gap.cast("bigint") * gap)
    )


def _daily_order_totals(
    contractors: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Aggregate orders per contractor and day, up to the last of ``dates``.

    Each contractor also gets a placeholder row with a null day, so it appears in every snapshot.
    Partitions are sized so that a task can hold all snapshots of its contractors.
    """
    daily_totals = (
        orders.filter(col("created_date") <= dates[-1])
        .groupBy("contractor_id", col("created_date").alias("day"))
        .agg(
            count("*").alias("placed"),
            count_if("is_cancelled").alias("cancelled"),
            count_if("is_completed").alias("orders"),
            total("total_amount", col("is_completed")).alias("spend"),
        )
        .withColumn("bought_on", when(col("orders") > 0, col("day")))
    )
    window = Window.partitionBy("contractor_id").orderBy("day")
    prev_purchase_date = F.max("bought_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff("bought_on", prev_purchase_date).cast("bigint")
    padded_totals = union_all([daily_totals, contractors.select("contractor_id")])
    num_partitions = estimate_shuffle_partitions(
        orders, extra_bytes=estimate_input_bytes(contractors) * len(dates)
    )
    return padded_totals.repartition(num_partitions, "contractor_id").withColumn(
        "squared_gap", gap * gap
    )
