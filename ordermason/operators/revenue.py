"""Revenue reports. Monthly revenue (MRR) is the spend on completed orders dated in the month.

Orders are always aggregated before any window or join, so a window partition has at most one row
per day or month, regardless of how many orders a contractor has.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    stack,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from ordermason.functions.dates import build_date_spine, month_label, month_start
from ordermason.functions.frames import union_all
from ordermason.functions.numbers import (
    average_amount,
    coalesce_zero,
    percentage,
    total,
    sum_or_zero,
)
from ordermason.operators.orders import filter_revenue_orders, aggregate_spend


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue, order count and distinct buyers per ``month`` (``yyyy-MM``) with sales."""
    return (
        filter_revenue_orders(orders)
        .groupBy("created_month")
        .agg(
            month_label("created_month").alias("month"),
            total("total_amount").alias("mrr"),
            count("*").alias("order_count"),
            count_distinct("contractor_id").alias("active_contractors"),
        )
        .drop("created_month")
    )


def mrr_trend(orders: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Return monthly revenue, growth and average order value for the last ``months`` months.

    Future-dated orders appear under their own months. Growth is relative to the previous row, so
    it skips empty months and is null in the first row.
    """
    recent_orders = orders.filter(
        col("created_month") >= month_start(as_of, 1 - months)
    )
    mrr = col("mrr")
    previous_mrr = col("previous_mrr")
    return (
        monthly_revenue(recent_orders)
        .withColumn("previous_mrr", lag(mrr).over(Window.orderBy("month")))
        .select(
            "month",
            "mrr",
            percentage(mrr - previous_mrr, previous_mrr).alias("mrr_growth_pct"),
            "active_contractors",
            "order_count",
            average_amount(mrr, col("order_count")).alias("avg_order_value"),
        )
        .orderBy("month")
    )


def regional_aov(orders: DataFrame, contractors: DataFrame) -> DataFrame:
    """Rank regions by the average value of their contractors' completed orders.

    An order counts once per matching contractor row. Duplicate contractor rows are counted and
    applied as a weight to avoid join fan-out.
    """
    contractor_totals = (
        orders.filter("is_completed")
        .groupBy("contractor_id")
        .agg(
            count("*").alias("order_count"),
            total("total_amount").alias("spend"),
            F.min("total_amount").alias("least"),
            F.max("total_amount").alias("greatest"),
        )
    )
    contractor_weights = contractors.groupBy("contractor_id", "region").agg(
        count("*").alias("copies")
    )
    order_count = F.sum(col("order_count") * col("copies"))
    spend = total(col("spend") * col("copies"))
    return (
        contractor_weights.join(contractor_totals, "contractor_id")
        .groupBy("region")
        .agg(
            count("*").alias("contractor_count"),
            order_count.alias("total_orders"),
            spend.alias("total_spend"),
            average_amount(spend, order_count).alias("avg_order_value"),
            F.min("least").alias("min_order_value"),
            F.max("greatest").alias("max_order_value"),
        )
        .orderBy(desc("avg_order_value"))
    )


def daily_revenue_calendar(
    orders: DataFrame, start_date: date, end_date: date, trailing_days: int = 30
) -> DataFrame:
    """Return daily revenue with trailing and month-to-date totals for an inclusive date range.

    Days without orders are zero-filled. The trailing total covers the current day and the preceding
    ``trailing_days`` days. Both totals include orders before ``start_date`` where needed.
    """
    lookback_start = min(
        start_date - timedelta(days=trailing_days), month_start(start_date)
    )
    daily_totals = (
        filter_revenue_orders(orders)
        .filter(col("created_date").between(lookback_start, end_date))
        .groupBy(col("created_date").alias("calendar_date"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("contractor_id").alias("active_contractors"),
            total("total_amount").alias("spend"),
        )
    )
    trailing_window = Window.orderBy(unix_date("calendar_date")).rangeBetween(
        -trailing_days, 0
    )
    mtd_window = Window.partitionBy(trunc("calendar_date", "month")).orderBy(
        "calendar_date"
    )
    return (
        build_date_spine(
            orders.sparkSession, "calendar_date", lookback_start, end_date, "day"
        )
        .join(daily_totals, "calendar_date", "left")
        .fillna(0)
        .withColumn(f"spend_l{trailing_days}d", F.sum("spend").over(trailing_window))
        .withColumn("spend_month_to_date", F.sum("spend").over(mtd_window))
        .filter(col("calendar_date") >= start_date)
    )


def mrr_movements(orders: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Return the MRR bridge from each month's opening revenue to its closing revenue.

    Each contractor's change in spend falls into one category: new, reactivated (had spend in an
    earlier month), expansion, contraction or lost.
    """
    start_month = month_start(as_of, 1 - months)
    end_month = month_start(as_of)
    spend_changes = union_all(
        [
            _monthly_spend_changes(orders, start_month, end_month),
            build_date_spine(
                orders.sparkSession, "month", start_month, end_month, "month"
            ),
        ]
    )
    opening = col("before")
    closing = col("after")
    has_history = col("has_history")
    is_retained = (opening > 0) & (closing > 0)
    return (
        spend_changes.groupBy("month")
        .agg(
            sum_or_zero(opening).alias("opening_mrr"),
            sum_or_zero(closing, (opening == 0) & ~has_history).alias("new_mrr"),
            sum_or_zero(closing, (opening == 0) & has_history).alias("reactivated_mrr"),
            sum_or_zero(closing - opening, is_retained & (closing > opening)).alias(
                "expansion_mrr"
            ),
            sum_or_zero(opening - closing, is_retained & (closing < opening)).alias(
                "contraction_mrr"
            ),
            sum_or_zero(opening, closing == 0).alias("lost_mrr"),
            sum_or_zero(closing).alias("closing_mrr"),
        )
        .withColumn("month", month_label("month"))
    )


def _monthly_spend_changes(
    orders: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return each contractor's prior-month (``before``) and current-month (``after``) spend.

    Only months in which at least one of the two is positive are included.
    """
    # Months before the opening month only determine whether a contractor is new, so collapse them
    # into one row.
    month = greatest("created_month", lit(month_start(start_month, -2))).alias("month")
    revenue_orders = filter_revenue_orders(orders).filter(
        col("created_month") <= end_month
    )
    monthly_spend = aggregate_spend(revenue_orders, "contractor_id", month).filter(
        col("spend") > 0
    )

    contractor_window = Window.partitionBy("contractor_id").orderBy("month")
    previous_month = lag("month").over(contractor_window)
    next_month = add_months("month", 1)
    is_consecutive = add_months(previous_month, 1) == col("month")
    previous_spend = when(is_consecutive, lag("spend").over(contractor_window))
    active_row = struct(
        "month",
        coalesce_zero(previous_spend).alias("before"),
        col("spend").alias("after"),
        previous_month.isNotNull().alias("has_history"),
    )
    churn_row = struct(
        next_month.alias("month"),
        col("spend").alias("before"),
        lit(0).alias("after"),
        lit(True).alias("has_history"),
    )
    churns_next_month = ~lead("month").over(contractor_window).eqNullSafe(next_month)
    return (
        monthly_spend.select(
            array(active_row, when(churns_next_month, churn_row)).alias("steps")
        )
        .select(inline("steps"))
        .filter(col("month").between(start_month, end_month))
    )


def net_revenue_retention(
    orders: DataFrame, contractors: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Return year-over-year net and gross revenue retention by month and plan.

    ``contractors`` must have one row per id. The base cohort is the buyers from the same month a
    year earlier. Net retention divides their current spend by their base spend, so expansion can
    offset losses. Gross retention caps each contractor at its base spend.
    """
    start_month = month_start(as_of, 1 - months)
    end_month = month_start(as_of)
    month = col("created_month")
    amount = col("total_amount")
    # Emit each order twice: as current spend in its own month and as base spend 12 months later.
    periods = stack(lit(2), month, lit(False), add_months(month, 12), lit(True))
    contractor_totals = (
        filter_revenue_orders(orders)
        .filter(month.between(month_start(start_month, -12), end_month))
        .select("contractor_id", amount, periods.alias("month", "is_base"))
        .filter(col("month").between(start_month, end_month))
        .groupBy("contractor_id", "month")
        .agg(
            sum_or_zero(amount, col("is_base")).alias("before"),
            sum_or_zero(amount, ~col("is_base")).alias("after"),
        )
        .filter(col("before") > 0)
    )
    base_mrr = total("before")
    gross_retained_mrr = total(least("before", "after"))
    return (
        contractor_totals.join(contractors, "contractor_id")
        .groupBy("month", "plan_type")
        .agg(
            count("*").alias("base_contractors"),
            count_if(col("after") > 0).alias("retained_contractors"),
            base_mrr.alias("base_mrr"),
            total("after").alias("retained_mrr"),
            percentage(total("after"), base_mrr).alias("net_retention_pct"),
            percentage(gross_retained_mrr, base_mrr).alias("gross_retention_pct"),
        )
        .withColumn("month", month_label("month"))
    )


def revenue_by_segment(orders: DataFrame, contractors: DataFrame) -> DataFrame:
    """Return monthly orders, cancellations, spend and buyers by region and plan, with subtotals.

    ``contractors`` must have one row per id; unmatched orders get a null region and plan. Each
    contractor belongs to one segment, so buyer counts are additive and need no distinct count.
    """
    contractor_totals = (
        orders.filter(col("created_month").isNotNull())
        .groupBy("contractor_id", "created_month")
        .agg(
            count("*").alias("orders"),
            count_if("is_cancelled").alias("cancelled"),
            total("total_amount", col("is_completed")).alias("spend"),
            F.max(col("is_completed").cast("int")).alias("buyers"),
        )
    )
    month, region, plan = segment_cols = ("created_month", "region", "plan_type")
    segment_totals = (
        contractor_totals.join(contractors, "contractor_id", "left")
        .groupBy(*segment_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("orders", "cancelled", "spend", "buyers")
            ]
        )
    )
    level_by_grouping_id = lit(["region_plan", "region", "plan", "total"])
    return (
        segment_totals.groupingSets(
            [segment_cols, (month, region), (month, plan), (month,)], *segment_cols
        )
        .agg(
            level_by_grouping_id[grouping_id()].alias("level"),
            F.sum("orders").alias("total_orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            sum_or_zero("spend").alias("spend"),
            F.sum("buyers").alias("active_contractors"),
        )
        .select(
            month,
            "level",
            region,
            plan,
            "total_orders",
            "cancelled_orders",
            percentage(col("cancelled_orders"), col("total_orders")).alias(
                "cancellation_rate_pct"
            ),
            "spend",
            "active_contractors",
        )
    )


def mrr_restatement(orders: DataFrame) -> DataFrame:
    """Measure how much late-arriving orders changed each month's revenue after month-end close.

    ``orders`` must include ``loaded_at``. A month closes at the end of the first day of the next
    month, which is the day its final batch of orders is loaded.
    """
    is_late = to_date("loaded_at") > add_months("created_month", 1)
    return (
        filter_revenue_orders(orders)
        .groupBy("created_month")
        .agg(
            month_label("created_month").alias("month"),
            sum_or_zero("total_amount", ~is_late).alias("mrr_at_close"),
            sum_or_zero("total_amount", is_late).alias("late_mrr"),
            total("total_amount").alias("final_mrr"),
            count_if(is_late).alias("late_orders"),
        )
        .withColumn("restated_pct", percentage(col("late_mrr"), col("mrr_at_close"), 2))
        .drop("created_month")
    )
