"""The dimensional model: the order fact table, the contractor dimension and the metrics mart."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when

from ordermason.domain import ACTIVE_DAYS, AMOUNT_TOLERANCE, CHURN_DAYS, CHURN_RISK_DAYS
from ordermason.functions.dates import days_until
from ordermason.functions.numbers import (
    average_amount,
    coalesce_zero,
    percentage,
    rounded_ratio,
    total,
    sum_or_zero,
)
from ordermason.operators.keys import join_skewed

FACT_COLUMNS = (
    "order_id",
    "contractor_id",
    "created_at",
    "created_date",
    "created_month",
    "status",
    "is_completed",
    "is_cancelled",
    "is_pending",
    "order_total_amount",
    "calculated_total_amount",
    "amount_variance",
    "has_amount_discrepancy",
    "line_item_count",
    "total_units",
)

_PROFILE_COLUMNS = (
    "contractor_id",
    "contractor_name",
    "region",
    "plan_type",
    "plan_tier",
    "contractor_created_date",
    "days_on_platform",
)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate the line item count, total units and total amount per order."""
    return items.groupBy("order_id").agg(
        count("*").alias("line_item_count"),
        F.sum("quantity").alias("total_units"),
        total("line_amount").alias("calculated_total_amount"),
    )


def fct_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the order fact table, with line item totals and their variance from the header amount.

    Orders without line items get totals of 0, and orphaned line items are dropped. Extra columns
    in ``orders``, such as the source event id, are appended after the fact columns.
    """
    return with_line_totals(orders, order_item_totals(items))


def with_line_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Build :func:`fct_orders` from precomputed :func:`order_item_totals`."""
    variance = col("order_total_amount") - col("calculated_total_amount")
    line_metric_cols = ("line_item_count", "total_units", "calculated_total_amount")
    fact = (
        join_skewed(orders, totals, ["order_id"])
        .withColumnRenamed("total_amount", "order_total_amount")
        .withColumns({name: coalesce_zero(name) for name in line_metric_cols})
        .withColumn("amount_variance", variance)
        .withColumn(
            "has_amount_discrepancy", F.abs("amount_variance") > AMOUNT_TOLERANCE
        )
    )
    return fact.select(
        *FACT_COLUMNS, *[name for name in fact.columns if name not in FACT_COLUMNS]
    )


def fact_as_orders(fact: DataFrame) -> DataFrame:
    """Restore the staged order column names so any report can run on the stored fact table."""
    return fact.withColumnRenamed("order_total_amount", "total_amount")


def activity_status(days_inactive: Column) -> Column:
    """Classify activity by days since the last completed order; null means never ordered."""
    return (
        when(days_inactive.isNull(), "never_ordered")
        .when(days_inactive <= ACTIVE_DAYS, "active")
        .when(days_inactive <= CHURN_DAYS, "at_risk")
        .otherwise("churned")
    )


def order_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order counts, amounts, dates and any ``extra_aggs`` per contractor id.

    Both the dimension and the mart derive from this result. A job that builds both materialises it
    and passes it as ``totals``, so that orders are scanned and aggregated only once.
    """
    completed_amount = when(col("is_completed"), col("total_amount"))
    purchase_date = when(col("is_completed"), col("created_date"))
    return orders.groupBy("contractor_id").agg(
        count("*").alias("total_orders"),
        count_if("is_completed").alias("completed_orders"),
        count_if("is_cancelled").alias("cancelled_orders"),
        total(completed_amount).alias("total_spend"),
        F.min(completed_amount).alias("min_order_amount"),
        F.max(completed_amount).alias("max_order_amount"),
        F.min("created_date").alias("first_order_date"),
        F.max("created_date").alias("last_order_date"),
        count(purchase_date).alias("dated_purchases"),
        F.min(purchase_date).alias("first_bought"),
        F.max(purchase_date).alias("last_bought"),
        *extra_aggs,
    )


def order_activity(
    orders: DataFrame, as_of: date, totals: DataFrame | None = None
) -> DataFrame:
    """Return completed order dates, count, spend and recency for each contractor that has any."""
    if totals is None:
        totals = order_totals(orders.filter("is_completed"))
    return totals.filter("completed_orders > 0").select(
        "contractor_id",
        col("first_bought").alias("first_order_date"),
        col("last_bought").alias("last_order_date"),
        col("completed_orders").alias("lifetime_order_count"),
        col("total_spend").alias("lifetime_spend"),
        days_until(as_of, "last_bought").alias("days_since_last_order"),
    )


def dim_contractors(
    contractors: DataFrame,
    orders: DataFrame,
    as_of: date,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the contractor dimension with activity, churn-risk flag and status on ``as_of``.

    Contractors with no completed orders have null activity columns and are flagged as at risk.
    Pass ``totals`` to reuse the precomputed :func:`order_totals` of ``orders``.
    """
    return _with_activity(contractors, order_activity(orders, as_of, totals))


def order_summary(
    orders: DataFrame, as_of: date, totals: DataFrame | None = None
) -> DataFrame:
    """Summarise volume, spend, frequency and cancellations for each contractor with orders.

    Amounts, frequency and recency use completed orders; the first and last order dates use any
    status. The gaps between consecutive orders sum to the span from the first to the last, so their
    mean can be computed without a sort.
    """
    if totals is None:
        totals = order_totals(orders)
    span_days = datediff("last_bought", "first_bought").cast("bigint")
    return totals.select(
        "contractor_id",
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "total_spend",
        "min_order_amount",
        "max_order_amount",
        average_amount(col("total_spend"), col("completed_orders")).alias(
            "avg_order_value"
        ),
        rounded_ratio(span_days, col("dated_purchases") - 1, 1).alias(
            "avg_days_between_orders"
        ),
        percentage(col("cancelled_orders"), col("total_orders")).alias(
            "cancellation_rate_pct"
        ),
        "first_order_date",
        "last_order_date",
        days_until(as_of, "last_bought").alias("days_since_last_order"),
    )


def contractor_metrics(
    contractors: DataFrame,
    orders: DataFrame,
    as_of: date,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the metrics mart by joining each contractor row to its :func:`order_summary`.

    ``contractors`` may hold staged or dimension rows. Without orders, counts and spend are 0 while
    averages and rates stay null. Pass ``totals`` to reuse the precomputed :func:`order_totals` of
    ``orders``.
    """
    summary = order_summary(orders, as_of, totals)
    additive_cols = (
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "total_spend",
    )
    return (
        _with_activity(contractors, summary)
        .withColumns({name: coalesce_zero(name) for name in additive_cols})
        .select(
            *_PROFILE_COLUMNS,
            "activity_status",
            "is_at_churn_risk",
            *summary.drop("contractor_id").columns,
        )
    )


def amount_variance_by_contractor(fact: DataFrame) -> DataFrame:
    """Summarise amount discrepancies for each contractor that has any.

    Reports their count, the total in each direction and the order with the largest absolute variance.
    """
    has_discrepancy = col("has_amount_discrepancy")
    variance = col("amount_variance")
    variance_sort_key = struct(
        (-F.abs(variance)).alias("size"), "order_id", (-variance).alias("negated")
    )
    largest_discrepancy = F.min(when(has_discrepancy, variance_sort_key))
    return (
        fact.groupBy("contractor_id")
        .agg(
            count("*").alias("order_count"),
            count_if(has_discrepancy).alias("discrepant_orders"),
            count_if(has_discrepancy & (col("line_item_count") == 0)).alias(
                "orders_without_lines"
            ),
            sum_or_zero(variance, has_discrepancy & (variance > 0)).alias(
                "header_excess"
            ),
            sum_or_zero(-variance, has_discrepancy & (variance < 0)).alias(
                "line_excess"
            ),
            largest_discrepancy["order_id"].alias("worst_order_id"),
            (-largest_discrepancy["negated"]).alias("worst_variance"),
        )
        .filter(col("discrepant_orders") > 0)
    )


def _with_activity(contractors: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join contractor profiles to ``metrics`` and add the churn-risk flag and activity status."""
    profiles = contractors.withColumnRenamed("created_date", "contractor_created_date")
    days_inactive = col("days_since_last_order")
    return join_skewed(
        profiles.select(*_PROFILE_COLUMNS), metrics, ["contractor_id"]
    ).withColumns(
        {
            "is_at_churn_risk": days_inactive.isNull()
            | (days_inactive > CHURN_RISK_DAYS),
            "activity_status": activity_status(days_inactive),
        }
    )
