"""Filters and aggregations on staged orders, shared across reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from ordermason.functions.numbers import total


def filter_revenue_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue: completed, with a non-null ``created_date``."""
    return orders.filter(col("is_completed") & col("created_date").isNotNull())


def aggregate_spend(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``order_count`` and ``spend``, grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"), total("total_amount").alias("spend")
    )


def is_in_date_window(base_date: date, start_offset: int, end_offset: int) -> Column:
    """Check whether the order date is between two day offsets from ``base_date``, inclusive."""
    start, end = (
        base_date + timedelta(days=offset) for offset in (start_offset, end_offset)
    )
    return col("created_date").between(start, end)
