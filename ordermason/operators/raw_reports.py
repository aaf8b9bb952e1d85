"""Exploratory reports on the raw, uncleaned order feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, expr

from ordermason.functions import parsing
from ordermason.functions.numbers import total
from ordermason.schemas import FEED_COLUMNS


def recent_orders(raw: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` rows by parsed ``created_at``, breaking ties on raw values."""
    columns = FEED_COLUMNS["orders"]
    return (
        raw.withColumn("_time", expr(parsing.iso_time("created_at")))
        .orderBy(desc_nulls_last("_time"), *map(asc_nulls_last, columns))
        .limit(limit)
        .select(*columns)
    )


def contractor_spend(raw: DataFrame) -> DataFrame:
    """Return order count and spend per raw contractor id where status is exactly ``completed``.

    The sum includes negative amounts and excludes unparseable ones.
    """
    return (
        raw.filter(col("status") == "completed")
        .groupBy("contractor_id")
        .agg(
            count("*").alias("order_count"),
            total(expr(parsing.money("total_amount"))).alias("total_spend"),
        )
    )
