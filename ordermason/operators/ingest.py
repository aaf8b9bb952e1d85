"""Cleaning of raw CSV feeds for ingestion into the staging zone.

Reuses the staging model rules, with the overrides listed below. The staged files also archive the
source data, so unknown columns pass through and every row gets a ``staged_at`` timestamp.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, current_timestamp

from ordermason.domain import ORDER_STATUSES
from ordermason.functions import parsing
from ordermason.functions.frames import quoted
from ordermason.functions.numbers import total
from ordermason.operators import staging
from ordermason.schemas import BATCH_COLUMN, FEED_COLUMNS

STAGED_PARTITIONS = {"orders": ["created_month"], "contractors": [], "order_items": []}

_STAGED_COLUMN_RENAMES = {"name": "contractor_name", "created_at": "created_date"}

RULES = {
    # Parse only the agreed timestamp format, and leave the flags null if the status is missing.
    "orders": replace(
        staging.ORDERS,
        parsed={**staging.ORDERS.parsed, "_time": parsing.plain_time("created_at")},
        columns={
            **staging.ORDERS.columns,
            **{
                f"is_{name}": f"{parsing.category('status')} = '{name}'"
                for name in ORDER_STATUSES
            },
        },
    ),
    # Preserve the source column names.
    "contractors": replace(
        staging.CONTRACTORS,
        columns={
            name: staging.CONTRACTORS.columns[_STAGED_COLUMN_RENAMES.get(name, name)]
            for name in (*FEED_COLUMNS["contractors"], "plan_tier")
        },
    ),
    # Keep line items with a null product id.
    "order_items": replace(
        staging.ORDER_ITEMS,
        requirements=[
            r for r in staging.ORDER_ITEMS.requirements if r.reason != "null_product_id"
        ],
    ),
}


def staged_column_name(feed: str, column: str) -> str:
    """Return the name of a source column in the staged files.

    An extra column whose name collides with a derived column is prefixed with ``source_``.
    """
    derived_cols = {*RULES[feed].columns, "staged_at", BATCH_COLUMN} - set(
        FEED_COLUMNS[feed]
    )
    return f"source_{column}" if column in derived_cols else column


def clean_feed(
    raw_df: DataFrame, feed: str, staged_at: Column | None = None
) -> DataFrame:
    """Clean and cast a ``feed`` batch or stream, keeping extra columns and adding ``staged_at``."""
    passthrough_exprs = [
        f"{quoted(name)} AS {quoted(staged_column_name(feed, name))}"
        for name in raw_df.columns
        if name not in FEED_COLUMNS[feed]
    ]
    timestamp = current_timestamp() if staged_at is None else staged_at
    return (
        RULES[feed]
        .clean(raw_df, keep=passthrough_exprs)
        .withColumn("staged_at", timestamp)
    )


def orders_per_month(staged_orders: DataFrame) -> DataFrame:
    """Compute control totals per staged order partition, including the null-month partition."""
    return staged_orders.groupBy("created_month").agg(
        count("*").alias("order_count"),
        count_if("is_completed").alias("completed_orders"),
        total("total_amount").alias("total_amount"),
    )
