"""Reconcile order headers with their line items as both streams arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, unix_micros, when

from ordermason.domain import AMOUNT_TOLERANCE
from ordermason.functions.frames import union_all
from ordermason.functions.numbers import sum_or_zero
from ordermason.operators import staging
from ordermason.streaming.job import StreamJob


def reconcile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest header amount, line total and ``issue`` (if any) for each order id.

    Headers and lines are unioned and aggregated instead of using a stream-stream join. State then
    holds a few numbers per order rather than all its rows, and either side may be arbitrarily late.
    """
    # Rank by load time, then by amount. Encoding both as one number rather than a struct lets
    # Spark use hash aggregation instead of sorting; an amount has at most 16 integer digits.
    recency = unix_micros("loaded_at").cast("decimal(18,0)") * 10**16 + col(
        "total_amount"
    )
    headers = orders.select("order_id", "total_amount", recency.alias("recency"))
    variance = col("header_amount") - col("line_total")
    issue = (
        when(col("header_amount").isNull(), "no_header")
        .when(col("line_item_count") == 0, "no_lines")
        .when(F.abs(variance) > AMOUNT_TOLERANCE, "amount_discrepancy")
    )
    return (
        union_all([headers, items.select("order_id", "line_amount")])
        .groupBy("order_id")
        .agg(
            max_by("total_amount", "recency").alias("header_amount"),
            sum_or_zero("line_amount").alias("line_total"),
            count("line_amount").alias("line_item_count"),
        )
        .select(
            "order_id",
            issue.alias("issue"),
            "header_amount",
            "line_total",
            "line_item_count",
            variance.alias("amount_variance"),
        )
    )


class OrderReconciliation(StreamJob):
    """Maintains ``live.unreconciled_orders``, deleting orders once late data reconciles them."""

    name = "unreconciled_orders"
    key = ("order_id",)

    def stream(self) -> DataFrame:
        return reconcile(
            staging.stg_orders(self.inputs.stream("raw_orders"), keep=["loaded_at"]),
            staging.stg_order_items(self.inputs.stream("raw_order_items")),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, deleted=col("issue").isNull(), batch_id=batch_id)
