"""Compute data quality metrics for each drop of the order feed as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, when

from ordermason.domain import ORDER_STATUSES
from ordermason.functions.frames import union_all
from ordermason.operators import staging
from ordermason.operators.keys import join_skewed
from ordermason.session import cached
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.job import StreamJob, read_state_before_batch


class DropQuality(StreamJob):
    """Maintains ``live.drop_quality``, a scorecard with one row per ``loaded_at``.

    Every metric is a sum of deltas, so a drop may span several batches. The earliest drop that
    staged each order id is kept in state, and corrected if an older drop arrives late.
    """

    name = "drop_quality"
    key = ("loaded_at",)

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        super().__init__(warehouse, inputs)
        self.first_drops = self.state("first_drops", "order_id")

    def stream(self) -> DataFrame:
        return self.inputs.stream("raw_orders")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        count_exprs = [count("*").alias(name) for name in ("row_count", "dropped_rows")]
        raw_counts = batch.groupBy("loaded_at").agg(*count_exprs)
        with cached(
            staging.stg_orders(batch, keep=["loaded_at"]), up_front=False
        ) as staged:
            # Dropped rows = raw rows - staged rows; duplicates = staged rows - first occurrences.
            deltas = self._staged_figures(staged), self._first_sightings(
                staged, batch_id
            )
            totals = self.new_totals(union_all([raw_counts, *deltas]))
            self.table.upsert(totals, batch_id=batch_id)

    def _staged_figures(self, staged: DataFrame) -> DataFrame:
        contractors = self.contractors().read(
            matching=staged.select("contractor_id").distinct()
        )
        known_contractors = contractors.select(
            "contractor_id", lit(True).alias("is_known")
        )
        contractor_counts = staged.groupBy("loaded_at", "contractor_id").agg(
            count("*").alias("rows"),
            count_if(col("created_at").isNull()).alias("undated_rows"),
            count_if(~col("status").isin(*ORDER_STATUSES)).alias("invalid_status_rows"),
        )
        return join_skewed(
            contractor_counts, known_contractors, ["contractor_id"]
        ).select(
            "loaded_at",
            (-col("rows")).alias("dropped_rows"),
            "undated_rows",
            "invalid_status_rows",
            when(col("is_known").isNull(), col("rows")).alias(
                "unknown_contractor_rows"
            ),
            col("rows").alias("repeated_id_rows"),
        )

    def _first_sightings(self, staged: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each order id's earliest drop and return the duplicate count deltas.

        The delta is -1 for the new earliest drop and +1 for the drop it replaces, if any.
        """
        batch_first_drops = staged.groupBy("order_id").agg(
            F.min("loaded_at").alias("first_drop")
        )
        stored = read_state_before_batch(self.first_drops, batch_first_drops, batch_id)
        previous_drops = stored.selectExpr("order_id", "first_drop AS displaced_drop")
        first_drop = col("first_drop")
        displaced_drop = col("displaced_drop")
        is_earliest = displaced_drop.isNull() | (first_drop < displaced_drop)
        updates = batch_first_drops.join(previous_drops, "order_id", "left").filter(
            is_earliest
        )
        deltas = stack(lit(2), first_drop, lit(-1), displaced_drop, lit(1))
        return (
            self.first_drops.upsert(updates, batch_id=batch_id)
            .select(deltas.alias("loaded_at", "repeated_id_rows"))
            .filter(col("loaded_at").isNotNull())
        )
