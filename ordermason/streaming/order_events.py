"""Live tables derived from orders: monthly revenue, serving features and churn scores.

Each job streams the daily feed and the order events, and maintains the current state of every
order and daily totals per contractor. An event replaces all rows of its order unless a newer
one has been applied, so arrival order is irrelevant. A batch reads only the state buckets that
contain its orders and their contractors.
"""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from ordermason.functions.dates import month_label
from ordermason.functions.frames import union_all
from ordermason.functions.numbers import total, sum_or_zero
from ordermason.ml.churn_model import score
from ordermason.ml.model_store import ModelStore
from ordermason.operators import staging
from ordermason.operators.changes import ORDER_RECENCY, get_current_orders, order_events
from ordermason.operators.features import build_features_from_history
from ordermason.operators.order_history import (
    DAY_COUNTS,
    DAY_KEY,
    compute_daily_metrics,
    build_history_snapshot,
)
from ordermason.session import cached
from ordermason.sources.inputs import Inputs
from ordermason.sources.journal import Journal
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.job import StreamJob, read_state_before_batch

_ORDER_STATE = (
    "order_id",
    "contractor_id",
    "created_date",
    "is_completed",
    "is_cancelled",
    "total_amount",
    *ORDER_RECENCY,
)


class OrderEventJob(StreamJob):
    """Base class for jobs that aggregate orders from ``raw_orders`` and ``order_changes``.

    A batch is applied in two numbered steps: first its feed rows, then its change events.
    """

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        super().__init__(warehouse, inputs)
        self.orders = self.state("orders", "order_id")
        self.days = self.state("days", "contractor_id")
        self._steps = Journal(
            warehouse.spark, warehouse.folder("state", self.name, "steps")
        )

    def stream(self) -> DataFrame:
        # Read all pending feed files in one batch so that no event is applied ahead of them.
        feed = staging.stg_orders(
            self.inputs.stream("raw_orders", files_per_batch=None)
        )
        events = order_events(self.inputs.stream("order_changes"))
        return union_all([feed, events]).select(*_ORDER_STATE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        step_expr = 2 * batch_id + col("change_id").isNotNull().cast("int")
        with cached(batch, up_front=False):
            # Step 0 creates the tables, so it runs even when it has no rows.
            steps = {
                0,
                *(step for (step,) in batch.select(step_expr).distinct().collect()),
            }
            for step in sorted(steps):
                if step > self._steps.latest().get("finished", -1):
                    self._take_step(batch.filter(step_expr == step), step)
                    self._steps.add(self._steps.latest(), {"finished": step})

    @abstractmethod
    def follow(self, before: DataFrame, after: DataFrame, step: int) -> None:
        """Update the table from all daily totals of affected contractors before and after a step."""

    def _take_step(self, updates: DataFrame, step: int) -> None:
        with cached(read_state_before_batch(self.orders, updates, step)) as old_orders:
            new_orders = self.orders.upsert(
                get_current_orders(old_orders.union(updates)), batch_id=step
            )
            deltas = compute_daily_deltas(new_orders, old_orders)
            with cached(deltas), cached(
                read_state_before_batch(self.days, deltas, step)
            ) as before:
                after = self.days.upsert(
                    _aggregate_by_day(before.union(deltas)), batch_id=step
                )
                self.follow(before, after, step)


class LiveRevenue(OrderEventJob):
    """Maintains ``live.monthly_revenue`` by adding each step's deltas to the monthly totals."""

    name = "monthly_revenue"
    key = ("month",)

    def follow(self, before: DataFrame, after: DataFrame, step: int) -> None:
        deltas = _aggregate_by_month(after).union(
            _negate_metrics(_aggregate_by_month(before), *self.key)
        )
        is_empty = col("order_count") == 0
        self.table.upsert(self.new_totals(deltas), deleted=is_empty, batch_id=step)


class FeatureJob(OrderEventJob):
    """Base class for jobs that recompute churn features for the contractors a batch affects.

    The table is computed as of ``snapshot``. All contractors' features depend on that date, so a
    different date or a new contractor load first triggers a full rebuild from the stored totals.
    """

    key = ("record_id",)

    def __init__(self, warehouse: Warehouse, inputs: Inputs, snapshot: date):
        super().__init__(warehouse, inputs)
        self.snapshot = snapshot

    def prepare(self) -> None:
        if self.days.exists():
            self._start_day_if_due()

    def follow(self, before: DataFrame, after: DataFrame, step: int) -> None:
        if not self._start_day_if_due():
            affected = self.contractors().read(
                matching=after.select("contractor_id").distinct()
            )
            self.update(self._features(affected, after), step)

    @abstractmethod
    def start_day(self, features: DataFrame, metadata: dict) -> None:
        """Rebuild the table from the features of all contractors and store ``metadata`` with it."""

    @abstractmethod
    def update(self, features: DataFrame, step: int) -> None:
        """Upsert the rows of the contractors whose orders have changed in a step."""

    def _start_day_if_due(self) -> bool:
        contractors = self.contractors()
        metadata = {
            "snapshot": str(self.snapshot),
            "contractors": contractors.version(),
        }
        needs_rebuild = not metadata.items() <= self.table.notes().items()
        if needs_rebuild:
            self.start_day(
                self._features(contractors.read(), self.days.read()), metadata
            )
        return needs_rebuild

    def _features(self, contractors: DataFrame, daily_totals: DataFrame) -> DataFrame:
        return build_features_from_history(
            build_history_snapshot(
                contractors, daily_totals.filter("placed > 0"), self.snapshot
            )
        )


class LiveFeatures(FeatureJob):
    """Maintains ``live.churn_features``, the serving table with one row per known contractor."""

    name = "churn_features"

    def start_day(self, features: DataFrame, metadata: dict) -> None:
        self.table.replace(features, metadata)

    def update(self, features: DataFrame, step: int) -> None:
        self.table.upsert(features, batch_id=step)


class LiveChurnScores(FeatureJob):
    """Maintains ``live.churn_scores`` with each contractor's current and start-of-day scores.

    The model version is pinned at the start of each day, so that day's scores remain comparable
    even if a newer model is saved and the job is restarted.
    """

    name = "churn_scores"

    def __init__(self, warehouse: Warehouse, inputs: Inputs, snapshot: date):
        super().__init__(warehouse, inputs, snapshot)
        model_store = ModelStore(warehouse)
        metadata = self.table.notes()
        is_same_day = metadata.get("snapshot") == str(snapshot)
        self.model_version = (
            metadata["model"] if is_same_day else model_store.current_version()
        )
        self.model = model_store.load(self.model_version)
        self.first_scores = self.state("first_scores", "record_id")

    def start_day(self, features: DataFrame, metadata: dict) -> None:
        scores = score(self.model, features).withColumn(
            "initial_probability", lit(None)
        )
        stored = self.first_scores.replace(self._score_rows(scores))
        self.table.replace(stored, {**metadata, "model": self.model_version})

    def update(self, features: DataFrame, step: int) -> None:
        with cached(features):
            first_scores = self.first_scores.read(matching=features.select("record_id"))
            baseline = first_scores.select("record_id", "initial_probability")
            scores = score(self.model, features).join(baseline, "record_id", "left")
            self.table.upsert(self._score_rows(scores), batch_id=step)

    @staticmethod
    def _score_rows(scores: DataFrame) -> DataFrame:
        return scores.select(
            "record_id",
            "days_since_last_order",
            "orders_l30d",
            "spend_l90d",
            coalesce("initial_probability", "churn_probability").alias(
                "initial_probability"
            ),
            "churn_probability",
        )


def compute_daily_deltas(new_orders: DataFrame, old_orders: DataFrame) -> DataFrame:
    """Return the nonzero metric deltas (new minus old) per contractor and day."""
    signed_metrics = compute_daily_metrics(new_orders).union(
        _negate_metrics(compute_daily_metrics(old_orders), *DAY_KEY)
    )
    has_changed = " OR ".join(f"{name} != 0" for name in (*DAY_COUNTS, "spend"))
    return _aggregate_by_day(signed_metrics.filter("day IS NOT NULL")).filter(
        has_changed
    )


def _aggregate_by_day(metrics: DataFrame) -> DataFrame:
    count_exprs = [F.sum(name).alias(name) for name in DAY_COUNTS]
    return metrics.groupBy(*DAY_KEY).agg(
        *count_exprs, sum_or_zero("spend").alias("spend")
    )


def _aggregate_by_month(daily_totals: DataFrame) -> DataFrame:
    return (
        daily_totals.filter("orders > 0")
        .groupBy(month_label("day").alias("month"))
        .agg(
            total("spend").alias("mrr"),
            F.sum("orders").alias("order_count"),
            count_distinct("contractor_id").alias("active_contractors"),
        )
    )


def _negate_metrics(metrics: DataFrame, *key: str) -> DataFrame:
    return metrics.withColumns(
        {name: -col(name) for name in metrics.columns if name not in key}
    )
