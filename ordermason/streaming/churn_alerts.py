"""Alert when a contractor has gone too long without a completed order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    when,
)

from ordermason.domain import CHURN_RISK_DAYS
from ordermason.functions.dates import build_date_spine
from ordermason.functions.frames import union_all
from ordermason.operators import staging
from ordermason.operators.keys import get_latest_per_key
from ordermason.operators.orders import filter_revenue_orders
from ordermason.session import cached
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.job import StreamJob

_CLOCK_START = date(1970, 1, 1)


def purchase_calendars(orders: DataFrame) -> DataFrame:
    """Collect each contractor's distinct purchase dates into a sorted ``days`` array."""
    days = sort_array(collect_set("created_date")).alias("days")
    return filter_revenue_orders(orders).groupBy("contractor_id").agg(days)


def compute_alerts(calendars: DataFrame, as_of_date: date) -> DataFrame:
    """Return one alert per inactivity gap that exceeded the churn threshold by ``as_of_date``."""
    next_order_date = get("days", col("position") + 1)
    alert_date = date_add("last_order_date", CHURN_RISK_DAYS + 1)
    return (
        calendars.select("*", posexplode("days").alias("position", "last_order_date"))
        .filter(
            (alert_date <= as_of_date)
            & (next_order_date.isNull() | (next_order_date > alert_date))
        )
        .select(
            "contractor_id",
            "last_order_date",
            alert_date.alias("alert_date"),
            when(next_order_date <= as_of_date, next_order_date).alias(
                "recovered_date"
            ),
        )
    )


def build_alert_schedule(calendars: DataFrame, as_of_date: date) -> DataFrame:
    """Emit each calendar for every ``due_date`` after ``as_of_date`` when an alert starts or ends.

    Candidate dates ruled out by an intervening purchase get a tombstone row with null ``days``.
    """
    day = col("day")
    inactivity_days = CHURN_RISK_DAYS + 1
    prev_order_date, next_order_date = (
        get("days", col("position") + offset) for offset in (-1, 1)
    )
    starts_alert = next_order_date.isNull() | (
        datediff(next_order_date, day) > inactivity_days
    )
    ends_alert = datediff(day, prev_order_date) > inactivity_days
    transitions = stack(
        lit(2), date_add(day, inactivity_days), starts_alert, day, ends_alert
    )
    return (
        calendars.select("*", posexplode("days").alias("position", "day"))
        .select("contractor_id", "days", transitions.alias("due_date", "is_due"))
        .filter(col("due_date") > as_of_date)
        .select(
            "due_date", "contractor_id", when(col("is_due"), col("days")).alias("days")
        )
    )


class ChurnRiskAlerts(StreamJob):
    """Maintains ``live.churn_risk_alerts``. Late-arriving orders retract or correct alerts.

    While processing a backlog, the as-of date (stored as ``clock``) is the latest purchase date
    seen up to ``today``, so unprocessed orders are not mistaken for inactivity. Once the job has
    caught up, it advances to ``today``. The ``agenda`` state table, keyed by due date, identifies
    the contractors to recompute as the date advances.
    """

    name = "churn_risk_alerts"
    key = ("contractor_id",)

    def __init__(self, warehouse: Warehouse, inputs: Inputs, today: date):
        super().__init__(warehouse, inputs)
        self.today = today
        self.agenda = self.state("agenda", "due_date", "contractor_id")

    def stream(self) -> DataFrame:
        return purchase_calendars(staging.stg_orders(self.inputs.stream("raw_orders")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch, up_front=False):
            days_to_date = F.filter("days", lambda day: day <= self.today)
            latest_order_date = (
                batch.agg(F.max(array_max(days_to_date))).first()[0] or _CLOCK_START
            )
            as_of_date = max(latest_order_date, self._clock())
            self.agenda.upsert(
                build_alert_schedule(batch, as_of_date), col("days").isNull(), batch_id
            )
            self._update(as_of_date, batch, batch_id)

    def catch_up(self) -> DataFrame:
        self.start().awaitTermination()
        if self._clock() < self.today:
            self._update(
                self.today, changed=self.agenda.read().drop("due_date").limit(0)
            )
        return self.table.read()

    def _clock(self) -> date:
        return date.fromisoformat(self.table.notes().get("clock", str(_CLOCK_START)))

    def _update(
        self, as_of_date: date, changed: DataFrame, batch_id: int | None = None
    ) -> None:
        """Recompute alerts for contractors with new orders or an alert transition now due."""
        if self.table.exists() and as_of_date > self._clock():
            start_date = self._clock() + timedelta(days=1)
            elapsed_dates = build_date_spine(
                self.warehouse.spark, "due_date", start_date, as_of_date, "day"
            )
            due_calendars = self.agenda.read(matching=elapsed_dates).drop("due_date")
            # Dates are only ever added to a calendar, so the longest version is the latest.
            changed = get_latest_per_key(
                changed.unionByName(due_calendars), self.key, [size("days")]
            )
        # Key-only tombstone rows delete the stored alerts of contractors that no longer have any.
        self.table.upsert(
            union_all([compute_alerts(changed, as_of_date), changed.select(*self.key)]),
            deleted=col("alert_date").isNull(),
            batch_id=batch_id,
            notes={"clock": str(as_of_date)},
        )
