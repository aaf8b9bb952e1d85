"""Queue alarm notifications in an outbox table for downstream delivery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermason.operators.alarms import build_notifications, filter_unsent
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def queue_notifications(
    warehouse: Warehouse, inputs: Inputs, now: datetime | None = None
) -> DataFrame:
    """Insert and return the notifications that are not yet in ``monitoring.outbox``.

    Queued notifications may already have been sent, so they are never updated or deleted. If the
    log is still being written, pass ``now`` to defer notifications whose period has not ended.
    """
    outbox = warehouse.table(
        "monitoring", "outbox", key=["alarm", "job", "notified_at"]
    )
    pending = build_notifications(inputs.table("job_logs"), inputs.table("job_metrics"))
    if outbox.exists():
        pending = filter_unsent(pending, outbox.read())
    if now is not None:
        pending = pending.filter(col("notified_at") <= now)
    return outbox.upsert(pending)
