"""Streaming job failure and runaway alarms. No watermark is set, as late data must still count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from ordermason.operators.alarms import (
    count_lines,
    flag_failures,
    mark_breaches,
    runaway_periods,
)
from ordermason.streaming.job import StreamJob


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Aggregation combines them
    before the shuffle, and a row counts as new while it has only one batch timestamp.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class JobFailureAlarm(StreamJob):
    """Maintains ``live.job_failure_alarm``: log line and failure counts per five-minute window."""

    name = "job_failure_alarm"
    key = ("window_start", "window_end")

    def stream(self) -> DataFrame:
        logs_df = flag_failures(self.inputs.stream("job_logs"))
        return deduplicate_stream(logs_df.select("log_id", "ts", "is_failure"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            mark_breaches(self.new_totals(count_lines(batch_df))), batch_id=batch_id
        )


class JobRunawayAlarm(StreamJob):
    """Maintains ``live.job_runaway_alarm``: the maximum run time per job and hour."""

    name = "job_runaway_alarm"
    key = ("job", "window_start")

    def stream(self) -> DataFrame:
        return runaway_periods(self.inputs.stream("job_metrics"))
