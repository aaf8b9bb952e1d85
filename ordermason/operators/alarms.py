"""Monitoring alarms for the data jobs, derived from their log lines and elapsed-time samples.

A period with no data produces no row and does not count as a breach.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, stack, when

from ordermason.functions.frames import union_all, union_labelled

# The failure log text, the runaway duration threshold, and each alarm's evaluation period.
FAILURE_TEXT = "Job failed"
RUNAWAY_THRESHOLD_MS = 3_600_000
FAILURE_PERIOD = "5 minutes"
RUNAWAY_PERIOD = "1 hour"


def flag_failures(logs: DataFrame, failure_text: str = FAILURE_TEXT) -> DataFrame:
    """Add an ``is_failure`` flag and drop ``message``, which is too large to shuffle."""
    return logs.withColumn("is_failure", col("message").contains(failure_text)).drop(
        "message"
    )


def count_lines(flagged_logs: DataFrame) -> DataFrame:
    """Count lines and failures per five-minute window across jobs. Expects deduplicated input."""
    return (
        flagged_logs.groupBy(F.window("ts", FAILURE_PERIOD))
        .agg(
            count("*").alias("line_count"),
            count_if("is_failure").alias("failure_count"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "line_count",
            "failure_count",
        )
    )


def mark_breaches(counts: DataFrame) -> DataFrame:
    """Add ``is_breach`` to the output of :func:`count_lines`. Any failure counts as a breach."""
    return counts.withColumn("is_breach", col("failure_count") >= 1)


def failure_periods(logs: DataFrame, failure_text: str = FAILURE_TEXT) -> DataFrame:
    """Evaluate the failure alarm over a full log, deduplicating redelivered lines."""
    return mark_breaches(count_lines(flag_failures(logs, failure_text).distinct()))


def runaway_periods(
    samples: DataFrame, threshold_ms: int = RUNAWAY_THRESHOLD_MS
) -> DataFrame:
    """Return the maximum elapsed time per job and clock hour, flagging threshold breaches."""
    return (
        samples.filter(col("elapsed_ms").isNotNull())
        .groupBy("job", F.window("ts", RUNAWAY_PERIOD))
        .agg(F.max("elapsed_ms").alias("max_elapsed_ms"))
        .select(
            "job",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "max_elapsed_ms",
            (col("max_elapsed_ms") > threshold_ms).alias("is_breach"),
        )
    )


def build_notifications(logs: DataFrame, samples: DataFrame) -> DataFrame:
    """Build one notification when an alarm fires and, for the failure alarm, one when it clears.

    A series of consecutive breaches notifies once, at the end of its first period.
    """
    failures = failure_periods(logs.filter(col("message").contains(FAILURE_TEXT)))
    runaway_changes = _detect_state_changes(runaway_periods(samples), "job")
    return union_labelled(
        "alarm",
        {
            "job_duration": runaway_changes.filter(col("state") == "ALARM"),
            "job_failure": _detect_state_changes(failures),
        },
    )


def filter_unsent(due: DataFrame, sent: DataFrame) -> DataFrame:
    """Deduplicate ``due``, from :func:`build_notifications`, against those already ``sent``.

    Late-arriving lines can shift the boundaries of a breach series or merge two series. Such a
    series still counts as notified, and needs an ``OK`` only if its last sent state was ``ALARM``.
    The window functions process at most one row per period.
    """
    window = Window.partitionBy("alarm", "job").orderBy("notified_at")
    is_alarm = col("state") == "ALARM"
    was_sent = col("origin") == "sent"
    last_sent_state = max_by("state", when(was_sent, col("notified_at")))
    return (
        union_labelled("origin", {"due": due, "sent": sent})
        .withColumn("series", count_if(is_alarm & ~was_sent).over(window))
        .withColumn(
            "last_word",
            last_sent_state.over(Window.partitionBy("alarm", "job", "series")),
        )
        .filter(
            ~was_sent
            & (isnull("last_word") | (~is_alarm & (col("last_word") == "ALARM")))
        )
        .select(*due.columns)
    )


def _detect_state_changes(periods: DataFrame, *key_cols: str) -> DataFrame:
    """Return the period end times at which the state changes to ``ALARM`` or ``OK``.

    Each breach emits +1 at the end of its period and -1 one period later. The deltas of consecutive
    breaches cancel out, leaving only the start and end of each series without requiring a sort.
    """
    end = col("window_end")
    next_end = end + (end - col("window_start"))
    deltas = stack(lit(2), end, lit(1), next_end, lit(-1)).alias("notified_at", "step")
    return (
        periods.filter("is_breach")
        .select(*key_cols, deltas)
        .groupBy(*key_cols, "notified_at")
        .agg(
            when(F.sum("step") > 0, "ALARM")
            .when(F.sum("step") < 0, "OK")
            .alias("state")
        )
        .filter(col("state").isNotNull())
    )


def job_run_summary(logs: DataFrame, samples: DataFrame) -> DataFrame:
    """Summarize each run found in either source, to trace alarms to the runs that caused them."""
    return (
        union_all([flag_failures(logs).distinct(), samples])
        .filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.min("job").alias("job"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count("log_id").alias("line_count"),
            count_if("is_failure").alias("failure_count"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .withColumn("is_failed", col("failure_count") >= 1)
        .withColumn(
            "is_runaway",
            (col("max_elapsed_ms") > RUNAWAY_THRESHOLD_MS).eqNullSafe(True),
        )
    )
