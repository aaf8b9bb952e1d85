"""Monitoring queries for the pipeline's jobs."""

from pyspark.sql import DataFrame, SparkSession

from ordermason.operators import alarms
from ordermason.plans.monitoring import queue_notifications
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.alarms import JobFailureAlarm, JobRunawayAlarm


def job_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job logs and return each non-empty five-minute window with a job failure flag."""
    return JobFailureAlarm(Warehouse.scratch(spark), Inputs(spark, data_dir)).catch_up()


def job_runaway_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the duration metrics and report per job and hour whether a run exceeded 60 minutes."""
    return JobRunawayAlarm(Warehouse.scratch(spark), Inputs(spark, data_dir)).catch_up()


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one notification when an alarm fires and, for the failure alarm, one when it clears."""
    return queue_notifications(Warehouse.scratch(spark), Inputs(spark, data_dir))


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job run from its logs and metrics."""
    inputs = Inputs(spark, data_dir)
    return alarms.job_run_summary(inputs.table("job_logs"), inputs.table("job_metrics"))
