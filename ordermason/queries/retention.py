"""Contractor retention, cohort and activity queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermason.operators import activity, estimates, retention
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs


def first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first order date, cohort month and days to reorder per buyer, even unknown buyers."""
    return retention.first_order_cohorts(Inputs(spark, data_dir).orders())


def retention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchasing contractor's cohort and 30-, 60- and 90-day retention flags."""
    inputs = Inputs(spark, data_dir)
    return retention.retention_flags(inputs.orders(), inputs.contractors(REPORT_DATE))


def retention_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of contractors per plan that reorder within 30, 60 and 90 days."""
    inputs = Inputs(spark, data_dir)
    return retention.retention_by_plan(inputs.orders(), inputs.contractors(REPORT_DATE))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active buyers and revenue for each first-order cohort."""
    return retention.cohort_retention_matrix(Inputs(spark, data_dir).orders())


def repeat_order_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily retention per plan, adjusted for right-censoring of recent first orders."""
    inputs = Inputs(spark, data_dir)
    return retention.repeat_order_curve(
        inputs.orders(), inputs.current_contractors(), as_of
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contractor's purchase months and whether it also purchased the previous month."""
    return activity.monthly_activity(Inputs(spark, data_dir).orders())


def lapsed_contractors(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find contractors that bought last month but not in the last 30 days, for sales outreach."""
    inputs = Inputs(spark, data_dir)
    return activity.lapsed_contractors(
        inputs.orders(), inputs.contractors(as_of), as_of
    )


def active_contractors(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate rolling 30-, 60- and 90-day distinct buyers for each day of the year to date."""
    orders = Inputs(spark, data_dir).orders()
    return estimates.active_contractors(orders, date(as_of.year, 1, 1), as_of)


def activity_status_transitions(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return contractor activity status transitions between consecutive month ends, per plan."""
    inputs = Inputs(spark, data_dir)
    return activity.status_transitions(
        inputs.orders(), inputs.current_contractors(), as_of
    )


def activity_status_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast the number of current contractors in each status per plan over the next year."""
    return activity.status_forecast(activity_status_transitions(spark, data_dir, as_of))
