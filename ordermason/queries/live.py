"""Queries that run the order streams over all available input and return their output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.churn_alerts import ChurnRiskAlerts
from ordermason.streaming.drop_quality import DropQuality
from ordermason.streaming.order_events import LiveFeatures, LiveRevenue
from ordermason.streaming.reconciliation import OrderReconciliation


def mrr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue after orders have been completed, cancelled, repriced or moved."""
    return LiveRevenue(Warehouse.scratch(spark), Inputs(spark, data_dir)).catch_up()


def online_features_stream(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each contractor's online features after applying the order change events."""
    return LiveFeatures(
        Warehouse.scratch(spark), Inputs(spark, data_dir), as_of
    ).catch_up()


def order_reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header and line items do not yet reconcile."""
    return OrderReconciliation(
        Warehouse.scratch(spark), Inputs(spark, data_dir)
    ).catch_up()


def churn_risk_alert_stream(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return alert and recovery dates for contractors with no completed order for over 60 days."""
    return ChurnRiskAlerts(
        Warehouse.scratch(spark), Inputs(spark, data_dir), as_of
    ).catch_up()


def drop_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, invalid values, unknown contractors and duplicate IDs per order load."""
    return DropQuality(Warehouse.scratch(spark), Inputs(spark, data_dir)).catch_up()
