"""Queries for the staging views, the marts and the jobs that refresh the materialized tables."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ordermason.functions.dates import month_start
from ordermason.operators import marts
from ordermason.operators.keys import sort_with_salted_ties
from ordermason.plans import contractors, facts, models
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of cleaned, typed orders with their status flags."""
    return _staging_view(spark, data_dir, "orders", REPORT_DATE)


def stg_contractors(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the staging view of cleaned contractors with their tenure and plan tier."""
    return _staging_view(spark, data_dir, "contractors", as_of)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of cleaned line items with their amounts."""
    return _staging_view(spark, data_dir, "order_items", REPORT_DATE)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with line item totals and their variance from the order total."""
    inputs = Inputs(spark, data_dir)
    return facts.store_fact(Warehouse.scratch(spark), inputs.orders(), inputs.items())


def dim_contractors(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the contractor dimension with order activity, churn-risk flag and activity status."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return models.store_dimension(
        warehouse, inputs.contractors(as_of), inputs.orders(), as_of
    )


def mart_contractor_metrics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return order volume, spend, cadence and cancellations per contractor, highest spend first."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    metrics = models.store_metrics(
        warehouse, inputs.contractors(as_of), inputs.orders(), as_of
    )
    return sort_with_salted_ties(metrics, desc("total_spend"))


def build_marts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish all six models and return control totals computed from the published data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    models.ensure_raw_tables(warehouse, inputs)
    models.build_marts(warehouse, as_of)
    return models.control_totals(warehouse)


def fct_orders_incremental(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Refresh the fact table in two increments: loads before the ``as_of`` month, then the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_cutoff = datetime.combine(month_start(as_of), time(), timezone.utc)
    facts.refresh_fact(warehouse, inputs, loaded_before=load_cutoff)
    facts.refresh_fact(warehouse, inputs)
    return (
        facts.fact_table(warehouse).read().select(*marts.FACT_COLUMNS, "written_in_run")
    )


def order_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order change events into the fact table, tagging changed rows with the event ID."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.store_fact(warehouse, inputs.orders(), inputs.items())
    facts.merge_order_changes(warehouse, inputs, inputs.table("order_changes"))
    return facts.fact_table(warehouse).read().select(*marts.FACT_COLUMNS, "change_id")


def contractor_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contractor's latest state, tagging changed rows with the update ID."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.table("contractor_updates")
    return contractors.merge_contractor_updates(
        Warehouse.scratch(spark), inputs, updates
    )


def contractor_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contractor's SCD Type 2 plan history with validity periods and a current flag."""
    return contractors.store_plan_history(
        Warehouse.scratch(spark), Inputs(spark, data_dir)
    )


def _staging_view(
    spark: SparkSession, data_dir: str, feed: str, as_of: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    models.register_raw_table(warehouse, Inputs(spark, data_dir), feed)
    return models.publish_staging_view(warehouse, feed, as_of)
