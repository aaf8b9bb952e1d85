"""Run the daily warehouse pipeline over consecutive days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermason.functions.dates import midnight_after
from ordermason.functions.frames import union_all
from ordermason.plans.cycle import WarehouseCycle
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def warehouse_daily_cycle(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report affected orders, totals, check failures and release status for the last three days.

    The first two runs read loads through the following day and events through the run date. The
    final run has no cutoffs.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    reports = []
    for days_ago in (2, 1, 0):
        run_date = as_of - timedelta(days=days_ago)
        cutoffs = {
            "loaded_before": midnight_after(run_date, 1),
            "changed_before": midnight_after(run_date),
        }
        cycle = WarehouseCycle(
            warehouse, inputs, run_date, **(cutoffs if days_ago else {})
        )
        reports.append(cycle.run().report)
    return union_all(reports)
