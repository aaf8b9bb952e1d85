"""Revenue by month, day, region, plan and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from ordermason.functions.dates import end_of_day
from ordermason.functions.frames import union_labelled
from ordermason.functions.numbers import MONEY_TOTAL
from ordermason.operators import estimates, plan_history, products, revenue
from ordermason.plans.contractors import store_plan_history
from ordermason.plans.published import export_report
from ordermason.plans.quality import publish_valid_marts
from ordermason.queries import REPORT_DATE
from ordermason.session import run_concurrently
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse

_BUSINESS_REPORTS = (
    "mrr_trend",
    "regional_aov",
    "retention_by_plan",
    "lapsed_contractors",
)


def mrr_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return revenue, growth, buyer count and average order value for the last six months."""
    return revenue.mrr_trend(Inputs(spark, data_dir).orders(), as_of)


def mrr_movements(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split monthly revenue changes into new, reactivated, expansion, contraction and lost MRR."""
    return revenue.mrr_movements(Inputs(spark, data_dir).orders(), as_of)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return year-over-year net revenue retention by month and plan."""
    inputs = Inputs(spark, data_dir)
    return revenue.net_revenue_retention(
        inputs.orders(), inputs.current_contractors(), as_of
    )


def mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-close change in each month's revenue caused by late-arriving orders."""
    return revenue.mrr_restatement(Inputs(spark, data_dir).orders(keep=["loaded_at"]))


def daily_revenue_calendar(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return revenue for every day of the year, with trailing and month-to-date totals."""
    year_bounds = date(as_of.year, 1, 1), date(as_of.year, 12, 31)
    return revenue.daily_revenue_calendar(
        Inputs(spark, data_dir).orders(), *year_bounds
    )


def regional_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the average value of their completed orders."""
    inputs = Inputs(spark, data_dir)
    return revenue.regional_aov(
        inputs.orders(dated=False), inputs.contractors(REPORT_DATE)
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend, buyers and cancellation rate by region and plan, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return revenue.revenue_by_segment(inputs.orders(), inputs.current_contractors())


def revenue_by_plan_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by the plan each contractor was on at order time."""
    inputs = Inputs(spark, data_dir)
    history = store_plan_history(Warehouse.scratch(spark), inputs)
    return plan_history.revenue_by_plan_at_order(inputs.orders(), history)


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and other plan changes per month."""
    history = store_plan_history(Warehouse.scratch(spark), Inputs(spark, data_dir))
    return plan_history.plan_migrations(history)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value by region and plan."""
    inputs = Inputs(spark, data_dir)
    return estimates.order_value_quantiles(
        inputs.orders(dated=False), inputs.current_contractors()
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by spend in each region."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders(dated=False)
    contractors = inputs.current_contractors()
    return products.top_products_by_region(inputs.items(), orders, contractors)


def published_mart_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish validated marts, export the four business reports and unpivot their metrics."""
    warehouse = Warehouse.scratch(spark)
    publish_valid_marts(warehouse, Inputs(spark, data_dir), end_of_day(as_of))

    def export_and_unpivot(report_name: str) -> DataFrame:
        report = export_report(warehouse, report_name, as_of)
        metrics = [
            field.name
            for field in report.schema
            if isinstance(field.dataType, NumericType)
        ]
        row_key = col(report.columns[0]).alias("row_key")
        wide_df = report.select(
            row_key, *[col(metric).cast(MONEY_TOTAL) for metric in metrics]
        )
        return wide_df.distinct().unpivot("row_key", metrics, "measure", "figure")

    return union_labelled(
        "report", run_concurrently(spark, export_and_unpivot, _BUSINESS_REPORTS)
    )
