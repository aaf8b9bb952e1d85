"""Data quality checks, run by type or together as a gate. A check passes if it returns no rows."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ordermason.functions.dates import end_of_day
from ordermason.functions.frames import union_labelled
from ordermason.operators import freshness, marts, products, quality, spikes
from ordermason.operators.constraints import DeclaredChecks
from ordermason.plans import quality as gates
from ordermason.queries import REPORT_DATE
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the result of every data quality check and whether the marts were published."""
    inputs = Inputs(spark, data_dir)
    return gates.quality_gate(
        Warehouse.scratch(spark), inputs, end_of_day(as_of)
    ).report


def fact_error_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return all violations of the ten blocking checks on the order fact table."""
    inputs = Inputs(spark, data_dir)
    return quality.error_suite(
        inputs.fact(), inputs.contractors(as_of), end_of_day(as_of)
    )


def fact_warning_suite(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find completed orders with amount discrepancies and contractors with a monthly spike."""
    return quality.warning_suite(Inputs(spark, data_dir).fact(), as_of)


def fact_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the quarantined fact rows with the blocking checks that each one failed."""
    inputs = Inputs(spark, data_dir)
    return gates.quarantine_fact(
        Warehouse.scratch(spark), inputs, end_of_day(as_of)
    ).select(
        "order_id",
        "contractor_id",
        "created_at",
        "status",
        "order_total_amount",
        "failed_checks",
    )


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each of the six models."""
    return _declared_checks(spark, data_dir, dated=[]).unique()


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed and list the columns with conflicting values."""
    feeds = Inputs(spark, data_dir).raw_feeds()
    conflicts = {
        feed: quality.find_duplicate_key_conflicts(df, feed)
        for feed, df in feeds.items()
    }
    return union_labelled("feed", conflicts)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate their model's not-null constraints."""
    return _declared_checks(
        spark, data_dir, dated=["stg_orders", "fct_orders"]
    ).not_null()


def accepted_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses, regions, plans and activity statuses outside their accepted values."""
    return _declared_checks(
        spark, data_dir, dated=["dim_contractors"]
    ).accepted_values()


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations: line items without an order and orders without a contractor."""
    return _declared_checks(spark, data_dir, dated=[]).relationships()


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check each feed's freshness at noon UTC the day after ``as_of``, when its load is due."""
    now = datetime.combine(as_of + timedelta(days=1), time(12), timezone.utc)
    return gates.check_freshness(Inputs(spark, data_dir), now).report


def load_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past load gaps that exceeded the freshness thresholds, with the resulting backlog."""
    return freshness.find_load_gaps(Inputs(spark, data_dir).raw_feeds())


def weekly_volume_spike(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find contractors whose order count this week exceeds three times their 12-week average."""
    return spikes.weekly_volume_spikes(Inputs(spark, data_dir).orders(), as_of)


def spike_factor_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backtest how often the weekly spike warning fires per region and plan at several factors."""
    inputs = Inputs(spark, data_dir)
    return spikes.spike_factor_backtest(
        inputs.orders(), inputs.current_contractors(), as_of
    )


def amount_variance_by_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize header vs. line item variance per contractor, with its largest-variance order."""
    return marts.amount_variance_by_contractor(
        Inputs(spark, data_dir).fact(dated=False)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced far from the product median, e.g. due to a misplaced decimal point."""
    return products.unit_price_outliers(Inputs(spark, data_dir).items())


def _declared_checks(
    spark: SparkSession, data_dir: str, dated: list[str]
) -> DeclaredChecks:
    """Build the checks for all six models; only models in ``dated`` read the order timestamps."""
    inputs = Inputs(spark, data_dir)
    models = inputs.models(REPORT_DATE, dated=False)
    if dated:
        models |= {
            name: df for name, df in inputs.models(REPORT_DATE).items() if name in dated
        }
    return DeclaredChecks(models, quality.MODEL_CONSTRAINTS)
