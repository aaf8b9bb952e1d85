"""Queries for source feed schemas, records and rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from ordermason.functions.frames import union_labelled
from ordermason.operators import estimates, raw_reports
from ordermason.operators.keys import sort_with_salted_ties
from ordermason.plans import branch_files, models
from ordermason.schemas import FEED_COLUMNS
from ordermason.sources.csv_files import export_result
from ordermason.sources.drifting_csv import SchemaDriftReader
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse


def raw_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each branch feed's columns and inferred types, flagging added or removed columns."""
    return branch_files.crawl(
        Warehouse.scratch(spark), Inputs(spark, data_dir).table("feed_lines")
    )


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch files into one typed raw table per feed and report the table sizes."""
    lines = Inputs(spark, data_dir).table("feed_lines")
    return branch_files.load_raw_tables(Warehouse.scratch(spark), lines)


def read_drifting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch order records, mapping values to columns using each file's own header."""
    lines = Inputs(spark, data_dir).table("feed_lines")
    orders = branch_files.combine_files(Warehouse.scratch(spark), lines, "orders")
    output_cols = ["file_path", *FEED_COLUMNS["orders"], "po_number", "channel"]
    missing_cols = {
        name: lit(None).cast("string")
        for name in output_cols
        if name not in orders.columns
    }
    return orders.withColumns(missing_cols).select(*output_cols)


def ingest_drifting_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the branch files and report each column's completeness."""
    lines = Inputs(spark, data_dir).table("feed_lines")
    return branch_files.ingest_drifting_feeds(Warehouse.scratch(spark), lines)


def malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from the branch files so that the branches can resend them."""
    return SchemaDriftReader(
        Inputs(spark, data_dir).table("feed_lines")
    ).malformed_lines()


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row rejected by staging, with the rejection reason."""
    return models.store_rejects(Warehouse.scratch(spark), Inputs(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, length and approximate distinct count."""
    feeds = Inputs(spark, data_dir).raw_feeds()
    return union_labelled(
        "feed",
        {
            feed: estimates.profile_columns(feeds[feed], FEED_COLUMNS[feed])
            for feed in feeds
        },
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 latest raw orders, uncleaned, as CSV and return them."""
    latest_orders = raw_reports.recent_orders(
        Inputs(spark, data_dir).table("raw_orders")
    )
    exported = export_result(latest_orders, Warehouse.scratch(spark).folder("results"))
    # Row order is not guaranteed when reading files back, so sort again.
    return raw_reports.recent_orders(exported)


def contractor_spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed-order spend per contractor from the raw feed as CSV and return it."""
    spend = raw_reports.contractor_spend(Inputs(spark, data_dir).table("raw_orders"))
    exported = export_result(spend, Warehouse.scratch(spark).folder("results"))
    return sort_with_salted_ties(exported, desc_nulls_last("total_spend"))
