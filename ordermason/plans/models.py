"""Build and publish the raw tables, staging views, fact table, dimension table and metrics mart."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from ordermason.functions.frames import quoted, union_labelled
from ordermason.functions.numbers import sum_or_zero
from ordermason.operators import marts, staging
from ordermason.plans.facts import store_fact
from ordermason.plans.published import releasing
from ordermason.schemas import FEED_COLUMNS, FEEDS
from ordermason.session import run_concurrently
from ordermason.sources import batches
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse

# Model name -> (zone, key column, column summed for the control total).
_CONTROLS = {
    "stg_orders": ("staging", "order_id", "total_amount"),
    "stg_contractors": ("staging", "contractor_id", "plan_tier"),
    "stg_order_items": ("staging", "item_id", "line_amount"),
    "fct_orders": ("marts", "order_id", "amount_variance"),
    "dim_contractors": ("marts", "contractor_id", "lifetime_spend"),
    "mart_contractor_metrics": ("marts", "contractor_id", "total_spend"),
}


def register_raw_table(warehouse: Warehouse, inputs: Inputs, feed: str) -> None:
    """Register the feed's input table as the view ``raw.<feed>``, without copying data."""
    path = inputs.path(f"raw_{feed}")
    predicate = batches.active_rows_predicate(warehouse.spark, path) or "true"
    warehouse.publish_view(
        "raw", feed, f"SELECT * FROM parquet.{quoted(path)} WHERE {predicate}"
    )


def ensure_raw_tables(warehouse: Warehouse, inputs: Inputs) -> None:
    """Register raw tables missing from the catalog, preferring loaded tables over the inputs."""

    def register_if_missing(feed: str) -> None:
        raw_table = warehouse.table("raw", feed)
        if warehouse.spark.catalog.tableExists(raw_table.name):
            return
        if raw_table.exists():
            raw_table.publish()
        else:
            register_raw_table(warehouse, inputs, feed)

    run_concurrently(warehouse.spark, register_if_missing, FEEDS)


def publish_staging_view(warehouse: Warehouse, feed: str, as_of: date) -> DataFrame:
    """Publish ``staging.stg_<feed>``, a view that cleans ``raw.<feed>`` at query time."""
    query = staging.view_sql(feed, warehouse.name("raw", feed), as_of)
    warehouse.publish_view("staging", f"stg_{feed}", query)
    return warehouse.read("staging", f"stg_{feed}")


def publish_staging_views(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Run :func:`publish_staging_view` for every feed."""
    publish = partial(publish_staging_view, warehouse, as_of=as_of)
    return run_concurrently(warehouse.spark, publish, FEEDS)


def store_dimension(
    warehouse: Warehouse, contractors: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild and overwrite ``marts.dim_contractors``."""
    dim = marts.dim_contractors(contractors, orders, as_of)
    return warehouse.table("marts", "dim_contractors").replace(dim)


def store_metrics(
    warehouse: Warehouse, contractors: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild and overwrite ``marts.mart_contractor_metrics``."""
    metrics = marts.contractor_metrics(contractors, orders, as_of)
    return warehouse.table("marts", "mart_contractor_metrics").replace(metrics)


def build_marts(warehouse: Warehouse, as_of: date) -> None:
    """Build and publish all six models from the tables in the ``raw`` zone.

    Raw orders are cleaned only once, to build the fact table. The dimension and the metrics mart
    then read the persisted fact table.
    """
    staging_views = publish_staging_views(warehouse, as_of)
    with releasing(warehouse):
        fact = store_fact(
            warehouse, staging_views["orders"], staging_views["order_items"]
        )
        orders = marts.fact_as_orders(fact)
        dim = store_dimension(warehouse, staging_views["contractors"], orders, as_of)
        store_metrics(warehouse, dim, orders, as_of)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and control total of each model in the catalog."""
    totals_by_model = {
        model: warehouse.read(zone, model).agg(
            lit(zone).alias("zone"),
            count("*").alias("row_count"),
            count_distinct(key_col).alias("key_count"),
            sum_or_zero(control_col).alias("control_total"),
        )
        for model, (zone, key_col, control_col) in _CONTROLS.items()
    }
    return union_labelled("model", totals_by_model)


def store_rejects(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Write raw rows rejected by staging to ``rejects.<feed>`` and list them for correction."""

    def write_feed_rejects(feed: str) -> DataFrame:
        rejects = staging.MODELS[feed].rejects(inputs.table(f"raw_{feed}"))
        record_key = col(FEED_COLUMNS[feed][0]).alias("record_key")
        stored_rejects = warehouse.table("rejects", feed).replace(rejects)
        return stored_rejects.select(record_key, "reason", "bad_value", "loaded_at")

    return union_labelled(
        "feed", run_concurrently(warehouse.spark, write_feed_rejects, FEEDS)
    )
