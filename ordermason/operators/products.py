"""Order line reports: top products and unit price outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, log, row_number, when

from ordermason.functions.numbers import coalesce_zero, total
from ordermason.operators.keys import join_skewed

# Price bands are about 0.4% wide, which covers every possible price with fewer than 11,000 bands.
_BINS_PER_LOG_UNIT = 256


def top_products_by_region(
    items: DataFrame, orders: DataFrame, contractors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products in each region by spend on completed orders.

    ``contractors`` must have one row per id. Each order line counts once per region, even if its
    order is duplicated. Ties are broken by ascending product id.
    """
    completed_orders = orders.filter("is_completed").select("order_id", "contractor_id")
    regions = contractors.select("contractor_id", "region")
    order_regions = (
        join_skewed(completed_orders, regions, ["contractor_id"], "inner")
        .select("order_id", "region")
        .distinct()
    )
    # Pre-aggregate by order and product to shrink large orders and avoid a distinct order count.
    order_products = items.groupBy("order_id", "product_id").agg(
        total("line_amount").alias("line_spend"), F.sum("quantity").alias("total_units")
    )
    rank_window = Window.partitionBy("region").orderBy(desc("line_spend"), "product_id")
    return (
        order_products.join(order_regions, "order_id")
        .groupBy("region", "product_id")
        .agg(
            total("line_spend").alias("line_spend"),
            F.sum("total_units").alias("total_units"),
            count("*").alias("order_count"),
        )
        .withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .select(
            "region",
            "spend_rank",
            "product_id",
            "line_spend",
            "total_units",
            "order_count",
        )
    )


def median_prices(items: DataFrame) -> DataFrame:
    """Return the exact median ``unit_price`` per product, using the lower median for even counts.

    To avoid sending all of a product's prices to one task, line counts per price band identify the
    band that contains the median. Only the distinct prices in that band are then sorted.
    """
    # Keep the band non-nullable. Otherwise each use of price_counts would get its own null filter,
    # preventing Spark from reusing a single scan.
    band = coalesce_zero(floor(log("unit_price") * _BINS_PER_LOG_UNIT))
    price_counts = (
        items.groupBy("product_id", "unit_price")
        .agg(count("*").alias("lines"))
        .withColumn("band", band)
    )
    median_position = ceil(F.sum("lines").over(Window.partitionBy("product_id")) / 2)
    band_counts = price_counts.groupBy("product_id", "band").agg(
        F.sum("lines").alias("lines")
    )
    median_band = _find_value_at_position(
        band_counts.withColumn("position", median_position), ["product_id"], "band"
    )
    median_band_prices = price_counts.join(median_band, ["product_id", "band"])
    return _find_value_at_position(
        median_band_prices, ["product_id", "band"], "unit_price"
    ).select("product_id", col("unit_price").alias("median_price"))


def _find_value_at_position(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row per group whose cumulative line count reaches ``position``.

    Rows are ordered by ``value_col``. The returned ``position`` is relative to that row's lines.
    """
    preceding_lines = F.sum("lines").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    ) - col("lines")
    return (
        counts.withColumn("position", col("position") - preceding_lines)
        .filter(col("position").between(1, col("lines")))
        .drop("lines")
    )


def unit_price_outliers(items: DataFrame, factor: int = 3) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below the product's median."""
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        items.join(median_prices(items), "product_id")
        .select(
            "item_id",
            "order_id",
            "product_id",
            price,
            median,
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )
