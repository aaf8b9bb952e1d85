"""Reports built on mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
)

from ordermason.functions.dates import build_date_spine
from ordermason.functions.numbers import MONEY
from ordermason.operators.keys import join_skewed
from ordermason.operators.orders import filter_revenue_orders

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size places a quantile within 0.04% of its true rank.
_QUANTILE_SKETCH_SIZE = 8192


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def active_contractors(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    windows: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Estimate the distinct contractors with a completed order on each day or the N days before.

    Orders are aggregated into one sketch per day, and each window is a union of those sketches.
    """
    max_lookback = max(windows)
    daily_sketches = (
        filter_revenue_orders(orders)
        .filter(
            col("created_date").between(
                start_date - timedelta(days=max_lookback), end_date
            )
        )
        .groupBy("created_date")
        .agg(_distinct_sketch(col("contractor_id")).alias("buyers"))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") <= days, col("buyers")))
        ).alias(f"active_l{days}d")
        for days in windows
    ]
    return (
        build_date_spine(
            orders.sparkSession, "calendar_date", start_date, end_date, "day"
        )
        .withColumn("age", explode(sequence(lit(0), lit(max_lookback))))
        .withColumn("created_date", date_sub("calendar_date", "age"))
        .join(daily_sketches, "created_date", "left")
        .groupBy("calendar_date")
        .agg(*estimates)
    )


def order_value_quantiles(
    orders: DataFrame, contractors: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of completed order value per region and plan.

    ``contractors`` must have one row per id. The sketch stores integer cents, so every estimate is
    an amount present in the data.
    """
    segments = contractors.select("contractor_id", "region", "plan_type")
    cents = (col("total_amount") * 100).cast("bigint")

    def estimate_percentile(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (estimate.cast("decimal(18,0)") / 100)
            .cast(MONEY)
            .alias(f"p{percentile}_amount")
        )

    return (
        join_skewed(orders.filter("is_completed"), segments, ["contractor_id"], "inner")
        .groupBy("region", "plan_type")
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "region", "plan_type", "order_count", *map(estimate_percentile, percentiles)
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank, padded and approximate distinct counts, max length."""

    def build_profile(name: str) -> Column:
        value = col(name)
        trimmed = trim(value)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(trimmed == "").alias("blank_count"),
            count_if((trimmed != "") & (trimmed != value)).alias("padded_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(_distinct_sketch(value)).alias("distinct_estimate"),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )
