"""Tests that sketch-based reports match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ordermason.operators import estimates
from ordermason.queries import feeds, retention, revenue
from ordermason.queries.staging_sql import WITH_STAGING
from tests.support import run_sql

ALL_DATASETS = pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


@ALL_DATASETS
def test_active_contractors(spark, folders, tables):
    sql = f"{WITH_STAGING} SELECT DISTINCT contractor_id, created_date FROM purchases"
    _, purchases = run_sql(sql, folders[tables])
    rows = retention.active_contractors(spark, folders[tables]).collect()

    assert len({row.calendar_date for row in rows}) == len(rows) == 182
    for day, *approx_counts in rows:
        order_ages = [
            (buyer, (day - order_date).days)
            for buyer, order_date in purchases
            if order_date <= day
        ]
        for window_days, estimate in zip((30, 60, 90), approx_counts, strict=True):
            assert is_close(
                estimate,
                len({buyer for buyer, age in order_ages if age <= window_days}),
            )


@ALL_DATASETS
def test_order_value_quantiles(spark, folders, tables):
    sql = f"""
        {WITH_STAGING} SELECT region, plan_type, total_amount
        FROM staged_orders JOIN current_contractors USING (contractor_id)
        WHERE is_completed ORDER BY total_amount
    """
    groups = defaultdict(list)
    for region, plan, amount in run_sql(sql, folders[tables])[1]:
        groups[region, plan].append(amount)
    rows = revenue.order_value_quantiles(spark, folders[tables]).collect()

    assert len(rows) == len(groups)
    for region, plan, count, *approx_quantiles in rows:
        amounts = groups[region, plan]
        tolerance = 0.002 * count + 1
        assert count == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@ALL_DATASETS
def test_column_profile(spark, folders, tables):
    rows = feeds.raw_column_profile(spark, folders[tables]).collect()
    assert len(rows) == 15
    for feed, column, *exact_stats, distinct_estimate in rows:
        _, raw_rows = run_sql(f"SELECT {column} FROM raw_{feed}", folders[tables])
        non_null_values = [value for (value,) in raw_rows if value is not None]
        assert exact_stats == [
            len(raw_rows),
            len(raw_rows) - len(non_null_values),
            sum(value.strip(" ") == "" for value in non_null_values),
            sum(value.strip(" ") not in ("", value) for value in non_null_values),
            max(map(len, non_null_values), default=None),
        ]
        assert is_close(distinct_estimate, len(set(non_null_values)))


def test_error_bounds_hold_when_data_exceeds_sketch_capacity(spark):
    num_rows = 500_000
    orders = spark.range(num_rows).selectExpr(
        "'C1' AS contractor_id",
        "true AS is_completed",
        f"CAST(id * 7919 % {num_rows} + 1 AS decimal(18,2)) AS total_amount",
    )
    contractors = spark.sql(
        "SELECT 'C1' AS contractor_id, 'west' AS region, 'starter' AS plan_type"
    )
    *_, p50, p90, p99 = estimates.order_value_quantiles(orders, contractors).first()
    expected = [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows]
    assert [float(p50), float(p90), float(p99)] == pytest.approx(
        expected, abs=0.002 * num_rows
    )

    text_df = orders.selectExpr("string(total_amount) AS text")
    assert is_close(
        estimates.profile_columns(text_df, ["text"]).first().distinct_estimate, num_rows
    )
