"""DuckDB reference SQL for :mod:`ordermason.queries.features`."""

from datetime import date, timedelta

from ordermason.functions.dates import month_ends
from ordermason.queries.staging_sql import (
    WITH_STAGING,
    with_input_cutoffs,
    ratio,
    total,
)

_SUNDAYS = "[DATE '2024-01-07' + 7 * week_no::INTEGER FOR week_no IN range(26)]"


def features_sql(orders_table: str, dates: str) -> str:
    """Build the feature query over the cleaned ``orders_table`` for a SQL list of ``dates``."""
    return f"""
        WITH snapshots AS (SELECT *, unnest({dates}) AS event_time FROM current_contractors),
        seen AS (
            SELECT s.*, event_time - o.created_date AS age,
                   is_completed, is_cancelled, total_amount,
                   o.created_date - lag(o.created_date) OVER (
                       PARTITION BY s.contractor_id, event_time, is_completed
                       ORDER BY o.created_date
                   ) AS gap
            FROM snapshots s
            LEFT JOIN {orders_table} o
                ON o.contractor_id = s.contractor_id AND o.created_date <= event_time
        )
        SELECT contractor_id AS record_id, event_time, plan_type, plan_tier, region,
               (event_time - created_date)::INTEGER AS days_on_platform,
               floor(days_on_platform / 30)::INTEGER AS months_on_platform,
               coalesce(min(age), 999)::INTEGER AS days_since_last_order,
               count(*) FILTER (is_completed AND age <= 30) AS orders_l30d,
               count(*) FILTER (is_completed AND age <= 60) AS orders_l60d,
               count(*) FILTER (is_completed AND age <= 90) AS orders_l90d,
               count(*) FILTER (is_completed) AS orders_lifetime,
               {total("total_amount", "is_completed AND age <= 30")} AS spend_l30d,
               {total("total_amount", "is_completed AND age <= 90")} AS spend_l90d,
               {total("total_amount", "is_completed")} AS spend_lifetime,
               spend_lifetime::DOUBLE / nullif(orders_lifetime, 0) AS avg_order_value_lifetime,
               count(*) FILTER (is_cancelled) AS cancelled_orders_lifetime,
               coalesce({ratio("100 * cancelled_orders_lifetime", "count(age)", 2)}, 0)::DOUBLE
                   AS cancellation_rate_pct,
               orders_l30d - count(*) FILTER (is_completed AND age BETWEEN 31 AND 60)
                   AS order_count_mom_delta,
               spend_l30d - {total("total_amount", "is_completed AND age BETWEEN 31 AND 60")}
                   AS spend_mom_delta,
               avg(gap) FILTER (is_completed) AS avg_days_between_orders,
               stddev_samp(gap) FILTER (is_completed) AS stddev_days_between_orders,
               {ratio("orders_l30d", "orders_lifetime", 4)}::DOUBLE AS orders_l30d_share,
               {ratio("spend_l90d", "spend_lifetime", 4)}::DOUBLE AS spend_l90d_share
        FROM seen GROUP BY contractor_id, event_time, plan_type, plan_tier, region, created_date
    """


def _typed_features_sql(dates: str) -> str:
    integer_cols = (
        "plan_tier",
        "days_on_platform",
        "months_on_platform",
        "days_since_last_order",
    )
    spend_cols = ("spend_l30d", "spend_l90d", "spend_lifetime", "spend_mom_delta")
    col_types = dict.fromkeys(integer_cols, "BIGINT") | dict.fromkeys(
        spend_cols, "DOUBLE"
    )
    col_types["event_time"] = "VARCHAR"
    casts = ", ".join(
        f"{name}::{data_type} AS {name}" for name, data_type in col_types.items()
    )
    return f"SELECT * REPLACE ({casts}) FROM ({features_sql('staged_orders', dates)})"


def _churn_label_sql(day: str) -> str:
    return f"""
        CASE WHEN EXISTS (FROM purchases o WHERE o.contractor_id = r.record_id
                          AND o.created_date BETWEEN {day} + 1 AND {day} + 90
                          AND o.created_date <= '2024-06-30')
             THEN 0 WHEN r.record_id IS NOT NULL AND {day} + 90 <= '2024-06-30' THEN 1 END
    """


REPORT_DAY = "[DATE '2024-06-30']"

CHURN_FEATURES = f"{WITH_STAGING} FROM ({features_sql('staged_orders', REPORT_DAY)})"

CHURN_FEATURES_BACKFILL = (
    f"{WITH_STAGING} FROM ({features_sql('staged_orders', _SUNDAYS)})"
)

CHURN_LABELS = f"""
    {WITH_STAGING}
    SELECT *, {_churn_label_sql("snapshot_date")} AS churned
    FROM (SELECT contractor_id AS record_id, unnest({_SUNDAYS}) AS snapshot_date
          FROM current_contractors) r
"""

CHURN_TRAINING_SET = f"""
    {WITH_STAGING}
    SELECT request_id, r.record_id, label_date, write_id, event_time, plan_type, region,
           days_since_last_order, orders_l7d, orders_l30d, orders_l90d, spend_l90d,
           {_churn_label_sql("label_date")} AS churned
    FROM label_requests r
    LEFT JOIN feature_history h ON h.record_id = r.record_id AND event_time <= label_date
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, write_id DESC) = 1
"""

FEATURE_STORE_DAILY_APPEND = WITH_STAGING + _typed_features_sql(
    "[DATE '2024-06-28', DATE '2024-06-29', DATE '2024-06-30']"
)

FEATURE_STORE_LATEST = """
    SELECT record_id, event_time, write_id, plan_type, region, days_since_last_order, orders_l7d,
           orders_l30d, orders_l90d, spend_l90d
    FROM feature_history
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC, write_id DESC) = 1
"""

FEATURE_STORE_EVOLVE = f"""
    {WITH_STAGING} {_typed_features_sql(REPORT_DAY)}
    UNION ALL BY NAME SELECT * EXCLUDE (write_id), write_id FROM feature_history
"""


def _point_in_time_snapshot_sql(day: date) -> str:
    query = WITH_STAGING + _typed_features_sql(f"[DATE '{day}']")
    return f"FROM ({with_input_cutoffs(query, str(day + timedelta(days=1)))})"


FEATURE_STORE_CYCLE = f"""
    WITH store AS MATERIALIZED (
        {" UNION ALL ".join(map(_point_in_time_snapshot_sql, month_ends(date(2024, 6, 30), 6)))}
        UNION ALL BY NAME SELECT * REPLACE (event_time::VARCHAR AS event_time) FROM feature_history
    )
    FROM (
        {WITH_STAGING}
        SELECT request_id, r.record_id, label_date, event_time, write_id,
               s.* EXCLUDE (record_id, event_time, write_id), {_churn_label_sql("label_date")} AS churned,
               (SELECT max(n.event_time) FROM store n WHERE n.record_id = r.record_id)
                   AS served_event_time
        FROM label_requests r
        LEFT JOIN store s ON s.record_id = r.record_id AND event_time::DATE <= label_date
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY event_time DESC, write_id DESC NULLS FIRST) = 1
    )
"""
