"""DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.models`."""

from ordermason.queries.staging_sql import WITH_STAGING, ratio, total


def fact_sql(orders_table: str, extra_column: str = "") -> str:
    """Build the fact query over the cleaned ``orders_table``, appending ``extra_column``."""
    return f"""
        SELECT order_id, contractor_id, created_at, created_date, created_month, status,
               is_completed, is_cancelled, is_pending, total_amount AS order_total_amount,
               coalesce(amount, 0)::DECIMAL(38, 2) AS calculated_total_amount,
               (total_amount - coalesce(amount, 0))::DECIMAL(38, 2) AS amount_variance,
               abs(total_amount - coalesce(amount, 0)) > 0.01 AS has_amount_discrepancy,
               coalesce(lines, 0) AS line_item_count, coalesce(units, 0)::BIGINT AS total_units,
               {extra_column}
        FROM {orders_table}
        LEFT JOIN (SELECT order_id, count(*) AS lines, sum(quantity) AS units,
                          sum(line_amount) AS amount
                   FROM staged_items GROUP BY order_id) USING (order_id)
    """


def activity_status(days_inactive: str) -> str:
    """Build a CASE expression mapping days since the last completed order to an activity status."""
    return f"""
        CASE WHEN {days_inactive} > 90 THEN 'churned' WHEN {days_inactive} > 30 THEN 'at_risk'
             WHEN {days_inactive} <= 30 THEN 'active' ELSE 'never_ordered' END
    """


def with_models_sql(orders_table: str, as_of: str) -> str:
    """Extend ``WITH_STAGING`` with the six model CTEs for ``as_of``; marts use ``orders_table``."""
    return f"""
    {WITH_STAGING},
    stg_orders AS (SELECT * EXCLUDE (loaded_at) FROM staged_orders),
    stg_order_items AS (SELECT * EXCLUDE (loaded_at) FROM staged_items),
    stg_contractors AS (
        SELECT contractor_id, contractor_name, region, plan_type, created_date,
               (DATE '{as_of}' - created_date)::INTEGER AS days_on_platform, plan_tier
        FROM staged_contractors
    ),
    fct_orders AS ({fact_sql(orders_table)}),
    dim_contractors AS (
        SELECT contractor_id, contractor_name, region, plan_type, plan_tier,
               created_date AS contractor_created_date, days_on_platform,
               earliest AS first_order_date, latest AS last_order_date,
               bought AS lifetime_order_count, spend AS lifetime_spend,
               idle AS days_since_last_order, coalesce(idle > 60, true) AS is_at_churn_risk,
               {activity_status("idle")} AS activity_status
        FROM stg_contractors
        LEFT JOIN (SELECT contractor_id, min(created_date) AS earliest, max(created_date) AS latest,
                          count(*) AS bought, sum(total_amount) AS spend,
                          (DATE '{as_of}' - max(created_date))::INTEGER AS idle
                   FROM {orders_table} WHERE is_completed GROUP BY 1) USING (contractor_id)
    ),
    order_gaps AS (
        SELECT contractor_id, created_date - lag(created_date)
                   OVER (PARTITION BY contractor_id ORDER BY created_date) AS gap
        FROM {orders_table} WHERE is_completed AND created_date IS NOT NULL
    ),
    mart_contractor_metrics AS (
        SELECT contractor_id, contractor_name, region, plan_type, plan_tier,
               contractor_created_date, days_on_platform, activity_status, is_at_churn_risk,
               coalesce(placed, 0) AS total_orders, coalesce(bought, 0) AS completed_orders,
               coalesce(cancelled, 0) AS cancelled_orders, coalesce(spend, 0) AS total_spend,
               smallest AS min_order_amount, largest AS max_order_amount,
               {ratio("spend", "bought", 2)}::DECIMAL(18, 2) AS avg_order_value,
               mean_gap AS avg_days_between_orders,
               {ratio("100 * cancelled", "placed", 1)}::DOUBLE AS cancellation_rate_pct,
               earliest AS first_order_date, latest AS last_order_date, days_since_last_order
        FROM dim_contractors
        LEFT JOIN (SELECT contractor_id, count(*) AS placed,
                          count(*) FILTER (is_completed) AS bought,
                          count(*) FILTER (is_cancelled) AS cancelled,
                          {total("total_amount", "is_completed")} AS spend,
                          min(total_amount) FILTER (is_completed) AS smallest,
                          max(total_amount) FILTER (is_completed) AS largest,
                          min(created_date) AS earliest, max(created_date) AS latest
                   FROM {orders_table} GROUP BY contractor_id) USING (contractor_id)
        LEFT JOIN (SELECT contractor_id, {ratio("sum(gap)", "count(gap)", 1)}::DOUBLE AS mean_gap
                   FROM order_gaps GROUP BY contractor_id) USING (contractor_id)
    )
    """


WITH_MODELS = with_models_sql("staged_orders", "2024-06-30")

STG_ORDERS = f"{WITH_MODELS} SELECT * FROM stg_orders"
STG_CONTRACTORS = f"{WITH_MODELS} SELECT * FROM stg_contractors"
STG_ORDER_ITEMS = f"{WITH_MODELS} SELECT * FROM stg_order_items"
FCT_ORDERS = f"{WITH_MODELS} SELECT * FROM fct_orders"
DIM_CONTRACTORS = f"{WITH_MODELS} SELECT * FROM dim_contractors"
MART_CONTRACTOR_METRICS = f"""
    {WITH_MODELS} SELECT * FROM mart_contractor_metrics ORDER BY total_spend DESC
"""


def _control_totals_sql(model: str, zone: str, key: str, column: str) -> str:
    return f"""
        SELECT '{model}' AS model, '{zone}' AS zone, count(*) AS row_count,
               count(DISTINCT {key}) AS key_count, {total(column)} AS control_total
        FROM {model}
    """


BUILD_MARTS = f"""
    {WITH_MODELS}
    {_control_totals_sql("stg_orders", "staging", "order_id", "total_amount")}
    UNION ALL {_control_totals_sql("stg_contractors", "staging", "contractor_id", "plan_tier")}
    UNION ALL {_control_totals_sql("stg_order_items", "staging", "item_id", "line_amount")}
    UNION ALL {_control_totals_sql("fct_orders", "marts", "order_id", "amount_variance")}
    UNION ALL {_control_totals_sql("dim_contractors", "marts", "contractor_id", "lifetime_spend")}
    UNION ALL {_control_totals_sql("mart_contractor_metrics", "marts", "contractor_id", "total_spend")}
"""

_WRITTEN_IN_RUN = (
    "CASE WHEN order_id IN (FROM touched) THEN 2 ELSE 1 END AS written_in_run"
)

FCT_ORDERS_INCREMENTAL = f"""
    {WITH_STAGING},
    touched AS (
        SELECT order_id FROM staged_orders WHERE loaded_at >= TIMESTAMP '2024-06-01'
        UNION SELECT order_id FROM staged_items WHERE loaded_at >= TIMESTAMP '2024-06-01'
    )
    {fact_sql("staged_orders", _WRITTEN_IN_RUN)}
"""

ORDER_CHANGES_UPSERT = f"{WITH_STAGING} {fact_sql('orders_after_events', 'change_id')}"

CONTRACTOR_UPDATES_MERGE = f"""
    {WITH_STAGING}
    SELECT * EXCLUDE (updated_at)
    FROM (FROM current_contractors UNION ALL BY NAME FROM edits)
    QUALIFY row_number() OVER (
        PARTITION BY contractor_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""

# Extends WITH_STAGING with CTEs for the SCD Type 2 plan periods.
WITH_PLAN_PERIODS = f"""
    {WITH_STAGING},
    states AS (
        SELECT contractor_id, plan_type, NULL::TIMESTAMP AS valid_from FROM current_contractors
        UNION ALL
        SELECT contractor_id, plan_type, updated_at FROM edits
        QUALIFY row_number() OVER (
            PARTITION BY contractor_id, updated_at ORDER BY update_id DESC) = 1
    ),
    starts AS (
        SELECT * FROM states
        WINDOW timeline AS (PARTITION BY contractor_id ORDER BY valid_from NULLS FIRST)
        QUALIFY row_number() OVER timeline = 1
            OR lag(plan_type) OVER timeline IS DISTINCT FROM plan_type
    ),
    periods AS (
        SELECT contractor_id, (row_number() OVER in_order)::INTEGER AS version, plan_type,
               valid_from, lead(valid_from) OVER in_order AS valid_to,
               lead(valid_from) OVER in_order IS NULL AS is_current
        FROM starts
        WINDOW in_order AS (PARTITION BY contractor_id ORDER BY valid_from NULLS FIRST)
    )
"""

CONTRACTOR_PLAN_HISTORY = f"{WITH_PLAN_PERIODS} SELECT * FROM periods"
