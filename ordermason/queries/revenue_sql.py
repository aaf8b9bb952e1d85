"""DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.revenue`."""

from ordermason.queries.models_sql import WITH_PLAN_PERIODS, with_models_sql
from ordermason.queries.quality_sql import IS_VALID_FACT_ROW
from ordermason.queries.retention_sql import LAPSED_CONTRACTORS, RETENTION_BY_PLAN
from ordermason.queries.staging_sql import WITH_STAGING, ratio, total

MRR_TREND = f"""
    {WITH_STAGING}
    SELECT strftime(created_month, '%Y-%m') AS month, mrr,
           {ratio("100 * (mrr - before)", "before", 1)}::DOUBLE AS mrr_growth_pct,
           buyers AS active_contractors, placed AS order_count,
           {ratio("mrr", "placed", 2)}::DECIMAL(18, 2) AS avg_order_value
    FROM (SELECT created_month, sum(total_amount) AS mrr, count(DISTINCT contractor_id) AS buyers,
                 count(*) AS placed, lag(sum(total_amount)) OVER (ORDER BY created_month) AS before
          FROM purchases WHERE created_date >= '2024-01-01' GROUP BY created_month)
    ORDER BY month
"""

MRR_MOVEMENTS = f"""
    {WITH_STAGING},
    months AS (SELECT make_date(2024, month_no, 1) AS month FROM range(1, 7) t(month_no)),
    spend AS (
        SELECT month, {total("total_amount", "created_month = month")} AS now,
               {total("total_amount", "created_month = month - INTERVAL 1 MONTH")} AS before,
               {total("total_amount", "created_month < month")} AS ever
        FROM months LEFT JOIN purchases ON created_month <= month GROUP BY month, contractor_id
    )
    SELECT strftime(month, '%Y-%m') AS month, {total("before")} AS opening_mrr,
           {total("now", "ever = 0")} AS new_mrr,
           {total("now", "before = 0 AND ever > 0")} AS reactivated_mrr,
           {total("now - before", "before > 0 AND now > before")} AS expansion_mrr,
           {total("before - now", "now > 0 AND now < before")} AS contraction_mrr,
           {total("before", "now = 0")} AS lost_mrr, {total("now")} AS closing_mrr
    FROM spend GROUP BY spend.month
"""

NET_REVENUE_RETENTION = f"""
    {WITH_STAGING},
    monthly AS (
        SELECT contractor_id, created_month, sum(total_amount) AS spend FROM purchases GROUP BY ALL
    ),
    pairs AS (
        SELECT base.contractor_id, strftime(base.created_month, '2024-%m') AS month,
               base.spend AS before, coalesce(later.spend, 0) AS now
        FROM monthly base
        LEFT JOIN monthly later ON later.contractor_id = base.contractor_id
            AND later.created_month = base.created_month + INTERVAL 1 YEAR
        WHERE base.created_month BETWEEN '2023-01-01' AND '2023-06-01' AND base.spend > 0
    )
    SELECT month, plan_type, count(*) AS base_contractors,
           count(*) FILTER (now > 0) AS retained_contractors,
           {total("before")} AS base_mrr, {total("now")} AS retained_mrr,
           {ratio("100 * retained_mrr", "base_mrr", 1)}::DOUBLE AS net_retention_pct,
           {ratio("100 * sum(least(before, now))", "base_mrr", 1)}::DOUBLE AS gross_retention_pct
    FROM pairs JOIN current_contractors USING (contractor_id) GROUP BY month, plan_type
"""

MRR_RESTATEMENT = f"""
    {WITH_STAGING}
    SELECT strftime(created_month, '%Y-%m') AS month,
           {total("total_amount", "NOT is_late")} AS mrr_at_close,
           {total("total_amount", "is_late")} AS late_mrr, {total("total_amount")} AS final_mrr,
           count(*) FILTER (is_late) AS late_orders,
           {ratio("100 * late_mrr", "mrr_at_close", 2)}::DOUBLE AS restated_pct
    FROM (SELECT *, loaded_at >= last_day(created_date) + 2 AS is_late FROM purchases)
    GROUP BY created_month
"""

DAILY_REVENUE_CALENDAR = f"""
    {WITH_STAGING}
    SELECT calendar_date, count(*) FILTER (created_date = calendar_date) AS order_count,
           count(DISTINCT contractor_id) FILTER (created_date = calendar_date)
               AS active_contractors,
           {total("total_amount", "created_date = calendar_date")} AS spend,
           {total("total_amount")} AS spend_l30d,
           {total("total_amount", "created_month = date_trunc('month', calendar_date)")}
               AS spend_month_to_date
    FROM (SELECT DATE '2024-01-01' + day_no::INTEGER AS calendar_date FROM range(366) t(day_no))
    LEFT JOIN purchases ON created_date BETWEEN calendar_date - 30 AND calendar_date
    GROUP BY calendar_date
"""

REGIONAL_AOV = f"""
    {WITH_STAGING}
    SELECT region, count(DISTINCT contractor_id) AS contractor_count, count(*) AS total_orders,
           {total("total_amount")} AS total_spend,
           {ratio("total_spend", "total_orders", 2)}::DECIMAL(18, 2) AS avg_order_value,
           min(total_amount) AS min_order_value, max(total_amount) AS max_order_value
    FROM staged_orders JOIN staged_contractors USING (contractor_id)
    WHERE is_completed GROUP BY region ORDER BY avg_order_value DESC
"""

REVENUE_BY_SEGMENT = f"""
    {WITH_STAGING}
    SELECT created_month, level,
           CASE WHEN level LIKE 'region%' THEN c.region END AS region,
           CASE WHEN level LIKE '%plan' THEN c.plan_type END AS plan_type,
           count(*) AS total_orders, count(*) FILTER (is_cancelled) AS cancelled_orders,
           {ratio("100 * cancelled_orders", "total_orders", 1)}::DOUBLE AS cancellation_rate_pct,
           {total("total_amount", "is_completed")} AS spend,
           count(DISTINCT contractor_id) FILTER (is_completed) AS active_contractors
    FROM (SELECT *, unnest(['region_plan', 'region', 'plan', 'total']) AS level FROM staged_orders)
    LEFT JOIN current_contractors c USING (contractor_id)
    WHERE created_month IS NOT NULL GROUP BY 1, 2, 3, 4
"""

REVENUE_BY_PLAN_AT_ORDER = f"""
    {WITH_PLAN_PERIODS}
    SELECT created_month, plan_type, count(*) AS order_count,
           count(DISTINCT o.contractor_id) AS contractor_count, {total("total_amount")} AS spend
    FROM purchases o
    LEFT JOIN periods p ON o.contractor_id = p.contractor_id
        AND created_at >= coalesce(valid_from, '-infinity')
        AND created_at < coalesce(valid_to, 'infinity')
    GROUP BY created_month, plan_type
"""

_PLANS = "['starter', 'professional', 'enterprise']"

PLAN_MIGRATIONS = f"""
    {WITH_PLAN_PERIODS},
    moves AS (
        SELECT *, lag(plan_type) OVER (PARTITION BY contractor_id ORDER BY version) AS from_plan,
               list_position({_PLANS}, plan_type) - list_position({_PLANS}, from_plan) AS rise
        FROM periods QUALIFY version > 1
    )
    SELECT strftime(valid_from, '%Y-%m') AS month, from_plan, plan_type AS to_plan,
           CASE WHEN rise > 0 THEN 'upgrade' WHEN rise < 0 THEN 'downgrade' ELSE 'other'
           END AS direction,
           count(*) AS move_count, count(DISTINCT contractor_id) AS contractor_count
    FROM moves GROUP BY ALL
"""

TOP_PRODUCTS_BY_REGION = f"""
    {WITH_STAGING}
    SELECT region, (row_number() OVER by_spend)::INTEGER AS spend_rank,
           product_id, sum(line_amount) AS line_spend, sum(quantity)::BIGINT AS total_units,
           count(DISTINCT order_id) AS order_count
    FROM staged_items
    JOIN (SELECT DISTINCT order_id, region
          FROM staged_orders JOIN current_contractors USING (contractor_id)
          WHERE is_completed) USING (order_id)
    GROUP BY region, product_id
    WINDOW by_spend AS (PARTITION BY region ORDER BY sum(line_amount) DESC, product_id)
    QUALIFY spend_rank <= 10
"""


def _unpivot_metrics_sql(
    report_name: str, query: str, key_col: str, metrics: str
) -> str:
    return f"""
        SELECT '{report_name}' AS report, *
        FROM (SELECT DISTINCT {key_col} AS row_key, COLUMNS({metrics})::DECIMAL(38, 2)
              FROM ({query}))
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE row_key)))
    """


# Shadow raw_orders with the valid fact rows so the four report queries run unchanged.
PUBLISHED_MART_REPORTS = f"""
    WITH sound AS MATERIALIZED (
        {with_models_sql("orders_after_events", "2024-06-30")}
        SELECT order_id, contractor_id, created_at::VARCHAR AS created_at, status,
               order_total_amount::VARCHAR AS total_amount, now() AS loaded_at
        FROM fct_orders WHERE {IS_VALID_FACT_ROW}
    )
    FROM (
        WITH raw_orders AS (FROM sound)
        {_unpivot_metrics_sql("mrr_trend", MRR_TREND, "month", "* EXCLUDE month")}
        UNION ALL {_unpivot_metrics_sql("regional_aov", REGIONAL_AOV, "region", "* EXCLUDE region")}
        UNION ALL
        {_unpivot_metrics_sql("retention_by_plan", RETENTION_BY_PLAN, "plan_type", "* EXCLUDE plan_type")}
        UNION ALL
        {_unpivot_metrics_sql("lapsed_contractors", LAPSED_CONTRACTORS, "contractor_id", "'^days_since'")}
    )
"""
