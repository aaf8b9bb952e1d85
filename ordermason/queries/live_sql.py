"""Batch DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.live`."""

from ordermason.queries.features_sql import REPORT_DAY, features_sql
from ordermason.queries.staging_sql import WITH_STAGING, total, to_utc

MRR_STREAM = f"""
    {WITH_STAGING}
    SELECT strftime(created_month, '%Y-%m') AS month, {total("total_amount")} AS mrr,
           count(*) AS order_count, count(DISTINCT contractor_id) AS active_contractors
    FROM orders_after_events WHERE is_completed AND created_month IS NOT NULL GROUP BY created_month
"""

ONLINE_FEATURES_STREAM = (
    f"{WITH_STAGING} FROM ({features_sql('orders_after_events', REPORT_DAY)})"
)

ORDER_RECONCILIATION_STREAM = f"""
    {WITH_STAGING}
    SELECT order_id,
           CASE WHEN header_amount IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'
                WHEN abs(header_amount - amount) > 0.01 THEN 'amount_discrepancy' END AS issue,
           header_amount, coalesce(amount, 0) AS line_total, coalesce(lines, 0) AS line_item_count,
           header_amount - line_total AS amount_variance
    FROM (SELECT order_id,
                 first(total_amount ORDER BY loaded_at DESC, total_amount DESC) AS header_amount
          FROM staged_orders GROUP BY order_id)
    FULL JOIN (SELECT order_id, sum(line_amount) AS amount, count(*) AS lines
               FROM staged_items GROUP BY order_id) USING (order_id)
    WHERE issue IS NOT NULL
"""

CHURN_RISK_ALERT_STREAM = f"""
    {WITH_STAGING}
    SELECT contractor_id, created_date AS last_order_date, created_date + 61 AS alert_date,
           lead(created_date) OVER (PARTITION BY contractor_id ORDER BY created_date)
               AS recovered_date
    FROM (SELECT DISTINCT contractor_id, created_date FROM purchases
          WHERE created_date <= '2024-06-30')
    QUALIFY alert_date < coalesce(recovered_date, '2024-07-01')
"""

DROP_QUALITY_STREAM = f"""
    {WITH_STAGING},
    judged AS (
        SELECT *, contractor_id NOT IN (SELECT contractor_id FROM staged_contractors) AS is_unknown,
               row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) > 1 AS is_repeat
        FROM staged_orders
    )
    SELECT loaded_at, row_count, row_count - count(order_id) AS dropped_rows,
           count(order_id) FILTER (created_at IS NULL) AS undated_rows,
           count(*) FILTER (status NOT IN ('completed', 'cancelled', 'pending'))
               AS invalid_status_rows,
           count(*) FILTER (is_unknown) AS unknown_contractor_rows,
           count(*) FILTER (is_repeat) AS repeated_id_rows
    FROM (SELECT {to_utc("loaded_at")} AS loaded_at, count(*) AS row_count FROM raw_orders GROUP BY 1)
    LEFT JOIN judged USING (loaded_at) GROUP BY loaded_at, row_count
"""
