"""DuckDB reference SQL for :mod:`ordermason.queries.cycle`, using a full rebuild for each day."""

from ordermason.queries.models_sql import with_models_sql
from ordermason.queries.quality_sql import failures_by_kind_sql
from ordermason.queries.staging_sql import WITH_STAGING, with_input_cutoffs, total


def _run_report_sql(run_date: str, loaded_through: str, changed_through: str) -> str:
    """Build the report SQL for ``run_date``, excluding ``orders_touched`` and ``released``."""
    query = f"""
        {with_models_sql("orders_after_events", run_date)}
        SELECT DATE '{run_date}' AS run_date, count(*) AS fact_rows,
               {total("order_total_amount", "is_completed")} AS spend,
               {total("calculated_total_amount")} AS line_total,
               (SELECT count(*) FROM dim_contractors WHERE is_at_churn_risk) AS churn_risk_rows,
               {failures_by_kind_sql(run_date)}
        FROM fct_orders
    """
    return f"FROM ({with_input_cutoffs(query, loaded_through, changed_through)})"


_AFFECTED_ORDERS = f"""
    {WITH_STAGING}
    SELECT greatest(least(due, DATE '2024-06-30'), DATE '2024-06-28') AS run_date,
           count(DISTINCT order_id) AS touched
    FROM (SELECT order_id, loaded_at::DATE - 1 AS due FROM staged_orders
          UNION ALL SELECT order_id, loaded_at::DATE - 1 FROM staged_items
          UNION ALL SELECT order_id, changed_at::DATE FROM order_events)
    GROUP BY run_date
"""

WAREHOUSE_DAILY_CYCLE = f"""
    SELECT run_date, coalesce(touched, 0) AS orders_touched, runs.* EXCLUDE (run_date),
           declared_failures + fact_errors = 0 AS released
    FROM ({_run_report_sql("2024-06-28", "2024-06-29", "2024-06-28")}
          UNION ALL {_run_report_sql("2024-06-29", "2024-06-30", "2024-06-29")}
          UNION ALL {_run_report_sql("2024-06-30", "infinity", "infinity")}) runs
    LEFT JOIN ({_AFFECTED_ORDERS}) USING (run_date)
"""
