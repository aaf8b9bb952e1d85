"""DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.retention`."""

from ordermason.queries.models_sql import activity_status
from ordermason.queries.staging_sql import WITH_STAGING, ratio, total

_WITH_COHORTS = f"""
    {WITH_STAGING},
    cohorts AS (
        SELECT contractor_id, days[1] AS first_order_date,
               date_trunc('month', days[1])::DATE AS cohort_month,
               (days[2] - days[1])::INTEGER AS days_to_repeat
        FROM (SELECT contractor_id, list_sort(list_distinct(list(created_date))) AS days
              FROM staged_orders WHERE is_completed GROUP BY contractor_id)
    ),
    flags AS (
        SELECT DISTINCT contractor_id, plan_type, first_order_date, cohort_month, days_to_repeat,
               (days_to_repeat <= 30 IS TRUE)::INTEGER AS retained_30d,
               (days_to_repeat <= 60 IS TRUE)::INTEGER AS retained_60d,
               (days_to_repeat <= 90 IS TRUE)::INTEGER AS retained_90d
        FROM staged_contractors JOIN cohorts USING (contractor_id)
    )
"""

FIRST_ORDER_COHORTS = f"{_WITH_COHORTS} SELECT * FROM cohorts"

RETENTION_FLAGS = f"{_WITH_COHORTS} SELECT * FROM flags"

RETENTION_BY_PLAN = f"""
    {_WITH_COHORTS}
    SELECT plan_type, count(*) AS cohort_size,
           {ratio("100 * sum(retained_30d)", "cohort_size", 1)}::DOUBLE AS retention_30d_pct,
           {ratio("100 * sum(retained_60d)", "cohort_size", 1)}::DOUBLE AS retention_60d_pct,
           {ratio("100 * sum(retained_90d)", "cohort_size", 1)}::DOUBLE AS retention_90d_pct
    FROM flags GROUP BY plan_type ORDER BY plan_type NULLS LAST
"""

COHORT_RETENTION_MATRIX = f"""
    {_WITH_COHORTS}
    SELECT cohort_month, date_diff('month', cohort_month, created_month)::INTEGER AS months_since,
           cohort_size, count(DISTINCT contractor_id) AS active_contractors,
           {ratio("100 * active_contractors", "cohort_size", 1)}::DOUBLE AS retention_pct,
           {total("total_amount")} AS spend
    FROM purchases
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
        USING (contractor_id)
    GROUP BY 1, 2, 3
"""

REPEAT_ORDER_CURVE = f"""
    {WITH_STAGING},
    members AS (
        SELECT plan_type, coalesce(days[2], DATE '2024-06-30') - days[1] AS duration,
               len(days) > 1 AS repeated, unnest(range(1, 91))::INTEGER AS day_no
        FROM (SELECT contractor_id, list_sort(list_distinct(list(created_date))) AS days
              FROM purchases WHERE created_date <= '2024-06-30' GROUP BY contractor_id)
        JOIN current_contractors USING (contractor_id)
    )
    SELECT *, 1 - product(1 - repeats / greatest(waiting, 1))
                  OVER (PARTITION BY plan_type ORDER BY day_no) AS retention
    FROM (SELECT plan_type, day_no, count(*) FILTER (duration >= day_no) AS waiting,
                 count(*) FILTER (repeated AND duration = day_no) AS repeats
          FROM members GROUP BY ALL)
"""

MONTHLY_ACTIVITY = f"""
    {WITH_STAGING}
    SELECT contractor_id, created_month AS activity_month, count(*) AS orders_in_month,
           {total("total_amount")} AS spend,
           EXISTS (FROM purchases earlier
                   WHERE earlier.contractor_id = o.contractor_id
                     AND earlier.created_month = o.created_month - INTERVAL 1 MONTH)
               AS active_previous_month
    FROM purchases o GROUP BY contractor_id, created_month
"""

LAPSED_CONTRACTORS = f"""
    {WITH_STAGING}
    SELECT contractor_id, contractor_name, region, plan_type, last_order_date,
           (DATE '2024-06-30' - last_order_date)::INTEGER AS days_since_last_order,
           {activity_status("days_since_last_order")} AS activity_status, 'lapsed_last_30d' AS flag
    FROM staged_contractors
    JOIN (SELECT contractor_id, max(created_date) AS last_order_date FROM purchases GROUP BY ALL)
        USING (contractor_id)
    WHERE last_order_date BETWEEN '2024-05-01' AND '2024-05-31'
    ORDER BY days_since_last_order DESC
"""

_WITH_TRANSITIONS = f"""
    {WITH_STAGING},
    statuses AS (
        SELECT c.contractor_id, plan_type, month_end,
               {activity_status("month_end - max(o.created_date)")} AS status
        FROM (SELECT *, last_day(make_date(2024, unnest(range(1, 7)), 1)) AS month_end
              FROM current_contractors) c
        LEFT JOIN purchases o ON o.contractor_id = c.contractor_id AND o.created_date <= month_end
        GROUP BY 1, 2, 3
    ),
    transitions AS (
        SELECT month_end, plan_type, from_status, status AS to_status, count(*) AS contractor_count
        FROM (SELECT *, lag(status) OVER in_order AS from_status FROM statuses
              WINDOW in_order AS (PARTITION BY contractor_id ORDER BY month_end))
        WHERE from_status IS NOT NULL GROUP BY ALL
    )
"""

ACTIVITY_STATUS_TRANSITIONS = f"{_WITH_TRANSITIONS} SELECT * FROM transitions"

_EACH_STATUS = "unnest(['never_ordered', 'active', 'at_risk', 'churned'])"

ACTIVITY_STATUS_FORECAST = f"""
    {_WITH_TRANSITIONS},
    by_target AS (
        SELECT *, if(to_status = target, contractor_count, 0) AS arrivals
        FROM (SELECT *, {_EACH_STATUS} AS target FROM transitions)
    ),
    chances AS (
        SELECT plan_type, source, target,
               coalesce(sum(arrivals) FILTER (from_status = source)
                            / sum(contractor_count) FILTER (from_status = source),
                        (source = target)::INTEGER) AS chance
        FROM (SELECT *, {_EACH_STATUS} AS source FROM by_target) GROUP BY 1, 2, 3
    ),
    forecast(plan_type, months_ahead, activity_status, expected_contractors) AS (
        SELECT plan_type, 0, target, (sum(arrivals) FILTER (month_end = '2024-06-30'))::DOUBLE
        FROM by_target GROUP BY plan_type, target
        UNION ALL
        SELECT f.plan_type, months_ahead + 1, target, sum(expected_contractors * chance)
        FROM forecast f
        JOIN chances c ON c.plan_type IS NOT DISTINCT FROM f.plan_type AND source = activity_status
        WHERE months_ahead < 12 GROUP BY 1, 2, 3
    )
    SELECT * FROM forecast WHERE months_ahead > 0
"""
