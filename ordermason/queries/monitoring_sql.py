"""Batch DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.monitoring`."""

from ordermason.queries.staging_sql import to_utc

JOB_FAILURE_ALARM = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, {to_utc("ts")}) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT log_id) AS line_count,
           count(DISTINCT log_id) FILTER (contains(message, 'Job failed')) AS failure_count,
           failure_count > 0 AS is_breach
    FROM job_logs GROUP BY window_start
"""

JOB_RUNAWAY_ALARM = f"""
    SELECT job, date_trunc('hour', {to_utc("ts")}) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, max(elapsed_ms) AS max_elapsed_ms,
           max_elapsed_ms > 3600000 AS is_breach
    FROM job_metrics WHERE elapsed_ms IS NOT NULL GROUP BY job, window_start
"""

ALARM_NOTIFICATIONS = f"""
    WITH failures AS (FROM ({JOB_FAILURE_ALARM}) WHERE is_breach),
    runaways AS (FROM ({JOB_RUNAWAY_ALARM}) WHERE is_breach)
    SELECT 'job_duration' AS alarm, job, window_end AS notified_at, 'ALARM' AS state
    FROM runaways this
    WHERE NOT EXISTS (FROM runaways WHERE job = this.job AND window_end = this.window_start)
    UNION ALL
    SELECT 'job_failure', NULL, window_end, 'ALARM'
    FROM failures WHERE window_start NOT IN (SELECT window_end FROM failures)
    UNION ALL
    SELECT 'job_failure', NULL, window_end + INTERVAL 5 MINUTE, 'OK'
    FROM failures WHERE window_end NOT IN (SELECT window_start FROM failures)
"""

JOB_RUN_SUMMARY = f"""
    SELECT run_id, min(job) AS job, {to_utc("min(ts)")} AS first_seen, {to_utc("max(ts)")} AS last_seen,
           count(DISTINCT log_id) AS line_count,
           count(DISTINCT log_id) FILTER (contains(message, 'Job failed')) AS failure_count,
           max(elapsed_ms) AS max_elapsed_ms, failure_count > 0 AS is_failed,
           coalesce(max_elapsed_ms > 3600000, false) AS is_runaway
    FROM (FROM job_logs UNION ALL BY NAME FROM job_metrics) WHERE run_id IS NOT NULL GROUP BY run_id
"""
