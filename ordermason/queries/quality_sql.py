"""DuckDB SQL equivalents of the queries in :mod:`ordermason.queries.quality`."""

from ordermason.queries.models_sql import WITH_MODELS
from ordermason.queries.staging_sql import WITH_STAGING, total, to_utc

_STATUSES = "('completed', 'cancelled', 'pending')"
_REGIONS = "('northeast', 'southeast', 'midwest', 'west', 'southwest')"
_PLANS = "('starter', 'professional', 'enterprise')"
_PROFILE_COLUMNS = ("contractor_name", "region", "plan_type", "created_date")

# The required columns of each model; the first is its primary key.
_REQUIRED_COLUMNS = {
    "stg_orders": ("order_id", "contractor_id", "created_at", "total_amount"),
    "stg_contractors": ("contractor_id", "contractor_name", "created_date"),
    "stg_order_items": ("item_id", "order_id", "product_id"),
    "fct_orders": (
        "order_id",
        "contractor_id",
        "created_at",
        "status",
        "order_total_amount",
    ),
    "dim_contractors": ("contractor_id",),
    "mart_contractor_metrics": ("contractor_id",),
}
_ACCEPTED_VALUE_RULES = (
    ("stg_orders", "status", _STATUSES),
    ("stg_contractors", "region", _REGIONS),
    ("stg_contractors", "plan_type", _PLANS),
    ("fct_orders", "status", _STATUSES),
    ("dim_contractors", "region", _REGIONS),
    ("dim_contractors", "plan_type", _PLANS),
    (
        "dim_contractors",
        "activity_status",
        "('never_ordered', 'active', 'at_risk', 'churned')",
    ),
)
_FOREIGN_KEYS = (
    ("stg_order_items", "order_id", "stg_orders"),
    ("fct_orders", "contractor_id", "dim_contractors"),
)

_UNIQUE = {f"unique:{model}.{key}": f"""
        SELECT '{model}' AS model, '{key}' AS column_name, {key} AS key_value, count(*) AS row_count
        FROM {model} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """ for model, (key, *_) in _REQUIRED_COLUMNS.items()}
_NOT_NULL = {f"not_null:{model}.{column}": f"""
        SELECT '{model}' AS model, '{column}' AS column_name, {columns[0]} AS failing_key
        FROM {model} WHERE {column} IS NULL
    """ for model, columns in _REQUIRED_COLUMNS.items() for column in columns}
_ACCEPTED_VALUES = {f"accepted_values:{model}.{column}": f"""
        SELECT '{model}' AS model, '{column}' AS column_name, {column} AS bad_value,
               count(*) AS row_count
        FROM {model} WHERE {column} NOT IN {values} GROUP BY {column}
    """ for model, column, values in _ACCEPTED_VALUE_RULES}
_RELATIONSHIPS = {f"relationships:{model}.{column}": f"""
        SELECT '{model}' AS model, '{column}' AS column_name, {_REQUIRED_COLUMNS[model][0]} AS failing_key,
               {column} AS missing_value
        FROM {model} WHERE {column} NOT IN (SELECT {column} FROM {parent})
    """ for model, column, parent in _FOREIGN_KEYS}

_FAILURE_CONDITIONS = {
    "completed_order_no_line_items": "is_completed AND line_item_count = 0",
    "duplicate_order_id": (
        "order_id IN (SELECT order_id FROM fct_orders GROUP BY 1 HAVING count(*) > 1)"
    ),
    "future_dated_order": "created_at > TIMESTAMP '2024-06-30 23:59:59'",
    "invalid_status": f"status NOT IN {_STATUSES}",
    "missing_contractor_in_dim": "contractor_id NOT IN (SELECT contractor_id FROM stg_contractors)",
    "negative_counts": "least(line_item_count, total_units) < 0",
    "negative_order_total": "order_total_amount < 0",
    "null_contractor_id": "contractor_id IS NULL",
    "null_created_at": "created_at IS NULL",
    "null_order_id": "order_id IS NULL",
}
_ERRORS = {name: f"""
        SELECT {"DISTINCT" if name == "duplicate_order_id" else ""}
               order_id AS failing_key, '{name}' AS test_name
        FROM fct_orders WHERE {condition}
    """ for name, condition in _FAILURE_CONDITIONS.items()}
_WARNINGS = {
    "amount_discrepancy": """
        SELECT order_id AS failing_key, 'amount_discrepancy' AS test_name
        FROM fct_orders WHERE is_completed AND has_amount_discrepancy
    """,
    "volume_spike": """
        SELECT contractor_id AS failing_key, 'volume_spike' AS test_name
        FROM (SELECT contractor_id, sum(placed) FILTER (created_month = DATE '2024-06-01') AS june,
                     list(placed ORDER BY created_month DESC)
                         FILTER (created_month < DATE '2024-06-01') AS earlier
              FROM (SELECT contractor_id, created_month, count(*) AS placed
                    FROM fct_orders WHERE NOT is_cancelled GROUP BY ALL)
              GROUP BY contractor_id)
        WHERE list_sum(earlier) >= 2 AND june * len(earlier[:3]) > 3 * list_sum(earlier[:3])
    """,
}


def _union_checks_sql(checks: dict[str, str]) -> str:
    return WITH_MODELS + " UNION ALL ".join(checks.values())


def _failure_counts_sql(checks: dict[str, str], severity: str) -> str:
    return " UNION ALL ".join(
        f"FROM ({sql}) SELECT '{name}' AS check_name, '{severity}' AS severity, count(*) AS failures"
        for name, sql in checks.items()
    )


def failures_by_kind_sql(as_of: str) -> str:
    """Build a SELECT list of failure counts per kind of check. ``as_of`` must be in June 2024."""
    checks_by_kind = {
        "declared_failures": _UNIQUE | _NOT_NULL | _ACCEPTED_VALUES | _RELATIONSHIPS,
        "fact_errors": {
            name: sql.replace("2024-06-30", as_of) for name, sql in _ERRORS.items()
        },
        "fact_warnings": _WARNINGS,
    }
    return ", ".join(
        f"(SELECT sum(failures)::BIGINT FROM ({_failure_counts_sql(checks, kind)})) AS {kind}"
        for kind, checks in checks_by_kind.items()
    )


IS_VALID_FACT_ROW = " AND ".join(
    f"({condition}) IS NOT TRUE" for condition in _FAILURE_CONDITIONS.values()
)

UNIQUE_KEY_CHECKS = _union_checks_sql(_UNIQUE)
NOT_NULL_CHECKS = _union_checks_sql(_NOT_NULL)
ACCEPTED_VALUE_CHECKS = _union_checks_sql(_ACCEPTED_VALUES)
RELATIONSHIP_CHECKS = _union_checks_sql(_RELATIONSHIPS)
FACT_ERROR_SUITE = _union_checks_sql(_ERRORS)
FACT_WARNING_SUITE = _union_checks_sql(_WARNINGS)


def _conflicts_sql(feed: str, key: str, *columns: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in columns
    )
    return f"""
        SELECT '{feed}' AS feed, {key} AS key_value, count(*) AS row_count,
               concat_ws(',', {conflict_exprs}) AS conflicting_columns
        FROM stg_{feed} GROUP BY {key} HAVING count(*) > 1
    """


REPEATED_KEY_CONFLICTS = f"""
    {WITH_MODELS}
    {_conflicts_sql("orders", "order_id", "contractor_id", "created_at", "status", "total_amount")}
    UNION ALL
    {_conflicts_sql("order_items", "item_id", "order_id", "product_id", "quantity", "unit_price")}
    UNION ALL
    {_conflicts_sql("contractors", "contractor_id", *_PROFILE_COLUMNS)}
"""

QUALITY_GATE = f"""
    {WITH_MODELS}
    SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status,
           bool_and(failures = 0 OR severity = 'warn') OVER () AS published
    FROM ({_failure_counts_sql(_UNIQUE | _NOT_NULL | _ACCEPTED_VALUES | _RELATIONSHIPS | _ERRORS, "error")}
          UNION ALL {_failure_counts_sql(_WARNINGS, "warn")})
"""

_FAILED_CHECK_EXPRESSIONS = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END"
    for name, condition in _FAILURE_CONDITIONS.items()
)

FACT_QUARANTINE = f"""
    {WITH_MODELS}
    FROM (SELECT order_id, contractor_id, created_at, status, order_total_amount,
                 concat_ws(',', {_FAILED_CHECK_EXPRESSIONS}) AS failed_checks
          FROM fct_orders)
    WHERE failed_checks <> ''
"""

_WITH_LOADS = f"""
    WITH loads AS (
        SELECT feed, {to_utc("loaded_at")} AS loaded_at
        FROM (SELECT 'orders' AS feed, loaded_at FROM raw_orders
              UNION ALL SELECT 'contractors', loaded_at FROM raw_contractors
              UNION ALL SELECT 'order_items', loaded_at FROM raw_order_items)
    )
"""

SOURCE_FRESHNESS = f"""
    {_WITH_LOADS}
    SELECT feed, max(loaded_at) AS last_loaded_at,
           date_diff('microsecond', last_loaded_at, TIMESTAMP '2024-07-01 12:00:00') / 3.6e9
               AS age_hours,
           CASE WHEN coalesce(age_hours > 48, true) THEN 'error' WHEN age_hours > 24 THEN 'warn'
                ELSE 'pass' END AS status
    FROM (VALUES ('orders'), ('contractors'), ('order_items')) feeds(feed)
    LEFT JOIN loads USING (feed) GROUP BY feed
"""

LOAD_GAP_HISTORY = f"""
    {_WITH_LOADS}
    SELECT feed, previous_load, next_load,
           date_diff('microsecond', previous_load, next_load) / 3.6e9 AS gap_hours,
           CASE WHEN gap_hours > 48 THEN 'error' ELSE 'warn' END AS status, rows_in_next_load
    FROM (SELECT feed, lag(loaded_at) OVER (PARTITION BY feed ORDER BY loaded_at) AS previous_load,
                 loaded_at AS next_load, count(*) AS rows_in_next_load
          FROM loads GROUP BY feed, loaded_at)
    WHERE gap_hours > 24
"""

WEEKLY_VOLUME_SPIKE = f"""
    {WITH_STAGING}
    SELECT contractor_id,
           count(*) FILTER (created_date BETWEEN '2024-06-24' AND '2024-06-30') AS week_orders,
           count(*) FILTER (created_date BETWEEN '2024-04-01' AND '2024-06-23') / 12 AS baseline,
           week_orders / baseline AS spike_ratio
    FROM staged_orders WHERE NOT is_cancelled
    GROUP BY contractor_id HAVING baseline >= 2 AND week_orders > 3 * baseline + 1e-9
"""

SPIKE_FACTOR_BACKTEST = f"""
    {WITH_STAGING},
    weeks AS (
        SELECT contractor_id, count(*) FILTER (days_in BETWEEN 0 AND 6) AS placed,
               count(*) FILTER (days_in BETWEEN -84 AND -1) AS earlier
        FROM (SELECT contractor_id, unnest(range(26)) AS week_no,
                     created_date - DATE '2024-01-01' - 7 * week_no AS days_in
              FROM staged_orders WHERE NOT is_cancelled)
        GROUP BY contractor_id, week_no HAVING earlier >= 24
    )
    SELECT region, plan_type, factor, count(*) AS eligible_weeks,
           count(*) FILTER (12 * placed > factor * earlier) AS flagged_weeks,
           count(DISTINCT contractor_id) FILTER (12 * placed > factor * earlier)
               AS flagged_contractors,
           flagged_weeks / eligible_weeks AS flag_rate
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS factor FROM weeks)
    JOIN current_contractors USING (contractor_id)
    GROUP BY region, plan_type, factor
"""

AMOUNT_VARIANCE_BY_CONTRACTOR = f"""
    {WITH_MODELS}
    SELECT contractor_id, count(*) AS order_count,
           count(*) FILTER (has_amount_discrepancy) AS discrepant_orders,
           count(*) FILTER (has_amount_discrepancy AND line_item_count = 0) AS orders_without_lines,
           {total("amount_variance", "amount_variance > 0.01")} AS header_excess,
           {total("-amount_variance", "amount_variance < -0.01")} AS line_excess,
           first(order_id ORDER BY abs(amount_variance) DESC, order_id) AS worst_order_id,
           first(amount_variance ORDER BY abs(amount_variance) DESC, order_id, amount_variance DESC)
               AS worst_variance
    FROM fct_orders GROUP BY contractor_id HAVING discrepant_orders > 0
"""

UNIT_PRICE_OUTLIERS = f"""
    {WITH_STAGING}
    SELECT item_id, order_id, product_id, unit_price, median_price,
           CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
    FROM staged_items
    JOIN (SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
          FROM staged_items GROUP BY product_id) USING (product_id)
    WHERE greatest(unit_price, median_price) > 3 * least(unit_price, median_price)::DECIMAL(38, 2)
"""
