"""DuckDB reference SQL for the :mod:`ordermason.queries.churn` queries needing no fitted model."""

from ordermason.ml.churn_model import CATEGORIES, LONG_TAILED_FEATURES
from ordermason.queries.features_sql import features_sql
from ordermason.queries.staging_sql import WITH_STAGING

CHURN_FLAG_BACKTEST = f"""
    {WITH_STAGING},
    members AS (
        SELECT snapshot_date, plan_type,
               count(*) FILTER (o.created_date - snapshot_date BETWEEN -60 AND 0) = 0 AS flagged,
               count(*) FILTER (o.created_date - snapshot_date BETWEEN 1 AND 90) = 0 AS churned
        FROM (SELECT *, make_date(2024, unnest(range(1, 5)), 1) AS snapshot_date
              FROM current_contractors) c
        LEFT JOIN purchases o USING (contractor_id)
        WHERE c.created_date <= snapshot_date GROUP BY contractor_id, snapshot_date, plan_type
    )
    SELECT snapshot_date, plan_type,
           count(*) FILTER (flagged AND churned) AS true_positives,
           count(*) FILTER (flagged AND NOT churned) AS false_positives,
           count(*) FILTER (churned AND NOT flagged) AS false_negatives,
           count(*) FILTER (NOT flagged AND NOT churned) AS true_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
           true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
    FROM members GROUP BY snapshot_date, plan_type
"""

_BIN_EXPRESSIONS = {
    **{name: name for name in CATEGORIES},
    **{
        name: f"floor(log2(floor({name}) + 1.5))::VARCHAR"
        for name in LONG_TAILED_FEATURES
    },
}
_BINNED_FEATURES = " UNION ALL ".join(
    f"SELECT event_time, '{name}' AS feature, {bin_expr} AS band FROM members"
    for name, bin_expr in _BIN_EXPRESSIONS.items()
)

FEATURE_DRIFT = f"""
    {WITH_STAGING},
    members AS (
        FROM ({features_sql("staged_orders", "[DATE '2024-04-01', DATE '2024-06-30']")})
        WHERE days_on_platform >= 0
    ),
    shares AS (
        SELECT feature, trained / sum(trained) OVER (PARTITION BY feature) AS before,
               scored / sum(scored) OVER (PARTITION BY feature) AS now
        FROM (SELECT feature, count(*) FILTER (event_time = '2024-04-01') + 0.5 AS trained,
                     count(*) FILTER (event_time = '2024-06-30') + 0.5 AS scored
              FROM ({_BINNED_FEATURES}) GROUP BY feature, band)
    )
    SELECT feature, count(*) AS bands,
           round(sum((now - before) * ln(now / before)), 6) AS stability_index,
           CASE WHEN stability_index > 0.25 THEN 'drifted'
                WHEN stability_index > 0.1 THEN 'shifting' ELSE 'stable' END AS status
    FROM shares GROUP BY feature
"""
