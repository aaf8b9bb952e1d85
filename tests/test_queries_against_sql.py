"""Test that every query with an exact result matches its DuckDB reference SQL on all datasets."""

from importlib import import_module

import pytest

from ordermason.queries.index import QUERIES
from ordermason.session import run_concurrently
from tests.support import (
    assert_same_rows,
    capture_sql_executions,
    get_executed_plan,
    run_cases_concurrently,
    run_sql,
)

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Sort keys of the queries that return ordered results.
SORT_COLUMNS = {
    "contractor_spend_export": ["total_spend"],
    "lapsed_contractors": ["days_since_last_order"],
    "mart_contractor_metrics": ["total_spend"],
    "mrr_trend": ["month"],
    "recent_orders": [
        "order_id",
        "contractor_id",
        "created_at",
        "status",
        "total_amount",
    ],
    "regional_aov": ["avg_order_value"],
    "retention_by_plan": ["plan_type"],
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(name: str, tables: str):
        df = QUERIES[name](spark, folders[tables])
        return df, df.collect()

    yield from run_cases_concurrently(
        request, test_query_gives_the_rows_of_its_statement, run_case
    )


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_query_gives_the_rows_of_its_statement(results, folders, name, tables):
    if (name, tables) == ("load_raw_tables", "empty"):
        with pytest.raises(FileNotFoundError, match="orders, contractors, order_items"):
            results[name, tables].result()
        return
    df, actual_rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(STATEMENTS[name], folders[tables])

    assert df.columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert (
        actual_rows or tables != "awkward"
    ), "the hard cases should give every query something to find"
    for column_index in map(expected_columns.index, SORT_COLUMNS.get(name, [])):
        assert [row[column_index] for row in actual_rows] == [
            row[column_index] for row in expected_rows
        ]
    plan = get_executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_write_jobs_avoid_unscalable_operators(spark, folders):
    job_names = (
        *(
            "build_marts",
            "fct_orders_incremental",
            "order_changes_upsert",
            "mrr_stream",
        ),
        *("contractor_updates_merge", "contractor_plan_history", "churn_training_set"),
        *("ingest_drifting_feeds", "alarm_notifications", "drop_quality_stream"),
        "published_mart_reports",
    )

    def run_job(name: str) -> None:
        QUERIES[name](spark, folders["awkward"])

    executions = capture_sql_executions(
        spark, lambda: run_concurrently(spark, run_job, job_names)
    )
    plans = "".join(execution.physicalPlanDescription() for execution in executions)
    assert "WriteFiles" in plans
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "active_contractors",
        "order_value_quantiles",
        "raw_column_profile",
        "churn_batch_scoring",
        "churn_calibration",
        "churn_model_train",
        "churn_model_tuning",
        "churn_odds_ratios",
        "churn_scoring_stream",
        "rfm_segments",
    }
