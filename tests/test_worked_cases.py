"""Test reports on small inputs against hand-computed results. All rows and logs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermason.queries.index import QUERIES
from tests.support import (
    days_ago,
    assert_same_rows,
    at,
    contractor,
    item,
    to_line_rows,
    order,
    run_cases_concurrently,
    write_tables,
)

JAN, FEB, MAR, APR, JUN = (date(2024, month, 1) for month in (1, 2, 3, 4, 6))
ZERO, TEN, TWENTY, THIRTY = map(Decimal, (0, 10, 20, 30))

BUYER_TABLES = {
    "raw_orders": [
        *[
            order(created=day)
            for day in ("2024-01-01", "2024-01-31", "2024-02-01", "2024-04-30")
        ],
        order(contractor="C2", created="2024-01-01"),
        order(contractor="C2", created="2024-02-01", status="cancelled"),
    ],
    "raw_contractors": [contractor("C2")],
}
LOG_TABLES = {
    "job_logs": [
        *[(1, at("2024-06-01 10:04:59"), "load", 7, "Job failed, Job failed")] * 2,
        (2, at("2024-06-01 10:00"), None, 7, None),
        (3, at("2024-06-01 10:05"), "load", None, "job failed"),
    ],
    "job_metrics": [
        (7, at("2024-06-01 09:00"), "ingest", 3_600_000),
        (8, at("2024-06-02"), "x", -1),
    ],
}
FEED_TABLES = {
    "feed_lines": to_line_rows(
        {
            "orders/1/a.csv": [
                "order_id, ,status",
                "O1,7,ok",
                "O2,7",
                "",
                'O3,"7,ok',
                "O4,7,ok,",
            ]
        }
    )
}

# Query name -> (input tables, expected rows).
CASES = {
    "revenue_by_segment": (
        {
            "raw_orders": [
                order(),
                order(),
                order(contractor="stranger", status="cancelled"),
            ],
            "raw_contractors": [contractor()],
        },
        [
            (JUN, "total", None, None, 3, 1, 33.3, TWENTY, 1),
            (JUN, "region_plan", "west", "starter", 2, 0, 0.0, TWENTY, 1),
            (JUN, "region", "west", None, 2, 0, 0.0, TWENTY, 1),
            (JUN, "plan", None, "starter", 2, 0, 0.0, TWENTY, 1),
            (JUN, "region_plan", None, None, 1, 1, 100.0, ZERO, 0),
            (JUN, "region", None, None, 1, 1, 100.0, ZERO, 0),
            (JUN, "plan", None, None, 1, 1, 100.0, ZERO, 0),
        ],
    ),
    "cohort_retention_matrix": (
        BUYER_TABLES,
        [
            (JAN, 0, 2, 2, 100.0, THIRTY),
            (JAN, 1, 2, 1, 50.0, TEN),
            (JAN, 3, 2, 1, 50.0, TEN),
        ],
    ),
    "monthly_activity": (
        BUYER_TABLES,
        [
            ("C1", JAN, 2, TWENTY, False),
            ("C1", FEB, 1, TEN, True),
            ("C1", APR, 1, TEN, False),
            ("C2", JAN, 1, TEN, False),
        ],
    ),
    "activity_status_transitions": (
        BUYER_TABLES,
        [
            (date(2024, 2, 29), "starter", "active", "at_risk", 1),
            (date(2024, 3, 31), "starter", "at_risk", "at_risk", 1),
            (date(2024, 4, 30), "starter", "at_risk", "churned", 1),
            (date(2024, 5, 31), "starter", "churned", "churned", 1),
            (date(2024, 6, 30), "starter", "churned", "churned", 1),
        ],
    ),
    "churn_flag_backtest": (
        {**BUYER_TABLES, "raw_contractors": [contractor("C1"), contractor("C2")]},
        [
            *[(day, "starter", 0, 0, 1, 1, None, 0.0) for day in (JAN, FEB, MAR)],
            (APR, "starter", 1, 0, 0, 1, 1.0, 1.0),
        ],
    ),
    # After the first 24 orders, the last two weeks have 8 and 0 orders and baselines of 2 and 32 / 12.
    "spike_factor_backtest": (
        {
            "raw_orders": [order(created=days_ago(14))] * 24
            + [order(created=days_ago(7))] * 8,
            "raw_contractors": [contractor()],
        },
        [
            *[("west", "starter", factor, 2, 1, 1, 0.5) for factor in (2, 3)],
            *[("west", "starter", factor, 2, 0, 0, 0.0) for factor in (4, 5)],
        ],
    ),
    "amount_variance_by_contractor": (
        {
            "raw_orders": [
                order("close"),
                order("bare"),
                order("above"),
                order("above"),
            ],
            "raw_order_items": [item("close", price="9.99"), item("above", price="20")],
        },
        [("C1", 4, 3, 1, TEN, TWENTY, "above", -TEN)],
    ),
    "job_run_summary": (
        LOG_TABLES,
        [
            (7, "ingest", datetime(2024, 6, 1, 9), datetime(2024, 6, 1, 10, 4, 59))
            + (2, 1, 3_600_000, True, False),
            (
                8,
                "x",
                datetime(2024, 6, 2),
                datetime(2024, 6, 2),
                0,
                0,
                -1,
                False,
                False,
            ),
        ],
    ),
    "job_failure_alarm": (
        LOG_TABLES,
        [
            (datetime(2024, 6, 1, 10), datetime(2024, 6, 1, 10, 5), 2, 1, True),
            (datetime(2024, 6, 1, 10, 5), datetime(2024, 6, 1, 10, 10), 1, 0, False),
        ],
    ),
    "malformed_feed_lines": (
        FEED_TABLES,
        [
            ("orders", "orders/1/a.csv", 3, "too_few_fields", "O2,7"),
            ("orders", "orders/1/a.csv", 5, "broken_quoting", 'O3,"7,ok'),
            ("orders", "orders/1/a.csv", 6, "too_many_fields", "O4,7,ok,"),
        ],
    ),
    "raw_catalog_crawl": (
        FEED_TABLES,
        [
            (
                "orders",
                column_name,
                data_type,
                "stable",
                1,
                "orders/1/a.csv",
                "orders/1/a.csv",
                1,
            )
            for column_name, data_type in (
                ("order_id", "string"),
                ("", "bigint"),
                ("status", "string"),
            )
        ],
    ),
    "ingest_drifting_feeds": (
        {
            "feed_lines": to_line_rows(
                {"contractors/1/a.csv": ["contractor_id,,name", "1,7,A", "2,,B"]}
            )
        },
        [
            ("contractors", "", 2, 1, True),
            *[
                ("contractors", column_name, 2, 2, False)
                for column_name in ("contractor_id", "name")
            ],
        ],
    ),
    "drop_quality_stream": (
        {
            "raw_orders": [
                order(loaded="2024-06-01"),
                order(" O1 ", "stranger", "soon", "lost", loaded="2024-06-02"),
                *[order("O2", status=None, loaded="2024-06-02")] * 2,
                order("O3", amount="-1", loaded="2024-06-02"),
            ],
            "raw_contractors": [contractor()],
        },
        [
            (datetime(2024, 6, 1), 1, 0, 0, 0, 0, 0),
            (datetime(2024, 6, 2), 4, 1, 1, 1, 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_case(name: str) -> list:
        return QUERIES[name](
            spark, write_tables(base_dir / name, **CASES[name][0])
        ).collect()

    yield from run_cases_concurrently(
        request, test_query_gives_the_rows_worked_out_by_hand, run_case
    )


@pytest.mark.parametrize("name", CASES)
def test_query_gives_the_rows_worked_out_by_hand(results, name):
    assert_same_rows(results[name,].result(), CASES[name][1])
