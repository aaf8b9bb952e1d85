"""Tests for staging models and marts against hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from ordermason.operators import staging
from ordermason.plans import models as jobs
from ordermason.queries import feeds, models
from ordermason.schemas import FEEDS
from ordermason.sources.inputs import Inputs
from tests.support import (
    TODAY,
    days_ago,
    collect_by_key,
    contractor,
    item,
    order,
    collect_sorted_rows,
    stopping_at,
)


def test_staging_rejects_only_orders_with_null_keys_or_invalid_amounts(ask):
    rows = [
        order(" padded ", status=" COMPLETED "),
        order("  ", status=None),
        order("undated", created="soon", amount="-0.004"),
        order(None),
        order("anonymous", contractor=None),
        order("negative", amount="-0.005"),
        order("unreadable", amount="$5"),
    ]
    staged = ask(models.stg_orders, raw_orders=rows)
    assert collect_by_key(
        staged, "order_id", "created_month", "total_amount", "is_completed"
    ) == {
        "padded": (date(2024, 6, 1), 10, True),
        "": (date(2024, 6, 1), 10, False),
        "undated": (None, 0, True),
    }
    assert collect_by_key(
        ask(feeds.staging_rejects), "record_key", "reason", "bad_value"
    ) == {
        None: ("null_order_id", None),
        "anonymous": ("null_contractor_id", None),
        "negative": ("negative_amount", "-0.005"),
        "unreadable": ("unreadable_amount", "$5"),
    }


def test_staged_and_rejected_counts_reconcile_with_raw_count(spark, folders):
    for feed, raw_df in Inputs(spark, folders["awkward"]).raw_feeds().items():
        model = staging.MODELS[feed]
        assert (
            model.clean(raw_df).count() + model.rejects(raw_df).count()
            == raw_df.count()
        )


def test_staging_view_includes_rows_loaded_after_publishing(warehouse, deliver):
    jobs.ensure_raw_tables(warehouse, deliver(raw_orders=[order("O1")]))
    jobs.publish_staging_view(warehouse, "orders", TODAY)
    deliver(raw_orders=[order("O2")])
    assert collect_sorted_rows(warehouse.read("staging", "stg_orders"), "order_id") == [
        ("O1",),
        ("O2",),
    ]


def test_fact_tolerates_a_variance_of_one_cent(ask):
    amounts = {"equal": "10", "cent": "10.01", "more": "10.02", "less": "9.98"}
    fact = ask(
        models.fct_orders,
        raw_orders=[
            *(order(order_id, amount=amounts[order_id]) for order_id in amounts),
            order("bare"),
        ],
        raw_order_items=[
            item(order_id, "2", "2.50") for order_id in (*amounts, "orphan")
        ]
        * 2,
    )
    metric_columns = (
        "line_item_count",
        "total_units",
        "amount_variance",
        "has_amount_discrepancy",
    )
    assert collect_by_key(fact, "order_id", *metric_columns) == {
        "equal": (2, 4, 0, False),
        "cent": (2, 4, Decimal("0.01"), False),
        "more": (2, 4, Decimal("0.02"), True),
        "less": (2, 4, Decimal("-0.02"), True),
        "bare": (0, 0, 10, True),
    }


def test_activity_status_and_churn_risk_use_separate_thresholds(ask):
    ages = (-1, 30, 31, 60, 61, 90, 91)
    dim = ask(
        models.dim_contractors,
        raw_contractors=[
            contractor(str(contractor_id)) for contractor_id in (*ages, "cancels")
        ],
        raw_orders=[
            *(order(contractor=str(age), created=days_ago(age)) for age in ages),
            order(contractor="cancels", status="cancelled"),
        ],
    )
    assert collect_by_key(
        dim, "days_since_last_order", "activity_status", "is_at_churn_risk"
    ) == {
        -1: ("active", False),
        30: ("active", False),
        31: ("at_risk", False),
        60: ("at_risk", False),
        61: ("at_risk", True),
        90: ("at_risk", True),
        91: ("churned", True),
        None: ("never_ordered", True),
    }


def test_mart_aggregates_amounts_from_completed_orders_and_dates_from_all_orders(ask):
    mart = ask(
        models.mart_contractor_metrics,
        raw_contractors=[contractor("C1"), contractor("idle")],
        raw_orders=[
            *[order(created=days_ago(20), amount="1")] * 2,
            order(created=days_ago(15), amount="2"),
            order(created=None, amount="0.02"),
            order(created=days_ago(0), status="cancelled"),
            order(created=days_ago(1), status="pending"),
        ],
    )
    summary_columns = (
        "total_orders",
        "total_spend",
        "last_order_date",
        "days_since_last_order",
    )
    assert collect_by_key(mart, "contractor_id", *summary_columns) == {
        "C1": (6, Decimal("4.02"), TODAY, 15),
        "idle": (0, 0, None, None),
    }
    ratio_columns = (
        "avg_order_value",
        "avg_days_between_orders",
        "cancellation_rate_pct",
    )
    assert collect_by_key(mart, "contractor_id", *ratio_columns) == {
        "C1": (Decimal("1.01"), 2.5, 16.7),
        "idle": (None, None, None),
    }


def test_rerun_after_interrupted_build_matches_control_totals(warehouse, deliver):
    inputs = deliver(
        raw_orders=[order("O1"), order("O1"), order("O2", amount="5")],
        raw_order_items=[item("O1")],
        raw_contractors=[contractor(plan="enterprise")],
    )
    jobs.ensure_raw_tables(warehouse, inputs)
    with stopping_at(jobs, "store_metrics"):
        jobs.build_marts(warehouse, TODAY)
    jobs.build_marts(warehouse, TODAY)

    totals = jobs.control_totals(warehouse)
    assert collect_by_key(
        totals, "model", "row_count", "key_count", "control_total"
    ) == {
        "stg_orders": (3, 2, 25),
        "stg_contractors": (1, 1, 3),
        "stg_order_items": (1, 1, 10),
        "fct_orders": (3, 2, 5),
        "dim_contractors": (1, 1, 25),
        "mart_contractor_metrics": (1, 1, 25),
    }


def test_rejects_are_stored_per_feed_with_all_raw_columns(warehouse, deliver):
    jobs.store_rejects(warehouse, deliver(raw_order_items=[item(" O1 ", "0", "n/a")]))
    rejects_by_feed = {feed: warehouse.read("rejects", feed) for feed in FEEDS}
    assert collect_sorted_rows(rejects_by_feed["order_items"].drop("loaded_at")) == [
        ("I1", " O1 ", "P1", "0", "n/a", "nonpositive_quantity", "0")
    ]
    assert (
        rejects_by_feed["orders"].isEmpty() and rejects_by_feed["contractors"].isEmpty()
    )
