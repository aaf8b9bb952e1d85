"""Tests for consecutive daily runs: ingestion, publishing, and downstream reports and features."""

import re
from datetime import date

import pytest

from ordermason.plans import published
from ordermason.plans.cycle import WarehouseCycle
from ordermason.plans.facts import fact_table, merge_order_changes
from ordermason.plans.features import FeatureStore, store_training_set
from ordermason.plans.quality import publish_valid_marts
from ordermason.schemas import ARRIVAL_COLUMNS
from ordermason.sources.inputs import Inputs
from ordermason.sources.tables import Table
from ordermason.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    at,
    collect_by_key,
    order_change,
    contractor,
    capture_sql_executions,
    item,
    order,
    get_executed_plan,
    collect_sorted_rows,
    corrupt_input_files,
    stopping_at,
    write_tables,
)

INPUTS_BY_DAY = {
    TODAY: {
        "raw_orders": [order("settled"), order("late_line")],
        "raw_order_items": [
            item(order_id, item_id=order_id) for order_id in ("settled", "late_line")
        ],
        "raw_contractors": [contractor()],
        "order_changes": [
            order_change(1, "2024-06-30", order_id="cancelled", status="cancelled")
        ],
        "label_requests": [(day, "C1", date(2024, 7, day)) for day in (1, 9)]
        + [(0, "C1", TODAY)],
    },
    date(2024, 7, 1): {
        "raw_orders": [order("new", created="2024-07-01"), order("cancelled")],
        "raw_order_items": [item("new"), item("late_line", item_id="second")],
    },
    date(2024, 7, 2): {
        "raw_orders": [order("held", created="2024-07-02")],
        "raw_order_items": [
            item("held", item_id="held"),
            item("orphan", item_id="orphan"),
        ],
    },
}


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    """Run two valid days and one with an orphan item, corrupting processed files to catch rereads."""
    warehouse = Warehouse.scratch(spark)
    folder = tmp_path_factory.mktemp("days")
    outcomes = []
    for day, tables in INPUTS_BY_DAY.items():
        inputs = Inputs(spark, write_tables(folder, **tables))
        outcomes.append(WarehouseCycle(warehouse, inputs, day).run())
        corrupt_input_files(inputs, *ARRIVAL_COLUMNS)
    return warehouse, outcomes


def test_each_run_reports_load_metrics_and_check_results(three_days):
    _, outcomes = three_days
    assert [outcome.passed for outcome in outcomes] == [True, True, False]
    assert [outcome.report.first()[1:] for outcome in outcomes] == [
        (3, 3, 20, 20, 0, 0, 0, 0, True),
        (3, 4, 30, 40, 0, 0, 0, 1, True),
        (2, 5, 40, 50, 0, 1, 0, 1, False),
    ]


def test_readers_see_latest_release_and_only_changed_orders_are_rewritten(three_days):
    warehouse, _ = three_days
    assert collect_by_key(
        warehouse.read("marts", "fct_orders"), "order_id", "status", "total_units"
    ) == {
        "settled": ("completed", 1),
        "cancelled": ("cancelled", 0),
        "late_line": ("completed", 2),
        "new": ("completed", 1),
    }
    assert collect_sorted_rows(
        fact_table(warehouse).read().filter("written_in_run = 1"), "order_id"
    ) == [("settled",)]


def test_all_checks_are_reported_when_publishing_is_blocked(three_days):
    statuses = collect_by_key(
        three_days[0].read("quality", "report"), "check_name", "status"
    )
    assert len(statuses) == 44
    assert statuses["relationships:stg_order_items.order_id"] == "error"


def test_report_reflects_cancellation_excludes_unpublished_day_and_prunes_partitions(
    three_days,
):
    trend = published.report(three_days[0], "mrr_trend", date(2024, 7, 2))
    assert collect_by_key(trend, "month", "mrr") == {"2024-06": 20, "2024-07": 10}
    assert re.search(
        r"PartitionFilters: \[[^]]*created_month#\d+ >= 2024-02-01",
        get_executed_plan(trend),
    )


def test_each_release_adds_feature_snapshot_for_serving_and_training(
    spark, three_days, tmp_path
):
    warehouse, _ = three_days
    orders_by_snapshot = collect_by_key(
        FeatureStore(warehouse).read(), "event_time", "orders_lifetime"
    )
    assert orders_by_snapshot == {"2024-06-30": 2, "2024-07-01": 3}
    assert collect_sorted_rows(
        warehouse.read("serving", "latest_features"), "event_time"
    ) == [("2024-07-01",)]

    inputs = Inputs(spark, write_tables(tmp_path, **INPUTS_BY_DAY[TODAY]))
    examples = store_training_set(warehouse, inputs, date(2024, 7, 9))
    assert collect_by_key(examples, "request_id", "event_time", "orders_lifetime") == {
        0: ("2024-06-30", 2),
        **dict.fromkeys([1, 9], ("2024-07-01", 3)),
    }


def test_report_reflects_merged_changes_but_not_partial_release(warehouse, deliver):
    def get_spend_by_region() -> dict:
        return collect_by_key(
            published.report(warehouse, "regional_aov", TODAY), "region", "total_spend"
        )

    inputs = deliver(**INPUTS_BY_DAY[TODAY])
    now = at("2024-07-01")
    publish_valid_marts(warehouse, inputs, now)
    deliver(
        order_changes=[
            order_change(2, "2024-06-30", order_id="settled", status="cancelled")
        ]
    )
    assert get_spend_by_region() == {"west": 20}
    merge_order_changes(warehouse, inputs, inputs.table("order_changes"))
    assert get_spend_by_region() == {"west": 10}

    deliver(raw_orders=[order()], raw_order_items=[item()])
    with stopping_at(Table, "adopt", call=2):
        publish_valid_marts(warehouse, inputs, now)
    assert get_spend_by_region() == {"west": 10}


def test_each_load_is_parsed_once_and_empty_run_updates_no_orders(
    spark, warehouse, deliver
):
    affected_counts = []

    def load_and_build(tables: dict, after_run: int) -> None:
        cycle = WarehouseCycle(
            warehouse, deliver(**tables), TODAY, run_id=str(after_run)
        )
        affected_counts.append(cycle.build_models(after_run)["orders_touched"])

    loads = [INPUTS_BY_DAY[TODAY], INPUTS_BY_DAY[date(2024, 7, 1)], {}]
    executions = capture_sql_executions(
        spark, lambda: [load_and_build(tables, run) for run, tables in enumerate(loads)]
    )
    assert affected_counts == [3, 3, 0]
    assert (
        sum(
            "raw_order_items.parquet" in execution.physicalPlanDescription()
            for execution in executions
        )
        == 2
    )
