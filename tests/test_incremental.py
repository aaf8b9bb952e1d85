"""Tests that incremental jobs match a full rebuild regardless of input order or batching."""

from datetime import date, datetime

from ordermason.plans.contractors import merge_contractor_updates
from ordermason.plans.facts import (
    fact_table,
    merge_order_changes,
    refresh_fact,
    store_fact,
)
from ordermason.plans.monitoring import queue_notifications
from ordermason.sources import files
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    order_change,
    contractor,
    contractor_update,
    item,
    order,
    collect_sorted_rows,
    corrupt_input_files,
    stopping_at,
)


def test_refresh_rewrites_only_orders_affected_by_new_loads(warehouse, deliver):
    inputs = deliver(
        raw_orders=[
            order(order_id, loaded="2024-06-01")
            for order_id in ("settled", "late_line")
        ],
        raw_order_items=[
            item(order_id, loaded="2024-06-01")
            for order_id in ("settled", "late_header")
        ],
    )
    refresh_fact(warehouse, inputs)
    deliver(
        raw_orders=[order("late_header")],
        raw_order_items=[item(" late_line "), item("settled", quantity="0")],
    )
    with stopping_at(files, "write_json"):
        refresh_fact(warehouse, inputs)
    refresh_fact(warehouse, inputs)
    refresh_fact(warehouse, inputs)

    assert_same_rows(
        warehouse.read("marts", "fct_orders").collect(), inputs.fact().collect()
    )
    run_by_order = collect_by_key(
        fact_table(warehouse).read(), "order_id", "written_in_run"
    )
    assert run_by_order == {"settled": 1, "late_line": 2, "late_header": 2}


def test_refresh_after_full_build_replaces_its_files(warehouse, deliver):
    inputs = deliver(
        raw_orders=[order("O1"), order("O2")],
        order_changes=[order_change(1, "2024-06-30")],
    )
    full_build_df = store_fact(warehouse, inputs.orders(), inputs.items())
    merge_order_changes(warehouse, inputs, inputs.table("order_changes"))
    refresh_fact(warehouse, inputs)

    fact = fact_table(warehouse).read()
    assert collect_by_key(fact, "order_id", "change_id") == {"O1": 1, "O2": None}
    assert not set(fact.inputFiles()) & set(full_build_df.inputFiles())


def test_refresh_checkpoints_each_feed_independently(warehouse, deliver):
    inputs = deliver(raw_orders=[order(loaded="2024-06-09")])
    refresh_fact(warehouse, inputs)
    deliver(raw_order_items=[item(loaded="2024-06-02"), item(loaded="2024-06-20")])
    refresh_fact(warehouse, inputs, loaded_before=at("2024-06-20"))
    assert collect_sorted_rows(fact_table(warehouse).read(), "line_item_count") == [
        (1,)
    ]
    refresh_fact(warehouse, inputs)
    assert collect_sorted_rows(fact_table(warehouse).read(), "line_item_count") == [
        (2,)
    ]


def test_refresh_loads_late_file_without_rereading_processed_files(warehouse, deliver):
    inputs = deliver(raw_orders=[order("O1")], raw_order_items=[item("O1"), item("O2")])
    refresh_fact(warehouse, inputs)
    corrupt_input_files(inputs, "raw_orders", "raw_order_items")
    deliver(raw_orders=[order("O2")], raw_order_items=[item("O1")])
    refresh_fact(warehouse, inputs)
    assert collect_by_key(
        fact_table(warehouse).read(), "order_id", "line_item_count"
    ) == {"O1": 2, "O2": 1}


def test_full_build_preserves_merged_events_and_refresh_adds_no_duplicates(
    warehouse, deliver
):
    cancellation = order_change(1, "2024-06-30", status="cancelled")
    inputs = deliver(raw_orders=[order()], order_changes=[cancellation])
    refresh_fact(warehouse, inputs)
    merge_order_changes(warehouse, inputs, inputs.table("order_changes"))
    deliver(raw_orders=[order("O2")])
    expected = {"O1": "cancelled", "O2": "completed"}

    full_build_df = store_fact(warehouse, inputs.orders(), inputs.items())
    assert collect_by_key(full_build_df, "order_id", "status") == expected
    refresh_fact(warehouse, inputs)
    assert (
        collect_by_key(fact_table(warehouse).read(), "order_id", "status") == expected
    )


def test_latest_valid_event_is_not_overwritten_by_stale_events_or_refresh(
    warehouse, deliver
):
    inputs = deliver(
        raw_orders=[order(), order()],
        order_changes=[
            order_change(1, "2024-06-02", created="2024-04-05"),
            order_change(2, "2024-06-01", status="cancelled"),
            order_change(3, "2024-06-03", amount="unreadable"),
        ],
    )
    refresh_fact(warehouse, inputs)
    events = inputs.table("order_changes")
    for batch in (
        events.filter("change_id = 1"),
        events.filter("change_id > 1"),
        events,
    ):
        merge_order_changes(warehouse, inputs, batch)
    deliver(raw_order_items=[item()])
    refresh_fact(warehouse, inputs)

    columns = "created_month", "status", "line_item_count", "change_id"
    fact = fact_table(warehouse).read()
    assert collect_sorted_rows(fact, *columns) == [
        (date(2024, 4, 1), "completed", 1, 1)
    ]


def test_latest_update_overwrites_entire_row_regardless_of_arrival_order(
    warehouse, deliver
):
    inputs = deliver(
        raw_contractors=[contractor("C1"), contractor("untouched")],
        contractor_updates=[
            contractor_update(1, "2024-02-01", plan=None),
            contractor_update(2, "2024-01-01", plan="enterprise"),
            contractor_update(3, "2024-01-01", contractor_id="new"),
        ],
    )
    updates = inputs.table("contractor_updates")
    for batch in (
        updates.filter("update_id = 1"),
        updates.filter("update_id > 1"),
        updates,
    ):
        merged = merge_contractor_updates(warehouse, inputs, batch)
    assert collect_by_key(merged, "contractor_id", "plan_type", "update_id") == {
        "C1": (None, 1),
        "untouched": ("starter", None),
        "new": ("starter", 3),
    }


def test_each_notification_is_queued_once_after_its_period_ends(warehouse, deliver):
    # The log lines are synthetic.
    failures = [
        (n, at(f"2024-06-01 10:0{n}"), "load", 1, "Job failed") for n in (4, 5, 5)
    ]
    samples = [
        (1, at(f"2024-06-01 0{hour}:30"), "load", 3_600_000 + hour) for hour in range(3)
    ]
    inputs = deliver(job_logs=failures, job_metrics=samples)

    assert collect_sorted_rows(
        queue_notifications(warehouse, inputs, now=at("2024-06-01 10:14"))
    ) == [
        ("job_duration", "load", datetime(2024, 6, 1, 2), "ALARM"),
        ("job_failure", None, datetime(2024, 6, 1, 10, 5), "ALARM"),
    ]
    assert collect_sorted_rows(queue_notifications(warehouse, inputs)) == [
        ("job_failure", None, datetime(2024, 6, 1, 10, 15), "OK")
    ]
    assert queue_notifications(warehouse, inputs).isEmpty()
    assert warehouse.read("monitoring", "outbox").count() == 3


def test_late_logs_extending_an_alarm_do_not_duplicate_notifications(
    warehouse, deliver
):
    def log_failures_and_notify(*minutes: int) -> list[tuple]:
        # The log lines are synthetic.
        log_lines = [
            (n, at(f"2024-06-01 10:{n:02}"), "load", 1, "Job failed") for n in minutes
        ]
        queued = queue_notifications(warehouse, deliver(job_logs=log_lines))
        return [
            (notified_at.minute, state)
            for notified_at, state in collect_sorted_rows(
                queued, "notified_at", "state"
            )
        ]

    assert log_failures_and_notify(6) == [(10, "ALARM"), (15, "OK")]
    assert log_failures_and_notify(1, 11) == []
    assert log_failures_and_notify(31) == [(35, "ALARM"), (40, "OK")]
