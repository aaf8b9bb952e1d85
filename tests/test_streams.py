"""Test that streaming tables match their batch SQL regardless of batching, ordering or restarts."""

from datetime import date
from functools import partial

import pytest

from ordermason.queries import live_sql, monitoring_sql
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from ordermason.streaming.alarms import JobFailureAlarm, JobRunawayAlarm
from ordermason.streaming.churn_alerts import ChurnRiskAlerts
from ordermason.streaming.drop_quality import DropQuality
from ordermason.streaming.order_events import LiveFeatures, LiveRevenue
from ordermason.streaming.reconciliation import OrderReconciliation
from tests.awkward import generate_edge_case_tables
from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    collect_by_key,
    order_change,
    contractor,
    item,
    order,
    collect_sorted_rows,
    run_cases_concurrently,
    run_sql,
    stopping_at,
    write_tables,
)

# Stream name -> (job factory, streaming source tables, equivalent batch SQL).
STREAMS = {
    "revenue": (LiveRevenue, ["order_changes"], live_sql.MRR_STREAM),
    "features": (
        partial(LiveFeatures, snapshot=TODAY),
        ["order_changes"],
        live_sql.ONLINE_FEATURES_STREAM,
    ),
    "reconciliation": (
        OrderReconciliation,
        ["raw_orders", "raw_order_items"],
        live_sql.ORDER_RECONCILIATION_STREAM,
    ),
    "alerts": (
        partial(ChurnRiskAlerts, today=TODAY),
        ["raw_orders"],
        live_sql.CHURN_RISK_ALERT_STREAM,
    ),
    "drops": (DropQuality, ["raw_orders"], live_sql.DROP_QUALITY_STREAM),
    "failures": (JobFailureAlarm, ["job_logs"], monitoring_sql.JOB_FAILURE_ALARM),
    "runaways": (JobRunawayAlarm, ["job_metrics"], monitoring_sql.JOB_RUNAWAY_ALARM),
}


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_case(name: str) -> list:
        """Stream three out-of-order chunks, failing once before a batch write and once after."""
        job_factory, streaming_sources, _ = STREAMS[name]
        tables = generate_edge_case_tables()
        warehouse = Warehouse.scratch(spark)
        static_tables = {
            table: rows
            for table, rows in tables.items()
            if table not in streaming_sources
        }
        inputs = Inputs(spark, write_tables(base_dir / name, **static_tables))

        def write_chunk_and_create_job(chunk_index: int):
            write_tables(
                base_dir / name,
                **{table: tables[table][chunk_index::3] for table in streaming_sources},
            )
            return job_factory(warehouse, inputs)

        def apply_then_fail(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            job.prepare()

        write_chunk_and_create_job(0).start().awaitTermination()
        job = write_chunk_and_create_job(1)
        with stopping_at(job.table, "upsert"):
            job.catch_up()
        job = write_chunk_and_create_job(2)
        job.apply = apply_then_fail
        with stopping_at(job, "prepare", call=2):
            job.catch_up()
        return job_factory(warehouse, inputs).catch_up().collect()

    yield from run_cases_concurrently(
        request, test_stops_and_batch_boundaries_do_not_change_the_table, run_case
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stops_and_batch_boundaries_do_not_change_the_table(interrupted, folders, name):
    _, expected_rows = run_sql(STREAMS[name][2], folders["awkward"])
    assert_same_rows(interrupted[name,].result(), expected_rows)


def test_running_stream_processes_new_files_on_arrival(warehouse, deliver):
    job = JobRunawayAlarm(warehouse, deliver())
    query = job.start(every="100 milliseconds")
    try:
        for elapsed_ms, is_breach in ((3_600_000, False), (3_600_001, True)):
            deliver(job_metrics=[(1, at("2024-06-01 10:00"), "load", elapsed_ms)])
            # The first call may return based on a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(job.table.read(), "is_breach") == [(is_breach,)]
    finally:
        query.stop()


def test_removes_month_with_no_remaining_orders(warehouse, deliver):
    job = LiveRevenue(warehouse, deliver(raw_orders=[order(), order()]))
    assert collect_sorted_rows(job.catch_up()) == [("2024-06", 20, 2, 1)]
    deliver(
        order_changes=[order_change(1, "2024-06-30", created="2024-05-05", amount="7")]
    )
    job.catch_up()
    assert collect_sorted_rows(warehouse.read("live", "monthly_revenue")) == [
        ("2024-05", 7, 1, 1)
    ]


def test_reassigned_order_updates_features_of_affected_contractors_only(
    warehouse, deliver
):
    inputs = deliver(
        raw_orders=[order(contractor="from")],
        raw_contractors=map(contractor, ("from", "to", "bystander")),
        order_changes=[order_change(1, "2024-06-30", contractor="to")],
    )
    job = LiveFeatures(warehouse, inputs, TODAY)
    written_features = {}
    job.update = lambda features_df, _: written_features.update(
        collect_by_key(features_df, "record_id", "orders_l30d")
    )
    job.catch_up()
    assert written_features == {"from": 0, "to": 1}


def test_later_snapshot_recomputes_features_and_retains_earlier_events(
    warehouse, deliver
):
    inputs = deliver(
        raw_contractors=[contractor()], order_changes=[order_change(1, "2024-06-30")]
    )
    LiveFeatures(warehouse, inputs, TODAY).catch_up()
    features_df = LiveFeatures(warehouse, inputs, date(2024, 8, 1)).catch_up()
    assert collect_sorted_rows(
        features_df, "days_since_last_order", "orders_l30d", "orders_l60d"
    ) == [(32, 0, 1)]


def test_next_snapshot_includes_new_raw_data_and_change_events_take_precedence(
    warehouse, deliver
):
    inputs = deliver(
        raw_orders=[order("old", created="2024-04-21")],
        raw_contractors=[contractor()],
        order_changes=[
            order_change(1, "2024-06-30", order_id="off", status="cancelled")
        ],
    )
    LiveFeatures(warehouse, inputs, TODAY).catch_up()
    deliver(
        raw_orders=[
            order("new", created="2024-07-01"),
            order("off"),
            order("first", "C2"),
        ],
        raw_contractors=[contractor("C2")],
    )
    features_df = LiveFeatures(warehouse, inputs, date(2024, 7, 2)).catch_up()
    assert collect_by_key(
        features_df, "record_id", "days_since_last_order", "orders_lifetime"
    ) == {
        "C1": (1, 2),
        "C2": (2, 1),
    }


def test_late_arriving_rows_resolve_reconciliation_issues(warehouse, deliver):
    job = OrderReconciliation(warehouse, deliver(raw_order_items=[item(price="4")]))
    assert collect_sorted_rows(job.catch_up(), "issue") == [("no_header",)]
    deliver(
        raw_orders=[
            order(),
            order(amount="9999999999999999.99", loaded="2024-07-01 06:29"),
        ]
    )
    assert collect_sorted_rows(job.catch_up(), "issue", "amount_variance") == [
        ("amount_discrepancy", 6)
    ]
    deliver(raw_order_items=[item(price="5.99")])
    assert job.catch_up().isEmpty()


def test_inactivity_alert_fires_on_event_time_and_is_cleared_by_late_order(
    warehouse, deliver
):
    def ingest_and_collect_alerts(*orders: tuple) -> list:
        job = ChurnRiskAlerts(warehouse, deliver(raw_orders=orders), TODAY)
        job.start().awaitTermination()
        return collect_sorted_rows(job.table.read(), "contractor_id", "alert_date")

    assert (
        ingest_and_collect_alerts(
            order(created="2024-01-01"), order("O2", "C2", "2099-01-01")
        )
        == []
    )
    assert ingest_and_collect_alerts(order("O3", "C2", "2024-03-02")) == [
        ("C1", date(2024, 3, 2))
    ]
    assert ingest_and_collect_alerts(order("O4", "C1", "2024-02-01")) == []
