"""Tests that a daily run avoids recomputation and that shared results match standalone ones."""

from datetime import date

from pyspark.sql.functions import lit

from ordermason.functions.dates import end_of_day
from ordermason.functions.frames import union_all
from ordermason.operators.constraints import DeclaredChecks
from ordermason.operators.quality import MODEL_CONSTRAINTS, error_suite
from ordermason.plans.cycle import WarehouseCycle
from ordermason.session import materialize
from tests.support import (
    TODAY,
    collect_by_key,
    order_change,
    contractor,
    item,
    order,
    collect_sorted_rows,
    filter_file_scans,
    capture_plan_nodes,
)


def test_daily_run_scans_fact_at_most_six_times_and_staged_items_twice(
    spark, warehouse, deliver
):
    inputs = deliver(
        raw_orders=[order()], raw_order_items=[item()], raw_contractors=[contractor()]
    )
    cycle = WarehouseCycle(warehouse, inputs, TODAY)
    plan_nodes = capture_plan_nodes(spark, lambda: cycle.run().report.collect())
    assert 0 < len(filter_file_scans(plan_nodes, cycle.working.table.folder)) <= 6
    assert (
        len(filter_file_scans(plan_nodes, cycle.working.staged_folder("order_items")))
        == 2
    )


def test_shared_aggregates_handle_duplicates_orphans_and_null_dates_or_statuses(
    warehouse, deliver
):
    inputs = deliver(
        raw_orders=[
            *[order("twice", created="2024-06-01")] * 2,
            order("undated", created=None),
            order("no_status", status=None),
            order("cancelled", "C2", status="cancelled"),
            order("stranger", "C9"),
        ],
        raw_order_items=[item("twice"), item("stranger"), item("orphan")],
        raw_contractors=[
            contractor(contractor_id) for contractor_id in ("C1", "C2", "C3", "C3")
        ],
    )
    cycle = WarehouseCycle(warehouse, inputs, TODAY)
    assert collect_sorted_rows(
        cycle.run().report, "fact_rows", "spend", "line_total"
    ) == [(6, 40, 30)]

    columns = "contractor_id", "last_order_date"
    assert collect_sorted_rows(
        cycle.marts.dim.read(), *columns, "lifetime_order_count"
    ) == [
        ("C1", date(2024, 6, 1), 3),
        ("C2", None, None),
        *[("C3", None, None)] * 2,
    ]
    assert collect_sorted_rows(
        cycle.marts.metrics.read(), *columns, "total_orders", "total_spend"
    ) == [
        ("C1", TODAY, 4, 30),
        ("C2", TODAY, 1, 0),
        *[("C3", None, 0, 0)] * 2,
    ]


def test_affected_orders_are_tracked_without_rereading_staged_files(warehouse, deliver):
    for run in (0, 1):
        orphan_id, changed_id = f"orphan{run}", f"event{run}"
        inputs = deliver(
            raw_orders=[
                order(order_id)
                for order_id in ("lined", "lined", "bare", " bare ", "", None)
            ],
            raw_order_items=[
                item(order_id) for order_id in ("lined", orphan_id, orphan_id, None)
            ],
            order_changes=[order_change(run, "2024-06-30", order_id=changed_id)],
        )
        cycle = WarehouseCycle(warehouse, inputs, TODAY)
        cycle.working.take_loads(cycle.cutoffs)
        affected_df = cycle.working.touched_after(run)
        recomputed_df = WarehouseCycle(warehouse, inputs, TODAY).working.touched_after(
            run
        )

        expected = [("",), ("bare",), (changed_id,), ("lined",), (orphan_id,)]
        assert (
            collect_sorted_rows(affected_df)
            == collect_sorted_rows(recomputed_df)
            == expected
        )
        assert not any("/stg_" in path for path in affected_df.inputFiles())


def test_error_suite_matches_with_precomputed_failures_including_null_keys(deliver):
    inputs = deliver(
        raw_orders=[order()], raw_order_items=[item()], raw_contractors=[contractor()]
    )
    models = {name: materialize(df) for name, df in inputs.models(TODAY).items()}
    dim = models["dim_contractors"]
    now = end_of_day(TODAY)
    dim = union_all([dim, dim, dim.drop("contractor_id")])

    def make_fact_df(order_id, contractor_id):
        keys = {"order_id": order_id, "contractor_id": contractor_id}
        return models["fct_orders"].withColumns(
            {name: lit(key) for name, key in keys.items()}
        )

    for null_count in (1, 2):
        fact = union_all(
            [
                *[make_fact_df("twice", "C9")] * 2,
                make_fact_df("O1", None),
                *[make_fact_df(None, "C1")] * null_count,
            ]
        )
        tables = models | {"fct_orders": fact, "dim_contractors": dim}
        checks = DeclaredChecks(tables, MODEL_CONSTRAINTS)
        failures_df = materialize(checks.failing_values())

        errors = collect_sorted_rows(error_suite(fact, dim, now, failures_df))
        assert errors == collect_sorted_rows(error_suite(fact, dim, now))
        assert ((None, "duplicate_order_id") in errors) == (null_count == 2)
        assert collect_by_key(
            checks.failure_counts(failures_df), "check_name", "failures"
        ) == {
            "unique:fct_orders.order_id": 1,
            "not_null:fct_orders.order_id": null_count,
            "not_null:fct_orders.contractor_id": 1,
            "relationships:fct_orders.contractor_id": 2,
            "unique:dim_contractors.contractor_id": 1,
            "not_null:dim_contractors.contractor_id": 1,
        }
