"""Tests that a series of feature snapshots parses inputs once and that writes run in parallel."""

from ordermason.plans.features import FeatureStore, compute_features
from ordermason.queries.features import feature_store_cycle
from tests.support import (
    TODAY,
    contractor,
    capture_sql_executions,
    order,
    collect_sorted_rows,
)


def test_snapshot_series_parses_orders_once_and_excludes_later_loads(spark, deliver):
    inputs = deliver(
        raw_orders=[order(), order("late", loaded="2024-07-02")],
        raw_contractors=[contractor(loaded="2024-01-01")],
        label_requests=[(1, "C1", TODAY)],
    )
    results = []
    executions = capture_sql_executions(
        spark, lambda: results.append(feature_store_cycle(spark, inputs.folder))
    )
    assert collect_sorted_rows(results[0], "event_time", "orders_lifetime") == [
        ("2024-06-30", 1)
    ]
    assert (
        sum(
            "raw_orders.parquet" in execution.physicalPlanDescription()
            for execution in executions
        )
        == 1
    )


def test_snapshot_is_written_with_one_file_per_task(warehouse, deliver):
    inputs = deliver(raw_contractors=[contractor(f"C{n}") for n in range(40)])
    store = FeatureStore(warehouse)
    store.append(compute_features(inputs, TODAY).repartition(4))
    assert (store.read().count(), len(store.read().inputFiles())) == (40, 4)
