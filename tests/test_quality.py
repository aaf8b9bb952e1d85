"""Tests that data quality checks detect violations and quality gates act on the results."""

import logging

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from ordermason.functions.dates import end_of_day
from ordermason.functions.frames import create_literal_df, union_all
from ordermason.operators import keys
from ordermason.operators.constraints import (
    Constraints,
    DeclaredChecks,
    find_key_conflicts,
)
from ordermason.operators.quality import error_suite
from ordermason.plans.facts import fact_table
from ordermason.plans.quality import check_freshness, quality_gate, quarantine_fact
from ordermason.queries import quality
from ordermason.sources.inputs import Inputs
from tests.support import (
    TODAY,
    days_ago,
    assert_same_rows,
    at,
    collect_by_key,
    contractor,
    item,
    order,
    collect_sorted_rows,
)

NOW = end_of_day(TODAY)


@pytest.fixture
def sound(deliver) -> Inputs:
    return deliver(
        raw_orders=[order()], raw_order_items=[item()], raw_contractors=[contractor()]
    )


def test_each_blocking_check_detects_its_violation(sound):
    overrides_by_check = {
        "null_contractor_id": {"contractor_id": None},
        "missing_contractor_in_dim": {"contractor_id": "c1"},
        "null_created_at": {"created_at": None},
        "invalid_status": {"status": ""},
        "negative_order_total": {"order_total_amount": -1},
        "completed_order_no_line_items": {"line_item_count": 0},
        "future_dated_order": {"created_at": at("2024-07-01")},
        "negative_counts": {"total_units": -1},
    }
    valid_df = sound.fact()

    def make_fact_df(order_id, **overrides):
        return valid_df.withColumns(
            {k: lit(v) for k, v in {"order_id": order_id, **overrides}.items()}
        )

    fact = union_all(
        [
            *(
                make_fact_df(check, **overrides)
                for check, overrides in overrides_by_check.items()
            ),
            *(
                make_fact_df(None),
                make_fact_df("twice"),
                make_fact_df("twice"),
                make_fact_df("passes", status=None, created_at=NOW),
            ),
        ]
    )
    assert_same_rows(
        error_suite(fact, sound.contractors(TODAY), NOW).collect(),
        [
            *((check, check) for check in overrides_by_check),
            ("null_contractor_id", "missing_contractor_in_dim"),
            (None, "null_order_id"),
            ("twice", "duplicate_order_id"),
        ],
    )


def test_checks_can_be_declared_for_any_table(spark):
    trucks = spark.sql(
        "FROM VALUES (1, 2, 7), (1, 9, 8), (NULL, NULL, NULL), (NULL, 9, 7) t(id, axles, depot)"
    )
    constraints = Constraints(
        "id", ["axles"], {"axles": [2, 3]}, {"depot": ("depots", "id")}
    )
    checks = DeclaredChecks(
        {"trucks": trucks, "depots": spark.range(8)}, {"trucks": constraints}
    )

    assert checks.unique().collect() == [("trucks", "id", "1", 2)]
    assert checks.not_null().collect() == [("trucks", "axles", None)]
    assert checks.accepted_values().collect() == [("trucks", "axles", "9", 2)]
    assert checks.relationships().collect() == [("trucks", "depot", "1", "8")]
    assert dict(checks.failure_counts().collect()) == {
        "unique:trucks.id": 1,
        "not_null:trucks.axles": 1,
        "accepted_values:trucks.axles": 1,
        "relationships:trucks.depot": 1,
    }


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    rows = [
        {"id": 1, "a": 1},
        {"id": 1, "a": 1},
        {"id": 2, "a": 1},
        {"id": 2, "b": 1},
        {"id": 3},
    ]
    conflicts = find_key_conflicts(
        create_literal_df(spark, rows, "id int, a int, b int"), "id"
    )
    assert collect_sorted_rows(conflicts) == [("1", 2, ""), ("2", 2, "a,b")]


def test_monthly_spike_requires_history_and_skips_empty_months(ask):
    months_by_contractor = {
        "on_the_limit": ["2024-04", "2024-05", *["2024-06"] * 3],
        "over": [*["2022-01"] * 50, "2022-06", "2023-01", "2024-01", *["2024-06"] * 4],
        "too_new": ["2024-05", *["2024-06"] * 9],
    }
    orders = [
        order(contractor=contractor_id, created=f"{month}-10", status="pending")
        for contractor_id in months_by_contractor
        for month in months_by_contractor[contractor_id]
    ]
    orders += [order(contractor="on_the_limit", status="cancelled")]
    warnings = ask(quality.fact_warning_suite, raw_orders=orders)
    assert warnings.collect() == [("over", "volume_spike")]


def test_weekly_spike_requires_min_baseline_of_two_and_ratio_above_three(ask):
    orders = [
        order(contractor=f"{baseline_count}+{recent_count}", created=days_ago(age))
        for baseline_count, recent_count in ((24, 7), (24, 6), (23, 8))
        for age in [90] * baseline_count + [6] * recent_count + [91, -1]
    ]
    assert ask(quality.weekly_volume_spike, raw_orders=orders).collect() == [
        ("24+7", 7, 2.0, 3.5)
    ]


def test_quality_gate_publishes_on_warnings_and_keeps_previous_marts_on_errors(
    warehouse, sound, deliver, caplog
):
    deliver(raw_order_items=[item(item_id="I2")])
    warning_result = quality_gate(warehouse, sound, NOW)
    assert warning_result.passed and warning_result.report.count() == 44
    assert collect_sorted_rows(warning_result.report.filter("failures > 0")) == [
        ("amount_discrepancy", "warn", 1, "warn", True)
    ]
    assert (logging.WARNING, "amount_discrepancy: 1 failures") in [
        (record.levelno, record.message) for record in caplog.records
    ]

    deliver(raw_orders=[order("O2", "stranger")], raw_contractors=[contractor("C2")])
    error_result = quality_gate(warehouse, sound, NOW)
    assert (
        not error_result.passed
        and error_result.report.filter("NOT published").count() == 44
    )
    for mart in ("fct_orders", "dim_contractors", "mart_contractor_metrics"):
        assert collect_sorted_rows(warehouse.read("marts", mart), "contractor_id") == [
            ("C1",)
        ]


def test_quarantined_and_published_rows_reconcile_with_fact_after_rerun(
    spark, warehouse, folders
):
    inputs = Inputs(spark, folders["awkward"])
    for _ in range(2):
        quarantined_df = quarantine_fact(warehouse, inputs, NOW)
    published_df = warehouse.read("marts", "fct_orders")

    combined_rows = (
        published_df.collect() + quarantined_df.drop("failed_checks").collect()
    )
    assert_same_rows(combined_rows, inputs.fact().collect())
    assert not published_df.isEmpty()
    assert error_suite(
        fact_table(warehouse).read(), inputs.contractors(TODAY), NOW
    ).isEmpty()


def test_freshness_fails_only_when_feed_is_empty_or_older_than_two_days(deliver):
    now = at("2024-07-03")
    inputs = deliver(
        raw_orders=[order(loaded="2024-07-02")],
        raw_contractors=[contractor(loaded="2024-07-01")],
    )
    result = check_freshness(inputs, now)
    assert not result.passed
    assert collect_by_key(result.report, "age_hours", "status") == {
        24: "pass",
        48: "warn",
        None: "error",
    }

    deliver(raw_order_items=[item(loaded="2024-07-04")])
    assert check_freshness(inputs, now).passed
    assert not check_freshness(inputs, at("2024-07-03 00:00:01")).passed


def test_reports_load_gaps_longer_than_one_day(ask):
    load_times = [
        "06-01 06:00",
        "06-02 06:00",
        "06-04 06:00",
        "06-04 06:00",
        "06-06 06:30",
    ]
    gaps = ask(
        quality.load_gap_history,
        raw_orders=[order(loaded=f"2024-{t}") for t in load_times],
    )
    assert collect_by_key(gaps, "gap_hours", "status", "rows_in_next_load") == {
        48: ("warn", 2),
        48.5: ("error", 1),
    }


def test_unique_check_partition_size_stays_bounded_as_key_count_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "INPUT_BYTES_PER_TASK", 8192, raising=False)

    def get_max_partition_size(key_count: int) -> int:
        path = str(tmp_path / str(key_count))
        duplicates_df = spark.range(2 * key_count, numPartitions=2).selectExpr(
            "md5(string(id DIV 2)) AS code"
        )
        duplicates_df.write.parquet(path)
        checks = DeclaredChecks(
            {"t": spark.read.parquet(path)}, {"t": Constraints("code")}
        )
        partition_counts = (
            checks.unique().groupBy(spark_partition_id(), "row_count").count().collect()
        )
        assert (
            sum(size for _, row_count, size in partition_counts if row_count == 2)
            == key_count
        )
        return max(size for *_, size in partition_counts)

    assert get_max_partition_size(8000) < 2 * get_max_partition_size(2000)
