"""Tests for churn features and labels, training sets and the feature store."""

from datetime import date, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ordermason.functions.dates import weekly_dates
from ordermason.operators import keys
from ordermason.operators.features import churn_features
from ordermason.operators.labels import churn_labels
from ordermason.plans.features import (
    FEATURE_TYPES,
    FeatureStore,
    backfill_features,
    compute_features,
    publish_latest_features,
)
from ordermason.queries import features
from ordermason.sources.inputs import Inputs
from tests.support import (
    TODAY,
    days_ago,
    assert_same_rows,
    collect_by_key,
    contractor,
    order,
    collect_sorted_rows,
)

YESTERDAY = TODAY - timedelta(days=1)


def make_feature_row(event_date: str, write_id: int, plan: str | None) -> tuple:
    return "C1", date.fromisoformat(event_date), write_id, plan, "west", 1, 7, 3, 4, 5.0


@pytest.fixture
def one_buyer(deliver) -> Inputs:
    return deliver(
        raw_orders=[order()],
        raw_contractors=[contractor()],
        feature_history=[make_feature_row("2023-01-01", 1, "starter")],
    )


def test_window_bounds_are_inclusive_and_recency_uses_all_statuses(ask):
    ages = (91, 90, 61, 60, 31, 30, 30)
    result = ask(
        features.churn_features,
        raw_contractors=[contractor(), contractor("idle", signed_up="2024-07-01")],
        raw_orders=[
            *(order(created=days_ago(age)) for age in (*ages, -1)),
            order(created=days_ago(3), status="cancelled"),
        ],
    )
    active, idle = sorted(result.collect())
    gaps = [earlier - later for earlier, later in zip(ages, ages[1:])]

    assert active[7:15] == (3, 2, 4, 6, 7, 20, 60, 70)
    assert (active.cancellation_rate_pct, active.order_count_mom_delta) == (12.5, 0)
    assert (active.orders_l30d_share, active.spend_l90d_share) == (0.2857, 0.8571)
    assert active.avg_days_between_orders == pytest.approx(mean(gaps))
    assert active.stddev_days_between_orders == pytest.approx(stdev(gaps))
    assert (idle.days_on_platform, idle.months_on_platform) == (-1, -1)
    assert (idle.days_since_last_order, idle.spend_lifetime) == (999, 0)
    assert idle.avg_order_value_lifetime is None and idle.orders_l30d_share is None


def test_backfill_is_point_in_time_correct(spark, folders):
    inputs = Inputs(spark, folders["awkward"])
    contractors = inputs.current_contractors()
    orders = inputs.orders()
    dates = [TODAY - timedelta(days=age) for age in (500, 181, 30, 29, 0)]
    backfill = churn_features(contractors, orders, dates).collect()
    for day in dates:
        expected_df = churn_features(
            contractors, orders.filter(col("created_date") <= day), [day]
        )
        assert_same_rows(
            [row for row in backfill if row.event_time == day], expected_df.collect()
        )


def test_backfill_partition_size_stays_bounded_as_date_range_grows(
    deliver, monkeypatch
):
    monkeypatch.setattr(keys, "INPUT_BYTES_PER_TASK", 4096, raising=False)
    inputs = deliver(raw_contractors=[contractor(f"C{n}") for n in range(1000)])

    def get_max_partition_size(weeks: int) -> int:
        features_df = compute_features(inputs, *weekly_dates(TODAY, weeks))
        sizes = [
            size
            for _, size in features_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == 1000 * weeks
        return max(sizes)

    assert get_max_partition_size(20) < 2 * get_max_partition_size(5)


def test_churn_label_requires_full_90_day_window_after_snapshot(deliver):
    ages = {"same_day": 100, "last_day": 10, "too_late": 9}
    inputs = deliver(
        raw_contractors=map(contractor, ages),
        raw_orders=[
            order(contractor=contractor_id, created=days_ago(ages[contractor_id]))
            for contractor_id in ages
        ],
    )
    dates = [TODAY - timedelta(days=age) for age in (100, 89)]
    labels = churn_labels(inputs.contractors(TODAY), inputs.orders(), dates, TODAY)
    assert [
        (contractor_id, churned)
        for contractor_id, _, churned in collect_sorted_rows(labels)
    ] == [
        *[("last_day", 0), ("last_day", 0)],
        *[("same_day", 1), ("same_day", None)],
        *[("too_late", 1), ("too_late", 0)],
    ]


def test_training_set_joins_entire_latest_feature_row_as_of_label_date(ask):
    label_dates = [date(2022, 12, 31), date(2023, 1, 31), date(2023, 2, 1), None]
    training_df = ask(
        features.churn_training_set,
        label_requests=[
            *((i, "C1", day) for i, day in enumerate(label_dates)),
            (4, " C1", label_dates[2]),
        ],
        feature_history=[
            make_feature_row("2023-01-01", 9, "starter"),
            make_feature_row("2023-02-01", 2, None),
            make_feature_row("2023-02-01", 1, "enterprise"),
        ],
        raw_orders=[order(created="2023-02-01")],
    )
    assert collect_sorted_rows(
        training_df, "request_id", "write_id", "plan_type", "churned"
    ) == [
        (0, None, None, 0),
        (1, 9, "starter", 0),
        (2, 2, None, 1),
        (3, None, None, None),
        (4, None, None, 1),
    ]


def test_backfill_overwrites_only_requested_dates(warehouse, one_buyer, deliver):
    backfill_features(warehouse, one_buyer, [YESTERDAY, TODAY])
    deliver(raw_orders=[order(created=days_ago(5))])
    snapshots = backfill_features(warehouse, one_buyer, [TODAY])
    assert collect_by_key(snapshots, "event_time", "orders_lifetime") == {
        YESTERDAY: 0,
        TODAY: 2,
    }


def test_store_append_is_idempotent_and_uses_declared_types(warehouse, one_buyer):
    store = FeatureStore(warehouse)
    for day in (YESTERDAY, TODAY, YESTERDAY):
        store.append(compute_features(one_buyer, day))

    assert dict(store.read().dtypes) == FEATURE_TYPES
    assert collect_by_key(store.read(), "event_time", "spend_l30d") == {
        "2024-06-29": 0,
        "2024-06-30": 10,
    }
    latest = publish_latest_features(warehouse, store.read())
    assert collect_sorted_rows(latest, "event_time") == [("2024-06-30",)]


@pytest.mark.parametrize("column", ["record_id", "event_time"])
def test_store_rejects_entire_batch_with_null_key(warehouse, one_buyer, column):
    store = FeatureStore(warehouse)
    features_df = compute_features(one_buyer, TODAY)
    with pytest.raises(Exception, match=f"has no {column}"):
        store.append(features_df.union(features_df.withColumn(column, lit(None))))
    with pytest.raises(FileNotFoundError):
        store.read()


def test_store_schema_evolution_is_additive_and_does_not_rewrite_history(
    warehouse, one_buyer
):
    store = FeatureStore(warehouse)
    snapshot = compute_features(one_buyer, TODAY)
    store.import_history(one_buyer.table("feature_history"))
    old_files = set(store.read().inputFiles())
    store.append(snapshot)
    store.append(snapshot)

    assert old_files < set(store.read().inputFiles())
    assert collect_by_key(store.read(), "event_time", "orders_l7d", "orders_l60d") == {
        "2023-01-01": (7, None),
        "2024-06-30": (None, 1),
    }
    with pytest.raises(ValueError, match="not deleted: orders_l7d"):
        FeatureStore(warehouse, retired=["write_id"]).append(snapshot)
    with pytest.raises(ValueError, match="plan_tier .* cannot change its type"):
        FeatureStore(warehouse, {**FEATURE_TYPES, "plan_tier": "string"}).append(
            snapshot
        )


def test_repeated_history_import_appends_only_new_writes(warehouse, one_buyer):
    store = FeatureStore(warehouse)
    first_batch = one_buyer.table("feature_history")
    second_batch = first_batch.withColumn("write_id", col("write_id") + 100)
    for history in (first_batch, second_batch, first_batch.union(second_batch)):
        store.import_history(history)
    assert collect_sorted_rows(store.read(), "write_id") == collect_sorted_rows(
        first_batch.union(second_batch), "write_id"
    )
