"""Tests for daily ingestion and the daily refresh, using CSV files with synthetic data."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ordermason.plans.cycle import WarehouseCycle, WorkingModels
from ordermason.plans.daily import DailyRefresh
from ordermason.plans.facts import fact_table, merge_order_changes, refresh_fact
from ordermason.plans.features import FEATURE_TABLE
from ordermason.plans.ingest import (
    IngestCounts,
    ingest_feed,
    ingest_feeds,
    ingested_inputs,
    read_malformed_records,
    staged,
)
from ordermason.plans.withdrawal import roll_back_drop
from ordermason.schemas import FEED_COLUMNS
from ordermason.sources import batches, files
from ordermason.sources.tables import Table
from ordermason.streaming.drop_quality import DropQuality
from tests.support import (
    TODAY,
    collect_by_key,
    order_change,
    contractor,
    item,
    local,
    order,
    collect_sorted_rows,
    filter_file_scans,
    settings,
    capture_plan_nodes,
    stopping_at,
    write_csv_file,
    write_text_files,
)


@pytest.fixture
def drop(warehouse):
    def write_drop(feed: str, name: str, rows: list, header=None) -> None:
        path = local(warehouse.folder("drops", feed, name, "part.csv"))
        write_csv_file(path, header or FEED_COLUMNS[feed], rows)

    return write_drop


@pytest.fixture
def sound_drops(drop) -> None:
    drop("orders", "day 1", [order()])
    drop("contractors", "day 1", [contractor()])
    drop("order_items", "day 1", [item()])


def test_orders_are_staged_as_snappy_parquet_partitioned_by_month(warehouse, drop):
    rows = [
        order(" O1 "),
        order("O2", created="2024-06-30T12:00:00", status=None),
        order(None),
    ]
    drop("orders", "day 1", rows)
    assert ingest_feed(warehouse, "orders") == (3, 2)

    orders = staged(warehouse, "orders")
    assert collect_by_key(orders, "order_id", "created_month", "is_completed") == {
        "O1": (date(2024, 6, 1), True),
        "O2": (None, None),
    }
    assert orders.filter("staged_at IS NULL").isEmpty()
    (june_file,) = local(warehouse.folder("staging", "orders")).glob(
        "*/created_month=2024-06-01/part*"
    )
    assert pq.read_metadata(june_file).row_group(0).column(0).compression == "SNAPPY"


def test_preserves_quoted_names_and_items_with_null_product(warehouse, drop):
    names = [
        '"Big" Joe, Inc.',
        "Żuraw 建設",
        "two\nlines",
        'a\r\n\n"b"\n',
        "back\\slash",
    ]
    drop("contractors", "day 1", [contractor(name=name) for name in names])
    drop("order_items", "day 1", [item(product=None, quantity="3", price="0.005")])
    ingest_feeds(warehouse, ["contractors", "order_items"])

    assert {
        name
        for (name,) in collect_sorted_rows(staged(warehouse, "contractors"), "name")
    } == set(names)
    ((product, amount),) = collect_sorted_rows(
        staged(warehouse, "order_items"), "product_id", "line_amount"
    )
    assert (product, str(amount)) == (None, "0.03")


def test_supports_reordered_and_added_columns(warehouse, drop):
    drop("contractors", "day 1", [contractor("C1")])
    ingest_feed(warehouse, "contractors")
    header = [" Crew.Size", "plan_tier", *reversed(FEED_COLUMNS["contractors"])]
    drop(
        "contractors",
        "day 2",
        [(" 7 ", "gold", *reversed(contractor("C2")[:5]))],
        header,
    )
    ingest_feed(warehouse, "contractors")

    columns = "plan_tier", "source_plan_tier", "`crew.size`"
    assert collect_by_key(
        staged(warehouse, "contractors"), "contractor_id", *columns
    ) == {
        "C1": (1, None, None),
        "C2": (1, "gold", " 7 "),
    }


def test_uses_per_file_headers_and_skips_processed_files(warehouse, drop):
    drop("orders", "day 1", [order("O1")])
    header = [*reversed(FEED_COLUMNS["orders"]), "Channel"]
    drop("orders", "day 2", [(*reversed(order("O2", amount="7")[:5]), "web")], header)
    assert ingest_feed(warehouse, "orders") == (2, 2)
    drop("orders", "day [3]", [order("O3")])
    with patch.object(files, "first_line", wraps=files.first_line) as mock_first_line:
        assert ingest_feed(warehouse, "orders") == (1, 1)

    assert (
        sum(call.args[1].endswith(".csv") for call in mock_first_line.call_args_list)
        == 1
    )
    assert collect_by_key(
        staged(warehouse, "orders"), "order_id", "total_amount", "channel"
    ) == {
        "O1": (10, None),
        "O2": (7, "web"),
        "O3": (10, None),
    }


def test_malformed_records_are_counted_and_quarantined_without_affecting_valid_rows(
    spark, warehouse
):
    valid_lines = [f"O{i},C1,,pending,1" for i in range(100)]
    lines = [
        ",".join(FEED_COLUMNS["orders"]),
        "long,C1,,completed,1,204.50",
        'unclosed,"C1,,completed,5',
        *valid_lines[:50],
        'broken,C1,,"two',
        "inside,C1,,pending,1",
        'lines",7',
        'stray,"C1,,completed,5',
        *valid_lines[50:],
        'inches,C1,,pending,12"',
        "",
        "short,C1",
    ]
    write_text_files(local(warehouse.folder("drops", "orders")), {"day.csv": lines})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert ingest_feed(warehouse, "orders") == (106, 101)

    statuses = collect_by_key(staged(warehouse, "orders"), "order_id", "status")
    assert statuses.pop("broken") == "two\ninside,c1,,pending,1\nlines"
    assert statuses == {f"O{i}": "pending" for i in range(100)}
    rejects = read_malformed_records(warehouse, "orders").collect()
    assert {row.record.split(",")[0]: row.problem for row in rejects} == {
        "long": "too_many_fields",
        "short": "too_few_fields",
        **dict.fromkeys(["unclosed", "stray", "inches"], "broken_quoting"),
    }
    assert all(row.file_path.endswith("/day.csv") for row in rejects)


def test_missing_feed_raises_but_missing_column_only_rejects_records(warehouse, drop):
    with pytest.raises(FileNotFoundError, match="orders feed has no file"):
        ingest_feed(warehouse, "orders")
    drop("orders", "day 1", [order()], FEED_COLUMNS["orders"][:4])
    drop("orders", "day 2", [order()])
    assert ingest_feed(warehouse, "orders") == (2, 1)
    assert collect_sorted_rows(
        read_malformed_records(warehouse, "orders"), "problem"
    ) == [("missing_columns",)]


def test_records_are_counted_in_one_pass_and_cleaned_once(spark, warehouse, drop):
    valid_rows = [order(), order(), order("undated", created=None, status=None)]
    invalid_rows = [
        order(None),
        order(contractor=None),
        order(amount=None),
        order(amount="-1"),
    ]
    drop("orders", "day 1", valid_rows + invalid_rows)
    # Synthetic record with valid values but one extra field.
    extra_field_lines = [
        ",".join(FEED_COLUMNS["orders"]),
        "long,C1,,completed,1,204.50",
    ]
    write_text_files(
        local(warehouse.folder("drops", "orders")), {"day 2.csv": extra_field_lines}
    )

    counts = []
    plan_nodes = capture_plan_nodes(
        spark, lambda: counts.extend(ingest_feeds(warehouse, ["orders"]))
    )
    assert counts == [IngestCounts("orders", 8, 3, 5, 3)]
    # One scan for the counts, plus one each to write the staged, raw and malformed rows.
    assert sum(node.startswith("InMemoryTableScan") for node in plan_nodes) == 4
    assert (
        sum(
            node.startswith("Generate inline(array(named_struct(_time")
            for node in plan_nodes
        )
        == 1
    )


def test_parsed_records_are_cached_before_writes_start(spark, warehouse, sound_drops):
    def get_cached_rdd_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {rdd_info.id() for rdd_info in spark._jsc.sc().getRDDStorageInfo()}

    def spy_add(*args):
        new_rdd_counts.append(len(get_cached_rdd_ids() - existing_rdd_ids))
        return original_add(*args)

    original_add = batches.add
    existing_rdd_ids = get_cached_rdd_ids()
    new_rdd_counts = []
    with patch.object(batches, "add", spy_add):
        ingest_feed(warehouse, "orders")
    assert new_rdd_counts == [1, 1]


def test_reports_counts_for_drop_with_no_valid_records(warehouse, drop):
    drop("orders", "day 1", [])
    assert ingest_feed(warehouse, "orders") == (0, 0)
    drop("orders", "day 2", [order()], FEED_COLUMNS["orders"][:4])
    assert ingest_feed(warehouse, "orders") == (1, 0)


def test_restart_between_feeds_ingests_rows_exactly_once(warehouse, drop, sound_drops):
    ingest_feed(warehouse, "orders")
    drop("orders", "day 2", [order(), order(amount="-1")])
    assert ingest_feeds(warehouse) == [
        IngestCounts("orders", 2, 1, 1, 2),
        IngestCounts("contractors", 1, 1, 0, 1),
        IngestCounts("order_items", 1, 1, 0, 1),
    ]

    paths_before = set(local(warehouse.folder("staging")).rglob("*"))
    assert [counts.rows_read for counts in ingest_feeds(warehouse)] == [0, 0, 0]
    assert set(local(warehouse.folder("staging")).rglob("*")) == paths_before


def test_uncommitted_batches_are_ignored(warehouse, sound_drops):
    for step in ("publish", "write_json"):
        with stopping_at(files, step):
            ingest_feed(warehouse, "orders")
    counts, _ = ingest_feeds(warehouse, ["orders", "contractors"])
    assert counts == IngestCounts("orders", 1, 1, 0, 1)

    inputs = ingested_inputs(warehouse)
    assert inputs.table("raw_orders").count() == 1
    assert collect_sorted_rows(
        DropQuality(warehouse, inputs).catch_up(), "row_count"
    ) == [(1,)]


def test_daily_refresh_resumes_from_first_incomplete_stage(warehouse, sound_drops):
    for stage in ("build_models", "test_models", "build_features", "release"):
        with stopping_at(DailyRefresh, stage):
            DailyRefresh(warehouse, TODAY).run()
        assert not warehouse.table("marts", "fct_orders").exists()

    completed_stages = dict.fromkeys(
        ["ingest", "build_models", "test_models", "build_features"]
    )
    with patch.multiple(DailyRefresh, **completed_stages):
        result = DailyRefresh(warehouse, TODAY).run()
    assert result.passed
    assert collect_sorted_rows(result.report, "stage", "row_count", "released") == [
        ("features", 1, True),
        *[("ingest", 1, True)] * 3,
        *[("model", 1, True)] * 3,
        *[("test", 0, True)] * 2,
    ]


def test_affected_orders_are_counted_only_when_reported(warehouse, sound_drops):
    with patch.object(WorkingModels, "touched_after") as mock_touched_after:
        assert DailyRefresh(warehouse, TODAY).run().passed
    mock_touched_after.assert_not_called()
    cycle_result = WarehouseCycle(warehouse, ingested_inputs(warehouse), TODAY).run()
    assert collect_sorted_rows(cycle_result.report, "orders_touched") == [(1,)]


def test_daily_refresh_with_quality_errors_builds_but_keeps_previous_release(
    warehouse, drop, sound_drops
):
    DailyRefresh(warehouse, TODAY).run()
    drop("orders", "day 2", [order("O2", "stranger", status="pending")])
    result = DailyRefresh(warehouse, date(2024, 7, 1)).run()

    assert not result.passed
    assert collect_by_key(result.report, "output", "row_count", "released")[
        "fct_orders"
    ] == (2, False)
    errors = warehouse.read("quality", "fact_errors")
    assert collect_sorted_rows(errors) == [("O2", "missing_contractor_in_dim")]
    assert collect_sorted_rows(warehouse.read("marts", "fct_orders"), "order_id") == [
        ("O1",)
    ]
    assert collect_sorted_rows(warehouse.read(*FEATURE_TABLE), "event_time") == [
        (TODAY,)
    ]


def test_rollback_permanently_removes_drop_and_allows_redelivery(warehouse, drop):
    def write_drops(
        name: str, loaded_at: str, order_ids: list[str], item_order_ids: list[str]
    ) -> None:
        rows_by_feed = {
            "orders": map(order, order_ids),
            "order_items": map(item, item_order_ids),
        }
        for feed in rows_by_feed:
            timestamped_rows = [(*row[:5], loaded_at) for row in rows_by_feed[feed]]
            drop(feed, name, timestamped_rows, [*FEED_COLUMNS[feed], "loaded_at"])

    def ingest_and_refresh() -> list[tuple]:
        ingest_feeds(warehouse, ["orders", "order_items"])
        refresh_fact(warehouse, ingested_inputs(warehouse))
        return collect_sorted_rows(
            fact_table(warehouse).read(), "order_id", "line_item_count"
        )

    bad_drop_date = date(2024, 6, 13)
    bad_order_ids = (["copied", "only"], ["copied", "orphan"])
    write_drops("good", "2024-06-12", ["copied", "other"], ["copied", "only"])
    write_drops("bad", str(bad_drop_date), *bad_order_ids)
    rows_before_rollback = ingest_and_refresh()
    with stopping_at(Table, "upsert", call=2):
        roll_back_drop(warehouse, bad_drop_date)

    assert collect_sorted_rows(roll_back_drop(warehouse, bad_drop_date)) == [
        ("copied", "corrected", 2, 1, 20, 10, 40, 10),
        ("only", "removed", 1, 0, 10, 0, 10, 0),
    ]
    assert roll_back_drop(warehouse, bad_drop_date).isEmpty()
    assert ingest_and_refresh() == [("copied", 1), ("other", 0)]
    assert collect_sorted_rows(staged(warehouse, "orders"), "order_id") == [
        ("copied",),
        ("other",),
    ]
    assert collect_sorted_rows(staged(warehouse, "order_items"), "order_id") == [
        ("copied",),
        ("only",),
    ]
    warehouse.publish_stored_tables()
    assert collect_sorted_rows(warehouse.read("raw", "orders"), "order_id") == [
        ("copied",),
        ("other",),
    ]
    write_drops("again", str(bad_drop_date), *bad_order_ids)
    assert ingest_and_refresh() == rows_before_rollback


def test_rollback_scans_fact_table_twice_and_preserves_change_events(
    spark, warehouse, drop, deliver
):
    order_ids_by_day = {
        "2024-06-12": ["copied", "other"],
        "2024-06-13": [" copied ", "event", " ", " ", None],
    }
    for day in order_ids_by_day:
        for feed, make_row in (("orders", order), ("order_items", item)):
            rows = [
                (*make_row(order_id)[:5], day) for order_id in order_ids_by_day[day]
            ]
            drop(feed, day, rows, [*FEED_COLUMNS[feed], "loaded_at"])
    ingest_feeds(warehouse, ["orders", "order_items"])
    inputs = ingested_inputs(warehouse)
    refresh_fact(warehouse, inputs)
    first_build_dir = fact_table(warehouse).read().inputFiles()[0].split("/")[-3]
    event_inputs = deliver(
        order_changes=[order_change(1, "2024-06-20", order_id="event", amount="7")]
    )
    merge_order_changes(warehouse, inputs, event_inputs.table("order_changes"))

    changes = []
    plan_nodes = capture_plan_nodes(
        spark, lambda: changes.append(roll_back_drop(warehouse, date(2024, 6, 13)))
    )
    assert collect_sorted_rows(changes[0]) == [
        ("", "removed", 2, 0, 20, 0, 40, 0),
        ("copied", "corrected", 2, 1, 20, 10, 40, 10),
        ("event", "corrected", 1, 1, 7, 7, 10, 0),
    ]
    amounts = collect_by_key(
        fact_table(warehouse).read(), "order_id", "order_total_amount"
    )
    assert amounts == {"copied": 10, "event": 7, "other": 10}
    assert len(filter_file_scans(plan_nodes, first_build_dir)) == 2
