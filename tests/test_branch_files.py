"""Tests for ingesting CSV files with schema drift, using synthetic files on disk."""

from unittest.mock import patch

import pytest

from ordermason.plans import branch_files, models
from ordermason.plans.ingest import staged
from ordermason.sources.drifting_csv import read_lines
from tests.awkward import EDGE_CASE_BRANCH_FILES
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_by_key,
    to_line_rows,
    collect_sorted_rows,
    settings,
    write_text_files,
)

FIRST_DAY_FILES = {
    "orders/2024-06-01/a.csv": [
        "order_id,contractor_id,created_at,status,total_amount,po_number",
        "O1,C1,2024-06-01 10:00:00,completed,10,7",
    ],
    "contractors/2024-06-01/a.csv": [
        "contractor_id,name,region,plan_type,created_at",
        'C1,"Oak, Ash",West,starter,2023-01-01',
    ],
    "order_items/2024-06-01/a.csv": [
        "item_id,order_id,product_id,quantity,unit_price",
        "I1,O1,P1,4,2.505",
        "I2,O1",
    ],
}
SECOND_DAY_FILES = {
    "orders/2024-06-02/a.csv": [
        "Total_Amount, ORDER_ID,contractor_id,channel",
        "2.50,O2,C1,web",
    ]
}


@pytest.fixture
def send(tmp_path):
    return lambda files: write_text_files(tmp_path / "branch files", files)


def test_line_numbers_are_correct_when_files_span_partitions(spark, send):
    files = {
        **EDGE_CASE_BRANCH_FILES,
        "orders/2024-06-09/a+b é.csv": [f"line {n}" for n in range(300)],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_lines(spark, send(files))
    assert_same_rows(lines.collect(), to_line_rows(files))


def test_incremental_crawl_reads_only_new_folders_and_merges_schemas(
    spark, warehouse, send, caplog
):
    folder = send(FIRST_DAY_FILES)
    branch_files.crawl_folder(warehouse, folder)
    send(SECOND_DAY_FILES)
    with patch.object(branch_files, "read_lines", wraps=read_lines) as read_lines_spy:
        branch_files.crawl_folder(warehouse, folder)
        catalog = branch_files.crawl_folder(warehouse, folder)

    assert [call.args[2] for call in read_lines_spy.call_args_list] == [
        ["orders/2024-06-02"]
    ]
    assert collect_by_key(
        catalog.filter("feed = 'orders'"), "column_name", "inferred_type", "state"
    ) == {
        "order_id": ("string", "stable"),
        "contractor_id": ("string", "stable"),
        "total_amount": ("double", "stable"),
        "channel": ("string", "added"),
        "created_at": ("timestamp", "vanished"),
        "status": ("string", "vanished"),
        "po_number": ("bigint", "vanished"),
    }
    assert "no longer has the column po_number" in caplog.text
    typed_orders = branch_files.read_cataloged(
        warehouse, read_lines(spark, folder), "orders"
    )
    assert collect_by_key(typed_orders, "total_amount", "po_number") == {
        10.0: 7,
        2.5: None,
    }


def test_combine_files_aligns_columns_by_header_name(spark, warehouse, send, caplog):
    branch_files.combine_files(
        warehouse, read_lines(spark, send(FIRST_DAY_FILES | SECOND_DAY_FILES)), "orders"
    )
    orders = warehouse.read("raw", "branch_orders")
    assert collect_sorted_rows(
        orders, "order_id", "total_amount", "po_number", "channel"
    ) == [
        ("O1", "10", "7", None),
        ("O2", "2.50", None, "web"),
    ]
    assert "no longer has the column status" in caplog.text


def test_marts_can_be_built_from_loaded_tables_with_inferred_types(
    spark, warehouse, send
):
    lines = read_lines(spark, send(FIRST_DAY_FILES))
    for _ in range(2):
        report = branch_files.load_raw_tables(warehouse, lines)
    assert collect_sorted_rows(report) == [
        ("contractors", 1, 5, 1, 0),
        ("order_items", 1, 5, 1, 1),
        ("orders", 1, 6, 1, 0),
    ]
    assert dict(warehouse.read("raw", "order_items").dtypes)["unit_price"] == "double"

    models.build_marts(warehouse, TODAY)
    (fact_row,) = warehouse.read("marts", "fct_orders").collect()
    assert (str(fact_row.created_date), str(fact_row.amount_variance)) == (
        "2024-06-01",
        "-0.04",
    )
    assert collect_sorted_rows(
        warehouse.read("marts", "dim_contractors"), "days_on_platform"
    ) == [(546,)]


def test_nothing_is_loaded_if_a_feed_has_no_file(spark, warehouse, send):
    with pytest.raises(FileNotFoundError, match="contractors, order_items"):
        branch_files.load_raw_tables(
            warehouse, read_lines(spark, send(SECOND_DAY_FILES))
        )
    assert not warehouse.table("raw", "orders").exists()


def test_files_are_staged_once_and_read_with_merged_schema(spark, warehouse, send):
    for files in (FIRST_DAY_FILES, SECOND_DAY_FILES):
        branch_files.ingest_drifting_feeds(warehouse, read_lines(spark, send(files)))
    orders = staged(warehouse, "orders", branch_files.BRANCH_ZONE)
    assert collect_by_key(orders, "order_id", "po_number", "channel") == {
        "O1": ("7", None),
        "O2": (None, "web"),
    }
