"""Test table storage: upserts, batch replays, interrupted writes and catalog registration."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from ordermason.functions.frames import create_literal_df
from ordermason.sources import files, tables
from ordermason.sources.buckets import BucketedTable
from ordermason.sources.journal import Journal
from ordermason.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_sorted_rows, stopping_at


@pytest.fixture
def frame(spark):
    def create_df(*rows: tuple):
        return create_literal_df(
            spark, [{"id": k, "part": v} for k, v in rows], "id int, part string"
        )

    return create_df


@pytest.fixture
def table(warehouse) -> tables.Table:
    return warehouse.table("marts", "things", key=["id"], partition_by=["part"])


@pytest.mark.parametrize("rewrite_share", [0, 1000], ids=["rewritten", "gathered"])
def test_upserts_match_in_memory_reference(
    spark, table, frame, monkeypatch, rewrite_share
):
    monkeypatch.setattr(tables, "MAX_UPSERT_FOLDERS", 2)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    rng, expected = Random(0), [(99, "untouched")]
    initial_files = set(table.replace(frame(*expected)).inputFiles())
    for _ in range(6):
        keys, partitions = [None, *range(6)], ["a", "b", None, "gone"]
        batch = [(rng.choice(keys), rng.choice(partitions)) for _ in range(5)]
        upserted_rows = [row for row in batch if row[1] != "gone"]
        expected = [
            row for row in expected if row[0] not in dict(batch)
        ] + upserted_rows

        assert_same_rows(
            table.upsert(frame(*batch), col("part") == "gone").collect(), upserted_rows
        )
        assert_same_rows(table.read().collect(), expected)
        assert_same_rows(spark.table(table.name).collect(), expected)
    assert (initial_files <= set(table.read().inputFiles())) == (rewrite_share > 0)


def test_merge_replaces_matched_keys_and_preserves_unmatched_rows(table, frame):
    table.merge(frame((1, "a"), (1, "b"), (2, "a"), (None, "a")))
    assert collect_sorted_rows(table.merge(frame((1, "c"), (None, "c")))) == [
        (1, "c"),
        (2, "a"),
        (None, "c"),
    ]


def test_replayed_batch_is_idempotent_and_reads_same_prior_snapshot(table, frame):
    table.replace(frame((1, "old")))
    for attempt in ("first", "second"):
        assert collect_sorted_rows(table.read(before_batch=7)) == [(1, "old")]
        assert collect_sorted_rows(table.upsert(frame((1, attempt)), batch_id=7)) == [
            (1, "first")
        ]
    assert collect_sorted_rows(table.read(before_batch=8)) == [(1, "first")]


@pytest.mark.parametrize("write", ["replace", "merge", "upsert"])
def test_interrupted_write_preserves_data_and_can_be_retried(
    warehouse, table, frame, write
):
    table.replace(frame((1, "old")))
    with stopping_at(files, "write_json"):
        getattr(table, write)(frame((1, "new")))
    assert collect_sorted_rows(warehouse.table("marts", "things").read()) == [
        (1, "old")
    ]

    getattr(table, write)(frame((1, "new")))
    assert collect_sorted_rows(warehouse.read("marts", "things")) == [(1, "new")]


def test_replace_provides_snapshot_isolation(warehouse, table, frame):
    original_df = table.replace(frame((1, "old")))
    warehouse.table("marts", "things").replace(frame((2, "new")))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_empty_table_preserves_schema_in_catalog(spark, table, frame):
    table.replace(frame())
    assert spark.table(table.name).dtypes == [("id", "int"), ("part", "string")]


def test_read_requires_existing_table_and_upsert_requires_key(warehouse, frame):
    with pytest.raises(FileNotFoundError):
        warehouse.table("marts", "things").read()
    with pytest.raises(ValueError, match="no key"):
        warehouse.table("marts", "things").upsert(frame())


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    stale_entry = second_writer.latest()
    first_writer.add(first_writer.latest(), {"writer": "one"})
    with pytest.raises(FileExistsError):
        second_writer.add(stale_entry, {"writer": "other"})
    assert second_writer.latest() == {"writer": "one", "number": 1}


def test_stored_tables_can_be_reregistered_in_catalog(spark, warehouse, table, frame):
    snapshots = warehouse.snapshots("curated", "days", "part")
    for df in (
        frame((1, "monday"), (2, "tuesday"), (3, "tuesday")),
        frame((2, "tuesday")),
    ):
        snapshots.write(df)
        table.upsert(df)
    other_warehouse = Warehouse(
        spark, warehouse.root, prefix=f"other_{warehouse.prefix}"
    )
    other_warehouse.publish_stored_tables()

    assert collect_sorted_rows(other_warehouse.read("curated", "days")) == [
        (1, "monday"),
        (2, "tuesday"),
    ]
    assert collect_sorted_rows(other_warehouse.read("marts", "things"), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        other_warehouse.table("marts", "things").read(), "id"
    ) == [(1,), (2,), (3,)]


def test_environment_defaults_to_dev_and_rejects_unknown_names(spark, tmp_path):
    assert Warehouse.for_environment(spark, str(tmp_path)).root.endswith("/dev")
    assert (
        Warehouse.for_environment(spark, str(tmp_path), "PROD").name("raw", "x")
        == "prod_raw.x"
    )
    with pytest.raises(ValueError, match="Unknown environment"):
        Warehouse.for_environment(spark, str(tmp_path), "test")


def test_key_lookup_uses_partition_pruning(spark, tmp_path, frame, capsys):
    state = BucketedTable(spark, str(tmp_path / "state"), key=["id"])
    state.replace(frame((0, "none")).limit(0))
    state.upsert(frame((1, "old"), (2, "other")))
    state.upsert(frame((1, "new")))
    matched_df = state.read(matching=frame((1, "any")).select("id"))
    assert_same_rows(matched_df.collect(), [(1, "new")])
    matched_df.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", capsys.readouterr().out)
