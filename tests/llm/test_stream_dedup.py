"""Tests that streaming deduplication matches grouping by text, for any batching or hash function."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from ordermason.llm import queries
from ordermason.llm.stream_dedup import StreamingDeduplicator, drop_exact_duplicates
from ordermason.llm.texts import sha256
from ordermason.sources.journal import Journal
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    append_parquet_file,
    document,
    make_documents,
    prose,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    capture_sql_executions,
    collect_sorted_rows,
    stopping_at,
)

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def decisions(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0]
    ):
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids, 1)
    ]


def colliding(text):
    return (length(text) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_deduplication_handles_new_files_restarts_and_hash_collisions(
    spark, tmp_path, digest
):
    new_rows = [
        *make_documents(
            [LONG_TEXT, f"{LONG_TEXT[:-1]}!", prose(4).upper(), "ab", "ba", "ba", None]
        ),
        *[
            document(doc_id, prose(seed))
            for doc_id, seed in ((0, 4), (5, 5), (None, 6))
        ],
    ]
    source = append_parquet_file(tmp_path / "source", EDGE_CASE_DOCUMENTS)

    def make_deduplicator() -> StreamingDeduplicator:
        return StreamingDeduplicator(
            spark, source, str(tmp_path / "state"), digest=digest
        )

    assert make_deduplicator().decisions().isEmpty()
    make_deduplicator().catch_up()
    append_parquet_file(tmp_path / "source", new_rows)
    with stopping_at(Journal, "add"):
        make_deduplicator().catch_up()
    result_df = make_deduplicator().catch_up().decisions().select(DECISION_COLUMNS)
    assert_same_rows(result_df.collect(), decisions(EDGE_CASE_DOCUMENTS + new_rows))


def test_state_store_uses_rocksdb_and_holds_row_locators_instead_of_text(
    spark, tmp_path
):
    source = append_parquet_file(tmp_path / "source", make_documents([LONG_TEXT] * 2))
    deduplicator = StreamingDeduplicator(spark, source, str(tmp_path / "state"))
    plans = "".join(
        execution.physicalPlanDescription()
        for execution in capture_sql_executions(spark, deduplicator.catch_up)
    )

    (state,) = (
        spark.read.format("statestore")
        .load(str(tmp_path / "state/checkpoint"))
        .collect()
    )
    assert ".parquet#0" in str(state.value) and len(str(state)) < 2000
    assert "RocksDB" in (tmp_path / "state/checkpoint/offsets/0").read_text()
    assert "Python" not in plans and "Arrow" not in plans


def test_streams_unfiltered_source_in_place_and_respects_filters(spark, tmp_path):
    docs = spark.read.parquet(
        append_parquet_file(tmp_path / "source", make_documents(["same"] * 3))
    )
    deduped_df = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduped_df, "doc_id") == [(102,)]
    assert set(docs.inputFiles()) < set(deduped_df.inputFiles())
    assert collect_sorted_rows(
        drop_exact_duplicates(docs.filter("doc_id < 102")), "doc_id"
    ) == [(101,)]


def test_query_matches_group_by_text(spark, corpus):
    rows = [tuple(row.values()) for row in read_rows(corpus, "documents")]
    result_df = queries.exact_duplicates(spark, corpus)
    assert_same_rows(result_df.select(DECISION_COLUMNS).collect(), decisions(rows))
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text, *_ in rows
    }
    assert collect_by_key(result_df, "doc_id", "text_sha256") == digests
