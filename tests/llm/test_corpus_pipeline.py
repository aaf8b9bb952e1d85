"""Tests for each corpus pipeline stage on valid, edge-case and empty input."""

from collections import Counter

import corpus_pipeline
from ordermason.llm.scale import stored
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    append_parquet_file,
    document,
    create_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults are synthetic test data.
    toxic = make_documents(
        (f"{prose(n)} zorkhead snivwit" for n in range(200, 210)), first=200
    )
    duplicates = map(
        document, (50, 51, None), (prose(100), f"{prose(101)} more", prose(102))
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_documents(map(prose, range(100, 150))),
        *toxic,
        *duplicates,
    ]
    append_parquet_file(tmp_path / "documents.parquet", rows)
    labels = [(n, 1, int(n >= 200)) for n in [*range(100, 150), *range(200, 210)]]
    append_parquet_file(tmp_path / "labels.parquet", labels, LABELS_SCHEMA)

    docs = with_conflicting_columns(create_dataframe(spark, rows))
    columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = stored(stage(spark, docs, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )

    raw, non_toxic, exact_deduped, near_deduped, mixed, tokenized = id_counts_by_stage
    assert raw - non_toxic == Counter(range(200, 210))
    assert non_toxic - exact_deduped == Counter([1, 4, 50, None])
    assert exact_deduped - near_deduped == Counter([101])
    assert set(mixed) <= set(near_deduped) - {2, 3} and mixed[None] == 3
    assert tokenized == mixed
    assert (
        docs.filter("round_trip AND n_tokens > 0 AND word = 'extra'").count()
        == mixed.total()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    append_parquet_file(tmp_path / "documents.parquet", [])
    append_parquet_file(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
