"""Tests that task memory stays bounded regardless of text length or vocabulary size."""

import tracemalloc
from unittest.mock import MagicMock

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lit, repeat

from ordermason.llm import bpe, queries, toxicity
from tests.llm.support import LONG_TEXT, append_parquet_file, make_documents


def test_arrow_batch_size_is_bounded_for_long_texts(spark, tmp_path):
    append_parquet_file(
        tmp_path / "documents.parquet", make_documents([LONG_TEXT] * 40)
    )
    docs = queries.read_table(spark, str(tmp_path), "documents").select("text")

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": get_batch_bytes(batch[0])}) for batch in batches
        )

    udf_sizes_df = docs.select(arrow_udf(get_batch_bytes, "long")("text"))
    for sizes in (
        udf_sizes_df.collect(),
        docs.mapInArrow(measure_batches, "bytes long").collect(),
    ):
        assert len(sizes) == 40 and max(sizes)[0] < 4 * 2**20


def test_term_counting_has_bounded_peak_memory(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_IN_MEMORY", 1000)
    mock_df = MagicMock()
    toxicity._compute_document_frequencies(mock_df)
    count_terms = mock_df.select().mapInArrow.call_args.args[0]
    rows = [
        " ".join(f"{row:04}{n:04}" for n in range(100)).encode() for row in range(500)
    ]
    batch = pa.record_batch({"text": rows})

    tracemalloc.start()
    try:
        total = sum(
            partial_counts["texts"].sum().as_py()
            for partial_counts in count_terms([batch])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 500 * 102 and peak_bytes < 2**20


def test_word_counts_are_aggregated_across_small_batches(spark):
    docs = spark.range(40, numPartitions=1).select(
        repeat(lit("word "), 50_000).alias("text")
    )
    counts = bpe._count_text_chunks(docs, col("text")).collect()
    assert sorted(counts) == [("", 40), ("word", 2_000_000)]
