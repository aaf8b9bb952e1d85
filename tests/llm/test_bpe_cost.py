"""Test that BPE rank lookups scale linearly, not quadratically, with word length."""

from pyspark.sql.functions import lit, monotonically_increasing_id, raise_error, when

from ordermason.llm.bpe import BytePairCodec, _MergeTable


def test_merge_looks_up_only_the_two_new_pairs(spark):
    word = bytes(range(65, 105))
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {word[:length]: 254 + length for length in range(2, len(word) + 1)}
    # The id increments each time the rank map is evaluated, so it acts as a lookup counter.
    within_budget = monotonically_increasing_id() < 3 * len(word)
    rank_map = when(within_budget, BytePairCodec(ranks)._rank_map(spark))
    merge_table = _MergeTable(
        rank_map.otherwise(raise_error("Too many lookups.")), len(ranks)
    )

    merged = spark.range(1, numPartitions=1).select(
        merge_table.apply_all(lit(list(word)))
    )
    assert merged.first()[0] == [ranks[word]]
