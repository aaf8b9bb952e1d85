"""Tests that source mixing meets word count targets with evenly interleaved, fixed-size blocks."""

import math
from collections import Counter, defaultdict

import pytest

from ordermason.llm import queries
from ordermason.llm.mixing import SourceMixer, golden_stride, weights_by_name
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

WEIGHTS = {"large": 5, "small": 3, None: 2, "unwanted": 0}
# Source sizes: 8,000, 400, 1,200 and 400 words. "small" is capped at 1,200 of its 3,000-word target.
CORPUS = [
    document(100 * source_index + doc_index, prose(doc_index, 80), source=source)
    for source_index, (source, count) in enumerate(zip(WEIGHTS, (100, 5, 15, 5)))
    for doc_index in range(count)
]
QUOTAS = {"large": round(8800 * 5 / 7), "small": 1200, None: round(8800 * 2 / 7)}


def make_mixer() -> SourceMixer:
    return SourceMixer(weights_by_name(WEIGHTS), block_words=32)


def compute_target_word_counts(source_sizes: dict) -> dict:
    """Allocate words by cycling weights 5, 2 and 1, redistributing until no source exceeds its cap."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * source_sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        capped |= {name: 3 * source_sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def assert_meets_targets(usage_df, docs: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_word_counts = Counter()
    rows = usage_df.collect()
    for _, text, _, source, _ in docs:
        source_sizes[source] += len(split_words(text))
    expected = compute_target_word_counts(source_sizes)
    assert len(rows) == len(docs)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == pytest.approx(expected, abs=0.5)


def test_blocks_are_full_and_every_prefix_matches_target_proportions(spark):
    segments_by_slot = defaultdict(list)
    for segment in (
        make_mixer()
        .blocks(create_dataframe(spark, CORPUS))
        .orderBy("slot", "place")
        .collect()
    ):
        assert segment.place == sum(
            previous.words for previous in segments_by_slot[segment.slot]
        )
        segments_by_slot[segment.slot].append(segment)
    assert list(segments_by_slot) == list(range(len(segments_by_slot)))

    block_sizes = defaultdict(list)
    block_counts = Counter()
    for slot, segments in segments_by_slot.items():
        (source,) = {segment.source for segment in segments}
        block_sizes[source].append(sum(segment.words for segment in segments))
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * QUOTAS[name] / 10_000) < 3
            for name in QUOTAS
        )
    assert block_sizes == {
        name: [32] * (quota // 32) + [quota % 32] for name, quota in QUOTAS.items()
    }


def test_mix_resamples_whole_rows_in_partition_independent_order(spark):
    mixed = make_mixer().mix(create_dataframe(spark, CORPUS)).collect()
    assert (
        mixed
        == make_mixer()
        .mix(create_dataframe(spark, CORPUS[::-1]).repartition(5))
        .collect()
    )
    assert set(map(tuple, mixed)) <= set(CORPUS)
    assert Counter(row.source for row in mixed) == {
        s: round(n / 80) for s, n in QUOTAS.items()
    }
    assert len({row.source for row in mixed[:8]}) == 3


def test_handles_edge_case_rows(spark):
    usage_df = queries.build_source_mixer().usage(
        with_conflicting_columns(create_dataframe(spark, EDGE_CASE_DOCUMENTS))
    )
    assert_meets_targets(usage_df, EDGE_CASE_DOCUMENTS)
    assert collect_sorted_rows(usage_df.filter("size = 0"), "doc_id", "taken") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 6, 89, 210, 30_030, 10**10])
def test_stride_is_coprime_with_count(count):
    assert math.gcd(golden_stride(count), count) == 1


def test_query_meets_word_count_targets(spark, corpus):
    docs = [tuple(row.values()) for row in read_rows(corpus, "documents")]
    assert_meets_targets(queries.source_mix(spark, corpus), docs)
