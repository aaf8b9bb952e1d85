"""Test that the Jaccard join finds the same connected components as a brute-force comparison."""

from random import Random
from unittest.mock import patch

import pytest

from ordermason.llm import jaccard_join, queries
from ordermason.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    create_dataframe,
    compute_jaccard_components,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_rows, run_cases_concurrently


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"]
    return " ".join(words)


def families() -> list[str]:
    """Generate near-duplicates around the threshold, short texts, and texts sharing a passage."""
    rng, shared_passage = Random(2), prose(99, 30)
    base_texts = [
        prose(seed, num_words)
        for seed, num_words in enumerate([3, 5, 9, 14, 30, 60, 100, 400])
    ]
    texts = [
        apply_random_edits(base, rng.randint(0, 5), rng)
        for base in base_texts
        for _ in range(12)
    ]
    texts += [
        " ".join(base.split()[:-num_dropped]).upper()
        for base in base_texts
        for num_dropped in (1, 2, 6, 11, 19)
    ]
    return texts + [f"{shared_passage} {prose(seed, seed % 12)}" for seed in range(40)]


def small_sets() -> list[str]:
    """Generate short texts from a small vocabulary, so that most of their word sets overlap."""
    rng = Random(5)
    vocabulary = "abcdefghijklmnopqrst"
    return [" ".join(rng.sample(vocabulary, rng.randint(1, 9))) for _ in range(150)]


# Case name -> (text generator, similarity threshold, extra JaccardJoin options).
CASES = {
    "by_cost": (families, "0.8", {}),
    "all_heavy": (small_sets, "0.6", {"shingle_words": 1, "boundary": 0}),
    "mixed": (small_sets, "0.6", {"shingle_words": 1, "boundary": 3}),
    "triples": (small_sets, "0.6", {"shingle_words": 1, "subset_size": 3}),
}


@pytest.fixture(scope="module")
def joined(request, spark):
    def run_case(name: str) -> dict:
        generate_texts, threshold, options = CASES[name]
        docs_df = create_dataframe(spark, make_documents(generate_texts()))
        components_df = JaccardJoin(float(threshold), **options).components(docs_df)
        return collect_by_key(components_df, "doc_id", "n_shingles", "component_id")

    with patch.object(jaccard_join, "TILE", 4):
        yield from run_cases_concurrently(
            request, test_components_equal_those_of_all_pairs, run_case
        )


@pytest.mark.parametrize("name", CASES)
def test_components_equal_those_of_all_pairs(joined, name):
    generate_texts, threshold, options = CASES[name]
    shingle_size = options.get("shingle_words", 5)
    expected = compute_jaccard_components(
        dict(enumerate(generate_texts(), 100)), threshold, shingle_size
    )
    assert (
        20
        < len({component_id for _, component_id in expected.values()})
        < len(expected) - 20
    )
    assert joined[name,].result() == expected


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark):
    rng = Random(1)
    pair_counts = []
    original_verify = JaccardJoin._verify
    docs_df = create_dataframe(
        spark,
        make_documents(apply_random_edits(prose(1, 120), 1, rng) for _ in range(1000)),
    )

    def verify_spy(join, pairs_df, sets_df):
        pair_counts.append(pairs_df.toDF("a", "b").distinct().count())
        return original_verify(join, pairs_df, sets_df)

    with patch.object(JaccardJoin, "_verify", verify_spy):
        assert collect_sorted_rows(JaccardJoin().deduplicate(docs_df), "doc_id") == [
            (100,)
        ]
    assert sum(pair_counts) < 10 * 1000


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(9, f"{LONG_TEXT} end"),
        document(10, prose(5).upper()),
        *make_documents(["a b c d e f g h", "a b c d e f g h i", "É", "é"]),
    ]
    docs_df = with_conflicting_columns(create_dataframe(spark, rows))
    assert collect_sorted_rows(
        JaccardJoin().components(docs_df), "doc_id", "component_id"
    ) == [
        *[(doc_id, doc_id) for doc_id in (1, 2, 3, 4, 4, 6, 6, 8)],
        *[(9, 8), (10, 10), (100, 100), (101, 100), (102, 102), (103, 103), (None, 10)],
    ]


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(similarity=0)


def test_near_duplicates_query_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}
    actual = collect_by_key(
        queries.near_duplicates(spark, corpus), "doc_id", "n_shingles", "component_id"
    )
    assert actual == compute_jaccard_components(texts)
