"""Tests for connected components against a reference graph search."""

from random import Random

from ordermason.llm.components import connected_components
from tests.llm.support import create_dataframe, find_connected_components
from tests.support import collect_by_key


def test_handles_chains_hubs_and_degenerate_edges(spark):
    rng = Random(3)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(999, spoke) for spoke in range(500, 700)]]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    degenerate_edges = [(7, 7), (None, 7), (None, None), *edges[:5]]
    result_df = connected_components(
        create_dataframe(spark, edges + degenerate_edges, "a long, b long")
    )

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(result_df, "node", "component") == {
        n: c for n, c in expected.items() if n != c
    }
