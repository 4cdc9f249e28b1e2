import random
from itertools import pairwise, permutations

import pytest

from tallylake.operators import graphs
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tests.support.compare import to_sorted_tuples
from tests.support.rows import frame

EDGE_COLUMNS = {"source": "bigint", "target": "bigint"}


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    star_edges = [(150, leaf) for leaf in range(100, 140)]
    edges = frame(
        spark,
        EDGE_COLUMNS,
        [*pairwise(chain), *star_edges, *star_edges[:5], (200, 200)],
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(100, 140), 150], 100)
    assert to_sorted_tuples(graphs.connected_components(edges)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 10**6])
def test_bfs_selects_nearest_source_and_breaks_ties_by_lowest_id(
    configured, broadcast_bytes
):
    spark = configured({BROADCAST_BYTES_SETTING: broadcast_bytes})
    edges = frame(
        spark,
        EDGE_COLUMNS,
        [(1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 1), (1, 2), (8, 1)],
    )
    sources = frame(spark, {"node": "bigint"}, [(1,), (2,), (9,)])
    visited = to_sorted_tuples(graphs.multi_source_bfs(edges, sources))
    assert visited == [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 1, 2), (5, 2, 2), (9, 0, 9)]


@pytest.mark.parametrize("edges_per_lot", [1, 100])
def test_pagerank_redistributes_dangling_node_rank_to_seeds(
    spark, monkeypatch, edges_per_lot
):
    monkeypatch.setattr(graphs, "EDGES_PER_LOT", edges_per_lot)
    edges = frame(
        spark,
        {**EDGE_COLUMNS, "share": "double"},
        [(1, 2, 0.25), (1, 3, 0.75), (2, 3, 1.0)],
    )
    seeds = frame(
        spark, {"node": "bigint", "seed": "double"}, [(1, 1.0), (2, 0.0), (3, 0.0)]
    )
    ranks = graphs.personalized_pagerank(edges, seeds, damping=0.5, passes=2)
    assert dict(to_sorted_tuples(ranks, "node", "score")) == pytest.approx(
        {1: 0.6875, 2: 0.0625, 3: 0.25}
    )


def test_each_directed_triangle_is_found_once(spark):
    rng = random.Random(2)
    pairs = {
        pair for pair in permutations(range(12), 2) if 0 in pair or rng.random() < 0.3
    }
    edges = frame(
        spark, {**EDGE_COLUMNS, "weight": "bigint"}, [(*pair, 1) for pair in pairs]
    )
    triangles = [
        sorted((edge.source, edge.target) for edge in triangle_edges)
        for (triangle_edges,) in graphs.directed_triangles(edges).collect()
    ]
    cycles = (
        {(a, b), (b, c), (c, a)}
        for a, b, c in permutations(range(12), 3)
        if a < min(b, c)
    )
    assert sorted(triangles) == sorted(
        sorted(cycle) for cycle in cycles if cycle <= pairs
    )
