"""Check graph operators against naive in-memory implementations."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.compare import collect_sorted
from wattshed.operators.graphs import connected_components, find_roots, walk


def generate_edge_case_links(seed: int) -> dict[int, int]:
    """Return edges forming a long chain, a star, a self-loop and a long cycle with a tail, plus random edges."""
    rng = random.Random(seed)
    return {
        **{node: node - 1 for node in range(1, 600)},
        **{node: 5 for node in range(1000, 1300)},
        2000: 2000,
        **{node: node + 1 for node in range(3000, 3100)},
        3100: 3030,
        **{node: rng.randrange(4000, 4220) for node in range(4000, 4200)},
    }


def path_from(node: int | None, links: dict[int, int]) -> list[int]:
    visited = {}
    while node is not None and node not in visited:
        visited[node], node = True, links.get(node)
    return list(visited)


@pytest.mark.parametrize("seed", [1, 2])
def test_find_roots(spark, seed):
    links = generate_edge_case_links(seed)
    paths = [path_from(node, links) for node in sorted(links)]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in links
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert (
        collect_sorted(
            find_roots(
                spark.createDataFrame(list(links.items()), "node BIGINT, parent BIGINT")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "starts", [[599, 2000, 3000, 4000], [7], [8], [63], [64, 20], []]
)
def test_walk(spark, starts):
    links, distances = generate_edge_case_links(1), {}
    for start in starts:
        for distance, node in enumerate(path_from(start, links)):
            distances[node] = min(distance, distances.get(node, distance))
    nodes = [
        (node, links.get(node), node in starts) for node in {*links, *links.values()}
    ]
    visited_df = walk(
        spark.createDataFrame(nodes, "node BIGINT, successor BIGINT, is_start BOOLEAN")
    )
    assert collect_sorted(visited_df) == sorted(distances.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    rng = random.Random(seed)
    path = rng.sample(range(5000, 5200), 200)
    edges = [
        *generate_edge_case_links(seed).items(),
        *zip(path, path[1:]),
        *zip(path[1:], path),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )


def test_connected_components_keeps_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("components-*"))
    assert (
        connected_components(
            spark.range(9).selectExpr("id AS a", "id + 1 AS b")
        ).count()
        == 9
    )
    assert len(set(checkpoint_dir.glob("components-*")) - before) == 1
