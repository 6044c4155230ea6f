"""Brute-force reference implementations of the graph algorithms, for small inputs."""

from __future__ import annotations

import itertools

import numpy as np

Edges = dict[tuple[int, int], int]


def pagerank(weights: Edges) -> dict[int, tuple[float, float, float]]:
    """Solve PageRank as a linear system and return each node's out-weight, in-weight and score."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    uniform = np.full(len(nodes), 1 / len(nodes))
    transition = np.array(
        [row / row.sum() if row.any() else uniform for row in adjacency]
    )
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition.T, 0.15 * uniform)
    metrics = zip(adjacency.sum(axis=1), adjacency.sum(axis=0), scores, strict=True)
    return dict(zip(nodes, metrics, strict=True))


def shortest_paths(costs: Edges) -> dict[tuple[int, int], tuple[int, int, int | None]]:
    """Return each connected pair's minimum cost, hop count and direct cost using Floyd-Warshall."""
    best = {edge: (cost, 1) for edge, cost in costs.items()}
    nodes = {node for edge in costs for node in edge}
    for via, src, dst in itertools.permutations(nodes, 3):
        if (src, via) in best and (via, dst) in best:
            candidate = tuple(
                x + y for x, y in zip(best[src, via], best[via, dst], strict=True)
            )
            best[src, dst] = min(candidate, best.get((src, dst), candidate))
    return {pair: (*metrics, costs.get(pair)) for pair, metrics in best.items()}
