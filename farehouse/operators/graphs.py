"""Algorithms on directed graphs given as edge tables with `source` and `target` columns.

Zone graphs are small once trips are aggregated, so iterating inside tasks is much faster than
running a Spark job per iteration. The graph's size is checked first; larger graphs fall back to
iterative joins, with a checkpoint after each iteration.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.groups import split_by_group_size, get_task_row_limit
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint, checkpoint_with_metrics
from farehouse.schemas import BIGINT, DOUBLE, INT, schema

PATHS_SCHEMA = schema(source=BIGINT, target=BIGINT, cost=BIGINT, edges=INT)


def pagerank(
    edges: DataFrame, graph_col: str, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute weighted PageRank for each graph identified by `graph_col`.

    Edges have an integer `weight`. Returns `graph_col`, `node`, `out_weight`, `in_weight` and
    `score`. Iteration stops when the L1 change in a graph's scores falls below `tolerance`.
    """
    small_graphs, large_graphs = split_by_group_size(edges, [graph_col])
    ranks = _pagerank_in_tasks(small_graphs, graph_col, damping, tolerance)
    if large_graphs is not None:
        ranks = ranks.unionByName(
            _pagerank_by_joins(large_graphs, graph_col, damping, tolerance)
        )
    return ranks


def _pagerank_in_tasks(
    edges: DataFrame, graph_col: str, damping: float, tolerance: float
) -> DataFrame:
    def compute_ranks(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, indices = np.unique(
            edges_pdf[["source", "target"]].to_numpy(), return_inverse=True
        )
        source, target = indices.reshape(-1, 2).T
        weight = edges_pdf["weight"].to_numpy()
        num_nodes = len(nodes)
        out_weight = np.bincount(source, weight, num_nodes)
        transition_prob = damping * weight / out_weight[source]
        score = np.full(num_nodes, 1 / num_nodes)
        delta = np.inf
        while delta >= tolerance:
            contributions = np.bincount(
                target, score[source] * transition_prob, num_nodes
            )
            previous_score = score
            score = contributions + (1 - contributions.sum()) / num_nodes
            # In exact arithmetic the delta shrinks by a factor of `damping` per iteration.
            # Enforce that bound so rounding errors cannot prevent convergence.
            delta = min(np.abs(score - previous_score).sum(), delta * damping)
        return pd.DataFrame(
            {
                graph_col: edges_pdf[graph_col].iloc[0],
                "node": nodes,
                "out_weight": out_weight.astype("int64"),
                "in_weight": np.bincount(target, weight, num_nodes).astype("int64"),
                "score": score,
            }
        )

    output_schema = schema(
        edges.select(graph_col).schema,
        node=BIGINT,
        out_weight=BIGINT,
        in_weight=BIGINT,
        score=DOUBLE,
    )
    return edges.groupBy(graph_col).applyInPandas(compute_ranks, output_schema)


def _pagerank_by_joins(
    edges: DataFrame, graph_col: str, damping: float, tolerance: float
) -> DataFrame:
    node_key = [graph_col, "node"]
    out_edges = edges.select(
        graph_col, F.col("source").alias("node"), "target", "weight"
    )
    endpoints = edges.unpivot(
        [graph_col, "weight"], ["source", "target"], "end", "node"
    )
    nodes = endpoints.groupBy(*node_key).agg(
        F.sum(F.when(F.col("end") == "source", F.col("weight")).otherwise(0)).alias(
            "out_weight"
        ),
        F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
            "in_weight"
        ),
    )
    node_counts = nodes.groupBy(graph_col).agg(F.count("*").alias("size"))
    ranks = checkpoint(
        nodes.join(node_counts, graph_col).withColumn("score", 1 / F.col("size"))
    )

    edge_contribution = damping * F.col("score") * F.col("weight") / F.col("out_weight")
    outgoing_mass = F.when(F.col("out_weight") > 0, damping * F.col("score")).otherwise(
        0
    )
    new_score = F.coalesce("followed", F.lit(0.0)) + F.col("jumping") / F.col("size")
    delta = float("inf")
    while delta >= tolerance:
        contributions = (
            out_edges.join(ranks, node_key)
            .groupBy(graph_col, F.col("target").alias("node"))
            .agg(F.sum(edge_contribution).alias("followed"))
        )
        teleport_mass = ranks.groupBy(graph_col).agg(
            (1 - F.sum(outgoing_mass)).alias("jumping")
        )
        ranks, metrics = checkpoint_with_metrics(
            ranks.join(teleport_mass, graph_col)
            .join(contributions, node_key, "left")
            .withColumns({"previous": F.col("score"), "score": new_score})
            .drop("followed", "jumping"),
            moved=F.sum(F.abs(F.col("score") - F.col("previous"))),
        )
        delta = min(metrics["moved"], delta * damping)
    return ranks.select(*node_key, "out_weight", "in_weight", "score")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path for each reachable pair of distinct nodes.

    Edges have a positive integer `cost`. Returns the minimum path `cost`, with ties broken by the
    fewest `edges`. `direct_cost` is the cost of the pair's direct edge, if any.
    """
    edges, metrics = checkpoint_with_metrics(edges, edges=F.count("*"))
    fits_one_task = metrics["edges"] <= get_task_row_limit(edges.sparkSession)
    paths = _paths_in_tasks(edges) if fits_one_task else _paths_by_joins(edges)
    direct_edges = edges.withColumnRenamed("cost", "direct_cost")
    return paths.join(direct_edges, ["source", "target"], "left")


def _paths_in_tasks(edges: DataFrame) -> DataFrame:
    """Broadcast the size-checked edges and run Dijkstra from each source in parallel."""
    sc = edges.sparkSession.sparkContext
    adjacency = defaultdict(list)
    for source, target, cost in edges.select("source", "target", "cost").collect():
        adjacency[source].append((target, cost))
    broadcast_adjacency = sc.broadcast(dict(adjacency))

    def run_dijkstra(source: int) -> Iterator[tuple[int, int, int, int]]:
        distances = {source: (0, 0)}
        queue = [(0, 0, source)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if distances[node] < (cost, hops):
                continue
            if node != source:
                yield source, node, cost, hops
            for target, edge_cost in broadcast_adjacency.value.get(node, ()):
                candidate = (cost + edge_cost, hops + 1)
                if target not in distances or candidate < distances[target]:
                    distances[target] = candidate
                    heapq.heappush(queue, (*candidate, target))

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["source"].tolist():
                yield pd.DataFrame(run_dijkstra(source), columns=PATHS_SCHEMA.names)

    sources = edges.select("source").distinct().repartition(sc.defaultParallelism)
    return sources.mapInPandas(process_batches, PATHS_SCHEMA)


def _paths_by_joins(edges: DataFrame) -> DataFrame:
    """Extend the paths improved in the previous iteration by one edge, until none improves."""
    edge_lookup = Lookup(
        edges.select("source", "target", "cost").toDF("via", "next", "toll"), ["via"]
    )
    paths = edges.select("source", "target", "cost", F.lit(1).alias("edges"))
    hops, improved = 1, True
    while improved:
        frontier = paths.where(F.col("edges") == hops).withColumnRenamed(
            "target", "via"
        )
        hops += 1
        extended_paths = edge_lookup.join(frontier, "inner").select(
            "source", "next", F.col("cost") + F.col("toll"), F.lit(hops)
        )
        paths, metrics = checkpoint_with_metrics(
            paths.union(extended_paths)
            .where(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "edges")).alias("best"))
            .select("source", "target", "best.*"),
            improved=F.count_if(F.col("edges") == hops),
        )
        improved = metrics["improved"] > 0
    return paths


def find_tree_roots(pointers: DataFrame) -> DataFrame:
    """Find the `root` of each `source` by pointer jumping; each source has one outgoing edge.

    Chains must end in a self-loop or a two-node cycle, in which case the smaller node is the root.
    Every iteration doubles the distance covered, so long chains need few iterations.
    """
    source = F.col("source")
    target = F.col("target")
    grandparent = F.col("onward")
    new_target = F.when(grandparent == source, F.least(source, target)).otherwise(
        grandparent
    )
    changed = True
    while changed:
        next_hops = pointers.select(source.alias("target"), target.alias("onward"))
        pointers, metrics = checkpoint_with_metrics(
            pointers.join(next_hops, "target").select(
                source,
                new_target.alias("target"),
                (new_target != target).alias("moved"),
            ),
            moved=F.count_if("moved"),
        )
        changed = metrics["moved"] > 0
    return pointers.select(source, target.alias("root"))
