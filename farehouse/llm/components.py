"""Distributed connected components using randomised contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.groups import get_task_row_limit
from farehouse.operators.lineage import columnar_checkpoint


def local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for a graph that fits in one task."""
    roots = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (a representative node) for an edge list (`node`, `other`).

    Each iteration relabels every node with the lowest-ranked of itself and its neighbours, using a
    new random ranking, which leaves a fraction of the nodes. The first iteration ranks by node ID,
    so star graphs from `local_components` collapse immediately. Later iterations first convert each
    partition's remaining edges to such stars. Each iteration is checkpointed to shared storage.
    Nodes with only self-loops are excluded.
    """
    node = F.col("node")
    other = F.col("other")
    row_limit = get_task_row_limit(edges.sparkSession)
    endpoint_pairs = product((node, other), repeat=2)
    neighbours = [F.struct(a.alias("node"), b.alias("seen")) for a, b in endpoint_pairs]
    edges, label_maps = edges.where(node != other), []

    def rank(endpoint: Column) -> Column:
        return F.xxhash64(endpoint, F.lit(len(label_maps))) if label_maps else endpoint

    while True:
        label_map = columnar_checkpoint(
            edges.select(F.inline(F.array(*neighbours)))
            .groupBy("node")
            .agg(F.min_by("seen", rank(F.col("seen"))).alias("component"))
        )
        label_maps.append(label_map)
        for _ in ("one end", "the other end"):
            labelled_edges = edges.join(label_map, "node")
            edges = labelled_edges.select(
                other.alias("node"), F.col("component").alias("other")
            )
        endpoints = F.least(node, other).alias("node"), F.greatest(node, other).alias(
            "other"
        )
        edges = columnar_checkpoint(
            edges.where(node != other).select(*endpoints).distinct()
        )
        if not (num_edges := edges.count()):
            break
        ranked = edges.select(node, other, rank(node), rank(other))
        edges = ranked.repartition(num_edges // row_limit + 1).mapInArrow(
            _local_star_edges, edges.schema
        )

    components = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = components.toDF("component", "final")
        components = label_map.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _local_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the lowest-ranked node in its partition-local component."""
    if batches := list(batches):
        node, other, *ranks = (
            col.to_numpy() for col in pa.Table.from_batches(batches).columns
        )
        _, first_indices, local_ids = np.unique(
            np.concatenate(ranks), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([node, other])[first_indices]
        roots = local_components(len(nodes), local_ids.reshape(2, -1).T)
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})
