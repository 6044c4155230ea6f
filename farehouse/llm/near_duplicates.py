"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Deduplicate identical texts into a single node with a copy count.
2. Find candidate nodes with MinHash LSH banding and group them into block pairs (see `tiles`).
3. Prune each tile's candidate pairs by their similarity posterior, then verify the rest.

Each pair is evaluated in at most one tile, which returns only a count and one edge per node.
Regardless of a group's size, its pairs are never materialized as rows, and no task holds more than
two of its blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm import tiles
from farehouse.llm.columns import PassthroughColumns, fingerprint
from farehouse.llm.components import connected_components, local_components
from farehouse.llm.minhash import ShingleSets, SimilarityConfig, prune_candidates
from farehouse.llm.texts import (
    Texts,
    matrix_array,
    iter_slices,
    struct_array,
    make_text_udf,
)
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.lineage import columnar_checkpoint

BLOCK_SHINGLES = 1 << 18

# Fixed weight added to each text's shingle count, so the number of texts per block is bounded too.
_TEXT_OVERHEAD = 256
_ROW_BATCH_SIZE = 64


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for every row of `docs`.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    A cluster is a connected component of these links, and `class_id` is its smallest `doc_id`.
    `block_shingles` bounds the expected block size and does not affect the result.

    A text shorter than one shingle is treated as a single shingle, so null, empty and blank texts
    form one cluster. Long texts are not truncated. Repeated rows count as exact duplicates.
    `doc_id` may be duplicated or null; a cluster with only null ids has a null `class_id`. Other
    columns are ignored, and empty input produces empty output.
    """
    # By the triangle inequality, two texts this similar to a third meet the threshold themselves.
    core_threshold = (1 + similarity.threshold) / 2
    members, clusters = _cluster_texts(docs, similarity, core_threshold, block_shingles)
    return (
        docs.select("doc_id", fingerprint("text").alias("key"))
        .join(members.join(clusters, "component"), "key")
        .select("doc_id", "class_id", "class_size", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row per cluster (see `cluster_near_duplicates`), with all columns unchanged.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by content
    hash, so the result is deterministic. Rows that a Bloom filter identifies as singletons bypass
    deduplication. The rest are keyed by text rather than by cluster, which spreads large clusters
    across tasks and avoids skew.
    """
    # Link counts are not needed here, so a core can include every text linked to its centre.
    members, clusters = _cluster_texts(
        docs, similarity, similarity.threshold, block_shingles
    )
    linked_keys = members.where(F.col("n_links") > 0).select("key")
    canonical_keys = clusters.where(F.col("class_size") > 1).select(
        F.col("first_key").alias("key")
    )
    keys_to_drop = linked_keys.join(canonical_keys, "key", "left_anti")
    passthrough = PassthroughColumns(docs)
    row = F.struct(*passthrough.names)
    doc_id = F.col("doc_id")
    sort_key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(row.cast("string")))
    keyed_docs = docs.select(fingerprint("text").alias("key"), *passthrough.columns)
    key_hash = F.xxhash64("key")
    singletons, candidates = BloomFilter(linked_keys.select(key_hash)).split(
        keyed_docs, key_hash
    )
    deduplicated = (
        candidates.groupBy("key")
        .agg(F.min_by(row, sort_key).alias("row"))
        .select("key", "row.*")
    )
    return passthrough.restore(
        singletons.union(deduplicated.join(keys_to_drop, "key", "left_anti"))
    )


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return checkpointed DataFrames of distinct texts and their clusters, joinable on `component`.

    Each text has `key` and `n_links`. Each cluster has `class_id`, `class_size` and `first_key`,
    the text fingerprint of its first document.
    """
    keyed_docs = docs.select("doc_id", "text", fingerprint("text").alias("key"))
    nodes = _distinct_texts(keyed_docs, similarity)
    candidates = tiles.find_candidates(nodes, keyed_docs, similarity)
    assignments = tiles.place(candidates, similarity, core_threshold, block_shingles)
    core_edges = assignments.where(F.col("core").isNotNull())
    core_edges = core_edges.select(
        "node", "core", F.col("pile_copies") - F.col("copies")
    )
    edges = columnar_checkpoint(
        _verify_candidates(tiles.deal_out(assignments), similarity).union(core_edges)
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    members = columnar_checkpoint(
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "key",
            "doc_id",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    )
    clusters = columnar_checkpoint(
        members.groupBy("component")
        .agg(first_doc.alias("first"), F.sum("copies").alias("class_size"))
        .withColumns(
            {"class_id": F.col("first.doc_id"), "first_key": F.col("first.key")}
        )
        .drop("first")
    )
    return members.select("key", "n_links", "component"), clusters


def _sketch(texts: Texts, similarity: SimilarityConfig) -> pa.Array:
    shingles, counts = similarity.shingles(texts)
    buckets = similarity.buckets(similarity.signatures(shingles, counts))
    return struct_array(weight=counts + _TEXT_OVERHEAD, buckets=matrix_array(buckets))


def _distinct_texts(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        partial(_sketch, similarity=similarity), "weight bigint, buckets array<bigint>"
    )
    return columnar_checkpoint(
        keyed_docs.select("key", "doc_id", sketch_udf("text").alias("sketch"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .select("node", "key", "doc_id", "copies", "sketch.*")
    )


def _verify_candidates(tile_rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per tile and linked node.

    `other` is a node in the same cluster, and `links` is the number of linked documents.
    """
    min_matches = similarity.least_matches()

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        pairs = _find_similar_pairs(tile, similarity, min_matches)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            pairs.ravel(), copies[pairs[:, ::-1]].ravel(), len(nodes)
        )
        roots = nodes[local_components(len(nodes), pairs)]
        edges = pa.table(
            {"node": nodes, "other": roots, "links": link_counts.astype(np.int64)}
        )
        return edges.filter(link_counts > 0)

    schema = "node bigint, other bigint, links bigint"
    # Range partitioning balances by sampling; hashing would give some tasks several full tiles.
    # Fix the partition count: AQE coalesces by bytes, but the cost depends on the number of pairs.
    num_partitions = int(
        tile_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = tile_rows.repartitionByRange(num_partitions, "low", "high")
    return repartitioned.groupBy("low", "high").applyInArrow(verify_tile, schema)


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: dict[int, int]
) -> np.ndarray:
    """Return row index pairs of similar texts across a tile's blocks, or within its only block."""
    text = tile["text"].combine_chunks()
    blocks = tile["block"].to_numpy()
    shingle_batches = [
        similarity.shingles(Texts(text[batch])) for batch in iter_slices(text)
    ]
    shingles, counts = map(np.concatenate, zip(*shingle_batches))
    signatures = similarity.signatures(shingles, counts)
    buckets = similarity.buckets(signatures)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    candidate_batches = []
    for rows in np.array_split(left, len(left) // _ROW_BATCH_SIZE + 1):
        left_idx, right_idx = np.nonzero(
            (buckets[rows, None] == buckets[right]).any(axis=2)
        )
        pairs = np.column_stack([rows[left_idx], right[right_idx]])
        if low == high:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        candidate_batches.append(prune_candidates(signatures, pairs, min_matches))
    pairs = np.concatenate(candidate_batches)
    if not len(pairs):
        return pairs
    return pairs[ShingleSets(shingles, counts).jaccard(pairs) >= similarity.threshold]
