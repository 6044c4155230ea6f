"""Find candidate texts to compare and partition the comparisons into tasks of bounded size.

Nodes whose signatures match in an LSH band share a bucket. Nodes with the same bucket leader form a
group (`pile`), which is split into blocks. A tile is a pair of blocks whose groups share a bucket.
Each node belongs to one block, so each pair of nodes is in at most one tile. Two optimizations keep
large buckets from producing too many tiles:

- Boilerplate puts many texts into the same few buckets. Similar texts share many buckets, including
  at least one that is not among the largest of either, so each node's largest buckets are pruned.
- In a large group of near-duplicates, the nodes close to the group's representative form a `core`.
  They are known to be in the same cluster, so they are only compared with nodes outside the core.

Aggregates are checkpointed before being joined back so that AQE can split skewed keys.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import find_sorted, group_indices, prefix_sums
from farehouse.llm.hashing import distinct_indices_by_group
from farehouse.llm.minhash import SimilarityConfig
from farehouse.llm.texts import Texts, make_text_udf
from farehouse.operators.bloom import bloom_prefilter
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import columnar_checkpoint

# Comparison cost is quadratic in group size, so groups are split into small blocks to avoid task
# skew. Each extra block replicates every text to one more tile, so splitting by text count is
# capped at `_SPREAD` blocks. Only the block size limit can require more.
_FEW_TEXTS = 256
_SPREAD = 16


def find_candidates(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `nodes` that may have a near-duplicate, with their `text` and `buckets` to search.

    Texts are joined from `docs` on `key`. A Bloom filter drops most other rows before the shuffle.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = columnar_checkpoint(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("node").alias("leader"))
        .where(F.col("members") > 1)
    )
    sorted_buckets = F.array_sort(
        F.collect_list(F.struct("members", "bucket", "leader"))
    )
    prefix_len = F.greatest(F.count("*") - similarity.least_bands + 1, F.lit(0)).cast(
        "int"
    )
    candidates = columnar_checkpoint(
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.slice(sorted_buckets, 1, prefix_len).alias("own"),
            F.sum("members").alias("company"),
        )
        .where(F.size("own") > 0)
        .select(
            "node", "company", F.array_min("own.leader").alias("pile"), "own.bucket"
        )
        .withColumnRenamed("bucket", "buckets")
        .join(nodes.select("node", "key", "copies", "weight"), "node")
    )
    texts = (
        bloom_prefilter(docs, candidates, ["key"])
        .groupBy("key")
        .agg(F.first("text").alias("text"))
    )
    return columnar_checkpoint(candidates.join(texts, "key"))


def place(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    block_shingles: int,
) -> DataFrame:
    """Assign each candidate a group (`pile`), with its number of `blocks` and its `pile_copies`.

    In groups larger than `block_shingles`, nodes with a similarity of at least `core_threshold` to
    the representative get that node as their `core` and are moved to a separate group.
    """
    representative = F.max_by(
        F.struct("node", "text"), F.struct("company", "node")
    ).alias("typical")
    groups = candidates.groupBy("pile").agg(
        representative, F.sum("weight").alias("size")
    )
    large_groups = Lookup(
        groups.where(F.col("size") > block_shingles), ["pile"], piles=F.count("*")
    )
    placed = candidates.withColumn("core", F.lit(None).cast("bigint"))
    if large_groups.measures["piles"]:
        jaccard_udf = make_text_udf(partial(_jaccard, similarity=similarity), "double")
        core = F.when(
            jaccard_udf("text", "typical.text") >= core_threshold, F.col("typical.node")
        )
        placed = large_groups.join(candidates).select(
            *candidates.columns, core.alias("core")
        )
        # Node ids start at 0, so core groups can use negative ids without collisions.
        group_id = F.coalesce(-1 - F.col("core"), "pile")
        placed = columnar_checkpoint(placed.withColumn("pile", group_id))
    min_blocks = F.least(F.ceil(F.count("*") / _FEW_TEXTS), F.lit(_SPREAD))
    n_blocks = F.greatest(F.ceil(F.sum("weight") / block_shingles), min_blocks).alias(
        "blocks"
    )
    sizes = placed.groupBy("pile").agg(n_blocks, F.sum("copies").alias("pile_copies"))
    size_lookup = Lookup(
        sizes.where((F.col("blocks") > 1) | (F.col("pile") < 0)), ["pile"]
    )
    return size_lookup.join(placed).fillna({"blocks": 1})


def deal_out(placed: DataFrame) -> DataFrame:
    """Replicate each node to its tiles, with its `block` and the tile key (`low`, `high`)."""
    node_buckets = placed.withColumn("bucket", F.explode("buckets"))
    groups = F.collect_set(F.struct("pile", "blocks")).alias("piles")
    groups_by_bucket = columnar_checkpoint(node_buckets.groupBy("bucket").agg(groups))
    candidate_groups = (
        node_buckets.join(groups_by_bucket, "bucket")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("piles"))).alias("partners"))
    )
    block = F.xxhash64("pile", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other_block = F.xxhash64("partner.pile", "number")
    return (
        placed.join(candidate_groups, "node")
        .withColumn("partner", F.explode("partners"))
        .where(F.col("core").isNull() | (F.col("partner.pile") != F.col("pile")))
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1))
        )
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select("node", "copies", "text", block.alias("block"), "low", "high")
    )


def _jaccard(texts: Texts, others: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute the exact row-wise Jaccard similarity of `texts` and `others`.

    Returns 0 where `others` is null. Assumes that `others` has few distinct values.
    """
    shingles, counts = similarity.shingles(texts)
    row_idx = group_indices(prefix_sums(counts))
    distinct_idx = distinct_indices_by_group(shingles, row_idx)
    shingles = shingles[distinct_idx]
    row_idx = row_idx[distinct_idx]
    sizes = np.bincount(row_idx)
    scores = np.zeros(len(texts))
    ref_texts = others.drop_null().unique()
    ref_idx = pc.index_in(others, ref_texts).fill_null(-1).to_numpy()
    for i in range(len(ref_texts)):
        ref_shingles = np.unique(similarity.shingles(Texts(ref_texts[i : i + 1]))[0])
        overlap = np.bincount(
            row_idx[find_sorted(ref_shingles, shingles) >= 0], minlength=len(texts)
        )
        scores = np.where(
            ref_idx == i, overlap / (sizes + len(ref_shingles) - overlap), scores
        )
    return pa.array(scores)
