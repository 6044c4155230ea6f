"""Detect benchmark contamination in a corpus, including edited, reformatted or truncated items.

The benchmark is split into blocks of bounded size. Each block is broadcast, and the corpus is
scanned once per block. A single-block benchmark requires no shuffle of the corpus. See `qgrams`
for the search algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.columns import PassthroughColumns, fingerprint
from farehouse.llm.qgrams import PassageIndex, MatchTolerance
from farehouse.llm.texts import Texts, list_array, struct_array, make_text_udf
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import columnar_checkpoint

BLOCK_CHARS = 1_000_000

_MATCHES_TYPE = "array<struct<start: bigint, end: bigint, item_id: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a `matches` column listing the `benchmark` items (`item_id`, `text`) in each `text`.

    Each match holds its `start` and `end` offsets in code points, and the `item_id`. The array is
    sorted and overwrites any existing `matches` column. Results do not depend on `block_chars`.

    Null and empty texts have no matches, and long texts are not truncated. Matching uses only a
    row's text, so duplicate rows get the same result. Null and empty items match nothing, items are
    deduplicated, and `item_id` may be null. An empty benchmark yields no matches, and empty `docs`
    yields an empty result.
    """
    df, matches = _find_matches(docs, benchmark, tolerance, block_chars)
    return PassthroughColumns(docs).restore(
        df, matches=F.array_sort(F.array_distinct(matches))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, leaving all columns unchanged."""
    df, matches = _find_matches(docs, benchmark, tolerance, block_chars)
    return PassthroughColumns(docs).restore(df.where(F.size(matches).eqNullSafe(0)))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> tuple[DataFrame, Column]:
    """Return passthrough rows and their matches, checkpointing matches after the first block."""
    df, text = docs.select(*PassthroughColumns(docs).columns), F.col("text")
    blocks = _iter_benchmark_blocks(
        benchmark.where(F.length("text") >= tolerance.min_chars), block_chars
    )
    search_udfs = (
        _make_block_search_udf(docs.sparkSession, block, tolerance) for block in blocks
    )
    matches = next(search_udfs)(text)
    join_key = fingerprint(text).alias("key")
    extra_match_dfs = [
        columnar_checkpoint(
            df.select(join_key, F.explode_outer(search(text)).alias("match")).dropna()
        )
        for search in search_udfs
    ]
    if not extra_match_dfs:
        return df, matches
    grouped_matches = reduce(DataFrame.union, extra_match_dfs).groupBy("key")
    matches_by_key = grouped_matches.agg(F.collect_set("match").alias("more"))
    df = Lookup(matches_by_key, ["key"]).join(df.select("*", join_key))
    return df, F.concat(matches, F.coalesce("more", F.array()))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks of about `block_chars` characters, collecting one at a time."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for idx in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == idx
        ).toArrow()


def _make_block_search_udf(
    spark: SparkSession, block: pa.Table, tolerance: MatchTolerance
) -> Callable[[Column], Column]:
    broadcast_block = spark.sparkContext.broadcast(block)
    index_cache = []

    def search(texts: Texts) -> pa.Array:
        # The index is much larger than the block, so build it per task instead of broadcasting it.
        if not index_cache:
            index_cache.append(
                PassageIndex(Texts(broadcast_block.value["text"]), tolerance)
            )
        text_idx, item_idx, start, end = index_cache[0].search(texts).T
        item_id = broadcast_block.value["item_id"].combine_chunks().take(item_idx)
        matches = struct_array(start=start, end=end, item_id=item_id)
        return list_array(matches, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    return make_text_udf(search, _MATCHES_TYPE)
