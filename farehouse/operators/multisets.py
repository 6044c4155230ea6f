"""Compare tables that may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.bloom import BloomFilter, bloom_prefilter

COPIES_PER_CHUNK = 10_000


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows known to be unique on `columns` and duplicate candidates.

    Only an eight-byte hash per row is shuffled. A Bloom filter of the repeated hashes splits the
    rows without shuffling them, so only the candidates, which may include a few false positives,
    need an exact comparison.
    """
    row_hash = F.xxhash64(*columns)
    duplicate_hashes = (
        df.groupBy(row_hash).count().where(F.col("count") > 1).drop("count")
    )
    return BloomFilter(duplicate_hashes).split(df, row_hash)


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both tables, as `in_left` and `in_right`."""
    tagged = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return tagged.groupBy(*left.columns).agg(
        F.count_if(F.col("_left")).alias("in_left"),
        F.count_if(~F.col("_left")).alias("in_right"),
    )


def subtract_multiset(
    left: DataFrame, right: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Remove one occurrence from `left` for each matching row in `right`.

    Unlike `exceptAll`, which rebuilds all copies of a row in one task's memory, this distributes
    them across tasks in chunks.
    """
    surplus = F.col("in_left") - F.col("in_right")
    chunks = (
        compare_row_counts(left, right)
        .where(surplus > 0)
        .withColumn("_from", F.explode(F.sequence(F.lit(0), surplus - 1, F.lit(chunk))))
        .repartition(*left.columns, "_from")
    )
    num_copies = F.least(surplus - F.col("_from"), F.lit(chunk)).cast("int")
    return chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select(*left.columns)


def null_safe_anti_join(
    df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no match on `keys` in `large_df`, treating nulls as equal.

    `large_df` is prefiltered with a Bloom filter of the keys in `df`. A plain anti join cannot
    broadcast its left side, and would shuffle all of `large_df` however small `df` is.
    """
    candidate_keys = (
        bloom_prefilter(large_df, df, keys)
        .select(F.struct(*keys).alias("_key"))
        .distinct()
    )
    return df.join(candidate_keys, F.struct(*keys) == F.col("_key"), "left_anti")
