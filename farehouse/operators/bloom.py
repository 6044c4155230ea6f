"""Bloom filtering of a large table by a key set that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.lineage import checkpoint_with_metrics

FILTER_WORDS_SETTING = "spark.farehouse.bloomFilterWords"
DEFAULT_FILTER_WORDS = 1 << 22

# Four keys per 64-bit word gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes.

    It is stored as a table of words, with each hash setting a few bits in one word. The size is
    capped at `spark.farehouse.bloomFilterWords`, so it can always be broadcast. Excess keys only
    raise the false positive rate; callers must always follow up with an exact comparison.
    """

    def __init__(self, hashes: DataFrame):
        hashes, metrics = checkpoint_with_metrics(
            hashes.toDF("hash"), hashes=F.count("*")
        )
        max_words = hashes.sparkSession.conf.get(
            FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS)
        )
        self._size = min(metrics["hashes"] // _KEYS_PER_WORD + 1, int(max_words))
        self._words = hashes.groupBy(self._word(F.col("hash")).alias("_word")).agg(
            F.bit_or(_bit_mask(F.col("hash"))).alias("_bits")
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into definite non-matches and possible matches, without a shuffle."""
        hash_col = F.col("_hash")
        joined_df = df.withColumn("_hash", key_hash).join(
            F.broadcast(self._words), self._word(hash_col) == F.col("_word"), "left"
        )
        might_contain = (
            F.col("_bits")
            .bitwiseAND(_bit_mask(hash_col))
            .eqNullSafe(_bit_mask(hash_col))
        )
        temp_cols = ("_hash", "_word", "_bits")
        return joined_df.where(~might_contain).drop(*temp_cols), joined_df.where(
            might_contain
        ).drop(*temp_cols)

    def _word(self, key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._size


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of `probe_df` whose key occurs in `build_df`, plus any false positives."""
    return BloomFilter(build_df.select(F.xxhash64(*key_cols))).split(
        probe_df, F.xxhash64(*key_cols)
    )[1]
