"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each source gets a word budget and is repeated for as many full epochs as the budget allows. The
final, partial epoch selects documents in hash order until the budget is exhausted.

The cumulative sums that locate this cutoff are distributed. Hashes are uniform, so their leading
bits split a source into equal, ordered ranges without sampling. Prefix sums of the range totals
identify the ranges fully included in the partial epoch. Only the range containing the cutoff needs
sorting, which avoids shuffling the full corpus regardless of source size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.columns import (
    WHITESPACE,
    NON_WHITESPACE,
    PassthroughColumns,
    null_safe_key,
    word_count,
)
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint, columnar_checkpoint


@dataclass(frozen=True)
class Mixture:
    """Settings for splitting `scale` times the corpus word count across sources by `weights`.

    `weights` is either a mapping from source to weight, with 0 for unlisted sources, or a sequence
    assigned round-robin to the sources sorted by name, nulls last. Each source is capped at
    `max_epochs` epochs; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )

    def weight(self, source: Column) -> Column:
        """Return the weight column for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in self.weights]), rank % len(self.weights)
        )


def allocate_word_budget(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return every row of `docs` (`doc_id`, `text`, `source`) with its allocated word count.

    Adds the word counts `size` and `source_size`, the source's `target`, and `taken`, the words
    allocated across all epochs. Existing columns with these names are overwritten. Per source,
    `taken` sums to the rounded target because the document at the cutoff is partially included.

    Null and empty texts have size 0, and long texts are counted in full. A null source is treated
    as its own source. `doc_id` may be null or duplicated, and duplicate rows are counted
    separately. Results are deterministic under any partitioning. Empty input yields empty output.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (8 * n_partitions).bit_length()
    passthrough = PassthroughColumns(docs)
    sort_key = F.xxhash64(F.lit(mixture.seed), "doc_id", "text")
    size = word_count("text")
    df = docs.select(
        *passthrough.columns,
        null_safe_key("source").alias("source"),
        F.shiftright(sort_key, 64 - range_bits).alias("range"),
        sort_key.alias("key"),
    )
    ranges = checkpoint(df.groupBy("source", "range").agg(F.sum(size).alias("size")))
    joined_df = (
        Lookup(_compute_cutoffs(ranges, mixture), ["source"])
        .join(df)
        .withColumn("size", size)
    )
    at_cutoff = F.col("range").eqNullSafe(F.col("cut"))
    before_cutoff = F.col("range") < F.col("cut")
    non_cutoff_df = joined_df.where(~at_cutoff).withColumn(
        "left", F.when(before_cutoff, F.col("size"))
    )
    partial_epoch_words = F.least(F.greatest("left", F.lit(0)), "size")
    return passthrough.restore(
        non_cutoff_df.unionByName(
            _allocate_remaining_budget(joined_df.where(at_cutoff))
        ),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.col("epochs") * F.col("size") + partial_epoch_words,
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus: one row per document and epoch allocated by `allocate_word_budget`.

    `epoch` is zero-based, `taken` is the row's word count, and the `text` at a source's cutoff is
    truncated after its last allocated word. Documents with no allocated words are dropped.
    """
    size, taken = F.col("size"), F.col("taken")
    last_epoch = F.call_function("div", taken - 1, size)
    word_end_pattern = f"(?<={NON_WHITESPACE})(?={WHITESPACE})"
    truncated = F.array_join(
        F.slice(F.split("text", word_end_pattern), 1, taken.cast("int")), ""
    )
    return (
        allocate_word_budget(docs, mixture)
        .withColumn(
            "epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0), last_epoch)))
        )
        .withColumn("taken", F.least(size, taken - F.col("epoch") * size))
        .withColumn("text", F.when(taken < size, truncated).otherwise(F.col("text")))
    )


def _preceding_size_sum(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_cutoffs(ranges: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's full `epochs`, cutoff range (`cut`) and that range's budget (`left`)."""
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    cutoff = F.when(
        F.col("left") < F.col("size"), F.struct(F.col("range").alias("cut"), "left")
    )
    return (
        ranges.join(_compute_source_targets(ranges, mixture), "source")
        .withColumn(
            "left", budget % epoch_size - _preceding_size_sum(["source"], ["range"])
        )
        .withColumn("epochs", F.call_function("div", budget, epoch_size))
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.min(cutoff).alias("end"))
        .select("source", "source_size", "target", "epochs", "end.*")
    )


def _allocate_remaining_budget(cutoff_df: DataFrame) -> DataFrame:
    """Subtract the word count of the preceding rows from each row's remaining budget (`left`).

    Duplicate rows share a key, so the input partition id is used as a tiebreaker. This avoids
    skew from sending many duplicates to a single task.
    """
    df = columnar_checkpoint(cutoff_df.withColumn("origin", F.spark_partition_id()))
    keys = ["source", "key", "origin"]
    group_sizes = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = group_sizes.select(
        *keys, _preceding_size_sum(keys[:1], keys[1:]).alias("start")
    )
    remaining = F.col("left") - F.col("start") - _preceding_size_sum(keys, ["key"])
    return (
        df.join(offsets, keys).withColumn("left", remaining).select(*cutoff_df.columns)
    )


def _compute_source_targets(ranges: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `source`, `source_size` and `target`, using weighted water-filling.

    Every source gets the same number of words per unit of weight (the level), up to its cap. With
    sources sorted by cap-to-weight ratio, each row computes a candidate level assuming that all
    preceding sources are capped. Wrong assumptions underestimate the level, so the maximum is
    correct. The unpartitioned windows process only one row per source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    sort_key = F.struct(weight == 0, F.try_divide(cap, weight), "source")
    w_asc = Window.orderBy(sort_key)
    w_desc = Window.orderBy(sort_key.desc())
    w_all = w_asc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_words = F.sum(cap).over(w_asc) - cap
    uncapped_weight = F.sum(weight).over(w_desc)
    level = F.try_divide(
        mixture.scale * F.sum("source_size").over(w_all) - capped_words, uncapped_weight
    )
    share = F.coalesce(F.max("level").over(w_all) * weight, F.lit(0.0))
    return (
        ranges.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", mixture.weight(F.col("source.value")))
        .withColumn("level", level)
        .select("source", "source_size", F.least(cap, share).alias("target"))
    )
