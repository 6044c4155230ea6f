"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All cutoffs are tightened together, from lenient to strict, in `CALIBRATION_STEPS` steps. Within a
stratum, a step is certified if an exact binomial test on the documents labelled good shows that its
false rejection rate is within the bound. Steps are tested in order until the first failure
(fixed-sequence testing), so no correction is needed across steps. A Bonferroni correction across
strata makes the bound hold for all of them simultaneously at the chosen confidence level. The steps
are defined independently of the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import window_coverage_mask, group_sums, group_indices
from farehouse.llm.columns import null_safe_key
from farehouse.llm.hashing import (
    RollingHasher,
    distinct_indices_by_group,
    duplicate_mask_by_group,
)
from farehouse.llm.labels import majority_vote_labels
from farehouse.llm.statistics import binomial_cdf
from farehouse.llm.texts import (
    CAPITAL,
    LETTER,
    Texts,
    count_kinds,
    struct_array,
    make_text_udf,
)
from farehouse.operators.joins import Lookup
from farehouse.operators.lineage import checkpoint, columnar_checkpoint

CALIBRATION_STEPS = 100

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_letters", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents by a cutoff on `part / whole`, a ratio of two `COUNTS`.

    The cutoff ranges from `lenient` to `strict`. It is an upper bound if `lenient > strict`, and a
    lower bound otherwise.
    """

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * step / CALIBRATION_STEPS

    def first_rejecting_step(self) -> Column:
        """Return the first step to reject the document, or `CALIBRATION_STEPS + 1` if none does."""
        scaled_ratio = (F.try_divide(self.part, self.whole) - self.lenient) / (
            self.strict - self.lenient
        )
        step = F.coalesce(
            F.floor(scaled_ratio * CALIBRATION_STEPS) + 1, F.lit(CALIBRATION_STEPS + 1)
        )
        return F.least(F.greatest(step, F.lit(0)), F.lit(CALIBRATION_STEPS + 1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.4),
    Rule("capitals", "n_capitals", "n_letters", lenient=0.95, strict=0.5),
    Rule("few_letters", "n_letters", "word_chars", lenient=0.1, strict=0.6),
    Rule("short_words", "word_chars", "n_words", lenient=1.0, strict=2.5),
    Rule("long_words", "word_chars", "n_words", lenient=50.0, strict=12.0),
)


@dataclass(frozen=True)
class RiskBound:
    """Upper bound on the false rejection rate in all strata, with probability `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("both numbers must lie between 0 and 1")


def _compute_counts(texts: Texts) -> pa.Array:
    words = texts.words()
    lines = texts.lines(words)
    starts, text_idx = words.windows(REPEAT_WINDOW)
    window_hashes = RollingHasher(texts.names(words)).between(
        starts, starts + REPEAT_WINDOW
    )
    is_repeated = window_coverage_mask(
        starts[duplicate_mask_by_group(window_hashes, text_idx)],
        REPEAT_WINDOW,
        len(words),
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        distinct_indices_by_group(texts.names(lines), group_indices(lines.offsets))
    ] = False
    kind_counts = count_kinds(texts.kinds(), texts.offsets)
    return struct_array(
        n_words=words.counts,
        word_chars=group_sums(words.lengths, words.offsets),
        n_symbols=group_sums(
            texts.translated(SYMBOLS.__contains__, bool), texts.offsets
        ),
        n_dup_lines=group_sums(is_duplicate, lines.offsets),
        n_repeat_words=group_sums(is_repeated, words.offsets),
        n_lines=lines.counts,
        n_letters=kind_counts[:, LETTER] + kind_counts[:, CAPITAL],
        n_capitals=kind_counts[:, CAPITAL],
    )


def compute_quality_metrics(docs: DataFrame, stratum: Column | str) -> DataFrame:
    """Return `doc_id`, `stratum`, the full-text `COUNTS` and `base_failed` for each document.

    The base rules are not calibrated: a text needs at least `MIN_WORDS` words, and at most
    `MAX_REPEAT_PERCENT` percent of them may fall in `REPEAT_WINDOW`-word windows that repeat within
    the text.
    """
    counts_udf = make_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.select("doc_id", stratum, counts_udf("text"))
        .toDF("doc_id", "stratum", "counts")
        .select("doc_id", "stratum", "counts.*")
        .withColumn("base_failed", base_failed)
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    risk: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the strictest certified `step` and its `cutoffs` for each `stratum` that has one.

    The result also includes the test statistics: `n_good` (documents labelled good that pass the
    base rules), `n_rejected` (how many of those the step rejects) and `p_value`. All labels are
    used, and each `doc_id` is counted once per stratum.
    """
    first_step = F.least(
        F.lit(CALIBRATION_STEPS + 1), *(rule.first_rejecting_step() for rule in rules)
    )
    histogram = checkpoint(
        metrics.where(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.min(first_step).alias("step"))
        .join(majority_vote_labels(labels).where("label"), "doc_id", "left_semi")
        .groupBy("stratum", "step")
        .count()
    )
    alpha = (1 - risk.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    @F.arrow_udf("double")
    def compute_p_value(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        outcomes = zip(n_rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [binomial_cdf(*outcome, risk.false_rejection)[-1] for outcome in outcomes]
        )

    # The rejection count only changes at steps in the histogram, so test the step before each one.
    # P-values increase with the step, so all steps before the last passing one also pass.
    stratum_window = Window.partitionBy("stratum")
    tests = histogram.select(
        "stratum",
        (F.col("step") - 1).alias("step"),
        F.sum("count").over(stratum_window).alias("n_good"),
        (F.sum("count").over(stratum_window.orderBy("step")) - F.col("count")).alias(
            "n_rejected"
        ),
    ).withColumn("p_value", compute_p_value("n_rejected", "n_good"))
    cutoffs = F.struct(*(rule.cutoff(F.col("step")).alias(rule.name) for rule in rules))
    return (
        tests.where((F.col("step") >= 0) & (F.col("p_value") <= alpha))
        .groupBy("stratum")
        .agg(F.max(F.struct("step", "n_good", "n_rejected", "p_value")).alias("test"))
        .select("stratum", "test.*")
        .withColumn("cutoffs", cutoffs)
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    risk: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the `compute_quality_metrics` columns, `failed_rules` and `kept` for each input row.

    `labels` has `doc_id` and `label` (1 for good); see `majority_vote_labels` for how nulls and
    ties are handled. If a stratum has too few labels to certify any step, only the base rules
    apply. Null is treated as its own stratum, and a value equal to a cutoff passes.

    Null and empty texts have all-zero counts and fail the base rules. Long texts are not truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    metrics = columnar_checkpoint(compute_quality_metrics(docs, stratum))
    join_key = null_safe_key("stratum").alias("key")
    step_lookup = Lookup(
        calibrate(metrics, labels, risk, rules).select(join_key, "step"), ["key"]
    )
    failures = [
        F.when(rule.first_rejecting_step() <= F.col("step"), rule.name)
        for rule in rules
    ]
    return (
        step_lookup.join(metrics.select("*", join_key))
        .select(
            *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
