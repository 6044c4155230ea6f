"""Two-stage language identification: predict the family, then the language within it.

Features are hashed character n-grams. Families are distinct enough for a naive Bayes classifier.
Within a family, one-vs-one linear support vector machines (SVMs) separate each pair of languages
and vote on the result. Each SVM is trained in its own task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.statistics import minimize, sigmoid
from farehouse.llm.texts import (
    Texts,
    matrix_array,
    iter_slices,
    struct_array,
    make_text_udf,
    to_matrix,
)
from farehouse.operators.lineage import columnar_checkpoint

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. All unlisted languages share one fallback family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "east_slavic": "be ru uk",
    "finnic": "et fi",
    "indo_aryan": "hi mr ne",
    "malayic": "id ms",
    "north_germanic": "da fo is nb nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "south_slavic": "bg bs hr mk sl sr",
    "turkic": "az kk ky tr uz",
    "west_germanic": "af de en fy lb nl",
    "west_slavic": "cs pl sk",
}

MAX_NGRAM_LENGTH = 4

_HAS_LETTER = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

# Map a margin of 1, the hinge loss target for training examples, to 98% confidence.
_LOG_ODDS_PER_MARGIN = 4.0


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def ngram_counts(texts: Texts, bits: int) -> np.ndarray:
    """Return `2 ** bits` hashed n-gram counts per text, ignoring case and collapsing separators."""
    codes = texts.translated(_normalize_char)
    rows = np.repeat(np.arange(len(texts)) << bits, np.diff(texts.offsets))
    # Every text ends in a newline, so rolling by one puts a word boundary before each first word.
    prev_codes = np.roll(codes, 1)
    mask = (prev_codes != _SPACE) | (codes != _SPACE)
    codes = codes[mask]
    hashes = prev_codes[mask] * _HASH_MULTIPLIER
    rows = rows[mask]
    counts = np.zeros(len(texts) << bits, np.int64)
    for offset in range(MAX_NGRAM_LENGTH - 1):
        size = max(len(codes) - offset, 0)
        hashes = (hashes[:size] + codes[offset:]) * _HASH_MULTIPLIER
        flat_idx = rows[:size] + (hashes >> np.uint32(32 - bits))
        counts += np.bincount(
            flat_idx[rows[:size] == rows[offset:]], minlength=len(counts)
        )
    return counts.reshape(len(texts), 1 << bits)


def _ngram_profiles(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return log-scaled, L2-normalized n-gram counts and their norms before normalization."""
    log_counts = np.log1p(ngram_counts(texts, bits), dtype=np.float32)
    norms = np.linalg.norm(log_counts, axis=1, keepdims=True).clip(min=1e-6)
    return log_counts / norms, norms


@dataclass(frozen=True)
class _Parameters:
    languages: list[str]
    families: np.ndarray
    log_frequencies: np.ndarray
    pairs: np.ndarray
    machines: np.ndarray

    def predict(self, texts: Texts) -> pa.Array:
        profiles, norms = _ngram_profiles(
            texts, self.log_frequencies.shape[1].bit_length() - 1
        )
        # Scale down the log-likelihoods because overlapping n-grams are not independent.
        logits = (
            np.einsum("tg,lg->tl", profiles, self.log_frequencies)
            * norms
            / MAX_NGRAM_LENGTH
        )
        posterior = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=float)
        is_member = self.families == np.arange(self.families.max() + 1)[:, None]
        by_family = np.einsum("tl,fl->tf", posterior, is_member)
        family = by_family.argmax(axis=1)

        votes = np.where(is_member[family], 0.0, -np.inf)
        min_margins = np.full(votes.shape, np.inf)
        for pair, svm_weights in zip(self.pairs, self.machines):
            rows = np.flatnonzero(family == self.families[pair[0]])
            margin = np.einsum("tg,g", profiles[rows], svm_weights)
            for language, signed_margin in zip(pair, (margin, -margin)):
                votes[rows, language] += signed_margin > 0
                min_margins[rows, language] = np.minimum(
                    min_margins[rows, language], signed_margin
                )
        confidence = sigmoid(_LOG_ODDS_PER_MARGIN * min_margins)
        best = (votes + confidence / 2).argmax(axis=1)
        score = (
            by_family.max(axis=1)
            / by_family.sum(axis=1)
            * confidence[range(len(texts)), best]
        )
        return struct_array(lang=pa.array(self.languages).take(best), score=score)


@dataclass(frozen=True)
class LanguageModel:
    parameters: Broadcast | None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and a `score` from 0 to 1.

        Predictions use the full text and nothing else. Null texts and texts without letters get
        `und` with score 0, as do all texts if the model had no training data. Ties go to the
        language with the largest minimum pairwise margin.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if self.parameters is None:
            return unknown
        bc_params = self.parameters
        predict = make_text_udf(
            lambda texts: _Parameters(**bc_params.value).predict(texts),
            "lang string, score double",
        )
        return F.when(F.regexp_like(text, F.lit(_HAS_LETTER)), predict(text)).otherwise(
            unknown
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_per_language: int = 1000,
    max_languages: int = 64,
    bits: int = 13,
    penalty: float = 0.1,
) -> LanguageModel:
    """Train a language identifier on the `text` and `lang` of `docs`; other columns are ignored.

    Samples at most `max_per_language` distinct texts per language. Rows with nulls or without
    letters are dropped, and duplicates count once. The model stores `2 ** bits` parameters per
    language and per language pair within a family. Raises `ValueError` for more than
    `max_languages` languages, which bounds the data collected and broadcast.
    """
    valid_df = (
        docs.select("lang", "text").dropna().where(F.col("text").rlike(_HAS_LETTER))
    )
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.orderBy("lang").limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    sample = columnar_checkpoint(
        _sample_per_language(valid_df, counts, max_per_language)
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, profiles = _collect_profiles(batches, bits)
        sums = profiles.sum(axis=0, dtype=float, keepdims=True)
        yield pa.record_batch(
            {"lang": table["lang"][:1].to_pylist(), "sums": matrix_array(sums)}
        )

    totals = sample.groupBy("lang").applyInArrow(
        sum_profiles, "lang string, sums array<double>"
    )
    totals = totals.toArrow().sort_by("lang")
    if not len(totals):
        return LanguageModel(None)
    languages = totals["lang"].to_pylist()
    sums = to_matrix(totals["sums"], 1 << bits)
    frequencies = 0.98 * sums / sums.sum(axis=1, keepdims=True) + 0.02 / (1 << bits)

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    _, family = np.unique(
        [family_by_code.get(code, "") for code in languages], return_inverse=True
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(languages)), 2)
        if family[a] == family[b]
    ]
    lang_pairs = [(languages[a], languages[b]) for a, b in pairs]
    parameters = _Parameters(
        languages=languages,
        families=family,
        log_frequencies=np.log(frequencies, dtype=np.float32),
        pairs=np.array(pairs),
        machines=_train_pairwise_svms(sample, lang_pairs, bits, penalty),
    )
    return LanguageModel(docs.sparkSession.sparkContext.broadcast(vars(parameters)))


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language; `draw` is the scaled hash."""
    # Pre-filter to about twice the sample size, so the window never sends all of a large
    # language's texts to one task.
    fractions = (
        F.when(F.col("lang") == lang, 2 * sample_size / n) for lang, n in counts.items()
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    return (
        df.withColumn("draw", uniform_hash)
        .where(F.col("draw") < F.coalesce(*fractions, F.lit(0.0)))
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= sample_size)
        .select("lang", "draw", "text")
    )


def _collect_profiles(
    batches: Iterator[pa.RecordBatch], bits: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the sampled rows without `text`, and their n-gram profiles, in deterministic order."""
    rows, profiles = [], []
    for batch in batches:
        text = batch["text"]
        rows += batch.drop_columns(["text"]).to_pylist()
        profiles += [
            _ngram_profiles(Texts(text[chunk]), bits)[0] for chunk in iter_slices(text)
        ]
    table = pa.Table.from_pylist(rows)
    order = pc.sort_indices(table, [("lang", "ascending"), ("draw", "ascending")])
    return table.take(order), np.concatenate(profiles)[order.to_numpy()]


def _squared_hinge(
    weights: np.ndarray, signed_profiles: np.ndarray, costs: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    slack = (1 - np.einsum("tg,g", signed_profiles, weights.astype(np.float32))).clip(
        min=0
    )
    weighted_sum = np.einsum(
        "t,tg", (costs * slack).astype(np.float32), signed_profiles
    )
    return (
        costs @ slack**2 + penalty * weights @ weights / 2,
        penalty * weights - 2 * weighted_sum,
    )


def _train_pairwise_svms(
    sample: DataFrame, lang_pairs: list[tuple[str, str]], bits: int, penalty: float
) -> np.ndarray:
    """Return class-balanced SVM weights, one row per pair; the first language is positive."""
    if not lang_pairs:
        return np.empty((0, 1 << bits), np.float32)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, profiles = _collect_profiles(batches, bits)
        pair_id = table["contest"][0].as_py()
        is_positive = table["lang"].to_numpy() == lang_pairs[pair_id][0]
        profiles[~is_positive] *= -1
        costs = 0.5 / np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
        loss = partial(
            _squared_hinge, signed_profiles=profiles, costs=costs, penalty=penalty
        )
        weights = minimize(loss, 1 << bits).astype(np.float32)
        yield pa.record_batch(
            {"contest": [pair_id], "weights": matrix_array(weights[None])}
        )

    pair_id_cases = (
        F.when(
            F.col("lang") == lang,
            F.lit([i for i, pair in enumerate(lang_pairs) if lang in pair]),
        )
        for lang in sorted({lang for pair in lang_pairs for lang in pair})
    )
    weights_df = (
        sample.withColumn("contest", F.explode(F.coalesce(*pair_id_cases)))
        .groupBy("contest")
        .applyInArrow(train, "contest bigint, weights array<float>")
    )
    return to_matrix(weights_df.toArrow().sort_by("contest")["weights"], 1 << bits)
