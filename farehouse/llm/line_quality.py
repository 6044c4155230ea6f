"""A line-level quality classifier based on a conditional random field (CRF).

Features capture line composition and repetition rather than vocabulary, so one model works for all
languages with space-delimited words. Scoring is a map-only operation over the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import group_sums, group_indices, run_offsets
from farehouse.llm.crf import ChainModel, Chains, fit_chain_model
from farehouse.llm.hashing import RollingHasher, duplicate_mask_by_group
from farehouse.llm.labels import labelled_sample
from farehouse.llm.texts import (
    CAPITAL,
    DIGIT,
    STOP,
    Spans,
    Texts,
    count_kinds,
    list_array,
    matrix_array,
    struct_array,
    make_text_udf,
    to_matrix,
)

N_FEATURES = 18

# Sample long documents in chunks so that no single document dominates the training set.
_CHUNK_LINES = 200


def line_features(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the lines that contain a word, and `N_FEATURES` features each, roughly in [0, 1]."""
    words, char_classes = texts.words(), texts.kinds()
    lines = texts.lines(words)
    word_hashes = texts.names(words)
    offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
    n_words = np.diff(offsets)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, offsets) / n_words

    starts, text_idx = words.windows(3)
    starts_duplicate_trigram = np.zeros(len(words), bool)
    trigram_hashes = RollingHasher(word_hashes).between(starts, starts + 3)
    starts_duplicate_trigram[starts] = duplicate_mask_by_group(trigram_hashes, text_idx)
    repeats_prev_word = word_hashes == np.roll(word_hashes, 1)
    repeats_prev_word[offsets[:-1]] = False
    char_counts = count_kinds(
        char_classes, np.column_stack([lines.starts, lines.ends]).ravel()
    )[::2]
    features = np.column_stack(
        [
            np.sqrt(char_counts / lines.lengths[:, None]),
            np.log(n_words) / 5,
            np.log(group_sums(words.lengths, offsets) / n_words) / 2,
            word_fraction(char_classes[words.starts] > DIGIT),
            word_fraction(repeats_prev_word),
            word_fraction(duplicate_mask_by_group(word_hashes, group_indices(offsets))),
            word_fraction(starts_duplicate_trigram),
            word_fraction(words.lengths <= 3),
            duplicate_mask_by_group(texts.names(lines), group_indices(lines.offsets)),
            char_classes[words.starts[offsets[:-1]]] == CAPITAL,
            char_classes[words.ends[offsets[1:] - 1] - 1] == STOP,
        ]
    )
    return lines, features.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    chain: ChainModel

    def score(self, text: Column | str) -> Column:
        """Return the length-weighted mean probability that a text's lines are good.

        Null, empty and blank texts score 0. Long texts are not truncated, and each score depends
        only on its own text.
        """
        return make_text_udf(
            lambda texts: self._assess(texts).field("score"), "double"
        )(text)

    def assess(self, text: Column | str) -> Column:
        """Return the `score` and the `lines`, each with code point offsets and a probability."""
        lines_type = "array<struct<start: bigint, end: bigint, good: double>>"
        return make_text_udf(self._assess, f"score double, lines {lines_type}")(text)

    def _assess(self, texts: Texts) -> pa.StructArray:
        lines, features = line_features(texts)
        chains = Chains(lines.offsets)
        text_idx = group_indices(lines.offsets)
        probs = self.chain.marginals(chains.with_neighbours(features), chains)
        total_lengths = group_sums(lines.lengths, lines.offsets).clip(min=1)
        text_start = texts.offsets[text_idx]
        spans = struct_array(
            start=lines.starts - text_start, end=lines.ends - text_start, good=probs
        )
        return struct_array(
            score=np.bincount(text_idx, probs * lines.lengths, len(texts))
            / total_lengths,
            lines=list_array(spans, lines.offsets),
        )


def _feature_lists(texts: Texts) -> pa.Array:
    lines, features = line_features(texts)
    return list_array(matrix_array(features), lines.offsets)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 is good).

    Samples at most `max_documents` ids and collects only the features of at most `max_lines` lines
    to the driver. Each line inherits its document's label. Documents are concatenated in pairs so
    that the CRF sees label transitions and can learn the coupling between adjacent lines.

    Unlabelled documents, documents without words and extra columns are ignored; see
    `majority_vote_labels` for null and conflicting labels. With no training data, the model
    predicts 0.5 for every line.
    """
    features_udf = make_text_udf(_feature_lists, "array<array<float>>")
    chunk_id = F.xxhash64("document", F.floor(F.col("line") / _CHUNK_LINES)).alias(
        "piece"
    )
    sample = (
        labelled_sample(docs, labels, max_documents)
        .withColumns(
            {"document": F.xxhash64("doc_id", "text"), "all": features_udf("text")}
        )
        .select(
            "label", "document", F.posexplode_outer("all").alias("line", "features")
        )
        .where(F.col("line").isNotNull())
        .select(chunk_id, "line", "label", "features")
        .orderBy("piece", "line")
        .limit(max_lines)
        .toArrow()
    )
    chunk_offsets = run_offsets(sample["piece"].to_numpy())
    chains = Chains(np.append(chunk_offsets[:-1:2], len(sample)))
    features = chains.with_neighbours(
        to_matrix(sample["features"], N_FEATURES).astype(float)
    )
    return QualityModel(
        fit_chain_model(features, sample["label"].to_numpy(), chains, penalty)
    )
