"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import prefix_sums
from farehouse.llm.columns import NON_WHITESPACE, PassthroughColumns
from farehouse.llm.hashing import distinct_indices_by_group
from farehouse.llm.labels import labelled_sample
from farehouse.llm.minhash import SimilarityConfig
from farehouse.llm.texts import Texts, map_slices, matrix_array, make_text_udf
from farehouse.llm.toxicity_features import (
    ABUSIVE_WORDS,
    SECOND_PERSON,
    Lexicon,
    Tokens,
    min_toxic_share,
    hash_words,
)
from farehouse.operators.lineage import checkpoint, columnar_checkpoint

# One in this many sampled documents is held out from tree training for calibration.
_CALIBRATION_FOLD = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. If trained on one class, it has no `trees` and predicts the prior."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that `text` is toxic, to every row of `docs`.

        Overwrites any existing `score` column. Null, empty and blank texts score 0, and long texts
        are not truncated. Each score depends only on its text. Empty input returns an empty
        DataFrame.
        """
        passthrough = PassthroughColumns(docs)
        df = docs.select(*passthrough.columns)
        text = F.col("text")
        if self.trees is None:
            df = df.withColumn("score", F.lit(self.lexicon.prior))
        else:
            df = df.withColumn("features", _features(self.lexicon, text, F.lit(-1)))
            df = self.calibration.transform(_with_margin(self.trees, df))
        return passthrough.restore(
            df, score=F.when(text.rlike(NON_WHITESPACE), F.col("score")).otherwise(0.0)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 100_000,
    n_trees: int = 20,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 is toxic).

    The training sample has at most `max_documents` ids and stays on the executors. Only the lexicon
    is held on the driver: `abusive_words` plus at most `max_terms` toxic words and stems learned
    from the sample.

    Exact duplicates and most near-duplicates count once; otherwise a frequently copied insult would
    make all its words look toxic. Unlabelled documents, blank documents and extra columns are
    ignored; see `majority_vote_labels` for null and tied labels. If there are no labels, every
    non-blank text scores 0.5.
    """
    sample = columnar_checkpoint(
        _deduplicate_sample(labelled_sample(docs, labels, max_documents))
    )
    is_holdout = F.pmod("family", F.lit(_CALIBRATION_FOLD)) == 0
    fold_counts = (
        sample.groupBy(is_holdout, "label").agg(F.count("*").alias("size")).collect()
    )
    n_toxic = sum(row.size for row in fold_counts if row.label)
    prior = (n_toxic + 1) / (sum(row.size for row in fold_counts) + 2)
    lexicon = _learn_lexicon(sample, prior, max_terms, tuple(abusive_words))
    if len({row.label for row in fold_counts}) < 2:
        return ToxicityModel(lexicon)

    features = _features(lexicon, F.col("text"), F.col("label")).alias("features")
    # The sample is bounded, so its features take only a few megabytes. A single sorted partition
    # makes training deterministic regardless of how the corpus is partitioned.
    features_df = sample.select("family", "label", features).repartition(1)
    features_df = checkpoint(features_df.sortWithinPartitions("family", "label"))
    # If either fold is missing a class, use the whole sample for both training and calibration.
    train_df = holdout_df = features_df
    if len(fold_counts) == 4:
        train_df = features_df.where(~is_holdout)
        holdout_df = features_df.where(is_holdout)
    gbt = GBTClassifier(maxIter=n_trees, maxDepth=3, maxBins=64, stepSize=0.3, seed=0)
    trees = gbt.fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(lexicon, trees, isotonic.fit(_with_margin(trees, holdout_df)))


def _min_shingle_hash(texts: Texts) -> pa.Array:
    shingles, counts = SimilarityConfig().shingles(texts)
    return pa.array(
        np.minimum.reduceat(shingles, prefix_sums(counts)[:-1]).view(np.int64)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one `text` per `label` and MinHash (`family`), which near-duplicates usually share."""
    min_hash = make_text_udf(_min_shingle_hash, "bigint")("text").alias("family")
    return (
        sample.where(F.col("text").rlike(NON_WHITESPACE))
        .select(min_hash, F.col("label").cast("int").alias("label"), "text")
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
    )


def _count_terms(batch: pa.RecordBatch, texts: Texts) -> dict:
    tokens = Tokens(texts)
    labels = batch["label"].to_numpy()
    terms = np.concatenate(tokens.terms)
    row_idx = np.tile(tokens.owner, len(tokens.terms))
    distinct_idx = distinct_indices_by_group(terms, row_idx)
    hashes, term_idx, doc_freq = np.unique(
        terms[distinct_idx], return_inverse=True, return_counts=True
    )
    toxic_freq = np.bincount(
        term_idx[labels[row_idx[distinct_idx]] == 1], minlength=len(hashes)
    )
    return {"term": hashes.view(np.int64), "toxic": toxic_freq, "uses": doc_freq}


def _learn_lexicon(
    sample: DataFrame, prior: float, max_terms: int, abusive_words: tuple[str, ...]
) -> Lexicon:
    toxic_freq = F.col("toxic")
    doc_freq = F.col("uses")
    term_stats = (
        map_slices(sample, _count_terms, "term bigint, toxic bigint, uses bigint")
        .groupBy("term")
        .agg(F.sum(toxic_freq).alias("toxic"), F.sum(doc_freq).alias("uses"))
        # Subtract one to keep terms that qualify once a clean document is left out of the counts.
        .where(
            (toxic_freq > 1) & (toxic_freq >= min_toxic_share(prior) * (doc_freq - 1))
        )
        .orderBy(toxic_freq.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms, toxic_freq, doc_freq = (column.to_numpy() for column in term_stats.columns)
    order = np.argsort(terms.view(np.uint64))
    return Lexicon(
        listed=hash_words(abusive_words),
        second_person=hash_words(SECOND_PERSON),
        terms=terms.view(np.uint64)[order],
        toxic=toxic_freq[order],
        clean=(doc_freq - toxic_freq)[order],
        prior=prior,
    )


def _features(lexicon: Lexicon, text: Column, train_label: Column) -> Column:
    def extract_features(texts: Texts, train_labels: pa.Array) -> pa.Array:
        features = lexicon.features(texts, train_labels.to_numpy())
        return matrix_array(np.column_stack(list(features.values())))

    return array_to_vector(
        make_text_udf(extract_features, "array<double>")(text, train_label)
    )


def _with_margin(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "margin", vector_to_array(F.col("rawPrediction"))[1]
    )
