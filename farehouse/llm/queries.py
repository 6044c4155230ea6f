"""Queries that run the text operators on a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import mixing, quality_rules, url_filter
from farehouse.llm.columns import WHITESPACE, null_to_empty
from farehouse.llm.decontamination import find_contamination
from farehouse.llm.languages import fit_language_model
from farehouse.llm.line_quality import QualityModel, fit_quality_model
from farehouse.llm.near_duplicates import cluster_near_duplicates
from farehouse.llm.repeats import remove_repeats
from farehouse.llm.toxicity import fit_toxicity_model
from farehouse.llm.url_filter import ALLOW, BLOCK, ListedRule

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
REPEAT_WINDOW = 35
MIXTURE = mixing.Mixture(weights=(3, 1, 2), scale=1.5, max_epochs=2)
URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is held out for evaluation; false if `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_prediction(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> QualityModel:
    """Train the quality classifier on the labelled `docs`, excluding the holdout set."""
    return fit_quality_model(
        docs, _read_labels(spark, corpus_dir, "quality").where(~_is_held_out(5, 0))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag those that meet the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id", quality_model(spark, docs, sf_dir).score("text").alias("score")
    )
    return _with_prediction(scored, _is_held_out(5, 0), QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate a word count to each document so that its source reaches its mixture weight."""
    allocation = mixing.allocate_word_budget(
        read_table(spark, sf_dir, "documents"), MIXTURE
    )
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules and rules mined from known bad pages."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    is_blocked = url_filter.weak_label("url", URL_RULES)
    mined_rules = url_filter.mine_rules(pages.withColumn("blocked", is_blocked))
    return url_filter.filter_urls(pages, URL_RULES, mined_rules).drop("url")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matching item ids and offsets."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
        "matches",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag those that meet the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(
        docs, _read_labels(spark, sf_dir, "toxic").where(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, TOXICITY_THRESHOLD)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), f"{WHITESPACE}+", " ")
    )
    return remove_repeats(docs, REPEAT_WINDOW).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_table(spark, sf_dir, "documents")
    labels = _read_labels(spark, sf_dir, "quality")
    results = quality_rules.apply_rules(docs, labels, stratum="lang")
    count_cols = quality_rules.BASE_COUNTS
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )
