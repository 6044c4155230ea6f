"""Clean raw labels for training and draw bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def majority_vote_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean `label` per `doc_id` by majority vote over its 0/1 labels.

    Other label values, null ids and documents with tied votes are dropped.
    """
    vote = F.col("label").cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & vote.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.sum(2 * vote - 1).alias("lead"))
        .where(F.col("lead") != 0)
        .select("doc_id", (F.col("lead") > 0).alias("label"))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return a deterministic sample (`doc_id`, `text`, `label`) of at most `max_documents` ids."""
    sampled_labels = (
        majority_vote_labels(labels).orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
