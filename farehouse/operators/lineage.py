"""Truncate lineage by checkpointing to shared storage, where results survive executor loss."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from farehouse.session import get_shared_folder, unique_name
from farehouse.sources.files import get_temp_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the materialized result."""
    get_shared_folder(rows.sparkSession)
    # Re-alias the columns so the result can be joined to its source without self-join ambiguity.
    return rows.toDF(*rows.columns).checkpoint()


def observe(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes `aggregates` during the next action on the result."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute `aggregates` over them in the same pass."""
    rows, observation = observe(rows, **aggregates)
    return checkpoint(rows), observation.get


def columnar_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet, for large results that benefit from column pruning."""
    spark = rows.sparkSession
    path = get_temp_path(spark, unique_name("rows"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
