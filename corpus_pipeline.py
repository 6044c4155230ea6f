"""Pipeline from raw documents to a training mix. Each stage reads the previous stage's output.

Stages accept any DataFrame with `doc_id`, `text` and `source`, and pass other columns through
regardless of their names. Each stage documents how it handles nulls, empty or long texts and
duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import build_session
from farehouse.llm import decontamination, mixing, near_duplicates, queries, repeats
from farehouse.operators.lineage import columnar_checkpoint
from farehouse.sources import files
from farehouse.sources.publishing import Publisher

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Blank texts are dropped; duplicates score the same."""
    score = queries.quality_model(spark, docs, sf_dir).score("text")
    return docs.where(score >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Blank texts form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop texts left with no words. Already blank texts are kept."""
    return _with_updated_length(
        repeats.deduplicate_passages(docs, queries.REPEAT_WINDOW)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Blank texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, dropping blank texts; see `mixing.mix`."""
    return _with_updated_length(mixing.mix(docs, queries.MIXTURE))


def _with_updated_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = columnar_checkpoint(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, folder: str, output: str) -> dict[str, int]:
    """Like `run`, but write each result to `<output>/<stage>` and return row counts per stage.

    Each stage's output is published atomically, and rerunning after an interruption skips completed
    stages. Raises `FileExistsError` if `output` was built from other input files or by another job.
    """
    docs = queries.read_table(spark, folder, "documents")
    inputs = _input_digest(spark, folder)
    row_counts = {}
    for name, stage in STAGES:
        publisher = Publisher(spark, output, name)
        if not _is_stage_complete(publisher, inputs):
            with publisher.staging() as staging_path:
                stage(spark, docs, folder).write.parquet(staging_path)
                publisher.publish(staging_path, outdated=(), inputs=inputs)
        docs = spark.read.parquet(files.escape_glob(publisher.path))
        row_counts[name] = docs.count()
    return row_counts


def _input_digest(spark: SparkSession, folder: str) -> str:
    """Return a SHA-256 digest of all input file paths."""
    tables = (queries.read_table(spark, folder, name) for name in INPUT_TABLES)
    paths = sorted(path for table in tables for path in table.inputFiles())
    return sha256("\n".join(paths).encode()).hexdigest()


def _is_stage_complete(publisher: Publisher, inputs: str) -> bool:
    entry = publisher.journal.last()
    if entry is None and not files.exists(publisher.spark, publisher.path):
        return False
    if entry is None or entry.details.get("inputs") != inputs:
        raise FileExistsError(
            f"{publisher.path} was not made from these files; name a new output"
        )
    publisher.recover()
    return True


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument(
        "output", help="gets a folder per stage; name it again to resume a run"
    )
    arguments = parser.parse_args()
    for name, count in run_resumably(
        build_session(), arguments.folder, arguments.output
    ).items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
