"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farehouse.llm import queries
from farehouse.operators.lineage import columnar_checkpoint
from farehouse.sources import files
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    junk,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)

RNG = random.Random(1)
CLEAN_TEXTS = [prose(RNG, 12) for _ in range(40)]
ITEM, PASSAGE = prose(RNG, 2), prose(RNG, 5)

# (doc_id, text, stage expected to remove the document)
PLANTED_BAD_DOCS = [
    *((n, junk(RNG), "quality_classifier") for n in range(40, 60)),
    (60, CLEAN_TEXTS[0], "ngram_jaccard_join"),
    (61, f"{CLEAN_TEXTS[1]} And so on.", "ngram_jaccard_join"),
    (62, PASSAGE, "substring_dedup"),
    (63, f"{prose(RNG)}\n{PASSAGE}", None),
    (64, f"{prose(RNG)}\n{ITEM}", "benchmark_decontamination"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "en", f"source {n % 3}")
        for n, text, *_ in [*enumerate(CLEAN_TEXTS), *PLANTED_BAD_DOCS]
    ]
    for name, df in {
        "documents": table(spark, DOCUMENTS_SCHEMA, rows).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": table(
            spark, "doc_id bigint, quality int", [(n, int(n < 40)) for n in range(60)]
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, ITEM)]),
    }.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_stage_removes_expected_documents_and_run_chains_stages(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs = docs
        docs = columnar_checkpoint(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        removed_ids = set(values(input_docs, "doc_id")) - set(values(docs, "doc_id"))
        assert removed_ids == {
            doc_id for doc_id, _, removed_by in PLANTED_BAD_DOCS if removed_by == name
        }
    texts = dict(values(docs, "doc_id", "text"))
    assert texts == dict(enumerate(CLEAN_TEXTS)) | {
        63: PLANTED_BAD_DOCS[-2][1].removesuffix(PASSAGE)
    }

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(mixed_rows) == sorted(mix_stage(spark, docs, folder).collect())
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    available_words = sum(len(words_of(text)) for text in texts.values())
    assert sum(len(words_of(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * available_words, abs=2
    )


def stop(*_):
    raise InterruptedError


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "mix [1]")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, stop) for name, _ in stages]

    # Interrupt after the first stage is written and recorded, before its files are moved into place.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_folder", stop)
        corpus_pipeline.run_resumably(spark, folder, output_dir)
    assert files.list_names(spark, output_dir) == []

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [failing_stages[0], stages[1], failing_stages[2]]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, folder, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*failing_stages[:2], *stages[2:]])
    row_counts = corpus_pipeline.run_resumably(spark, folder, output_dir)
    monkeypatch.undo()
    expected = sorted(corpus_pipeline.run(spark, folder).collect())
    assert list(row_counts.values()) == [45, 43, 42, 41, len(expected)]
    output_df = spark.read.parquet(files.escape_glob(f"{output_dir}/source_mixing"))
    assert sorted(output_df.collect()) == expected


def test_run_refuses_to_overwrite_output_not_built_from_its_input(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("none", lambda _, docs, __: docs.limit(0))]
    )
    assert corpus_pipeline.run_resumably(spark, folder, f"{tmp_path}/mix") == {
        "none": 0
    }
    other_corpus_dir = shutil.copytree(folder, f"{tmp_path}/corpus")
    (tmp_path / "foreign" / "none").mkdir(parents=True)
    for corpus_dir, output_name in ((other_corpus_dir, "mix"), (folder, "foreign")):
        with pytest.raises(FileExistsError, match="not made from these files"):
            corpus_pipeline.run_resumably(
                spark, corpus_dir, f"{tmp_path}/{output_name}"
            )


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_classifier", [2, 2, None]),
        ("ngram_jaccard_join", [1, 2, None]),
        ("substring_dedup", [1, 1, 1, None]),
        ("benchmark_decontamination", [1, 1, 1, 2, 2, None]),
        ("source_mixing", [2, 2, 2, 2, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, survivors
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = prose(random.Random(2), 5000)
    rows = [
        *((1, text) for text in BLANK_TEXTS),
        *[(2, CLEAN_TEXTS[2], None, "small")] * 2,
        (None, long_text),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "n_words", "matches"
    )
    docs = docs.selectExpr(
        "*", "map(1, array(struct(1.5))) AS nested", "now() AS at", "NULL AS no"
    )
    output_df = stage(spark, docs, folder)
    output_rows = output_df.orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert [row.doc_id for row in output_rows] == survivors
    assert output_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert preserves_conflicting_columns(output_rows)
    assert stage(spark, docs.limit(0), folder).collect() == []


@pytest.mark.parametrize(
    ("query", "name", "column", "folds", "fold"),
    [
        (queries.quality_scores, "labels", "quality", 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 3, 1),
        (queries.document_languages, "documents", "lang", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample, tmp_path, query, name, column, folds, fold
):
    df = queries.read_table(spark, sample, name)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    dummy_label = F.lit(0).cast(df.schema[column].dataType)
    df = df.withColumn(
        column, F.when(is_held_out, dummy_label).otherwise(F.col(column))
    )
    df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    (other_table,) = {"labels", "documents"} - {name}
    shutil.copy(f"{sample}/{other_table}.parquet", tmp_path)
    expected, actual = (
        values(query(spark, path), "doc_id", "score") for path in (sample, tmp_path)
    )
    assert dict(actual) == pytest.approx(dict(expected), abs=1e-6)
