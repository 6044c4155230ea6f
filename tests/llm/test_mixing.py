"""Tests for source mixing against iterative budget redistribution and sequential allocation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.mixing import Mixture, allocate_word_budget, mix
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)


def compute_targets_by_redistribution(
    sizes: dict, weights: dict, scale: float, max_epochs: int
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        words_per_weight = (scale * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source
            for source in uncapped
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = rng.choices(["b", "a", "Z", "é", None], [60, 3, 20, 10, 8], k=300)
    rows = [
        (n, prose(rng, rng.randint(1, 5)), "en", source)
        for n, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


@pytest.mark.parametrize("scale", [0.3, 1.5, 2.5])
def test_allocates_each_source_up_to_target_in_hash_order(corpus, either_size, scale):
    allocation = allocate_word_budget(corpus, Mixture((3, 1, 2), scale, max_epochs=2))
    rows = allocation.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    sizes = sum(
        (Counter({row.source: len(words_of(row.text))}) for row in rows), Counter()
    )
    targets = compute_targets_by_redistribution(
        sizes, {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}, scale, 2
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)

    remaining = {row.source: int(row.target + 0.5) for row in rows}
    expected = dict.fromkeys(range(300), 0)
    for row in rows * 2:
        expected[row.doc_id] += (num_words := min(row.size, remaining[row.source]))
        remaining[row.source] -= num_words
    assert {row.doc_id: row.taken for row in rows} == expected


def test_mix_matches_allocation_regardless_of_partitioning(corpus, setting):
    mixture = Mixture({"a": 5, "b": 1, None: 1}, scale=0.6, max_epochs=3)
    allocation = allocate_word_budget(corpus, mixture).where("taken > 0").collect()
    setting("spark.sql.shuffle.partitions", 3)
    words_by_doc = {}
    for doc_id, _, text in values(
        mix(corpus.repartition(7), mixture), "doc_id", "epoch", "text"
    ):
        words_by_doc.setdefault(doc_id, []).extend(words_of(text))
    assert words_by_doc == {
        row.doc_id: (words_of(row.text) * 3)[: row.taken] for row in allocation
    }
    assert {row.source for row in allocation} == {"a", "b", None}


def test_handles_edge_case_rows(spark):
    rows = [
        *((1, text, None, "empty") for text in BLANK_TEXTS),
        *[(None, "two words", None, None)] * 5,
        (2, " long\n" * 200_000, None, "long"),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "SIZE", "taken", "epoch"
    )
    mixture = Mixture({"empty": 1, None: 7, "long": 99_998}, scale=0.5)
    allocation = allocate_word_budget(docs.repartition(4), mixture).collect()
    assert sorted(row.taken for row in allocation) == [0, 0, 0, 0, 1, 2, 2, 2, 99_998]
    mixed_rows = mix(docs, mixture).collect()
    assert sorted(len(row.text) for row in mixed_rows) == [3, 9, 9, 9, 6 * 99_998 - 1]
    assert preserves_conflicting_columns(allocation + mixed_rows)


def test_empty_input_returns_no_rows(spark):
    assert mix(make_documents(spark, []), Mixture([1])).collect() == []


def test_query_meets_budget_without_python_udfs(spark, sample, capsys):
    allocation = queries.source_mix(spark, sample)
    total_words, allocated_words = allocation.agg(F.sum("size"), F.sum("taken")).first()
    assert allocated_words == pytest.approx(1.5 * total_words, abs=10)
    assert allocation.where("taken > 2 * size").isEmpty()
    allocation.explain()
    assert "Python" not in capsys.readouterr().out
