"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import queries, queries_sql, tiles
from farehouse.llm.components import connected_components
from farehouse.llm.minhash import ShingleSets, SimilarityConfig, prune_candidates
from farehouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from farehouse.llm.texts import Texts
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_words,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    words_of,
)


def are_similar(a: set, b: set) -> bool:
    overlap = len(a & b)
    return 5 * overlap >= 4 * (len(a) + len(b) - overlap)


def cluster_by_brute_force(texts: list[str]) -> list[tuple[int, int, int, int]]:
    tokenized = map(words_of, texts)
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    adjacency = [
        [n for n, b in enumerate(shingle_sets) if are_similar(a, b)]
        for a in shingle_sets
    ]
    labels, previous_labels = list(range(len(texts))), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[n] for n in neighbors) for neighbors in adjacency
        ]
    return [
        (n, label, labels.count(label), len(adjacency[n]) - 1)
        for n, label in enumerate(labels)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


@pytest.fixture(scope="module")
def tangle() -> list[str]:
    """Build a corpus with a large near-threshold group, a long chain, pairs and a shared passage."""
    rng = random.Random(3)
    original, passage, chain_words = (
        generate_words(rng, count) for count in (120, 40, 400)
    )
    texts = [replace_random_words(rng, original, rng.randrange(5)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [passage + generate_words(rng, rng.randrange(1, 30)) for _ in range(60)]
    for words in (generate_words(rng, 54) for _ in range(10)):
        texts += [words, words[:44], words[11:]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "block_shingles", [4000, 10**6], ids=["many blocks", "one block"]
)
def test_clusters_and_link_counts_match_brute_force(spark, tangle, block_shingles):
    docs = make_documents(spark, tangle)
    expected = cluster_by_brute_force(tangle)
    result = cluster_near_duplicates(docs, block_shingles=block_shingles)
    assert values(result, "doc_id", "class_id", "class_size", "n_links") == expected
    deduplicated = drop_near_duplicates(docs, block_shingles=block_shingles)
    assert values(deduplicated, "doc_id") == sorted(
        {class_id for _, class_id, *_ in expected}
    )


def test_shared_passages_and_near_identical_copies_produce_few_tile_rows(
    spark, monkeypatch, either_size
):
    rng = random.Random(4)
    tiled_dfs = []
    original_deal_out = tiles.deal_out
    page = generate_words(rng, 100)
    passage = generate_words(rng, 30)
    texts = [[*page, f"visit{i}"] for i in range(600)]
    texts += [passage + generate_words(rng, 70) for _ in range(600)]
    monkeypatch.setattr(
        tiles,
        "deal_out",
        lambda df: tiled_dfs.append(original_deal_out(df)) or tiled_dfs[-1],
    )
    result = cluster_near_duplicates(
        make_documents(spark, map(" ".join, texts)), block_shingles=5000
    )
    assert Counter(values(result, "class_size", "n_links")) == {
        (600, 599): 600,
        (1, 0): 600,
    }
    assert tiled_dfs[0].count() < 10


def test_large_near_threshold_group_is_partitioned_into_small_tiles(spark, monkeypatch):
    rng = random.Random(5)
    tiled_dfs = []
    original_deal_out = tiles.deal_out
    page = generate_words(rng, 60)
    texts = [" ".join(replace_random_words(rng, page, 1)) for _ in range(1500)]
    monkeypatch.setattr(
        tiles,
        "deal_out",
        lambda df: tiled_dfs.append(original_deal_out(df)) or tiled_dfs[-1],
    )
    result = cluster_near_duplicates(make_documents(spark, texts))
    assert values(result, *result.columns) == cluster_by_brute_force(texts)
    assert max(values(tiled_dfs[0].groupBy("low", "high").count(), "count")) < 600


def test_deduplication_keeps_singletons_and_avoids_grouping_by_cluster(
    spark, capsys, either_size
):
    rng = random.Random(6)
    page = generate_words(rng, 100)
    texts = [generate_words(rng, 50) for _ in range(100)]
    texts += [[*page, f"visit{i // 2}"] for i in range(400)]
    deduplicated = drop_near_duplicates(
        make_documents(spark, map(" ".join, texts)), block_shingles=5000
    )
    assert values(deduplicated, "doc_id") == list(range(101))
    deduplicated.explain()
    assert "component#" not in capsys.readouterr().out


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng, config = random.Random(2), SimilarityConfig()
    originals = [generate_words(rng, 104) for _ in range(300)]
    texts = [
        " ".join(words[:length]) for words in originals for length in (104, 84, 44)
    ]
    shingles, counts = config.shingles(Texts(pa.array(texts)))
    signatures = config.signatures(shingles, counts)
    original_indices = np.arange(0, 900, 3)
    for offset, jaccard, expected_count in ((1, 0.8, 300), (2, 0.4, 0)):
        pairs = np.column_stack([original_indices, original_indices + offset])
        assert set(ShingleSets(shingles, counts).jaccard(pairs)) == {jaccard}
        assert (
            len(prune_candidates(signatures, pairs, config.least_matches()))
            == expected_count
        )


def test_pruning_bound_matches_posterior_probability():
    grid = np.linspace(0, 1, 100_001)
    for n_hashes, min_matches in (
        SimilarityConfig(tolerance=0.01).least_matches().items()
    ):
        densities = [
            grid**k * (1 - grid) ** (n_hashes - k)
            for k in (min_matches - 1, min_matches)
        ]
        p_below_bound, p_at_bound = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert p_below_bound < 0.01 <= p_at_bound


def test_path_with_ascending_node_ids_forms_one_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [(50, 51), (60, 60)]
    result = connected_components(table(spark, "node bigint, other bigint", edges))
    assert sorted(Counter(values(result, "component")).values()) == [2, 41]


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(random.Random(1), 100_000)
    rows = [
        *zip((1, 2, None), BLANK_TEXTS),
        (3, " ".join(long_doc_words)),
        (4, " ".join(long_doc_words[:90_000])),
        (4, " ".join(long_doc_words[:50_000])),
        *[(5, "a short one", lang) for lang in ("de", "en", "en")],
        (None, "é😀"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows), "class_id")
    assert values(cluster_near_duplicates(docs), "doc_id", "class_id", "n_links") == [
        *((1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 3, 1), (4, 4, 0)),
        *[(5, 5, 2)] * 3,
        *((None, 1, 2), (None, None, 0)),
    ]
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([1, 3, 4, 5, None])
    assert set(deduplicated) <= set(docs.collect())
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    result = queries.similar_documents(spark, sample)
    assert_matches_sql(result, queries_sql.SIMILAR_DOCUMENTS, sample)
