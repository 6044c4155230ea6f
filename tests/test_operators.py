"""Tests comparing the generic operators with brute-force references, for each execution path."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.operators import graphs, keys, multisets
from farehouse.operators.bloom import FILTER_WORDS_SETTING, bloom_prefilter
from farehouse.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from farehouse.operators.outliers import compute_converged_bounds
from farehouse.operators.quantiles import exact_quantiles, build_histogram
from tests import brute_force
from tests.building import values


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=columns.split())
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_size, how):
    large = table(spark, "key value", [(1, 0), (1, 0), (2, 1), (None, 2), (4, 3)])
    small = table(spark, "key label", [(1, "a"), (2, None), (3, "c"), (None, "d")])
    expected = large.join(small, "key", how)
    assert Counter(Lookup(small, ["key"]).join(large, how).collect()) == Counter(
        expected.collect()
    )


def test_lookup_size_estimate_includes_string_length(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 1000)
    assert Lookup(table(spark, "key label", [(1, "a")]), ["key"]).fits_in_memory
    assert not Lookup(
        table(spark, "key label", [(1, "a" * 1000)]), ["key"]
    ).fits_in_memory


def test_lookup_too_large_to_broadcast_distributes_skewed_key(spark, setting, capsys):
    setting(BROADCAST_LIMIT_SETTING, -1)
    setting("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(3200, numPartitions=32).select(F.lit(1).alias("key"))
    joined_df = Lookup(table(spark, "key label", [(1, "a")]), ["key"]).join(skewed_df)
    partition_counts = values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_counts) == 3200
    assert max(partition_counts) < 3200 / 2
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(("partitions", "adaptive"), [(1, True), (7, False)])
def test_gapless_ids_follow_sort_order_regardless_of_partitioning(
    spark, setting, partitions, adaptive
):
    setting("spark.sql.adaptive.enabled", adaptive)
    rng = random.Random(1)
    rows = [(rng.randrange(40), rng.random()) for _ in range(400)] + [(20, 0.5)] * 200
    repartitioned_df = table(spark, "a b", rows).repartition(partitions)
    numbered_df = keys.with_gapless_ids(repartitioned_df, "id", 2**40, ["a", "b"])
    expected = [(row_id, *row) for row_id, row in enumerate(sorted(rows), 2**40 + 1)]
    assert values(numbered_df, "id", "a", "b") == expected


def test_subtract_multiset_removes_one_occurrence_per_row(spark):
    left = [(1, "a")] * 25 + [(2, None)] * 2 + [(3, "c")]
    right = [(1, "a")] * 4 + [(2, None), (3, "c"), (3, "c"), (4, "d")]
    result_df = multisets.subtract_multiset(
        table(spark, "a b", left), table(spark, "a b", right), chunk=10
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(left) - Counter(right)


def test_null_safe_anti_join_matches_nulls_and_signed_zeros(spark, either_size):
    left = [(1, None), (2, 0.0), (3, math.nan), (4, None), (4, None), (None, 5.0)]
    right = [(1, None), (1, None), (2, -0.0), (3, math.nan), (4, math.nan), (5, None)]
    unmatched_df = multisets.null_safe_anti_join(
        table(spark, "a b", left), table(spark, "a b", right), ["a", "b"]
    )
    assert values(unmatched_df, "a") == [4, 4, None]


@pytest.mark.parametrize("one_band", [True, False])
def test_exact_quantiles_match_numpy(spark, setting, one_band):
    setting("spark.sql.adaptive.coalescePartitions.enabled", one_band)
    rng = random.Random(2)
    groups = {
        "single": [4.0],
        "pair": [-1.0, 1e300],
        "copies": [2.5] * 30 + [7.0] * 3,
        "signs": [rng.uniform(-50, 50) for _ in range(301)] + [0.0, -0.0],
        "close together": [1000 + rng.random() for _ in range(200)],
    }
    df = table(
        spark, "key x", [(key, x) for key, numbers in groups.items() for x in numbers]
    )
    histogram_df = build_histogram(df, ["key"], F.col("x"), ["x"])
    quantiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    for interpolate, method in ((True, "linear"), (False, "lower")):
        actual = exact_quantiles(
            histogram_df, ["key"], quantiles, ["x"], interpolate
        ).collect()
        assert len(actual) == len(groups)
        for row in actual:
            numbers = groups[row.key]
            expected = np.quantile(numbers, list(quantiles.values()), method=method)
            assert [row[name] for name in quantiles] == pytest.approx(
                expected, rel=1e-12
            )
            assert (row.size, row.x) == (len(numbers), pytest.approx(sum(numbers)))


def test_converged_bounds_match_iterative_trimming(spark, either_size):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "equal": [0.1] * 30,
        "equal after trimming": [0.1] * 30 + [9.0],
        "ladder": [10.0] * 20 + [11.0] * 20 + [10.0**power for power in range(2, 7)],
        "negative": [-1e6, *range(30), 500],
        "heavy tail": [rng.paretovariate(2.5) for _ in range(200)],
    }
    rows = [(key, float(x)) for key, numbers in groups.items() for x in numbers] + [
        ("equal", None)
    ]
    bounds_df = compute_converged_bounds(table(spark, "key x", rows), ["key"], "x")
    actual = {row.key: row[1:] for row in bounds_df.collect()}
    assert actual.keys() == groups.keys() - {"single"}
    for key, stats in actual.items():
        inliers, bounds = groups[key], []
        while not bounds or max(inliers) > bounds[-1]:
            inliers = [x for x in inliers if not bounds or x <= bounds[-1]]
            bounds.append(statistics.mean(inliers) + 3 * statistics.stdev(inliers))
        expected = (
            len(groups[key]),
            len(inliers),
            len(bounds) - 1,
            bounds[0],
            bounds[-1],
        )
        assert stats == pytest.approx(expected, rel=1e-9), key


def test_pagerank_solves_balance_equations(spark, either_size):
    dense = {(a, b): 1 + a * b for a, b in itertools.product(range(3), range(4))}
    weights = {
        "dense with a dead end": dense,
        "loop": {(5, 5): 2},
        "chain": {(1, 2): 1, (2, 3): 4},
    }
    rows = [
        (name, *edge, n) for name, edges in weights.items() for edge, n in edges.items()
    ]
    edges_df = table(spark, "graph source target weight", rows)
    ranks_df = graphs.pagerank(edges_df, "graph", tolerance=1e-7)
    actual = {(row.graph, row.node): row[2:] for row in ranks_df.collect()}
    expected = {
        (name, node): pytest.approx(metrics, abs=1e-6)
        for name, edges in weights.items()
        for node, metrics in brute_force.pagerank(edges).items()
    }
    assert actual == expected


def test_shortest_paths_minimize_cost_then_hop_count(spark, either_size):
    costs = {
        (1, 2): 1,
        (2, 3): 1,
        (1, 3): 2,
        (3, 4): 1,
        (1, 4): 9,
        (4, 1): 1,
        (7, 8): 2**60 + 1,
    }
    rows = [(*edge, cost) for edge, cost in costs.items()]
    paths_df = graphs.shortest_paths(table(spark, "source target cost", rows))
    assert {
        row[:2]: row[2:] for row in paths_df.collect()
    } == brute_force.shortest_paths(costs)


def test_find_tree_roots_handles_long_chains_two_cycles_and_self_loops(spark):
    chain = [(node, node + 1) for node in range(40)] + [(40, 39)]
    roots_df = graphs.find_tree_roots(
        table(spark, "source target", [*chain, (50, 50), (51, 50)])
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(41), 39) | {50: 50, 51: 50}


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(10_000, 0.01), (100, 0.5), (1, 1)]
)
def test_bloom_filter_keeps_all_keys_and_bounds_false_positives(
    spark, setting, words, most_strangers
):
    setting(FILTER_WORDS_SETTING, words)
    candidate_ids = values(
        bloom_prefilter(spark.range(20_000), spark.range(2000), ["id"]), "id"
    )
    assert candidate_ids[:2000] == list(range(2000))
    assert len(candidate_ids[2000:]) <= 18_000 * most_strangers
