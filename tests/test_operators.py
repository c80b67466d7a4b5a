"""Compare the reusable operators with brute-force implementations on heavily skewed inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daylake.operators.graphs import find_component_roots, page_rank
from daylake.operators.joins import detect_skewed_keys, join_lookup
from daylake.operators.ordered import with_lag, with_preceding_sum
from daylake.operators.pairs import find_overlapping_sets, find_frequent_pairs
from tests.builders import get_final_plan, make_df, settings
from tests.compare import assert_same_rows


@pytest.fixture
def sequences(spark):
    rng = random.Random(0)
    positions = {
        "heavy": rng.sample(range(1_000), 300),
        "one": [5],
        "sparse": [1, 50, 51, 990],
    }
    values = [None, 1, 2, 3]
    rows = [
        (key, n, n // 10, rng.choice(values))
        for key in positions
        for n in positions[key]
    ]
    return make_df(spark, "key position block value", rows)


@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_with_lag_matches_window_lag(sequences, direction):
    expected_lag = F.lag("value").over(
        Window.partitionBy("key").orderBy(direction("position"))
    )
    actual = with_lag(sequences, "key", [direction("position")], "value", "previous")
    assert_same_rows(actual, sequences.withColumn("previous", expected_lag))


def test_with_preceding_sum_matches_window_sum(sequences):
    window = Window.partitionBy("key").orderBy("position")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = sequences.withColumn(
        "before", F.zeroifnull(F.sum("value").over(preceding))
    )
    actual = with_preceding_sum(
        sequences, "key", ["position"], F.col("value"), "before"
    )
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_key_with_aggregated_lookup(spark, how):
    ids = spark.range(0, 30_000, 1, 8)
    df = ids.selectExpr("if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS text")
    lookup = df.groupBy("key").count().filter("key % 3 = 0")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined = join_lookup(df, lookup, ["key"], how)
        baseline = df.join(lookup, "key", how)
        assert "skew=true" in get_final_plan(joined)
        assert "skew=true" not in get_final_plan(baseline)
        assert_same_rows(joined, baseline)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("heavy_key", ["0", "1", "NULL"])
def test_salting_distributes_skewed_key_without_aqe(spark, how, heavy_key):
    df = spark.range(0, 240_000, 1, 8).selectExpr(
        f"if(id % 2 = 0, {heavy_key}, id % 999) AS key"
    )
    lookup = spark.range(1, 900).selectExpr("id AS key", "-id AS value")
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, no_aqe_conf):
        joined = join_lookup(df, lookup, ["key"], how, detect_skewed_keys(df, ["key"]))
        baseline = df.join(lookup, "key", how)
        partition_counts = dict(
            joined.groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(partition_counts.values()) < 80_000
        assert_same_rows(
            *(result.groupBy(*result.columns).count() for result in (joined, baseline))
        )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        detect_skewed_keys(spark.range(500_000).selectExpr("id % 50 AS key"), ["key"])
        is None
    )


@pytest.mark.parametrize(
    "shape", ["ordered chain", "shuffled chain", "random", "high star"]
)
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(1)
    nodes = list(range(-20, 280))
    shuffled = rng.sample(nodes, len(nodes))
    edges = {
        "ordered chain": list(zip(nodes, nodes[1:])),
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "random": [rng.sample(nodes, 2) for _ in range(160)] * 2,
        "high star": [(1_000, node) for node in nodes],
    }[shape]
    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    edges_df = make_df(spark, "high low", [(max(edge), min(edge)) for edge in edges])
    assert_same_rows(find_component_roots(edges_df), expected)


@pytest.mark.parametrize("shape", ["hub", "trap", "chain"])
def test_page_rank_matches_exact_solution_within_tolerance(spark, shape):
    rng, n_nodes = random.Random(2), 60
    edges = [
        (rng.randrange(50), rng.choice([0, rng.randrange(55)])) for _ in range(400)
    ]
    weights = {
        "hub": Counter(edges),
        "trap": {**{(n, 0): 1 for n in range(1, 50)}, (0, 1): 1},
        "chain": {(n, n + 1): 1 for n in range(n_nodes - 1)},
    }[shape]
    adjacency = np.zeros((n_nodes, n_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(n_nodes) - damped_transitions.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    edges_df = make_df(
        spark, "source target weight", [(*edge, weights[edge]) for edge in weights]
    )
    scores = dict(page_rank(spark.range(n_nodes).toDF("node"), edges_df).collect())
    assert [scores[node] for node in range(n_nodes)] == pytest.approx(exact, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("tile_items", [3, 256])
def test_frequent_pairs_match_brute_force(spark, tile_items):
    rng = random.Random(3)
    sizes = [40, 40, 25, *(rng.randrange(1, 6) for _ in range(80))]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    rows = [
        (f"basket {n}", item) for n, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        find_frequent_pairs(make_df(spark, "basket item", rows), tile_items), expected
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("'giant' AS basket", "id AS item")
    small_df = make_df(
        spark, "basket item", [("a", 1), ("a", 2), ("a", -1), ("b", 2), ("b", 9)]
    )
    assert_same_rows(
        find_frequent_pairs(large_df.union(small_df)),
        [(1, 2, 2, 3, 2), (2, 9, 3, 2, 2)],
    )


@pytest.mark.parametrize("min_share", [0.25, 0.5, 1.0])
def test_overlapping_sets_match_brute_force(spark, min_share):
    rng = random.Random(4)
    weights = range(40, 0, -1)
    sets = [
        {0, *rng.choices(range(40), weights, k=rng.randrange(12))} for _ in range(50)
    ]
    named_sets = {
        f"set {n}": members
        for n, members in enumerate([*sets, *sets[:5], {77}, {88, 89}])
    }
    by_size = sorted(named_sets, key=lambda name: (len(named_sets[name]), name))
    expected = [
        (left, len(named_sets[left]), right, len(named_sets[right]), overlap)
        for left, right in combinations(by_size, 2)
        if (overlap := len(named_sets[left] & named_sets[right]))
        >= min_share * len(named_sets[left])
    ]
    members = [
        (name, str(element)) for name in named_sets for element in named_sets[name]
    ] * 2
    assert_same_rows(
        find_overlapping_sets(make_df(spark, "name element", members), min_share),
        expected,
    )


def test_element_shared_by_all_sets_produces_no_pairs(spark):
    members = spark.range(150_000).selectExpr(
        "string(id DIV 3) AS name",
        "if(id % 3 = 0, 'everywhere', string(id)) AS element",
    )
    assert find_overlapping_sets(members).isEmpty()


def test_keys_filling_half_a_partition_are_detected_as_skewed(spark, monkeypatch):
    monkeypatch.setattr("daylake.operators.joins.HEAVY_ROWS", 10)
    monkeypatch.setattr("daylake.operators.joins._SAMPLE_SHARE", 1.0)
    df = spark.range(20_000).selectExpr("if(id < 15000, id % 150, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": 100}):
        assert df.filter(detect_skewed_keys(df, ["key"])).count() == 15_000
