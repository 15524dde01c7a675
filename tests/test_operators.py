"""Tests comparing distributed operators with brute-force results on the code paths for large and skewed data."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.distances import find_nearest_sources
from tallyhouse.operators.heavy_hitters import find_heavy_hitters
from tallyhouse.operators.joins import KeySalter, repeated_join, salted_join
from tallyhouse.operators.kmeans import k_means
from tallyhouse.operators.neighbors import find_nearest_neighbors
from tallyhouse.operators.ordered import SLICE, scan_groups, range_partition
from tallyhouse.operators.pagerank import page_rank
from tallyhouse.operators.regression import fit_least_absolute, fit_least_squares
from tests import brute_force
from tests.support import get_executed_plan, collect_sorted


def max_partition_size(df):
    return max(Counter(collect_sorted(df.select(spark_partition_id()))).values())


def test_range_partitioned_scan_matches_window_functions_and_splits_hot_key(
    spark, cluster_like
):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    rows = [
        (rng.choice(keys), i, rng.randrange(-5, 9), rng.choice([None, "x", "y"]))
        for i in range(800)
    ]
    df = create_literal_table(
        spark, rows, "key string, at int, amount int, note string"
    )
    partitioned_df = range_partition(df, ["key"], ["at"])
    assert max(Counter(collect_sorted(partitioned_df, "key", SLICE)).values()) < 150

    amount = col("amount")
    note = col("note")
    window = Window.partitionBy("key").orderBy("at")
    for predicate in ("true", "at < 20 OR at > 770"):
        scan_kwargs = {
            "running": {"a": amount},
            "overall": {"b": amount},
            "previous": {"c": note},
            "following": {"d": note},
        }
        actual_df = scan_groups(
            partitioned_df.filter(predicate), ["key"], **scan_kwargs
        )
        sums = [
            F.sum(amount).over(window),
            F.sum(amount).over(Window.partitionBy("key")),
        ]
        expected_df = df.filter(predicate).select(
            "at", *sums, lag(note).over(window), lead(note).over(window)
        )
        assert collect_sorted(actual_df, "at", *"abcd") == collect_sorted(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, cluster_like, how):
    keys = ["hot"] * 400 + [None] * 50 + [str(number) for number in range(50)]
    fact_df = create_literal_table(spark, list(enumerate(keys)), "id int, key string")
    lookup_df = create_literal_table(
        spark, [("hot", 1), ("7", 2), ("unused", 3), (None, 4)], "key string, value int"
    )
    joined_df = salted_join(fact_df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(lookup_df, "key", how)
    )
    assert max_partition_size(joined_df) < 150


def test_all_hot_keys_are_salted_with_more_keys_than_slots_and_mixed_key_types(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.joins.KEY_SLOTS", 4)
    fact_df = spark.range(600).selectExpr("int(id % 30) AS key", "id")
    lookup_df = spark.range(-5, 25).toDF("key")
    salter = KeySalter.measure(fact_df, ["key"])
    assert salter.hot_slots.count() <= 4
    assert (
        min(
            Counter(
                key
                for key, _ in set(
                    collect_sorted(salter.spread(fact_df), "key", "_salt")
                )
            ).values()
        )
        > 5
    )
    assert collect_sorted(salted_join(fact_df, lookup_df, ["key"])) == collect_sorted(
        fact_df.join(lookup_df, "key")
    )


def test_repeated_join_shuffles_only_lookup_table(spark, cluster_like):
    fact_df = spark.range(100).selectExpr("id % 20 AS key", "id")
    lookup_df = spark.range(10).toDF("key")
    with repeated_join(fact_df, ["key"]) as join:
        joined_df = join(lookup_df)
        assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 50


def test_connected_components_handles_long_chains_and_large_groups(spark, cluster_like):
    node_ids = random.Random(2).sample(range(10_000), 300)
    memberships = [
        (f"c{node_id}", i + offset)
        for i, node_id in enumerate(node_ids)
        for offset in (0, 1)
    ]
    memberships += [(f"h{number}", -1) for number in range(100)] + [
        ("alone", None),
        ("apart", None),
        ("solo", -2),
    ] * 2
    components_df = connected_components(
        create_literal_table(spark, memberships, "id string, team int"), "id", ["team"]
    )
    assert collect_sorted(components_df) == brute_force.components(memberships)


def test_nearest_sources_use_shortest_paths_and_break_ties_by_lowest_id(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.distances.LEVELS_PER_UNION", 3)
    memberships = [(f"c{i}", i + offset) for i in range(9) for offset in (0, 1)]
    memberships += [(f"h{number}", 4) for number in range(40)] + [("unreached", 99)]
    distances_df = find_nearest_sources(
        create_literal_table(spark, memberships, "id string, team int"),
        "id",
        ["team"],
        ["c8", "c0"],
    )
    assert collect_sorted(distances_df) == brute_force.distances(
        memberships, ["c8", "c0"]
    )


def test_page_rank_converges_on_cycles_sinks_and_a_hub(spark, cluster_like):
    edges = {(node, (node + 1) % 6): 1 for node in range(6)} | {
        (6, 0): 2,
        (6, 7): 1,
        (9, 10): 1,
        (10, 9): 5,
    }
    edges |= {(11, node): 1 + node % 3 for node in range(40) if node not in (8, 11)}
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = create_literal_table(
        spark, rows, "source long, target long, weight long"
    )
    scores = dict(page_rank(spark.range(40).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(brute_force.page_rank(range(40), edges), abs=1e-9)


@pytest.mark.parametrize(("size", "cell_size"), [(1, 8), (3, 8), (600, 16)])
def test_nearest_neighbors_are_exact_with_ties_duplicates_and_outliers(
    spark, size, cell_size
):
    rng = random.Random(3)
    samplers = [
        lambda: (0.5, 0.5, 0.0),
        lambda: (rng.gauss(0, 1), rng.gauss(0, 1), 0.0),
        lambda: (float(rng.randrange(3)), rng.random() ** -3 // 1, 0.0),
    ]
    points = {f"p{number}": samplers[number % 3]() for number in range(size)}
    rows = [(name, *point) for name, point in points.items()]
    df = create_literal_table(spark, rows, "id string, x double, y double, z double")
    brute_force.assert_nearest_neighbors(
        collect_sorted(find_nearest_neighbors(df, "id", "xyz", 5, cell_size)), points, 5
    )


@pytest.mark.parametrize(
    ("values", "labels"),
    [([0.0] * 20 + [1.0, 2.0, 3.0], 4), ([0.1] * 10 + [0.7] * 2, 2)],
)
def test_k_means_assigns_one_cluster_per_distinct_point(spark, values, labels):
    rows = [(value, 4 * i // len(values)) for i, value in enumerate(values)]
    df = create_literal_table(spark, rows, "x double, start int")
    assignments = set(collect_sorted(df.select("x", k_means(df, ["x"], "start", 4))))
    assert sorted(label for _, label in assignments) == list(range(labels))


def test_least_absolute_fit_is_robust_to_outlier_unlike_least_squares(spark):
    df = spark.range(100).selectExpr("id AS x", "if(id = 90, 100000, 5 + 2 * id) AS y")
    predictions = [
        fit(df, [col("x")], col("y")) for fit in (fit_least_absolute, fit_least_squares)
    ]
    lad_prediction, ols_prediction = df.filter("x = 50").select(*predictions).first()
    assert lad_prediction == pytest.approx(105, abs=0.5) and ols_prediction > 1000


def test_heavy_hitters_stay_within_error_bound_with_few_counters(spark):
    rng = random.Random(4)
    items = [None] * 300 + ["big"] * 600 + [str(number) for number in range(2000)]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(items), rng.expovariate(1))
        for _ in range(30_000)
    ]
    exact_weights = defaultdict(Counter)
    for month, item, weight in rows:
        exact_weights[month][item] += weight
    df = create_literal_table(
        spark, rows, "month int, item string, weight double"
    ).repartition(2)
    estimates_df = find_heavy_hitters(
        df, ["month"], ["item"], "weight", 20, buffer_rows=1
    )
    estimates = {row[:2]: row[2] for row in estimates_df.collect()}
    assert len(estimates) <= 2 * 3 * 20
    for month, weights in exact_weights.items():
        max_error = math.fsum(weights.values()) / 21
        assert all(
            -1e-9 <= weight - estimates.get((month, item), 0) <= max_error
            for item, weight in weights.items()
        )
