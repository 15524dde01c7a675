"""Hitting profiles of qualified batters, used for similarity search and clustering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct, when

from tallyhouse.functions.numbers import integer_divide, ratio
from tallyhouse.operators.kmeans import k_means
from tallyhouse.operators.neighbors import find_nearest_neighbors
from tallyhouse.operators.ordered import scan_groups, range_partition
from tallyhouse.sources.workspace import checkpoint

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("h", "hr", "bb", "so", "sb")
PROFILE_COLUMNS = tuple(f"{name}_score" for name in COUNT_COLUMNS)


def build_hitting_profiles(batting: DataFrame, min_at_bats: int = 500) -> DataFrame:
    """Compute career per-at-bat rates and z-scores of ``COUNT_COLUMNS`` for batters with at least ``min_at_bats``.

    A rate with zero variance gets a z-score of 0.
    """
    rates = [
        ratio(f"coalesce(sum({name}), 0)", "sum(ab)").alias(name)
        for name in COUNT_COLUMNS
    ]
    careers = batting.groupBy("playerid").agg(F.sum("ab").alias("ab"), *rates)
    careers = checkpoint(careers.filter(col("ab") >= min_at_bats))
    stats = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in COUNT_COLUMNS
    ]
    z_scores = [
        (
            (col(name) - _round_statistic(mean)) / _round_statistic(stddev)
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(COUNT_COLUMNS, careers.agg(*stats).first())
    ]
    return careers.withColumns(dict(zip(PROFILE_COLUMNS, z_scores)))


def _round_statistic(statistic: float) -> float:
    """Round to 12 significant digits, since the trailing digits depend on task completion order."""
    return float(f"{statistic:.11e}")


def find_similar_players(profiles: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Return each batter's exact nearest neighbors by hitting profile."""
    return find_nearest_neighbors(profiles, "playerid", PROFILE_COLUMNS, num_neighbors)


def cluster_archetypes(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each batter to an archetype with k-means and log the cluster means.

    Clusters are initialized from equal-sized groups ordered by home run rate.
    """
    ranked = scan_groups(
        range_partition(profiles, [], ["hr", "playerid"]),
        [],
        running={"rank": lit(1)},
        overall={"players": lit(1)},
    )
    power_group = integer_divide(f"(rank - 1) * {num_clusters:d}", "players").cast(
        "int"
    )
    batters = checkpoint(
        ranked.select(*profiles.columns, power_group.alias("power_group"))
    )
    clustered = batters.withColumn(
        "archetype", k_means(batters, PROFILE_COLUMNS, "power_group", num_clusters)
    )

    for archetype, size, *means in sorted(
        clustered.groupBy("archetype")
        .agg(count("*"), *map(avg, COUNT_COLUMNS))
        .collect()
    ):
        profile = ", ".join(
            f"{name} {mean:.4f}" for name, mean in zip(COUNT_COLUMNS, means)
        )
        log.info(
            "Archetype %d has %d batters with, per at-bat, %s", archetype, size, profile
        )
    return clustered.select("playerid", "ab", "archetype")
