"""Graph analysis of validated batting data: players linked by shared rosters, and teams linked by player moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, nullif, when

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rows import explode_records
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.distances import find_nearest_sources
from tallyhouse.operators.ordered import scan_groups, range_partition
from tallyhouse.operators.pagerank import page_rank
from tallyhouse.plans.efficiency.report import TEAM_SEASON
from tallyhouse.sources.workspace import checkpoint


def teammate_components(batting: DataFrame) -> DataFrame:
    """Assign each player to a connected component of the teammate graph, within which statistics are comparable."""
    return connected_components(batting, "playerid", TEAM_SEASON)


def teammate_degrees(batting: DataFrame, num_leaders: int = 10) -> DataFrame:
    """Compute each player's degrees of separation from the nearest career home run leader, or null if unreachable."""
    stints = checkpoint(batting.select("playerid", *TEAM_SEASON, "hr"))
    careers = stints.groupBy("playerid").agg(F.sum("hr").alias("hr"))
    leader_ids = [
        row.playerid
        for row in careers.orderBy(desc("hr"), "playerid").take(num_leaders)
    ]
    distances = find_nearest_sources(
        stints.drop("hr"), "playerid", TEAM_SEASON, leader_ids
    )
    return careers.select("playerid").join(
        distances.toDF("playerid", "degrees", "nearest_leader"), "playerid", "left"
    )


def team_move_rank(batting: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each team's inbound and outbound player moves and its PageRank, using move counts as edge weights."""
    career_order = [col("yearid"), col("stint").isNull(), col("stint")]
    stints = batting.selectExpr("playerid", "yearid", "stint", "teamid AS target")
    partitioned = range_partition(stints, ["playerid"], career_order)
    stints = scan_groups(partitioned, ["playerid"], previous={"earlier": col("target")})
    # Rows without a team change get a null source, so teams with no moves still appear as nodes.
    edges = stints.groupBy(nullif("earlier", "target").alias("source"), "target").agg(
        count("*").alias("weight")
    )
    edges = checkpoint(edges)

    moves = when(col("source").isNotNull(), col("weight")).alias("moves")
    endpoints = explode_records(
        {"node": col(side), "inward": side == "target"} for side in ("source", "target")
    )
    move_counts = [
        total("moves", col("inward")).alias("moves_in"),
        total("moves", ~col("inward")).alias("moves_out"),
    ]
    teams = checkpoint(
        edges.select(endpoints, moves)
        .dropna(subset=["node"])
        .groupBy("node")
        .agg(*move_counts)
    )
    scores = page_rank(teams.select("node"), edges.dropna(subset=["source"]), damping)
    return teams.join(scores, "node").withColumnRenamed("node", "teamid")
