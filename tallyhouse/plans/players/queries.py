"""Player reports built from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.datasets import (
    BATTING,
    COLLEGE_PLAYING,
    PEOPLE,
    SALARIES,
    SCHOOLS,
)
from tallyhouse.plans.efficiency.report import HITTING_COLUMNS
from tallyhouse.plans.players import (
    careers,
    factors,
    headcounts,
    identity,
    leaders,
    network,
    profiles,
    projections,
)
from tallyhouse.sources.workspace import new_folder


def season_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting rates and home runs per million of salary for each player and season."""
    return careers.season_value(
        BATTING.clean(spark, data_dir, *HITTING_COLUMNS),
        SALARIES.clean(spark, data_dir),
    )


def career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary row per batter."""
    return careers.summarize_careers(
        BATTING.clean(spark, data_dir, "teamid", "ab", "h", "hr"),
        SALARIES.clean(spark, data_dir),
        PEOPLE.clean(spark, data_dir, "namefirst", "namelast"),
    )


def efficiency_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hitting, salary and home runs per million of salary by age."""
    return careers.summarize_by_age(
        BATTING.clean(spark, data_dir, *HITTING_COLUMNS),
        SALARIES.clean(spark, data_dir),
        PEOPLE.clean(spark, data_dir, "birthyear"),
    )


def alumni_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the home runs and earnings of each school's alumni."""
    return careers.alumni_output(
        COLLEGE_PLAYING.clean(spark, data_dir),
        SCHOOLS.clean(spark, data_dir, "schoolname"),
        BATTING.clean(spark, data_dir, "hr"),
        SALARIES.clean(spark, data_dir),
        PEOPLE.clean(spark, data_dir, "playerid"),
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten batters by home runs, batting average and slugging."""
    return leaders.season_leaders(BATTING.clean(spark, data_dir, *HITTING_COLUMNS))


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season, per decade and overall from stored season sketches."""
    sketches = headcounts.store_season_sketches(
        BATTING.raw(spark, data_dir), new_folder(spark, "player-sketches")
    )
    return headcounts.estimate_distinct_players(sketches)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player ids that refer to the same person, based on shared external ids."""
    return identity.cluster_identities(PEOPLE.raw(spark, data_dir))


def fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate people with no shared external id by fuzzy matching on name, birth and physical attributes."""
    return identity.fuzzy_matches(PEOPLE.raw(spark, data_dir))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return network.teammate_components(BATTING.clean(spark, data_dir, "teamid"))


def teammate_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the top ten career home run hitters."""
    return network.teammate_degrees(BATTING.clean(spark, data_dir, "teamid", "hr"))


def team_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams as destinations in the graph of player moves."""
    return network.team_move_rank(BATTING.clean(spark, data_dir, "teamid"))


def home_run_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate player and team effects on home run rate."""
    return factors.fit_home_run_factors(
        BATTING.clean(spark, data_dir, "teamid", "ab", "hr")
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_hitting_profiles(
        BATTING.clean(spark, data_dir, "ab", *profiles.COUNT_COLUMNS)
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualified batter's five nearest neighbors by hitting profile."""
    return profiles.find_similar_players(_load_profiles(spark, data_dir))


def batter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualified batters into five archetypes by hitting profile."""
    return profiles.cluster_archetypes(_load_profiles(spark, data_dir))


def predicted_salaries(
    spark: SparkSession, data_dir: str, last_training_season: int = 2021
) -> DataFrame:
    """Compare holdout salaries with predictions from past batting to identify over- and underpaid players."""
    batting = BATTING.clean(spark, data_dir, *projections.COUNTS)
    return projections.predict_salaries(
        batting, SALARIES.clean(spark, data_dir), last_training_season
    )


def projected_home_runs(
    spark: SparkSession, data_dir: str, last_season: int = 2023
) -> DataFrame:
    """Project each batter's home runs for the season after ``last_season``."""
    batting = BATTING.clean(spark, data_dir, *projections.COUNTS)
    return projections.project_home_runs(
        batting, PEOPLE.clean(spark, data_dir, "birthyear"), last_season
    )
