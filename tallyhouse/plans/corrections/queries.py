"""Apply the feed from a raw data directory to tables in the shared workspace and return the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.corrections import history, merge, team_table
from tallyhouse.plans.datasets import BATTING, SALARIES
from tallyhouse.plans.efficiency.report import TEAM_SEASON, payroll_totals
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.sources.workspace import new_folder, materialize_table


def _curated_batting(spark: SparkSession, data_dir: str) -> KeyedTable:
    curated_dir = new_folder(spark, "curated")
    BATTING.write_curated(BATTING.clean(spark, data_dir), curated_dir)
    return merge.get_batting_table(spark, curated_dir)


def merged_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the curated batting table and return every line with its merge outcome."""
    table = _curated_batting(spark, data_dir)
    outcomes = merge.merge_feed(table, read_raw(spark, data_dir, "batting_feed"))
    return merge.with_merge_outcomes(table, outcomes)


def batting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each batting line in the feed, with its validity period."""
    return history.write_history(
        read_raw(spark, data_dir, "batting_feed"), new_folder(spark, "batting-history")
    )


def teams_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Return point-in-time team totals, computed from the feed messages issued up to ``as_of``."""
    lines = history.feed_as_of(read_raw(spark, data_dir, "batting_feed"), as_of)
    return team_table.build_team_rows(
        lines, payroll_totals(SALARIES.clean(spark, data_dir))
    )


def refreshed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team table after applying the feed's corrections, flagging the team-seasons that changed."""
    batting = _curated_batting(spark, data_dir)
    payroll = materialize_table(
        payroll_totals(SALARIES.clean(spark, data_dir)), "payroll"
    )
    table = team_table.get_team_table(spark, new_folder(spark, "teams"))
    team_table.rebuild(table, batting.read(), payroll)
    merge.merge_feed(batting, read_raw(spark, data_dir, "batting_feed"))
    affected_keys = team_table.refresh(table, batting, payroll)
    return (
        table.read()
        .join(affected_keys, list(TEAM_SEASON), "left")
        .fillna({"changed": False})
    )
