"""Tests for in-place table updates: merges, compaction, incremental refresh and version history."""

import random
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.plans.corrections import history, merge, team_table
from tallyhouse.plans.datasets import BATTING
from tallyhouse.plans.efficiency.report import payroll_totals
from tallyhouse.sources import partitions
from tallyhouse.sources.folders import ManagedFolder
from tallyhouse.sources.upserts import KeyedTable
from tests.support import (
    assert_same_rows,
    batting_line,
    feed_message,
    get_executed_plan,
    make_raw_df,
    collect_sorted,
    salary_line,
    settings,
)

BATTING_LINES = [
    batting_line(yearid=2019),
    batting_line(),
    batting_line(playerid="bo", teamid="BBB", stint=None),
]
FEED = [
    feed_message(2, playerid="bo", stint=None, hr=5),
    feed_message(1, playerid="bo", stint=None, hr=4),
    feed_message(3, yearid=2019, hr=-1),
    feed_message(4, yearid=2021),
    feed_message(5),
]
EXPECTED_MERGED = [
    ("ana", 2019, "AAA", 1),
    ("ana", 2020, "AAA", 1),
    ("ana", 2021, "AAA", 1),
    ("bo", 2020, "AAA", 5),
]


def read_stored_lines(table):
    return collect_sorted(table.read(), "playerid", "yearid", "teamid", "hr")


def get_partition_mtimes(table, season):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(table.path, f"yearid={season}").rglob("*.parquet")
    }


@pytest.fixture
def table(spark, tmp_path):
    BATTING.write_curated(make_raw_df(spark, "batting", BATTING_LINES), str(tmp_path))
    return merge.get_batting_table(spark, str(tmp_path))


@pytest.fixture
def feed(spark):
    return make_raw_df(spark, "batting_feed", FEED)


def test_merge_is_idempotent_and_skips_unaffected_partitions(table, feed):
    mtimes_before = get_partition_mtimes(table, 2019)
    outcomes_df = merge.merge_feed(table, feed)
    assert collect_sorted(outcomes_df, "feed_id", "outcome") == [
        (2, "updated"),
        (4, "inserted"),
        (5, "unchanged"),
    ]
    assert set(collect_sorted(merge.merge_feed(table, feed), "outcome")) == {
        ("unchanged",)
    }
    assert (
        read_stored_lines(table) == EXPECTED_MERGED
        and get_partition_mtimes(table, 2019) == mtimes_before
    )


def test_merge_populates_empty_table(spark, feed, tmp_path):
    BATTING.write_curated(make_raw_df(spark, "batting", []), str(tmp_path))
    table = merge.get_batting_table(spark, str(tmp_path))
    merge.merge_feed(table, feed)
    assert (
        read_stored_lines(table) == EXPECTED_MERGED[1:]
        and spark.read.parquet(table.path).count() == 3
    )


def test_single_row_update_writes_one_row_without_rewriting_partition(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        rows = [batting_line(playerid=f"p{index}") for index in range(100)]
        BATTING.write_curated(make_raw_df(spark, "batting", rows), str(tmp_path))
    table = merge.get_batting_table(spark, str(tmp_path))
    mtimes_before = get_partition_mtimes(table, 2020)
    merge.merge_feed(
        table,
        make_raw_df(spark, "batting_feed", [feed_message(1, playerid="p7", hr=9)]),
    )
    mtimes_after = get_partition_mtimes(table, 2020)
    assert len(mtimes_before) == 10 and mtimes_before.items() <= mtimes_after.items()
    assert [
        pq.read_metadata(file).num_rows
        for file in mtimes_after.keys() - mtimes_before.keys()
    ] == [1]
    assert table.read().count() == 100 and collect_sorted(
        table.read().filter("hr = 9"), "playerid"
    ) == [("p7",)]
    assert "SortMergeJoin" not in get_executed_plan(table.read())


def test_upserts_apply_in_order_and_compaction_produces_plain_parquet(spark, tmp_path):
    schema = StructType.fromDDL("id string, value int, year int")
    table = KeyedTable(
        spark, f"{tmp_path}/a table", schema, ["id", "year"], "year", compact_after=4
    )
    rng, expected = random.Random(0), {}
    for _ in range(9):
        changes = {
            (rng.choice(["a", "b", None]), rng.randint(1, 2)): rng.randint(-3, 6)
            for _ in range(3)
        }
        rows = [(row_id, value, year) for (row_id, year), value in changes.items()]
        table.upsert(
            create_literal_table(spark, rows, schema), delete_if=col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert_same_rows(
            table.read().collect(),
            [(row_id, value, year) for (row_id, year), value in expected.items()],
        )
        assert len(list(Path(table.path).glob("year=1/_changes/*"))) < 4

    table.upsert(table.read([1]), delete_if=lit(True))
    remaining_rows = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(spark.read.parquet(table.path)) == remaining_rows and {
        row[2] for row in remaining_rows
    } == {2}
    assert not list(Path(table.path).glob("*/_changes")) and not list(
        Path(table.path).glob("_*/*")
    )


def test_retry_completes_merge_interrupted_between_partitions(table, feed, monkeypatch):
    def fail_after_first_partition(*args, original_hand_over=ManagedFolder.hand_over):
        original_hand_over(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(ManagedFolder, "hand_over", fail_after_first_partition)
        merge.merge_feed(table, feed)
    merge.merge_feed(table, feed)
    assert read_stored_lines(table) == EXPECTED_MERGED and not list(
        Path(table.path).glob("_staged/*")
    )


def test_merge_interrupted_during_partition_swap_loses_no_data(
    table, feed, monkeypatch
):
    table = replace(table, compact_after=1)

    def fail_after_deleting_partition(*_):
        shutil.rmtree(f"{table.path}/yearid=2020")
        raise RuntimeError("stopped")

    player_feed_df = feed.filter("playerid = 'bo'")
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(partitions, "replace_partitions", fail_after_deleting_partition)
        merge.merge_feed(table, player_feed_df)
    merge.merge_feed(table, player_feed_df)
    assert read_stored_lines(table) == [
        row for row in EXPECTED_MERGED if row[1] != 2021
    ]

    merge.merge_feed(table, player_feed_df.filter("hr = 4"))
    table.recover()
    assert read_stored_lines(table)[-1] == ("bo", 2020, "AAA", 4)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, table, feed, tmp_path
):
    payroll_df = payroll_totals(
        make_raw_df(spark, "salaries", [salary_line(salary=4_000_000)])
    )
    teams = team_table.get_team_table(spark, f"{tmp_path}/teams")
    team_table.rebuild(teams, table.read(), payroll_df)
    mtimes_before = get_partition_mtimes(teams, 2019)
    merge.merge_feed(table, feed)
    affected_teams = [(2020, "AAA", True), (2020, "BBB", True), (2021, "AAA", True)]
    assert [
        collect_sorted(team_table.refresh(teams, table, payroll_df)) for _ in range(2)
    ] == [affected_teams, []]
    assert collect_sorted(teams.read()) == collect_sorted(
        team_table.build_team_rows(table.read(), payroll_df), *teams.schema.names
    )
    assert collect_sorted(teams.read([2020]), "teamid", "hr_per_million") == [
        ("AAA", 1.5)
    ]
    assert get_partition_mtimes(teams, 2019) == mtimes_before


def test_refresh_tracks_team_changes_across_multiple_merges(spark, table, tmp_path):
    payroll_df = payroll_totals(make_raw_df(spark, "salaries", []))
    teams = team_table.get_team_table(spark, f"{tmp_path}/teams")
    team_table.rebuild(teams, table.read(), payroll_df)
    for team_changes in (["BBB"], ["CCC", "DDD"], ["AAA"]):
        for team_id in team_changes:
            merge.merge_feed(
                table,
                make_raw_df(spark, "batting_feed", [feed_message(1, teamid=team_id)]),
            )
        team_table.refresh(teams, table, payroll_df)
        assert collect_sorted(teams.read()) == collect_sorted(
            team_table.build_team_rows(table.read(), payroll_df), *teams.schema.names
        )
    assert collect_sorted(teams.read([2020]), "teamid", "ab") == [
        ("AAA", 10),
        ("BBB", 10),
    ]


def test_history_supports_point_in_time_queries(feed, tmp_path):
    history.write_history(feed, str(tmp_path))
    versions_df = history.write_history(feed, str(tmp_path))
    assert collect_sorted(
        history.lines_as_of(versions_df, datetime(2025, 4, 1, 1, 59)), "playerid", "hr"
    ) == [("bo", 4)]
    assert collect_sorted(
        history.lines_as_of(versions_df, datetime(2025, 4, 1, 2)), "playerid", "hr"
    ) == [("bo", 5)]
