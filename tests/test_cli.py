"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.plans.datasets import BATTING, SALARIES
from tests.landing import LEDGER_CSV, write_landing
from tests.support import feed_message, make_raw_df, collect_sorted, salary_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_ingest_returns_nonzero_exit_code_on_schema_drift(tmp_path):
    landing_dir = write_landing(tmp_path, Batting="playerID\n")
    assert (
        cli.main(
            [
                "ingest",
                "--landing",
                landing_dir,
                "--curated",
                f"{tmp_path}/out",
                "--retries",
                "0",
            ]
        )
        == 1
    )


def test_efficiency_respects_row_limit(tmp_path, capsys):
    assert (
        cli.main(["efficiency", "--landing", write_landing(tmp_path), "--rows", "1"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "AAA" in stdout and "BBB" not in stdout


def test_costs_writes_figures_alongside_appendices(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    assert (
        cli.main(
            [
                "costs",
                "--ledger",
                f"{tmp_path}/ledger.csv",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/figures").count() == 26
    assert spark.read.parquet(f"{tmp_path}/out/summary").first().records == 4


def test_report_applies_options_and_rejects_unknown_ones(spark, odd_dir, tmp_path):
    command = [
        "report",
        "storage.retention_tiers",
        "--data",
        odd_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main([*command, "--set", "as_of=2030-01-01"]) == 0
    assert {row.tier for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        "EXPIRED"
    }
    with pytest.raises(SystemExit, match="no option 'when'"):
        cli.main([*command, "--set", "when=2030-01-01"])


def test_streams_salary_files_from_landing_directory(spark, tmp_path):
    inbox_dir = write_landing(tmp_path / "drop")
    assert (
        cli.main(
            [
                "stream",
                "salary-files",
                "--inbox",
                inbox_dir,
                "--lake",
                f"{tmp_path}/lake",
                "--until-drained",
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/lake/salary-files")
    assert collect_sorted(result_df, "playerid", "salary") == [
        (" cy ", 5_000_000_000),
        ("ana", 4_000_000),
    ]


def test_merges_and_streams_feed_using_curated_tables(spark, tmp_path):
    curated_dir = f"{tmp_path}/curated"
    feed_dir = f"{tmp_path}/feed"
    SALARIES.write_curated(
        make_raw_df(spark, "salaries", [salary_line(salary=500_000)]), curated_dir
    )
    make_raw_df(spark, "batting_feed", [feed_message(1)]).write.parquet(feed_dir)
    assert cli.main(["merge", "--feed", feed_dir, "--curated", curated_dir]) == 0
    assert collect_sorted(
        BATTING.read_curated(spark, curated_dir), "playerid", "hr"
    ) == [("ana", 1)]
    path_args = [
        "--inbox",
        feed_dir,
        "--lake",
        f"{tmp_path}/lake",
        "--curated",
        curated_dir,
    ]
    assert cli.main(["stream", "team-efficiency", *path_args, "--until-drained"]) == 0
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/lake/team-efficiency"),
        "teamid",
        "hr_per_million",
    ) == [("AAA", 2.0)]


def test_catalog_tables_and_team_table_reflect_merged_changes(spark, tmp_path, capsys):
    curated_args = ["--curated", f"{tmp_path}/curated"]
    feed_dir = f"{tmp_path}/feed"
    teams_dir = f"{tmp_path}/teams"
    assert (
        cli.main(
            [
                "ingest",
                "--landing",
                write_landing(tmp_path),
                *curated_args,
                "--schema",
                "lake",
            ]
        )
        == 0
    )
    assert cli.main(["refresh", *curated_args, "--teams", teams_dir]) == 0
    messages = [
        feed_message(1, yearid=2019, teamid="BBB"),
        feed_message(2, yearid=2022, teamid="CCC"),
    ]
    make_raw_df(spark, "batting_feed", messages).write.parquet(feed_dir)
    assert (
        cli.main(["merge", "--feed", feed_dir, *curated_args, "--schema", "lake"]) == 0
    )
    assert cli.main(["refresh", *curated_args, "--teams", teams_dir, "--compact"]) == 0

    expected = [(2019, "BBB"), (2020, "AAA"), (2022, "CCC")]
    assert (
        collect_sorted(spark.sql("SELECT DISTINCT yearid, teamid FROM lake.batting"))
        == expected
    )
    assert collect_sorted(spark.read.parquet(teams_dir), "yearid", "teamid") == expected
    assert (
        cli.main(["efficiency", "--schema", "spark_catalog.lake"]) == 0
        and "CCC" in capsys.readouterr().out
    )


def test_every_report_is_listed_with_a_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.all_reports()) and all(
        line.endswith(".") for line in lines
    )
