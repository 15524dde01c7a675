"""Tests for publishing, loading, merging and compacting tables, including CLI runs, reruns and failure recovery."""

import shutil
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tallyhouse import cli
from tallyhouse.operators.rules import ValidationRules, SchemaDriftError
from tallyhouse.plans import datasets
from tallyhouse.plans.deliveries.evolution import table_path
from tallyhouse.plans.efficiency.jobs import efficiency_from_catalog
from tallyhouse.plans.ingestion import catalog, daily
from tallyhouse.sources import partitions
from tallyhouse.sources.upserts import KeyedTable
from tests.landing import LANDING_FILES, LEDGER_CSV, write_landing
from tests.support import collect_sorted


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_republish_replaces_tables_and_partitions_and_view_matches_report(
    spark, tmp_path
):
    zone_args = ["--raw", f"{tmp_path}/raw", "--curated", f"{tmp_path}/curated"]
    for batting_csv in (
        LANDING_FILES["Batting"],
        LANDING_FILES["Batting"].replace("2019", "2018"),
    ):
        assert (
            cli.main(
                [
                    "publish",
                    "--landing",
                    write_landing(tmp_path, Batting=batting_csv),
                    *zone_args,
                ]
            )
            == 0
        )
    assert collect_sorted(spark.sql("SHOW PARTITIONS curated.batting")) == [
        ("yearid=2018",),
        ("yearid=2020",),
    ]
    assert (
        spark.table("raw.batting").count(),
        spark.table("curated.batting").count(),
    ) == (6, 3)
    view = spark.newSession().table("curated.team_efficiency")
    report = efficiency_from_catalog(spark, "curated.batting", "curated.salaries")
    assert view.dtypes == report.dtypes and view.collect() == report.collect()


def test_publish_parses_seasonal_files_once_and_curates_from_raw_zone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        datasets, "read_csv", read_csv_spy := Mock(wraps=datasets.read_csv)
    )
    monkeypatch.setattr(daily, "curate", curate_spy := Mock(wraps=daily.curate))
    zones = [
        catalog.Zone(f"{tmp_path}/{zone}", f"{zone}_once")
        for zone in ("raw", "curated")
    ]
    catalog.publish_lake(spark, write_landing(tmp_path), *zones)
    parsed_files = [
        call.args[1].rpartition("/")[2] for call in read_csv_spy.call_args_list
    ]
    curated_from_raw = {
        call.args[1].name
        for call in curate_spy.call_args_list
        if "/raw/" in call.args[0].inputFiles()[0]
    }
    assert curated_from_raw == {"Batting", "Salaries", "CollegePlaying"}
    assert all(parsed_files.count(f"{name}.csv") == 1 for name in curated_from_raw)


# Synthetic data: duplicate and null keys, unparseable numbers, and records with too few or too many fields.
EDGE_CASE_LINES = "ana,2020,A,,7\nana,2020,A,L,9\nana,2020,A,L,9\n,2020,A,L,1\n,,,,\nbo,soon,A,L,1.5\ncy\ndi,2020,A,L,1,x\n"


@pytest.mark.parametrize(
    "dataset, text",
    [
        (datasets.SALARIES, "playerID,yearID,teamID,lgID,salary\n" + EDGE_CASE_LINES),
        (datasets.SALARIES, "playerID,yearID,teamID,lgID,salary,note.text\n"),
        (
            datasets.Dataset(ValidationRules("Awards")),
            "award,yearID\nmvp,2020\nmvp,19\n",
        ),
    ],
    ids=["odd", "empty", "undeclared"],
)
def test_writing_raw_zone_does_not_change_curated_table_or_audit(
    spark, tmp_path, dataset, text
):
    landing_dir = write_landing(tmp_path, **{dataset.name: text})
    direct_dir = f"{tmp_path}/a"
    via_raw_dir = f"{tmp_path}/b"
    audit = daily.ingest_table(
        spark, dataset, landing_dir, via_raw_dir, raw=f"{tmp_path}/raw"
    )
    assert audit == daily.ingest_table(spark, dataset, landing_dir, direct_dir)
    assert collect_sorted(dataset.read_curated(spark, via_raw_dir)) == collect_sorted(
        dataset.read_curated(spark, direct_dir)
    )
    raw_df = spark.read.parquet(f"{tmp_path}/raw/{dataset.name}")
    landing_df = dataset.read_landing(spark, landing_dir)
    assert raw_df.dtypes == landing_df.dtypes and collect_sorted(
        raw_df
    ) == collect_sorted(landing_df)


def test_table_with_missing_columns_is_not_written_to_either_zone(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path / "landing", Salaries="playerID,yearID\nana,2020\n"
    )
    with pytest.raises(SchemaDriftError, match="Salaries has 2 columns but needs 5"):
        daily.ingest_table(
            spark,
            datasets.SALARIES,
            landing_dir,
            f"{tmp_path}/curated",
            raw=f"{tmp_path}/raw",
        )
    assert [child.name for child in tmp_path.iterdir()] == ["landing"]


def test_load_adds_columns_widens_types_and_rescues_invalid_data(
    spark, tmp_path, caplog
):
    csv_by_month = {
        "april": "ID,Weight\nana,180\nbo,heavy\n",
        "may": "weight,id,ID,É,é,born\n12.5,cy,x,1,2,2001-02-03\n7,di\n",
    }
    for month, text in csv_by_month.items():
        (tmp_path / "drop" / month).mkdir(parents=True)
        (tmp_path / "drop" / month / "People.csv").write_text(text)
    for _ in range(2):
        assert (
            cli.main(
                ["load", "--inbox", f"{tmp_path}/drop", "--output", f"{tmp_path}/out"]
            )
            == 0
        )

    people_df = spark.read.parquet(table_path(f"{tmp_path}/out", "People"))
    assert people_df.columns == ["id", "weight", "É", "é_", "born"]
    assert collect_sorted(people_df, "id", "weight", "born") == [
        ("ana", 180.0, None),
        ("bo", None, None),
        ("cy", 12.5, date(2001, 2, 3)),
        ("di", 7.0, None),
    ]
    rescued_df, malformed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("rescued", "malformed")
    )
    assert collect_sorted(rescued_df.drop("file_path")) == [
        ("People", 2, "weight", "heavy")
    ]
    assert (
        collect_sorted(malformed_df.drop("file_path")) == [(2, 2, 6)]
        and "1 lines have more or fewer" in caplog.text
    )
    assert table_path("out", "../x") == "out/table-..%2Fx"


def test_merged_ledger_keeps_exact_amounts_and_is_overwritten_on_rerun(spark, tmp_path):
    (tmp_path / "own.csv").write_text(LEDGER_CSV)
    lines = [
        "01/15/2025,S,U,0.004,,,,",
        "01/16/2025,S,U,-0.005,,,,",
        "2025-01-17,S,U,N/A,,,,",
        ",S,U,,,,,",
    ]
    (tmp_path / "other.csv").write_text("\n".join([LEDGER_CSV.splitlines()[0], *lines]))
    own_args = ["--export", "own", f"{tmp_path}/own.csv", "yyyy-MM-dd"]
    other_args = ["--export", "other", f"{tmp_path}/other.csv", "MM/dd/yyyy"]
    for export_args in (own_args + other_args, other_args):
        assert (
            cli.main(["exports", *export_args, "--ledger", f"{tmp_path}/ledger"]) == 0
        )
    columns = (
        "usage_date",
        "exact_amount",
        "amount",
        "unreadable_date",
        "unreadable_amount",
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/ledger"), *columns) == [
        (date(2025, 1, 15), Decimal("0.004"), 0, False, False),
        (date(2025, 1, 16), Decimal("-0.005"), Decimal("-0.01"), False, False),
        (None, None, None, False, False),
        (None, None, None, True, True),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "yearid=1")
        raise RuntimeError("stopped")

    path = str(tmp_path)
    for season, num_files in ((1, 12), (2, 1), (3, 12)):
        df = spark.range(0, 600, 1, num_files).selectExpr(
            "id", "sha2(string(id), 256) AS note", f"{season} AS yearid"
        )
        df.write.parquet(path, mode="append", partitionBy="yearid")
    table = KeyedTable(spark, path, df.schema, ["id", "yearid"], "yearid")
    table.upsert(df.limit(1).selectExpr("id", "'changed' AS note", "yearid"))
    expected = collect_sorted(table.read())
    untouched_files = sorted(tmp_path.glob("yearid=[23]/*"))

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(partitions, "replace_partitions", delete_partition_and_fail)
        cli.main(["compact", "--table", path])
    assert cli.main(["compact", "--table", path]) == 0
    assert (
        collect_sorted(table.read()) == expected
        and sorted(tmp_path.glob("yearid=[23]/*")) == untouched_files
    )
    assert collect_sorted(
        partitions.list_partition_stats(spark, path), "partition", "files"
    ) == [("1", 1), ("2", 1), ("3", 12)]


def test_large_partition_is_compacted_into_evenly_sized_files(spark, tmp_path):
    df = spark.range(0, 6_000, 1, 20).selectExpr(
        "sha2(string(id), 256) AS note", "int(id % 2) AS yearid"
    )
    df.write.parquet(f"{tmp_path}/table", partitionBy="yearid")
    stats_df = partitions.compact_small_files(
        spark, f"{tmp_path}/table", "yearid", target_bytes=80_000
    )
    assert collect_sorted(stats_df, "yearid", "files_before", "files_after") == [
        (0, 20, 3),
        (1, 20, 3),
    ]
    assert all(
        40_000 < file.stat().st_size < 80_000
        for file in tmp_path.glob("table/*/*.parquet")
    )
