"""Tests for ingesting landing CSV files into curated Parquet tables."""

import logging
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.functions.text import replace_empty_with_null
from tallyhouse.operators import dedup
from tallyhouse.operators.rules import ValidationRules
from tallyhouse.operators.validation import rule_drops, validate
from tallyhouse.plans.datasets import (
    BATTING,
    COLLEGE_PLAYING,
    SALARIES,
    SCHOOLS,
    Dataset,
)
from tallyhouse.plans.efficiency.jobs import (
    efficiency_from_catalog,
    efficiency_from_landing,
)
from tallyhouse.plans.efficiency.report import paid_team_efficiency
from tallyhouse.plans.ingestion import daily
from tallyhouse.plans.ingestion.catalog import register
from tallyhouse.plans.ingestion.daily import (
    IngestionError,
    curate,
    ingest_all,
    ingest_table,
    ingest_with_retries,
)
from tallyhouse.plans.quality.quarantine import curate_with_quarantine
from tallyhouse.sources.landing import read_csv, read_deliveries
from tests.landing import LANDING_FILES, write_landing
from tests.support import (
    get_executed_plan,
    collect_sorted,
    settings,
    shuffled_rows,
    sql_rows,
)

SALARY_HEADER = "playerID,yearID,teamID,lgID,salary\n"


def list_subfolders(path):
    return sorted(child.name for child in Path(path).iterdir() if child.is_dir())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    landing_dir = write_landing(root / "landing")
    curated_dir = str(root / "curated")
    return (
        landing_dir,
        curated_dir,
        ingest_all(spark, landing_dir, curated_dir).collect(),
    )


def test_daily_job_reports_metrics_for_every_table_in_order(lake):
    assert [tuple(row) for row in lake[2]] == [
        ("Batting", 6, 3, 3, 50.0),
        ("Salaries", 3, 2, 1, 66.7),
        ("People", 1, 1, 0, 100.0),
        ("Schools", 1, 1, 0, 100.0),
        ("CollegePlaying", 3, 1, 2, 33.3),
    ]


def test_columns_are_matched_by_header_and_text_is_preserved(spark, lake):
    curated_df = spark.read.parquet(SALARIES.curated_path(lake[1]))
    assert collect_sorted(
        curated_df, "playerid", "yearid", "lgid", "salary", "`note.text`"
    ) == [
        (" cy ", 2021, "NA", 5_000_000_000, "back\\"),
        ("ana", 2020, "NA", 4_000_000, 'signed, "late"'),
    ]


def test_seasonal_tables_are_partitioned_and_support_partition_pruning(spark, lake):
    assert list_subfolders(f"{lake[1]}/Batting") == ["yearid=2019", "yearid=2020"]
    assert list_subfolders(f"{lake[1]}/People") == []
    plan = get_executed_plan(
        BATTING.read_curated(spark, lake[1]).filter("yearid = 2019")
    )
    assert "= 2019)" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_curated_report_keeps_teams_without_payroll_and_raw_report_counts_duplicates(
    spark, lake
):
    landing_dir, curated_dir, _ = lake
    report = efficiency_from_catalog(
        spark,
        register(spark, BATTING, curated_dir),
        register(spark, SALARIES, curated_dir),
    )
    assert [tuple(row) for row in report.collect()] == [
        ("AAA", 2020, 4_000_000, 200, 10, 0.25, 0.245, 2.5),
        ("AAA", 2019, None, 2000, 1, 0.029, 0.034, None),
    ]
    assert [
        tuple(row) for row in efficiency_from_landing(spark, landing_dir).collect()
    ] == [
        ("AAA", 2020, 4_000_000, 300, 14, 0.267, 0.327, 3.5),
        ("BBB", 2020, 0, None, 0, None, None, None),
    ]
    top_row_df = efficiency_from_landing(spark, landing_dir, rows=1)
    assert "TakeOrderedAndProject" in get_executed_plan(top_row_df) and collect_sorted(
        top_row_df, "teamid"
    ) == [("AAA",)]


def test_raw_report_matches_reference_sql(on_all_tables):
    def check(spark, data_dir):
        report = paid_team_efficiency(
            BATTING.raw(spark, data_dir), SALARIES.raw(spark, data_dir)
        )
        expected = sql_rows(
            data_dir, "SELECT * FROM raw_efficiency ORDER BY yearid DESC, teamid"
        )
        assert [tuple(row) for row in report.collect()] == expected

    on_all_tables(check)


def test_reload_drops_partitions_missing_from_source(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tallyhouse")
    curated_dir = str(tmp_path / "curated")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ingest_table(spark, SALARIES, write_landing(tmp_path), curated_dir)
        ingest_table(
            spark,
            SALARIES,
            write_landing(tmp_path, Salaries=SALARY_HEADER + "bo,2021,A,L,1\n"),
            curated_dir,
        )
    assert list_subfolders(f"{curated_dir}/Salaries") == ["yearid=2021"]
    assert collect_sorted(SALARIES.read_curated(spark, curated_dir)) == [
        ("bo", 2021, "A", "L", 1)
    ]
    for expected in ("3 rows read", "1 dropped by range on salary", "pass rate 66.7%"):
        assert expected in caplog.text


@pytest.mark.parametrize("lines", ["", "bo,2021,A,L,0\n"])
def test_table_is_readable_when_no_rows_pass_validation(spark, tmp_path, lines):
    audit = ingest_table(
        spark,
        SALARIES,
        write_landing(tmp_path, Salaries=SALARY_HEADER + lines),
        f"{tmp_path}/out",
    )
    assert (audit.total_rows, audit.clean_rows) == (lines.count("\n"), 0)
    curated_df = spark.read.parquet(f"{tmp_path}/out/Salaries")
    assert curated_df.isEmpty() and curated_df.columns == SALARIES.schema.names


def test_integral_decimals_are_accepted_and_cast_failures_are_counted(
    spark, tmp_path, caplog
):
    lines = "ana,2020.0,A,L,500000.0\nbo,2020,A,L,1.5\nbo,2020,A,L,1.5\n"
    lines += "cy,soon,A,L,much\ndi,2020,A,L,\ned,2020,A,L,5e3\n"
    audit = ingest_table(
        spark,
        SALARIES,
        write_landing(tmp_path, Salaries=SALARY_HEADER + lines),
        f"{tmp_path}/out",
    )
    curated_df = SALARIES.read_curated(spark, f"{tmp_path}/out")
    assert collect_sorted(curated_df) == [
        ("ana", 2020, "A", "L", 500_000),
        ("ed", 2020, "A", "L", 5_000),
    ]
    assert (audit.total_rows, audit.flaws) == (
        6,
        {"unreadable yearid": 1, "unreadable salary": 3},
    )
    assert "Salaries: 3 rows with unreadable salary" in caplog.text


@pytest.mark.parametrize(
    "multiline, rows, flaws", [(False, 2, {"wrong number of fields": 2}), (True, 1, {})]
)
def test_record_split_by_embedded_newline_is_reported(
    spark, tmp_path, multiline, rows, flaws
):
    text = LANDING_FILES["Schools"].splitlines()[0] + '\ns1,"Elm\nCollege",Elm,EL,US\n'
    audit = ingest_table(
        spark,
        SCHOOLS,
        write_landing(tmp_path, Schools=text),
        f"{tmp_path}/out",
        multiline,
    )
    assert (audit.total_rows, audit.flaws) == (rows, flaws)


def test_unknown_table_uses_inferred_schema_and_shared_range_rules(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path, Awards="award,yearID,votes\nmvp,2020,1.5\nmvp,2020,1.5\nmvp,19,2\n"
    )
    awards = Dataset(ValidationRules("Awards"))
    assert (
        ingest_table(spark, awards, landing_dir, f"{tmp_path}/out").drops[
            ("range", "yearid")
        ]
        == 1
    )
    assert (
        collect_sorted(awards.read_curated(spark, f"{tmp_path}/out"))
        == [("mvp", 2020, 1.5)] * 2
    )


def test_schema_drift_stops_ingestion_and_retry_succeeds_after_fix(
    spark, tmp_path, lake
):
    curated_dir, failures = tmp_path / "curated", []

    def record_failure_and_fix_input(error):
        failures.append(
            (str(error), list(error.statuses.values()), list_subfolders(curated_dir))
        )
        write_landing(tmp_path)

    landing_dir = write_landing(tmp_path, Salaries="playerID,yearID\n")
    metrics = ingest_with_retries(
        spark,
        landing_dir,
        str(curated_dir),
        wait_seconds=0,
        on_failure=record_failure_and_fix_input,
    )
    assert failures == [
        (
            "Ingestion stopped at Salaries: Salaries has 2 columns but needs 5",
            ["written", "failed", "skipped", "skipped", "skipped"],
            ["Batting"],
        )
    ]
    assert metrics.collect() == lake[2]


def test_table_is_deduplicated_and_partitioned_in_one_shuffle(spark, tmp_path):
    lines = "".join(f"p{n},{2020 + n % 2},A,L,{n + 1}\n" for n in range(1000))
    with shuffled_rows(spark) as shuffle_counts:
        ingest_table(
            spark,
            SALARIES,
            write_landing(tmp_path, Salaries=SALARY_HEADER + lines),
            f"{tmp_path}/out",
        )
    assert (
        sum(shuffle_counts)
        == SALARIES.read_curated(spark, f"{tmp_path}/out").count()
        == 1000
    )
    assert len(list(tmp_path.glob("out/Salaries/*/*.parquet"))) == 2


def test_partitioned_write_reuses_deduplication_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        daily, "replace_table", write_spy := Mock(wraps=daily.replace_table)
    )
    ingest_table(spark, SALARIES, write_landing(tmp_path), f"{tmp_path}/out")
    plan = get_executed_plan(write_spy.call_args.args[0].sortWithinPartitions("yearid"))
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize(
    "dataset", [BATTING, COLLEGE_PLAYING, SCHOOLS], ids=lambda dataset: dataset.name
)
def test_curate_matches_validate_on_null_keys_duplicates_and_empty_tables(
    spark, odd_dir, tmp_path, dataset
):
    edge_case_df = dataset.raw(spark, odd_dir)
    for df in (edge_case_df.unionByName(edge_case_df), edge_case_df.limit(0)):
        audit = curate(df, dataset, str(tmp_path))
        valid_rows = collect_sorted(validate(df, dataset.rules))
        assert collect_sorted(
            dataset.read_curated(spark, str(tmp_path))
        ) == valid_rows and audit.clean_rows == len(valid_rows)
        drop_counts = rule_drops(df, dataset.rules).collect()
        assert audit.drops == {
            (row.rule, row.column_name): row.dropped for row in drop_counts
        }


def test_hot_key_and_rejected_rows_are_combined_before_shuffle(spark, tmp_path):
    columns = [
        "'ana' AS playerid",
        "2020 AS yearid",
        "'A' AS teamid",
        "if(id % 3 = 0, 'L', '') AS lgid",
    ]
    with shuffled_rows(spark) as shuffle_counts:
        audit = curate(
            spark.range(-999, 3001, 1, 4).selectExpr(*columns, "id AS salary"),
            SALARIES,
            str(tmp_path),
        )
    assert collect_sorted(SALARIES.read_curated(spark, str(tmp_path))) == [
        ("ana", 2020, "A", "L", 3)
    ]
    assert (
        audit.drops["range", "salary"],
        audit.drops["duplicate", None],
        sum(shuffle_counts),
    ) == (1000, 2999, 4)


def test_large_partition_is_split_across_tasks_by_key(
    spark, cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(dedup, "BYTES_PER_SHARE", 100)
    columns = [
        "string(id % 100) AS playerid",
        "2020 AS yearid",
        "'A' AS teamid",
        "'L' AS lgid",
        "id AS salary",
    ]
    curate(spark.range(1, 401, 1, 4).selectExpr(*columns), SALARIES, str(tmp_path))
    assert collect_sorted(SALARIES.read_curated(spark, str(tmp_path)), "salary") == [
        (n,) for n in range(1, 101)
    ]
    assert len(list(tmp_path.glob("Salaries/yearid=2020/*.parquet"))) > 1


def test_ingestion_fails_after_two_retries(spark, tmp_path):
    failures = []
    landing_dir = write_landing(tmp_path, Batting="")
    with pytest.raises(IngestionError, match="Batting has 0 columns"):
        ingest_with_retries(
            spark,
            landing_dir,
            f"{tmp_path}/out",
            wait_seconds=0,
            on_failure=failures.append,
        )
    assert len(failures) == 3 and not (tmp_path / "out").exists()


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(SALARY_HEADER + "ana,2020,A,L,1\n")
    (tmp_path / "b.csv").write_text(
        "teamID,yearID,playerID,lgID,salary\nA,2020,bo,L,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SALARIES.schema).collect()


def test_read_deliveries_returns_one_row_per_file(spark, tmp_path):
    files_df = read_deliveries(spark, write_landing(tmp_path))
    assert dict(collect_sorted(files_df, "dataset", "csv_text")) == LANDING_FILES
    assert dict(files_df.dtypes)["delivered_at"] == "timestamp_ntz"


def test_curated_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, odd_dir, tmp_path
):
    batting_df = BATTING.raw(spark, odd_dir)
    curated_dir = f"{tmp_path}/curated"
    for _ in range(2):
        rejected_df = curate_with_quarantine(
            batting_df, BATTING, curated_dir, f"{tmp_path}/quarantine"
        )
    output_rows = collect_sorted(rejected_df, *batting_df.columns) + collect_sorted(
        BATTING.read_curated(spark, curated_dir)
    )
    assert Counter(output_rows) == Counter(
        collect_sorted(replace_empty_with_null(batting_df))
    )
