"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import logging
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.corrections.team_table import get_team_table
from tallyhouse.plans.efficiency.report import payroll_totals
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.streaming import batting, billing, salary_files
from tests.support import (
    feed_message,
    make_raw_df,
    collect_sorted,
    salary_line,
    settings,
)


@pytest.fixture
def job(spark, tmp_path, monkeypatch):
    """Return a factory for functions that write input records and run a job until all are processed.

    With ``crash``, the job first fails after the upsert but before the batch is committed,
    so the batch is replayed on restart.
    """
    delivery_ids = count()

    def fail_after_write(write_fn):
        def wrapper(*args, **kwargs):
            write_fn(*args, **kwargs)
            raise RuntimeError("stopped")

        return wrapper

    def make_job_runner(source_table, start_query, *job_args):
        def run_query():
            stream_df = stream_raw(spark, f"{tmp_path}/inbox", source_table)
            start_query(
                stream_df, *job_args, f"{tmp_path}/checkpoint", until_drained=True
            ).awaitTermination()

        def deliver(records, crash=False):
            make_raw_df(spark, source_table, records).coalesce(1).write.parquet(
                f"{tmp_path}/inbox/{next(delivery_ids)}"
            )
            if crash:
                with monkeypatch.context() as patcher, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patcher.setattr(
                        KeyedTable, "upsert", fail_after_write(KeyedTable.upsert)
                    )
                    run_query()
            run_query()

        return deliver

    return make_job_runner


def make_billing_record(amount, usage_date=date(2025, 5, 31), **overrides):
    return {
        "usage_date": usage_date,
        "service": "S",
        "tag_app": "shop",
        "amount": Decimal(amount),
        **overrides,
    }


def test_late_invalid_and_duplicate_messages_do_not_overwrite_latest_record(
    spark, job, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    lines_table = batting.latest_lines_table(spark, f"{tmp_path}/lines")
    deliver = job("batting_feed", batting.start_ingestion, lines_table)
    deliver([feed_message(5, hr=5)])
    deliver(
        [
            feed_message(5, hr=5),
            feed_message(1),
            feed_message(9, hr=-1),
            feed_message(2, stint=None),
        ],
        crash=True,
    )
    assert collect_sorted(lines_table.read(), "feed_id", "stint", "hr") == [
        (2, None, 1),
        (5, 1, 5),
    ]
    assert (
        "4 messages read, 3 valid" in caplog.text
        and "1 dropped by range on hr" in caplog.text
    )


def test_team_correction_deletes_team_with_no_remaining_batting_lines(
    spark, job, tmp_path
):
    payroll_df = payroll_totals(
        make_raw_df(spark, "salaries", [salary_line(salary=2_000_000)])
    )
    team_table = get_team_table(spark, f"{tmp_path}/teams")
    deliver = job("batting_feed", batting.start_team_efficiency, payroll_df, team_table)
    deliver([feed_message(1, teamid="BBB")])
    assert collect_sorted(team_table.read()) == [(2020, "BBB", None, 10, 3, 1, None)]
    deliver([feed_message(2, hr=3)], crash=True)
    assert collect_sorted(team_table.read()) == [
        (2020, "AAA", 2_000_000, 10, 3, 3, 1.5)
    ]


def test_restarted_team_stream_applies_latest_payroll_to_all_seasons(
    spark, job, tmp_path
):
    team_table = get_team_table(spark, f"{tmp_path}/teams")
    for season, salary in ((2020, 1_000_000), (2021, 4_000_000)):
        salaries_df = make_raw_df(
            spark,
            "salaries",
            [salary_line(yearid=year, salary=salary) for year in (2020, 2021)],
        )
        deliver = job(
            "batting_feed",
            batting.start_team_efficiency,
            payroll_totals(salaries_df),
            team_table,
        )
        deliver([feed_message(1, yearid=season)])
    assert (
        collect_sorted(team_table.read(), "total_payroll", "hr_per_million")
        == [(4_000_000, 0.25)] * 2
    )


def test_hourly_metrics_deduplicate_messages_and_include_late_arrivals(
    spark, job, tmp_path
):
    metrics_table = batting.metrics_table(spark, f"{tmp_path}/metrics")
    deliver = job("batting_feed", batting.start_metrics, metrics_table)
    deliver([feed_message(1)])
    late_message = feed_message(1, feed_id=2, ab=-1, received_at=datetime(2025, 6, 1))
    deliver(
        [feed_message(1), late_message, feed_message(1, feed_id=3, teamid="")],
        crash=True,
    )
    assert collect_sorted(metrics_table.read()) == [
        (datetime(2025, 4, 1, 1), 3, 1, 1, 1, 33.3, 2025)
    ]


def test_credit_deletes_only_alert_in_month(spark, job, tmp_path):
    alerts_table = billing.alerts_table(spark, f"{tmp_path}/alerts")
    deliver = job("billing", billing.start_budget_alerts, alerts_table)
    deliver([make_billing_record("50"), make_billing_record("50")])
    assert collect_sorted(alerts_table.read(), "actual", "over_budget") == [
        (100, False)
    ]
    deliver([make_billing_record("-20")], crash=True)
    assert alerts_table.read().isEmpty()
    deliver([make_billing_record("20.01")])
    assert collect_sorted(alerts_table.read()) == [
        ("shop", date(2025, 5, 1), Decimal("100.01"), True)
    ]


def test_alert_batch_writes_one_file_per_month_not_per_task(spark, job, tmp_path):
    alerts_table = billing.alerts_table(spark, f"{tmp_path}/alerts")
    deliver = job("billing", billing.start_budget_alerts, alerts_table)
    deliver(
        [
            make_billing_record("90", date(2025, month, 1), tag_app=f"app{n}")
            for month in (4, 5)
            for n in range(100)
        ]
    )
    assert (
        alerts_table.read().count() == 200
        and len(list(tmp_path.glob("alerts/*/*.parquet"))) == 2
    )


def test_large_alert_partition_is_split_across_tasks(spark, job, tmp_path):
    alerts_table = billing.alerts_table(spark, f"{tmp_path}/alerts")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        job("billing", billing.start_budget_alerts, alerts_table)(
            [make_billing_record("90", tag_app=f"app{n}") for n in range(2000)]
        )
    assert (
        alerts_table.read().count() == 2000
        and len(list(tmp_path.glob("alerts/*/*.parquet"))) > 1
    )


def test_alerts_handle_incomplete_records_and_empty_batches_in_single_run(
    spark, tmp_path
):
    excluded_records = [
        make_billing_record("500", None),
        *[make_billing_record("500", tag_app=tag) for tag in (None, "", "N/A", "\t")],
    ]
    null_amount_record = make_billing_record("0") | {"amount": None}
    for batch_index, records in enumerate(
        [
            [make_billing_record("30"), make_billing_record("30"), null_amount_record],
            excluded_records,
            [],
            [make_billing_record("30")],
        ]
    ):
        make_raw_df(spark, "billing", records).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/{batch_index}"
        )
    stream_df = stream_raw(spark, f"{tmp_path}/inbox", "billing", bytes_per_batch=1)
    alerts_table = billing.alerts_table(spark, f"{tmp_path}/alerts")
    query = billing.start_budget_alerts(
        stream_df, alerts_table, f"{tmp_path}/checkpoint", until_drained=True
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3 and collect_sorted(alerts_table.read()) == [
        ("shop", date(2025, 5, 1), 90, False)
    ]


def test_late_record_updates_all_seven_windows_without_deleting_files(
    spark, job, tmp_path
):
    windows_table = billing.windows_table(spark, f"{tmp_path}/windows")
    deliver = job("billing", billing.start_rolling_spend, windows_table)
    deliver(
        [
            make_billing_record(
                "1", date(2025, 1, 2), tag_owner="ops", tag_costcenter="1"
            )
        ]
    )
    previous_snapshot_df = windows_table.read()
    deliver([make_billing_record("10", date(2024, 12, 30))], crash=True)
    assert collect_sorted(previous_snapshot_df, "amount") == [(1,)] * 7
    actual = [
        (row.amount, row.unattributable)
        for row in windows_table.read().orderBy("last_date").collect()
    ]
    assert actual == [(10, 10)] * 3 + [(11, 10)] * 4 + [(1, 0)] * 3


def test_salary_ingestion_records_schema_drift_once_and_keeps_latest_delivery(
    spark, job, tmp_path
):
    def make_landing_file(file_path, day, csv_text):
        return {
            "file_path": file_path,
            "dataset": "Salaries",
            "delivered_at": datetime(2025, 4, day),
            "csv_text": csv_text,
        }

    header = "playerID,yearID,teamID,lgID,salary\n"
    salaries_table = salary_files.salaries_table(spark, f"{tmp_path}/salaries")
    rejects_table = salary_files.rejects_table(spark, f"{tmp_path}/rejects")
    deliver = job(
        "landing_files",
        salary_files.start_salary_ingestion,
        salaries_table,
        rejects_table,
    )
    deliver(
        [
            make_landing_file("new", 9, header + "ana,2020,A,L,7\nana,2020,A,L,5"),
            make_landing_file("narrow", 1, "playerID,salary\nana,1"),
        ]
    )
    deliver(
        [
            make_landing_file("old", 2, header + "ana,2020,A,L,1\nbo,2020,A,L,2"),
            make_landing_file("upper", 3, header.upper()),
        ],
        crash=True,
    )
    assert collect_sorted(salaries_table.read(), "playerid", "salary", "file_path") == [
        ("ana", 5, "new"),
        ("bo", 2, "old"),
    ]
    assert collect_sorted(rejects_table.read(), "file_path", "reason") == [
        ("narrow", "has 2 columns but needs 5"),
        ("upper", "lacks playerID,yearID,teamID,salary"),
    ]
