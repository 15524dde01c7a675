"""Start streaming jobs by name, using a standard directory layout."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.corrections.team_table import get_team_table
from tallyhouse.plans.datasets import SALARIES
from tallyhouse.plans.efficiency.report import payroll_totals
from tallyhouse.sources.landing import read_deliveries
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.sources.workspace import materialize_table
from tallyhouse.streaming import batting, billing, salary_files

JOBS = (
    "batting",
    "feed-metrics",
    "team-efficiency",
    "salary-files",
    "budget-alerts",
    "rolling-spend",
)


def keyed_tables(spark: SparkSession, job: str, lake_dir: str) -> list[KeyedTable]:
    """Return the tables under ``lake_dir`` that a job upserts into."""
    path = f"{lake_dir}/{job}"
    match job:
        case "batting":
            return [batting.latest_lines_table(spark, path)]
        case "feed-metrics":
            return [batting.metrics_table(spark, path)]
        case "team-efficiency":
            return [get_team_table(spark, path)]
        case "salary-files":
            return [
                salary_files.salaries_table(spark, path),
                salary_files.rejects_table(spark, f"{path}-rejected"),
            ]
        case "budget-alerts":
            return [billing.alerts_table(spark, path)]
        case "rolling-spend":
            return [billing.windows_table(spark, path)]
    return []


def start_job(
    spark: SparkSession,
    job: str,
    input_dir: str,
    lake_dir: str,
    curated_dir: str | None = None,
    until_drained: bool = False,
) -> StreamingQuery:
    """Start one of ``JOBS``, reading ``input_dir``, writing ``<lake_dir>/<job>`` and checkpointing under ``lake_dir``.

    The salary-files job reads CSV files directly; all other jobs read Parquet.
    """
    path = f"{lake_dir}/{job}"
    options = {
        "checkpoint": f"{lake_dir}/checkpoints/{job}",
        "until_drained": until_drained,
    }
    tables = keyed_tables(spark, job, lake_dir)
    match job:
        case "batting":
            return batting.start_ingestion(
                stream_raw(spark, input_dir, "batting_feed"), *tables, **options
            )
        case "feed-metrics":
            return batting.start_metrics(
                stream_raw(spark, input_dir, "batting_feed"), *tables, **options
            )
        case "team-efficiency":
            if curated_dir is None:
                raise ValueError(
                    "team-efficiency needs the folder of the curated tables"
                )
            # Snapshot the payroll at startup because the daily job overwrites the files a running stream would read.
            payroll_df = materialize_table(
                payroll_totals(SALARIES.read_curated(spark, curated_dir)), "payroll"
            )
            feed_df = stream_raw(spark, input_dir, "batting_feed")
            return batting.start_team_efficiency(
                feed_df, payroll_df, *tables, **options
            )
        case "salary-files":
            return salary_files.start_salary_ingestion(
                read_deliveries(spark, input_dir, streaming=True), *tables, **options
            )
        case "budget-alerts":
            return billing.start_budget_alerts(
                stream_raw(spark, input_dir, "billing"), *tables, **options
            )
        case "rolling-spend":
            return billing.start_rolling_spend(
                stream_raw(spark, input_dir, "billing"), *tables, **options
            )
    raise ValueError(f"{job!r} is none of {JOBS}")
