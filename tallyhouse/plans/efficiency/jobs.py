"""Build the team efficiency report from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.datasets import BATTING, SALARIES
from tallyhouse.plans.efficiency.report import paid_team_efficiency, team_efficiency


def efficiency_from_catalog(
    spark: SparkSession, batting_table: str, salaries_table: str
) -> DataFrame:
    """Build the report from curated tables registered in any of the session's catalogs."""
    return team_efficiency(spark.table(batting_table), spark.table(salaries_table))


def efficiency_from_landing(
    spark: SparkSession,
    landing_dir: str,
    rows: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Build the report for team-seasons with payroll from the landing CSV files. ``rows`` is an optional row limit."""
    batting_df, salaries_df = (
        dataset.read_landing(spark, landing_dir, multiline)
        for dataset in (BATTING, SALARIES)
    )
    report_df = paid_team_efficiency(batting_df, salaries_df)
    return report_df if rows is None else report_df.limit(rows)
