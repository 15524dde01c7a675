"""Team report queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.plans.datasets import BATTING, SALARIES
from tallyhouse.plans.efficiency import benchmarks, pay, report
from tallyhouse.plans.efficiency.jobs import efficiency_from_catalog
from tallyhouse.plans.efficiency.report import HITTING_COLUMNS, TEAM_SEASON
from tallyhouse.plans.ingestion.catalog import publish
from tallyhouse.sources.workspace import new_folder


def _load_hitting(spark: SparkSession, data_dir: str) -> DataFrame:
    return BATTING.clean(spark, data_dir, "teamid", *HITTING_COLUMNS)


def _load_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.paid_totals(
        _load_hitting(spark, data_dir), SALARIES.clean(spark, data_dir)
    )


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting rates and home runs per million of payroll by team-season from curated catalog tables."""
    curated_dir = new_folder(spark, "curated")
    table_names = run_concurrently(
        spark,
        lambda ds: publish(ds.clean(spark, data_dir), ds, curated_dir),
        [BATTING, SALARIES],
    )
    return efficiency_from_catalog(spark, *table_names)


def salaries_with_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw salary rows that have a team and season, as used by the landing file report."""
    return report.drop_missing_team_season(SALARIES.raw(spark, data_dir))


def total_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bases for each validated batting row."""
    return _load_hitting(spark, data_dir).select(
        *BATTING.rules.key, "teamid", report.total_bases().alias("bases")
    )


def team_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum at-bats, hits, home runs and total bases per team-season."""
    return report.batting_totals(_load_hitting(spark, data_dir))


def team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payroll for all team-seasons, including those without batting records."""
    return report.payroll_totals(SALARIES.clean(spark, data_dir))


def team_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting average per team-season."""
    return team_batting(spark, data_dir).select(
        *TEAM_SEASON, "ab", "h", report.batting_average()
    )


def team_slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slugging percentage per team-season."""
    return team_batting(spark, data_dir).select(
        *TEAM_SEASON, "ab", "bases", report.slugging()
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting totals joined with payroll per team-season."""
    return report.batting_payroll_totals(
        _load_hitting(spark, data_dir), SALARIES.clean(spark, data_dir)
    )


def team_hr_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home runs per million of payroll for each team-season."""
    return team_totals(spark, data_dir).select(
        *TEAM_SEASON, "hr", "total_payroll", report.hr_per_million()
    )


def efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each season by home runs per million of payroll and compute trends across seasons."""
    return benchmarks.compute_team_trends(_load_paid_totals(spark, data_dir))


def efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate efficiency metrics per season, per team and overall."""
    return benchmarks.rollup_rates(_load_paid_totals(spark, data_dir))


def expected_home_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home runs with the number expected for its payroll, based on other teams that season."""
    return benchmarks.expected_home_runs(_load_paid_totals(spark, data_dir))


def payroll_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary concentration metrics per team-season."""
    return pay.salary_concentration(SALARIES.clean(spark, data_dir))


def salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles per season."""
    return pay.season_quantiles(SALARIES.clean(spark, data_dir))
