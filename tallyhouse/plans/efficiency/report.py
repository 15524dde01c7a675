"""Metrics and aggregations for the team efficiency report.

Batting and salaries are each aggregated to the report's grain before the join. This prevents join fan-out from a
player's multiple stints and avoids skew: even a team with a third of all rows is reduced to one row per season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhouse.functions.numbers import rounded_ratio, rounded_ratio_sql
from tallyhouse.operators.validation import drop_missing

TEAM_SEASON = ("yearid", "teamid")
PLAYER_SEASON = ("playerid", "yearid")
HITTING_COLUMNS = ("ab", "h", "h2b", "h3b", "hr")
MILLION = 1_000_000
TOTAL_BASES_SQL = "bigint(h) + h2b + 2 * bigint(h3b) + 3 * bigint(hr)"


def total_bases() -> Column:
    """Return total bases for a batting row, or null if any hit count is null."""
    return expr(TOTAL_BASES_SQL)


def batting_average() -> Column:
    """Return hits per at-bat from aggregated totals, rounded to 3 decimals."""
    return rounded_ratio("h", "ab", 3).alias("ba")


def slugging() -> Column:
    """Return total bases per at-bat from aggregated totals, rounded to 3 decimals."""
    return rounded_ratio("bases", "ab", 3).alias("slg")


def hr_per_million(
    hr_column: str = "hr", payroll_column: str = "total_payroll"
) -> Column:
    """Return home runs per million of payroll, rounded to 2 decimals."""
    return rounded_ratio(hr_column, payroll_column, 2, factor=MILLION).alias(
        "hr_per_million"
    )


def drop_missing_team_season(df: DataFrame) -> DataFrame:
    """Drop rows with a missing season or team. This is the only cleaning applied in reports over raw data."""
    return drop_missing(df, TEAM_SEASON)


def batting_totals(batting: DataFrame, grain: Sequence[str] = TEAM_SEASON) -> DataFrame:
    """Sum at-bats, hits, home runs and total bases by ``grain``."""
    sums = [F.sum(name).alias(name) for name in ("ab", "h", "hr")]
    return batting.groupBy(*grain).agg(*sums, F.sum(total_bases()).alias("bases"))


def payroll_totals(
    salaries: DataFrame, grain: Sequence[str] = TEAM_SEASON
) -> DataFrame:
    """Sum salaries by ``grain``."""
    return salaries.groupBy(*grain).agg(F.sum("salary").alias("total_payroll"))


def batting_payroll_totals(
    batting: DataFrame, salaries: DataFrame, grain: Sequence[str] = TEAM_SEASON
) -> DataFrame:
    """Left join batting totals to payroll totals. Payroll is null where there is no salary data."""
    return batting_totals(batting, grain).join(
        payroll_totals(salaries, grain), list(grain), "left"
    )


def paid_totals(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return batting and payroll totals for team-seasons with a non-null payroll."""
    return batting_payroll_totals(batting, salaries).filter(
        col("total_payroll").isNotNull()
    )


def compute_rates(totals: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the report columns from the output of ``batting_payroll_totals``."""
    return totals.select(
        *key_columns,
        "total_payroll",
        "ab",
        "hr",
        batting_average(),
        slugging(),
        hr_per_million(),
    )


def _rates_by_season_desc(team_totals: DataFrame) -> DataFrame:
    return compute_rates(team_totals, "teamid", "yearid").orderBy(
        desc("yearid"), "teamid"
    )


def team_efficiency(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Build the report from validated tables, latest season first, including teams without payroll data."""
    return _rates_by_season_desc(batting_payroll_totals(batting, salaries))


def team_efficiency_sql(batting_table: str, salaries_table: str) -> str:
    """Return the SQL equivalent of ``team_efficiency`` over two catalog tables, for use as a view definition."""
    grain = ", ".join(TEAM_SEASON)
    return f"""
        SELECT teamid, yearid, total_payroll, ab, hr,
            {rounded_ratio_sql("h", "ab", 3)} AS ba,
            {rounded_ratio_sql("bases", "ab", 3)} AS slg,
            {rounded_ratio_sql("hr", "total_payroll", 2, factor=MILLION)} AS hr_per_million
        FROM (
            SELECT {grain}, sum(ab) AS ab, sum(h) AS h, sum(hr) AS hr, sum({TOTAL_BASES_SQL}) AS bases
            FROM {batting_table} GROUP BY {grain}
        )
        LEFT JOIN (SELECT {grain}, sum(salary) AS total_payroll FROM {salaries_table} GROUP BY {grain}) USING ({grain})
        ORDER BY yearid DESC, teamid
    """


def paid_team_efficiency(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Build the report from unvalidated tables, latest season first, excluding teams without payroll data."""
    return _rates_by_season_desc(
        paid_totals(
            drop_missing_team_season(batting), drop_missing_team_season(salaries)
        )
    )
