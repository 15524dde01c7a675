"""Benchmark team-seasons against each other. The input is ``report.paid_totals`` computed from the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    first,
    grouping,
    regr_slope,
    when,
)

from tallyhouse.functions.numbers import ratio
from tallyhouse.plans.efficiency.report import MILLION, hr_per_million
from tallyhouse.sources.workspace import checkpoint


def compute_team_trends(team_totals_df: DataFrame) -> DataFrame:
    """Compute each team's season rank, year-over-year rank gain and rolling three-season rate.

    Ranks are derived from a histogram of the rounded rate, so no single task has to hold all of a season's teams.
    """
    rates_df = checkpoint(
        team_totals_df.select(
            "yearid", "teamid", "hr", "total_payroll", hr_per_million()
        )
    )
    histogram_df = rates_df.groupBy("yearid", "hr_per_million").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("yearid").orderBy(desc("hr_per_million"))
    )
    ranks_df = histogram_df.withColumn(
        "season_rank", (cumulative_count - col("count") + 1).cast("int")
    )

    team_window = Window.partitionBy("teamid").orderBy("yearid")
    trends_df = rates_df.join(ranks_df, ["yearid", "hr_per_million"]).withColumns(
        {
            "rank_gain": first("season_rank").over(team_window.rangeBetween(-1, -1))
            - col("season_rank"),
            "recent_hr": F.sum("hr").over(team_window.rangeBetween(-2, 0)),
            "recent_payroll": F.sum("total_payroll").over(
                team_window.rangeBetween(-2, 0)
            ),
        }
    )
    rolling_rate = hr_per_million("recent_hr", "recent_payroll").alias(
        "three_season_hr_per_million"
    )
    return trends_df.select(
        "yearid", "teamid", "hr_per_million", "season_rank", "rank_gain", rolling_rate
    )


def rollup_rates(team_totals_df: DataFrame) -> DataFrame:
    """Compute unrounded rates per season, per team and overall."""
    grain = (
        when(grouping("yearid") == 0, "season")
        .when(grouping("teamid") == 0, "team")
        .otherwise("all")
    )
    rollup_df = team_totals_df.groupingSets(
        [["yearid"], ["teamid"], []], "yearid", "teamid"
    ).agg(
        grain.alias("grain"),
        count("*").alias("team_seasons"),
        *[
            F.sum(name).alias(name)
            for name in ("total_payroll", "ab", "h", "hr", "bases")
        ],
    )
    return rollup_df.select(
        "grain",
        "yearid",
        "teamid",
        "team_seasons",
        "total_payroll",
        "ab",
        "hr",
        ratio("h", "ab").alias("ba"),
        ratio("bases", "ab").alias("slg"),
        (MILLION * ratio("hr", "total_payroll")).alias("hr_per_million"),
    )


def expected_home_runs(team_totals_df: DataFrame) -> DataFrame:
    """Predict each team's home runs from its payroll using a least-squares linear regression per season.

    Both variables are normalized per at-bat so that team size does not dominate the fit.
    """
    teams_df = checkpoint(
        team_totals_df.filter(col("ab") > 0).select(
            "yearid", "teamid", "ab", "hr", "total_payroll"
        )
    )
    pay_per_ab = ratio("total_payroll", "ab")
    hr_per_ab = ratio("hr", "ab")
    regression_df = teams_df.groupBy("yearid").agg(
        avg(pay_per_ab).alias("mean_pay"),
        avg(hr_per_ab).alias("mean_power"),
        when(F.min(pay_per_ab) < F.max(pay_per_ab), regr_slope(hr_per_ab, pay_per_ab))
        .otherwise(0.0)
        .alias("slope"),
    )
    expected_hr = (
        col("mean_power") + col("slope") * (pay_per_ab - col("mean_pay"))
    ) * col("ab")
    # Small enough to broadcast: the season range rule allows at most 301 rows.
    return teams_df.join(broadcast(regression_df), "yearid").select(
        *teams_df.columns, expected_hr.alias("expected_hr")
    )
