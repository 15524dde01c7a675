"""Player totals from validated tables. Each table is aggregated to player or player-season grain before joining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tallyhouse.functions.numbers import ratio, total
from tallyhouse.plans.datasets import SEASON_RANGE
from tallyhouse.plans.efficiency.report import (
    MILLION,
    PLAYER_SEASON,
    compute_rates,
    batting_payroll_totals,
)

PLAUSIBLE_AGE_RANGE = (15, 60)


def season_value(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute efficiency metrics per player-season across stints and teams, including players without salary data."""
    return compute_rates(
        batting_payroll_totals(batting, salaries, PLAYER_SEASON), *PLAYER_SEASON
    )


def _career_earnings(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("playerid").agg(F.sum("salary").alias("earnings"))


def _count_distinct_seasons() -> Column:
    """Count distinct valid seasons with a bitmap aggregate. A second ``count_distinct`` would triple the rows."""
    word_indexes = range(SEASON_RANGE.low // 64, SEASON_RANGE.high // 64 + 1)
    bit_counts = [
        f"bit_count(bit_or(if(yearid div 64 = {index}, shiftleft(1L, yearid % 64), 0)))"
        for index in word_indexes
    ]
    return expr(f"bigint({' + '.join(bit_counts)})")


def summarize_careers(
    batting: DataFrame, salaries: DataFrame, people: DataFrame
) -> DataFrame:
    """Return one row per batter with name, career span, batting totals, batting average and career earnings."""
    careers = batting.groupBy("playerid").agg(
        F.min("yearid").alias("first_season"),
        F.max("yearid").alias("last_season"),
        _count_distinct_seasons().alias("seasons"),
        count_distinct("teamid").alias("teams"),
        *[F.sum(name).alias(name) for name in ("ab", "h", "hr")],
        ratio("sum(h)", "sum(ab)").alias("ba"),
    )
    names = people.select("playerid", "namefirst", "namelast")
    careers_with_names = careers.join(names, "playerid", "left").select(
        *names.columns, *careers.columns[1:]
    )
    return careers_with_names.join(_career_earnings(salaries), "playerid", "left")


def summarize_by_age(
    batting: DataFrame, salaries: DataFrame, people: DataFrame
) -> DataFrame:
    """Aggregate batting, salary and home runs per million of salary by age. Unknown or implausible ages become null."""
    age = col("yearid") - col("birthyear").cast("bigint")
    total_salary_sql = "sum(double(total_payroll))"
    seasons = batting_payroll_totals(batting, salaries, PLAYER_SEASON).join(
        people.select("playerid", "birthyear"), "playerid", "left"
    )
    return seasons.groupBy(
        when(age.between(*PLAUSIBLE_AGE_RANGE), age.cast("int")).alias("age")
    ).agg(
        count("*").alias("player_seasons"),
        ratio("sum(h)", "sum(ab)").alias("ba"),
        count("total_payroll").alias("paid_seasons"),
        ratio(total_salary_sql, "count(total_payroll)").alias("mean_salary"),
        (
            MILLION
            * ratio(
                "sum(hr) FILTER (WHERE total_payroll IS NOT NULL)", total_salary_sql
            )
        ).alias("hr_per_million"),
    )


def alumni_output(
    college_playing: DataFrame,
    schools: DataFrame,
    batting: DataFrame,
    salaries: DataFrame,
    people: DataFrame,
) -> DataFrame:
    """Aggregate alumni career home runs and earnings by school. A player's full totals count once per school."""
    alumni = (
        college_playing.select("playerid", "schoolid")
        .distinct()
        .join(people.select("playerid", lit(True).alias("known")), "playerid", "left")
        .join(
            batting.groupBy("playerid").agg(F.sum("hr").alias("hr")), "playerid", "left"
        )
        .join(_career_earnings(salaries), "playerid", "left")
    )
    school_totals = alumni.groupBy("schoolid").agg(
        count("*").alias("alumni"),
        count("known").alias("known_alumni"),
        count("hr").alias("batters"),
        total("hr").alias("hr"),
        total("earnings").alias("earnings"),
    )
    return school_totals.join(schools, "schoolid", "left").select(
        "schoolid", "schoolname", *school_totals.columns[1:]
    )
