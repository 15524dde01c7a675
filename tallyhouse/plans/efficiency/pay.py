"""Distribution statistics for validated salaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.rows import explode_records
from tallyhouse.operators.ordered import scan_groups, range_partition
from tallyhouse.plans.efficiency.report import TEAM_SEASON

PERCENTILES = (10, 25, 50, 75, 90, 99)


def salary_concentration(salaries: DataFrame) -> DataFrame:
    """Compute the exact median salary, top-five payroll share and Gini coefficient per team-season.

    All three are derived from salary ranks within the team-season. The salary ranked ``r`` of ``n`` is the larger in
    ``r - 1`` pairs and the smaller in ``n - r``, which gives the sum of pairwise differences without a self-join.
    """
    partitioned = range_partition(
        salaries.select(*TEAM_SEASON, "playerid", "salary"),
        TEAM_SEASON,
        ["salary", "playerid"],
    )
    ranked = scan_groups(
        partitioned, TEAM_SEASON, running={"rank": lit(1)}, overall={"size": lit(1)}
    )
    teams = ranked.selectExpr("*", "2 * rank - size - 1 AS lead").groupBy(*TEAM_SEASON)
    return teams.agg(
        count("*").alias("players"),
        F.sum("salary").alias("total_payroll"),
        expr("avg(salary) FILTER (WHERE abs(lead) <= 1)").alias("median_salary"),
        ratio("sum(salary) FILTER (WHERE rank > size - 5)", "sum(salary)").alias(
            "top_five_share"
        ),
        ratio(
            "sum(lead * CAST(salary AS decimal(19,0)))",
            "count(*) * double(sum(salary))",
        ).alias("gini"),
    )


def season_quantiles(
    salaries: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate salary percentiles per season with mergeable sketches. Relative rank error is at most 1 / ``accuracy``."""
    seasons = salaries.groupBy("yearid").agg(
        count("*").alias("salaries"),
        percentile_approx(
            "salary", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("estimates"),
    )
    return seasons.select(
        "yearid",
        explode_records(
            {
                "percentile_no": percentile,
                "salary_count": seasons.salaries,
                "salary_estimate": seasons.estimates[index],
            }
            for index, percentile in enumerate(percentiles)
        ),
    )
