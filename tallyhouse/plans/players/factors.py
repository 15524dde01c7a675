"""Decompose home run rates into player and team effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.rows import union_all
from tallyhouse.operators.joins import repeated_join
from tallyhouse.sources.workspace import checkpoint

ITERATIONS_PER_CHECKPOINT = 3


def fit_home_run_factors(
    batting: DataFrame, passes: int = 10, prior: float = 10.0
) -> DataFrame:
    """Fit the multiplicative model: home runs = at-bats * overall rate * player factor * team factor.

    Player and team factors are updated alternately, each as actual over expected home runs with the other held fixed.
    ``prior`` is a pseudocount added to the numerator and denominator, which shrinks small-sample factors toward 1.
    """
    player_teams = batting.filter(col("ab") > 0).groupBy("playerid", "teamid")
    player_teams = checkpoint(
        player_teams.agg(F.sum("ab").alias("ab"), F.sum("hr").alias("hr"))
    )
    (overall_rate,) = player_teams.agg(
        coalesce(ratio("sum(hr)", "sum(ab)"), lit(0.0))
    ).first()

    factor = (F.sum("hr") + prior) / (
        overall_rate * F.sum(col("ab") * col("factor")) + prior
    )
    agg_exprs = [
        F.sum("ab").alias("ab"),
        F.sum("hr").alias("hr"),
        factor.alias("factor"),
    ]

    with repeated_join(player_teams, ["playerid"]) as join_on_player, repeated_join(
        player_teams, ["teamid"]
    ) as join_on_team:
        with_team_factors = player_teams.withColumn("factor", lit(1.0))
        for iteration in range(1, passes + 1):
            player_factors = with_team_factors.groupBy("playerid").agg(*agg_exprs)
            if iteration == passes:
                player_factors = checkpoint(player_factors)
            team_factors = (
                join_on_player(player_factors.drop("ab", "hr"))
                .groupBy("teamid")
                .agg(*agg_exprs)
            )
            if iteration == passes or iteration % ITERATIONS_PER_CHECKPOINT == 0:
                team_factors = checkpoint(team_factors)
            with_team_factors = join_on_team(team_factors.drop("ab", "hr"))

    return union_all(
        factors.select(
            lit(kind).alias("kind"),
            col(f"{kind}id").alias("entity_id"),
            "ab",
            "hr",
            "factor",
        )
        for kind, factors in (("player", player_factors), ("team", team_factors))
    )
