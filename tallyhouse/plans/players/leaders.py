"""Season leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.rows import explode_records
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.plans.efficiency.report import PLAYER_SEASON, batting_totals

LEADERBOARD_KEY = ("yearid", "metric")


def season_leaders(
    batting: DataFrame, top_n: int = 10, min_at_bats: int = 300
) -> DataFrame:
    """Return each season's top batters by home runs, batting average and slugging. Ties are kept and share a rank.

    Ranks are computed from counts per distinct score, so even a season-wide tie doesn't send all players to one task.
    The top scores, at most ``top_n`` per season and metric, are then broadcast and joined back to the players.
    """
    at_bats = f"if(ab >= {min_at_bats:d}, ab, NULL)"
    metrics = {
        "hr": when(col("hr") > 0, col("hr").cast("double")),
        "ba": ratio("h", at_bats),
        "slg": ratio("bases", at_bats),
    }
    per_metric = explode_records(
        {"metric": name, "score": score} for name, score in metrics.items()
    )
    scores = (
        batting_totals(batting, PLAYER_SEASON)
        .select(*PLAYER_SEASON, per_metric)
        .dropna(subset=["score"])
    )

    top_scores = top_per_key(
        scores.groupBy(*LEADERBOARD_KEY, "score").count(),
        LEADERBOARD_KEY,
        ["score DESC"],
        top_n,
        "step",
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*LEADERBOARD_KEY).orderBy("step")
    ) - col("count")
    ranked_scores = top_scores.withColumn("place", preceding_count + 1).filter(
        col("place") <= top_n
    )
    leaders = scores.join(broadcast(ranked_scores), [*LEADERBOARD_KEY, "score"])
    return leaders.select(
        *LEADERBOARD_KEY, "playerid", "score", col("place").cast("int").alias("place")
    )
