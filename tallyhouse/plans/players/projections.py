"""Predict next season's salary and home runs from prior seasons."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    first,
    greatest,
    hypot,
    least,
    lit,
    log1p,
    when,
)

from tallyhouse.operators.regression import (
    fit_least_squares,
    fit_reweighted,
    root_mean_square,
)
from tallyhouse.plans.efficiency.report import PLAYER_SEASON, payroll_totals
from tallyhouse.plans.players.careers import PLAUSIBLE_AGE_RANGE
from tallyhouse.sources.workspace import checkpoint

log = logging.getLogger(__name__)

COUNTS = ("ab", "h", "hr")
PEAK_AGE = 28
# Shrinkage strength: rates are smoothed with this many pseudo at-bats at the prior mean rate.
PRIOR_AT_BATS = 150
# Features saturate around this many at-bats, where little sampling noise is left to correct.
LEVELING_AT_BATS = 2000
# Scale of the Geman-McClure loss: a residual of this many home runs gives a season a weight of 0.25.
OUTLIER_THRESHOLD = 60


def _build_player_seasons(batting: DataFrame) -> DataFrame:
    """Aggregate counts per player-season and add career-to-date and rolling three-year totals."""
    # The range rule on seasons bounds the size of each window partition.
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    career_window = player_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = player_window.rangeBetween(-2, 0)
    seasons = batting.groupBy(*PLAYER_SEASON).agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )
    return seasons.withColumns(
        {
            "experience": count("*").over(career_window),
            **{f"career_{name}": F.sum(name).over(career_window) for name in COUNTS},
            **{f"recent_{name}": F.sum(name).over(recent_window) for name in COUNTS},
        }
    )


def _shrinkage_features(count_column: str, at_bats_column: str) -> list[Column]:
    """Return two features in [0, 1] whose fitted linear combination is a rate shrunk toward a learned prior mean."""
    smoothed_at_bats = greatest(count_column, at_bats_column) + PRIOR_AT_BATS
    return [col(count_column) / smoothed_at_bats, PRIOR_AT_BATS / smoothed_at_bats]


def predict_salaries(
    batting: DataFrame, salaries: DataFrame, last_training_season: int
) -> DataFrame:
    """Return actual and predicted salaries after ``last_training_season`` for players who batted the season before.

    Log salary is regressed on the season, the previous season's counts, career rates and years of service. Past
    salaries are not features, so the prediction reflects batting performance rather than previous pay.
    """
    lagged_seasons = _build_player_seasons(batting).withColumn(
        "yearid", col("yearid") + 1
    )
    season_salaries = payroll_totals(salaries, PLAYER_SEASON).withColumnRenamed(
        "total_payroll", "salary"
    )
    examples = checkpoint(lagged_seasons.join(season_salaries, list(PLAYER_SEASON)))
    is_training = col("yearid") <= last_training_season
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    label = F.log("salary")

    features = [
        col("yearid") - last_training_season,
        *map(col, COUNTS),
        *[log1p(name) for name in (*COUNTS, "career_ab")],
        *_shrinkage_features("career_hr", "career_ab"),
        _shrinkage_features("career_h", "career_ab")[0],
        *[least("experience", lit(years)) for years in (2, 3, 4, 5, 6, 8, 12)],
    ]
    raw_prediction = fit_least_squares(
        training, features, label, prior_rows=len(features)
    )
    # A linear model is unbounded, so clip predictions to keep extreme counts or seasons from giving implausible salaries.
    training_count, low, high = training.agg(
        count("*"), F.min(label), F.max(label) + 1
    ).first()
    prediction = least(greatest(raw_prediction, lit(low)), lit(high))

    rmsle = holdout.agg(root_mean_square(prediction - label)).first()[0]
    log.info(
        "Root mean squared log error after %d: %s, from %d examples",
        last_training_season,
        rmsle,
        training_count,
    )
    return holdout.select(
        *PLAYER_SEASON, "salary", exp(prediction).alias("predicted_salary")
    ).filter(lit(training_count > 0))


def project_home_runs(
    batting: DataFrame, people: DataFrame, last_season: int
) -> DataFrame:
    """Return projected and actual next-season home runs for each batter in ``last_season``.

    The prior is no change from the last season. The change is modeled as linear in interactions of playing time and
    shrunk home run rates, plus an age curve, and is fitted on all consecutive season pairs up to ``last_season``.
    Bounded features and a robust loss limit the influence of a placeholder id shared by many players.
    """
    next_season_window = (
        Window.partitionBy("playerid").orderBy("yearid").rangeBetween(1, 1)
    )
    age = col("yearid") - col("birthyear").cast("bigint")
    seasons = (
        _build_player_seasons(batting)
        .withColumn("actual_hr", first("hr").over(next_season_window))
        .filter(col("yearid") <= last_season)
        .join(people.select("playerid", "birthyear"), "playerid", "left")
        .withColumn(
            "past_peak",
            when(age.between(*PLAUSIBLE_AGE_RANGE), age - PEAK_AGE).otherwise(0),
        )
    )
    features = {
        f"feature_{index}": feature for index, feature in enumerate(_power_features())
    }
    seasons = checkpoint(
        seasons.withColumns(features).select(
            *PLAYER_SEASON, "hr", "actual_hr", *features
        )
    )

    def compute_weight(residual: Column) -> Column:
        return F.pow(hypot(lit(1), residual / OUTLIER_THRESHOLD), -4)

    previous, actual = col("hr"), col("actual_hr")
    training = seasons.filter((col("yearid") < last_season) & actual.isNotNull())
    change = fit_reweighted(
        training,
        list(map(col, features)),
        actual - previous,
        compute_weight,
        2,
        prior_rows=len(features),
    )
    projected = greatest(previous + change, lit(0.0))

    batters = seasons.filter(col("yearid") == last_season)
    errors = batters.agg(
        root_mean_square(projected - actual), root_mean_square(previous - actual)
    ).first()
    log.info(
        "Root mean squared error for %d: %s, against %s by repeating the last season",
        last_season + 1,
        *errors,
    )
    return batters.select(
        "playerid",
        previous.alias("previous_hr"),
        projected.alias("projected_hr"),
        "actual_hr",
    )


def _power_features() -> list[Column]:
    playing_times = [lit(1.0), col("ab"), col("career_ab") / col("experience")]
    hr_rates = [
        lit(1.0),
        *_shrinkage_features("career_hr", "career_ab"),
        *_shrinkage_features("recent_hr", "recent_ab"),
    ]
    baseline_hr = playing_times[-1] * hr_rates[1]
    features = [time * rate for time in playing_times for rate in hr_rates][1:]
    features += [
        col("hr"),
        baseline_hr * col("past_peak"),
        baseline_hr * F.pow("past_peak", 2),
    ]
    saturation_factor = hypot(
        lit(1), greatest(col("hr"), *playing_times) / LEVELING_AT_BATS
    )
    return [feature / saturation_factor for feature in features]
