"""Forecast month-end spend at mid-month, to warn before the budget alert fires."""

from __future__ import annotations

import calendar
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lit,
    when,
)

from tallyhouse.functions.numbers import round_money, total
from tallyhouse.operators.regression import fit_least_absolute
from tallyhouse.plans.costs.budgets import DEFAULT_BUDGET, Budget
from tallyhouse.plans.costs.ledger import filter_dated_app_lines, sum_spend
from tallyhouse.sources.workspace import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("running", "stopped", "peaks", "last_month")


def build_app_month_features(ledger: DataFrame, cutoff_day: int) -> DataFrame:
    """Build features as of ``cutoff_day`` and the actual month-end spend for each app and month.

    An app is included if it was billed by ``cutoff_day`` or in the previous month. Each service's highest daily spend
    goes into ``peaks``, because spikes and flat fees don't recur within a month. The other days count as ``running``
    if the service was still billed on ``cutoff_day``, otherwise as ``stopped``.
    """
    daily_groups = filter_dated_app_lines(ledger).groupBy(
        "tag_app", "usage_month", "service", dayofmonth("usage_date").alias("day")
    )
    is_observed = col("day") <= cutoff_day
    service_spend_df = (
        daily_groups.agg(sum_spend().alias("amount"))
        .groupBy("tag_app", "usage_month", "service")
        .agg(
            sum_spend(is_observed).alias("so_far"),
            sum_spend().alias("actual"),
            F.max(when(is_observed, col("amount"))).alias("peak"),
            F.max("amount").alias("month_peak"),
            bool_or(col("day") == cutoff_day).alias("still_billed"),
        )
    )
    is_same_month = col("ahead") == 0
    non_peak_spend = col("so_far") - col("peak")
    exploded_df = service_spend_df.withColumn("ahead", explode(lit([0, 1])))
    features_df = exploded_df.groupBy(
        "tag_app", add_months("usage_month", "ahead").alias("usage_month")
    ).agg(
        round_money(total("so_far", is_same_month)).alias("spend_so_far"),
        round_money(total("actual", is_same_month)).alias("actual"),
        total(non_peak_spend, is_same_month & col("still_billed")).alias("running"),
        total(non_peak_spend, is_same_month & ~col("still_billed")).alias("stopped"),
        total("peak", is_same_month).alias("peaks"),
        total(col("actual") - col("month_peak"), ~is_same_month).alias("last_month"),
        bool_or(~is_same_month | col("peak").isNotNull()).alias("seen"),
    )
    return features_df.filter("seen").drop("seen")


def forecast_spend(
    ledger: DataFrame, cutoff: date, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return forecast and actual spend in the month of ``cutoff`` for each app active since the previous month.

    The baseline extends ongoing spend at its current run rate. Its residuals are fitted on all earlier months by least
    absolute deviations, which is robust to a few large spikes. Logs the error alongside that of linear extrapolation.
    """
    month = cutoff.replace(day=1)
    features_df = checkpoint(
        build_app_month_features(ledger.filter(col("usage_month") <= month), cutoff.day)
    )
    spend_to_date = col("spend_so_far").cast("double")
    extrapolated = (
        spend_to_date * calendar.monthrange(month.year, month.month)[1] / cutoff.day
    )

    remaining_ratio = (
        greatest(dayofmonth(last_day("usage_month")) - cutoff.day, lit(0)) / cutoff.day
    )
    features = {name: col(name).cast("double") * remaining_ratio for name in FEATURES}
    baseline = spend_to_date + features["running"]
    training_df = features_df.filter(col("usage_month") < month)
    forecast = F.round(
        baseline
        + fit_least_absolute(
            training_df, list(features.values()), col("actual") - baseline
        ),
        2,
    )

    current_df = features_df.filter(col("usage_month") == month)
    errors = current_df.agg(
        *[
            total(F.abs(prediction - col("actual")))
            for prediction in (forecast, extrapolated)
        ]
    ).first()
    log.info(
        "Summed absolute error for %s: %.2f, against %.2f by extrapolation",
        f"{month:%Y-%m}",
        *errors,
    )
    should_warn = budget.alerts(forecast).alias("warn")
    return current_df.select(
        "tag_app", "spend_so_far", forecast.alias("forecast"), "actual", should_warn
    )
