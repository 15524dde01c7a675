"""Monthly budgets per app."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tallyhouse.functions.numbers import Number, to_decimal, round_money, percent
from tallyhouse.plans.costs.ledger import filter_dated_app_lines, sum_spend


@dataclass(frozen=True)
class Budget:
    """A monthly spend ``limit`` that alerts when spend strictly exceeds ``threshold_pct`` percent of it."""

    limit: Number = 100
    threshold_pct: Number = 80

    def alerts(self, amount: Column) -> Column:
        return amount > to_decimal(self.limit) * to_decimal(self.threshold_pct) / 100

    def overrun(self, amount: Column) -> Column:
        return amount > to_decimal(self.limit)


DEFAULT_BUDGET = Budget()


def monthly_actuals(ledger: DataFrame) -> DataFrame:
    """Aggregate ``actual`` spend by app and month, including credits. Supports streaming DataFrames."""
    return (
        filter_dated_app_lines(ledger)
        .groupBy("tag_app", "usage_month")
        .agg(sum_spend().alias("actual"))
    )


def alerts(
    ledger: DataFrame, budget: Budget = DEFAULT_BUDGET, app: str | None = None
) -> DataFrame:
    """Compare each app's monthly spend with the budget, optionally filtering to an exact match on ``app``."""
    actual = col("actual")
    monthly_df = monthly_actuals(
        ledger if app is None else ledger.filter(col("tag_app") == app)
    )
    pct_of_limit = percent("actual", f"{to_decimal(budget.limit):f}")
    return monthly_df.withColumns(
        {"pct_of_limit": pct_of_limit, "alert": budget.alerts(actual)}
    )


def find_breach_days(ledger: DataFrame, budget: Budget = DEFAULT_BUDGET) -> DataFrame:
    """Find when month-to-date spend first exceeded the threshold and the limit, even if credits later offset it."""
    daily_df = (
        filter_dated_app_lines(ledger)
        .groupBy("tag_app", "usage_month", "usage_date")
        .agg(sum_spend().alias("amount"))
    )
    month_window = Window.partitionBy("tag_app", "usage_month").orderBy("usage_date")
    cumulative_df = daily_df.withColumn(
        "to_date",
        round_money(
            F.sum("amount").over(month_window.rowsBetween(Window.unboundedPreceding, 0))
        ),
    )
    alert_date = when(budget.alerts(col("to_date")), col("usage_date"))
    monthly_df = cumulative_df.groupBy("tag_app", "usage_month").agg(
        F.min(alert_date).alias("alert_date"),
        min_by("to_date", alert_date).alias("spend_at_alert"),
        F.min(when(budget.overrun(col("to_date")), col("usage_date"))).alias(
            "overrun_date"
        ),
        sum_spend().alias("actual"),
    )
    return monthly_df.filter(col("alert_date").isNotNull())
