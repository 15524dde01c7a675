"""Cost breakdowns by service, environment and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    greatest,
    grouping_id,
    lag,
    lit,
    when,
)

from tallyhouse.functions.numbers import (
    Number,
    to_decimal,
    round_money,
    percent,
    integer_divide,
    rounded_ratio,
    total,
)
from tallyhouse.plans.costs.ledger import (
    classified,
    with_counts_and_tag_flags,
    sum_spend,
)
from tallyhouse.sources.workspace import checkpoint

CUBE_DIMENSIONS = ("usage_month", "service", "tag_env", "tag_app")


def with_share(df: DataFrame, amount_column: str, share_column: str) -> DataFrame:
    """Add each row's percentage of a column's total, using a scalar subquery to avoid a single-partition window."""
    grand_total = df.select(round_money(F.sum(amount_column))).scalar()
    return (
        df.withColumn("_whole", grand_total)
        .withColumn(share_column, percent(amount_column, "_whole"))
        .drop("_whole")
    )


def summary(ledger: DataFrame) -> DataFrame:
    """Return one row with the record count, date range, total spend, and spend missing a service or usage type."""
    return with_counts_and_tag_flags(ledger).agg(
        total("line_items").alias("records"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        sum_spend(classified()).alias("total"),
        sum_spend(~classified()).alias("unclassified"),
    )


def by_service(ledger: DataFrame, split: Sequence[str] | None = None) -> DataFrame:
    """Return spend and share of total per service and usage type, largest first.

    If ``split`` is given, only those services are broken down by usage type.
    """
    usage_type = (
        col("usage_type")
        if split is None
        else when(col("service").isin(*split), col("usage_type"))
    )
    service_spend = (
        ledger.filter(classified())
        .groupBy("service", usage_type.alias("usage_type"))
        .agg(sum_spend().alias("amount"))
    )
    return with_share(service_spend, "amount", "pct_of_total").orderBy(
        desc("amount"), "service", "usage_type"
    )


def env_spend_ratio(
    ledger: DataFrame, numerator_env: str = "prod", denominator_env: str = "dev"
) -> DataFrame:
    """Return one row with the spend ratio between two environments. The ratio is null if either is absent."""

    def sum_env_spend(env: str) -> Column:
        matches_env = col("tag_env") == env
        return when(bool_or(matches_env), sum_spend(matches_env))

    env_totals = ledger.agg(
        sum_env_spend(numerator_env).alias("above"),
        sum_env_spend(denominator_env).alias("below"),
    )
    return env_totals.select(rounded_ratio("above", "below", 1).alias("ratio"))


def by_env(ledger: DataFrame) -> DataFrame:
    """Return spend, priced line item count and share per unnormalized environment tag, with the prod-to-dev ratio."""
    env_groups = (
        with_counts_and_tag_flags(ledger)
        .filter(col("tag_env").isNotNull())
        .groupBy("tag_env")
    )
    env_groups = checkpoint(
        env_groups.agg(
            sum_spend().alias("amount"), total("priced_items").alias("line_items")
        )
    )
    shares = with_share(env_groups, "amount", "pct").withColumnRenamed(
        "amount", "total_spend"
    )
    return shares.withColumn("prod_dev_ratio", env_spend_ratio(env_groups).scalar())


def spend_by_month(ledger: DataFrame) -> DataFrame:
    """Return the ``total`` spend for each calendar month that has line items."""
    return (
        ledger.filter(col("usage_date").isNotNull())
        .groupBy("usage_month")
        .agg(sum_spend().alias("total"))
    )


def monthly_trend(ledger: DataFrame, bar_unit: Number = 20) -> DataFrame:
    """Return each month's spend, its bar chart length, and its change from the previous month with line items."""
    # An unpartitioned window is safe here because there is only one row per month.
    previous_total = lag("total").over(Window.orderBy("usage_month"))
    delta = round_money(col("total") - col("earlier"))
    trend = spend_by_month(ledger).withColumn("earlier", previous_total)
    return trend.select(
        "usage_month",
        "total",
        greatest(integer_divide("total", f"{to_decimal(bar_unit):f}"), lit(0)).alias(
            "bar_units"
        ),
        delta.alias("delta"),
        percent("total - earlier", "earlier").alias("pct"),
        when(delta > 0, "UP").when(delta <= 0, "DOWN").alias("direction"),
    ).orderBy("usage_month")


def monthly_changes(ledger: DataFrame, first_only: bool = False) -> DataFrame:
    """Return month-over-month spend changes, or only the earliest one if ``first_only`` is set."""
    changes = (
        monthly_trend(ledger)
        .filter(col("delta").isNotNull())
        .drop("total", "bar_units")
    )
    return changes.orderBy("usage_month").limit(1) if first_only else changes


def cube(ledger: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Return line item counts and spend for every subset of ``dimensions``. ``rolled_up`` is the grouping ID bitmask.

    Line items are pre-aggregated at the finest grain, so they are processed once rather than once per grouping set.
    """
    pre_aggregated = ledger.groupBy(*dimensions).agg(
        count("*").alias("line_items"), sum_spend().alias("amount")
    )
    cubed = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("line_items").alias("line_items"),
        sum_spend().alias("amount"),
    )
    return cubed.select("rolled_up", *dimensions, "line_items", "amount")
