"""Month-over-month spend changes and daily anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    datediff,
    explode,
    get,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.numbers import Number, to_decimal, round_money
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.plans.costs.ledger import filter_dated_app_lines, sum_spend, tag_value
from tallyhouse.sources.workspace import checkpoint


def month_over_month(
    ledger: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Compare monthly spend by ``dimensions`` with the previous calendar month, omitting the ledger's first month.

    Each group's total is exploded into its own month and the next, so groups missing from either need no outer join.
    """
    dated_df = ledger.filter(col("usage_date").isNotNull())
    monthly_df = checkpoint(
        dated_df.groupBy("usage_month", *dimensions).agg(sum_spend().alias("amount"))
    )
    dimension_cols = monthly_df.columns[1:-1]
    exploded_df = monthly_df.withColumn("ahead", explode(lit([0, 1])))
    comparison_df = exploded_df.groupBy(
        add_months("usage_month", "ahead").alias("usage_month"), *dimension_cols
    ).agg(
        sum_spend(col("ahead") == 1).alias("previous_amount"),
        sum_spend(col("ahead") == 0).alias("amount"),
    )
    month_range = monthly_df.select(
        struct(F.min("usage_month").alias("first"), F.max("usage_month").alias("last"))
    ).scalar()
    return comparison_df.filter(
        (col("usage_month") > month_range["first"])
        & (col("usage_month") <= month_range["last"])
    )


def delta() -> Column:
    """Return the change in spend for a ``month_over_month`` row."""
    return round_money(col("amount") - col("previous_amount")).alias("delta")


def top_movers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` app and service pairs by absolute change in spend."""
    changed_df = (
        month_over_month(ledger, [tag_value("app"), "service"])
        .select("*", delta())
        .filter(col("delta") != 0)
    )
    order_by = ["abs(delta) DESC", "tag_app NULLS LAST", "service NULLS LAST"]
    top_df = top_per_key(changed_df, ["usage_month"], order_by, top_n, "place")
    return top_df.select(
        "usage_month",
        "place",
        "tag_app",
        "service",
        "previous_amount",
        "amount",
        "delta",
    )


def detect_daily_anomalies(
    ledger: DataFrame,
    lookback_days: int = 28,
    min_history: int = 14,
    factor: Number = 3,
    min_excess: Number = 10,
) -> DataFrame:
    """Find days when spend is over ``factor`` times its trailing median and at least ``min_excess`` above that median.

    Daily totals are collected into one array per app and service, bounded in size by the date range. A median is never
    below the minimum, so history is sorted only for the few days at least ``min_excess`` above the group's minimum.
    """
    group_keys = ["tag_app", "service"]
    lines_df = filter_dated_app_lines(ledger).filter(col("service").isNotNull())
    daily_df = lines_df.groupBy(*group_keys, "usage_date").agg(
        sum_spend().alias("amount")
    )
    series_df = daily_df.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("usage_date", "amount"))).alias("days"),
        F.min("amount").alias("cheapest"),
    )
    candidates_df = series_df.select(
        "*", posexplode("days").alias("earlier_days", "day")
    ).filter(
        (col("earlier_days") >= min_history)
        & (col("day.amount") >= col("cheapest") + to_decimal(min_excess))
    )

    lookback_rows = least("earlier_days", lit(lookback_days))
    candidates_df = candidates_df.select(
        *group_keys,
        "day",
        F.slice("days", col("earlier_days") - lookback_rows + 1, lookback_rows).alias(
            "before"
        ),
    )
    recent_days = F.filter(
        "before",
        lambda prior_day: datediff("day.usage_date", prior_day.usage_date)
        <= lookback_days,
    )
    # Explode a single-element array so the filter below doesn't recompute the history for each reference.
    history_df = candidates_df.select(
        *group_keys,
        "day.*",
        explode(array(sort_array(recent_days["amount"]))).alias("history"),
    )

    history_size = size("history")
    middle_values = [
        get("history", shiftright(index, 1))
        for index in (history_size - 1, history_size)
    ]
    baseline = (middle_values[0] + middle_values[1]) * to_decimal(0.5)
    is_anomaly = (col("amount") > baseline * to_decimal(factor)) & (
        col("amount") >= baseline + to_decimal(min_excess)
    )
    return history_df.filter((history_size >= min_history) & is_anomaly).select(
        *group_keys,
        "usage_date",
        "amount",
        baseline.cast("double").alias("baseline"),
        history_size.alias("history_days"),
    )
