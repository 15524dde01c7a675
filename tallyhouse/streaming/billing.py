"""Streaming jobs for billing line items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, date_add, explode, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.plans.costs.budgets import DEFAULT_BUDGET, Budget, monthly_actuals
from tallyhouse.plans.costs.ledger import (
    with_counts_and_tag_flags,
    sum_spend,
    to_ledger,
    unattributable,
)
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.streaming.runner import merge_each_batch

ALERTS_SCHEMA = (
    "tag_app string, usage_month date, actual decimal(28,2), over_budget boolean"
)
WINDOWS_SCHEMA = "last_date date, service string, line_items bigint, amount decimal(28,2), unattributable decimal(28,2), year int"


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of apps and months whose spend exceeds the alert threshold."""
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(ALERTS_SCHEMA),
        ["tag_app", "usage_month"],
        "usage_month",
    )


def start_budget_alerts(
    billing: DataFrame,
    alerts: KeyedTable,
    checkpoint: str,
    budget: Budget = DEFAULT_BUDGET,
    until_drained: bool = False,
) -> StreamingQuery:
    """Maintain an ``alerts_table``. An alert is deleted when credits bring spend back within the threshold."""
    actual = col("actual")
    monthly_df = monthly_actuals(to_ledger(billing)).withColumn(
        "over_budget", budget.overrun(actual)
    )
    upsert = partial(alerts.upsert, delete_if=~budget.alerts(actual))
    return merge_each_batch(monthly_df, upsert, checkpoint, until_drained, cache=False)


def windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rolling spend per service, partitioned by the ``year`` in which each window ends."""
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(WINDOWS_SCHEMA),
        ["last_date", "service"],
        "year",
    )


def start_rolling_spend(
    billing: DataFrame,
    windows: KeyedTable,
    checkpoint: str,
    days: int = 7,
    until_drained: bool = False,
) -> StreamingQuery:
    """Maintain a ``windows_table`` of line counts and spend per service over the ``days`` ending on each ``last_date``.

    Line items are partially aggregated before the shuffle, and each micro-batch upserts only the windows it changes.
    """
    ledger_df = with_counts_and_tag_flags(to_ledger(billing)).dropna(
        subset=["usage_date", "service"]
    )
    last_date = explode(
        array(*[date_add("usage_date", offset) for offset in range(days)])
    )
    exploded_df = ledger_df.withColumn("untagged", unattributable()).withColumn(
        "last_date", last_date
    )
    totals_df = exploded_df.groupBy(
        year("last_date").alias("year"), "last_date", "service"
    ).agg(
        count("*").alias("line_items"),
        sum_spend().alias("amount"),
        sum_spend(col("untagged")).alias("unattributable"),
    )
    return merge_each_batch(
        totals_df, windows.upsert, checkpoint, until_drained, cache=False
    )
