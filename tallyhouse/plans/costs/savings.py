"""Spend by category and estimated savings from spot instances, lifecycle rules and auto-termination."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, trim, weekday

from tallyhouse.functions.numbers import Number, to_decimal, round_money, percent
from tallyhouse.functions.rows import explode_records
from tallyhouse.operators.ordered import scan_groups, range_partition
from tallyhouse.plans.costs.ledger import (
    classified,
    with_counts_and_tag_flags,
    sum_spend,
    tag_value,
    unattributable,
)

CATEGORIES = ("on_demand", "spot", "ebs", "s3", "compute", "storage", "requests")

# SQL predicates on service and usage type that define each category.
CATEGORY_FILTERS = {
    "on_demand": "usage_type LIKE 'BoxUsage%'",
    "spot": "usage_type LIKE 'SpotUsage%'",
    "ebs": "service = 'EC2-Other'",
    "s3": "service = 'AmazonS3'",
    "storage": "usage_type RLIKE '(?i)storage'",
    "requests": "service = 'AmazonS3' AND usage_type RLIKE '(?i)requests'",
}


@dataclass(frozen=True)
class SavingsLever:
    """A cost optimization that saves a fraction of one category's spend, between ``low`` and ``high``."""

    name: str
    category: str
    low: Number
    high: Number


# Spot migration, auto-termination of idle clusters and storage lifecycle rules. The first two both apply to
# on-demand spend and are summed without adjusting for the overlap, so their high estimates add up to 100% of it.
LEVERS = (
    SavingsLever("spot", "on_demand", 0.6, 0.8),
    SavingsLever("idle", "on_demand", 0.1, 0.2),
    SavingsLever("lifecycle", "s3", 0.4, 0.5),
)


def category_spend(category: str) -> Column:
    """Return an aggregate expression for one category's spend. Requires ``with_counts_and_tag_flags``.

    Categories overlap, so each is summed separately.
    """
    if category == "compute":
        return round_money(category_spend("on_demand") + category_spend("ebs")).alias(
            category
        )
    predicates = {"total": classified, "unattributable": unattributable}
    return sum_spend(
        predicates[category]()
        if category in predicates
        else expr(CATEGORY_FILTERS[category])
    ).alias(category)


def _base_spend_columns(levers: Sequence[SavingsLever]) -> list[Column]:
    return [
        category_spend(category)
        for category in dict.fromkeys(lever.category for lever in levers)
    ]


def _savings_columns(levers: Sequence[SavingsLever]) -> dict[str, Column]:
    """Build the combined, unrounded savings of ``levers`` from columns named after their categories."""
    return {
        "savings_low": sum(
            col(lever.category) * to_decimal(lever.low) for lever in levers
        ),
        "savings_high": sum(
            col(lever.category) * to_decimal(lever.high) for lever in levers
        ),
    }


def category_totals(
    ledger: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each category's spend and its percentage of the total."""
    totals_df = with_counts_and_tag_flags(ledger).agg(
        *map(category_spend, [*categories, "total"])
    )
    categories_df = totals_df.select(
        "total",
        explode_records(
            {"category": name, "amount": totals_df[name]} for name in categories
        ),
    )
    return categories_df.select(
        "category", "amount", percent("amount", "total").alias("pct")
    )


def storage_split(ledger: DataFrame) -> DataFrame:
    """Return one row with storage charges across all services, S3 request charges and total S3 spend."""
    return ledger.agg(
        *map(category_spend, ["storage", "requests", "s3"])
    ).withColumnRenamed("s3", "s3_total")


def compute_unrounded_savings(
    ledger: DataFrame, levers: Sequence[SavingsLever] = LEVERS
) -> DataFrame:
    """Return the ledger ``total``, base spend and unrounded savings for each lever, plus a ``combined`` row."""
    totals_df = with_counts_and_tag_flags(ledger).agg(
        category_spend("total"), *_base_spend_columns(levers)
    )
    lever_rows = [
        {
            "lever": lever.name,
            "base": totals_df[lever.category],
            **_savings_columns([lever]),
        }
        for lever in levers
    ]
    return totals_df.select(
        "total",
        explode_records(
            [
                *lever_rows,
                {
                    "lever": "combined",
                    "base": totals_df.total,
                    **_savings_columns(levers),
                },
            ]
        ),
    )


def projection(ledger: DataFrame, levers: Sequence[SavingsLever] = LEVERS) -> DataFrame:
    """Estimate low and high savings and remaining spend over the full ledger period, rounding only at the end."""
    low = col("savings_low")
    high = col("savings_high")
    total_spend = col("total")
    return compute_unrounded_savings(ledger, levers).select(
        "lever",
        "base",
        round_money(low).alias("savings_low"),
        round_money(high).alias("savings_high"),
        round_money(total_spend - high).alias("new_low"),
        round_money(total_spend - low).alias("new_high"),
        percent("savings_low", "total", places=0).alias("pct_low"),
        percent("savings_high", "total", places=0).alias("pct_high"),
    )


def weekend_idle_spend(ledger: DataFrame, production_env: str = "prod") -> DataFrame:
    """Return each app's on-demand spend and the portion incurred on weekends in non-production environments.

    This measures the idle spend that the idle lever only assumes. Line items without an environment are not idle.
    """
    is_idle = (weekday("usage_date") >= 5) & (
        lower(trim(tag_value("env"))) != production_env
    )
    by_app = ledger.filter(CATEGORY_FILTERS["on_demand"]).groupBy(tag_value("app"))
    by_app = by_app.agg(
        sum_spend().alias("on_demand"), sum_spend(is_idle).alias("idle")
    )
    return by_app.withColumn("idle_pct", percent("idle", "on_demand"))


def rank_apps_by_savings(
    ledger: DataFrame, levers: Sequence[SavingsLever] = LEVERS
) -> DataFrame:
    """Rank all apps by low savings estimate, with a running total. Untagged spend is grouped under a null app."""
    apps_df = (
        with_counts_and_tag_flags(ledger)
        .groupBy(tag_value("app"))
        .agg(*_base_spend_columns(levers))
    )
    apps_df = apps_df.withColumns(
        {
            name: round_money(savings)
            for name, savings in _savings_columns(levers).items()
        }
    )
    partitioned = range_partition(
        apps_df, [], [-col("savings_low"), col("tag_app").isNull(), "tag_app"]
    )
    ranked_df = scan_groups(
        partitioned, [], running={"place": lit(1), "cumulative_low": col("savings_low")}
    )
    return ranked_df.select(
        *apps_df.columns,
        "place",
        round_money(col("cumulative_low")).alias("cumulative_low"),
    )
