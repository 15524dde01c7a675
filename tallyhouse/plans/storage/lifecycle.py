"""Evaluate the landing zone's lifecycle rule against the inventory as of a given date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.numbers import Number, to_decimal, round_money, percent, total
from tallyhouse.functions.rows import create_literal_table


@dataclass(frozen=True)
class StorageTier:
    """A storage tier that objects enter at ``from_age`` days, with its price per byte relative to the first tier."""

    name: str
    from_age: int
    price: Number


EXPIRED = "EXPIRED"

# Ordered from hot to cold. The first tier also covers objects created after the inventory date.
TIERS = (
    StorageTier("STANDARD", 0, 1),
    StorageTier("STANDARD_IA", 7, 0.55),
    StorageTier("DEEP_ARCHIVE", 30, 0.05),
    StorageTier(EXPIRED, 90, 0),
)


def _lookup(key_column: str, mapping: Mapping[str, Any]) -> Column:
    return coalesce(
        *[when(col(key_column) == name, value) for name, value in mapping.items()]
    )


def tier_for_age(age: Column, tiers: Sequence[StorageTier]) -> Column:
    """Return the name of the target tier for an object of the given age."""
    tier_cases = [when(age >= tier.from_age, tier.name) for tier in reversed(tiers[1:])]
    return coalesce(*tier_cases, lit(tiers[0].name))


def landing_objects(
    inventory: DataFrame, as_of: date, tiers: Sequence[StorageTier]
) -> DataFrame:
    """Return landing zone objects, excluding delete markers, with their ``age`` in calendar days and target ``tier``."""
    objects = inventory.filter(
        (col("lake_zone") == "landing") & ~col("is_delete_marker")
    )
    with_age = objects.withColumn(
        "age", datediff(lit(as_of), col("created_at").cast("date"))
    )
    return with_age.withColumn("tier", tier_for_age(col("age"), tiers))


def _volume_aggregates() -> list[Column]:
    return [count("*").alias("objects"), total("size_bytes").alias("total_bytes")]


def retention_tiers(
    inventory: DataFrame, as_of: date, tiers: Sequence[StorageTier] = TIERS
) -> DataFrame:
    """Count objects and bytes per bucket and target tier, regardless of current storage class."""
    return (
        landing_objects(inventory, as_of, tiers)
        .groupBy("bucket_name", "tier")
        .agg(*_volume_aggregates())
    )


def find_overdue_objects(
    inventory: DataFrame, as_of: date, tiers: Sequence[StorageTier] = TIERS
) -> DataFrame:
    """Find objects overdue for expiration or transition to a colder tier. Unknown storage classes never transition."""
    transition_days = {tier.name: tier.from_age for tier in tiers}
    is_overdue = (col("tier") == EXPIRED) | (
        _lookup("storage_class", transition_days) < _lookup("tier", transition_days)
    )
    return (
        landing_objects(inventory, as_of, tiers)
        .filter(is_overdue)
        .select(
            "version_id",
            "bucket_name",
            "object_key",
            "storage_class",
            "size_bytes",
            col("tier").alias("due_tier"),
            (col("age") - _lookup("tier", transition_days)).alias("days_overdue"),
        )
    )


def savings(
    inventory: DataFrame, as_of: date, tiers: Sequence[StorageTier] = TIERS
) -> DataFrame:
    """Compute each bucket's relative storage cost, both current and under the lifecycle rule.

    Savings are measured against keeping every object in the hottest tier.
    """
    prices = {tier.name: to_decimal(tier.price) for tier in tiers}
    class_prices = {name: price for name, price in prices.items() if name != EXPIRED}
    current_price = coalesce(
        _lookup("storage_class", class_prices), lit(prices[tiers[0].name])
    )
    volumes = (
        landing_objects(inventory, as_of, tiers)
        .groupBy("bucket_name", "storage_class", "tier")
        .agg(*_volume_aggregates())
    )
    bucket_costs = volumes.groupBy("bucket_name").agg(
        F.sum("total_bytes").alias("total_bytes"),
        round_money(F.sum(col("total_bytes") * current_price)).alias("present_cost"),
        round_money(F.sum(col("total_bytes") * _lookup("tier", prices))).alias(
            "ruled_cost"
        ),
    )
    return bucket_costs.withColumn(
        "saving_pct", percent("total_bytes - ruled_cost", "total_bytes")
    )


def forecast(
    inventory: DataFrame,
    as_of: date,
    days: int = 90,
    tiers: Sequence[StorageTier] = TIERS,
) -> DataFrame:
    """Forecast the volume of existing objects per tier for ``as_of`` and the next ``days`` days, including empty tiers.

    Objects of the same age transition together, so they are aggregated into age cohorts before exploding by day.
    """
    cohorts = (
        landing_objects(inventory, as_of, tiers)
        .groupBy("age")
        .agg(*_volume_aggregates())
    )
    daily_cohorts = cohorts.withColumn("ahead", explode(sequence(lit(0), lit(days))))
    projected = daily_cohorts.select(
        "ahead",
        tier_for_age(col("age") + col("ahead"), tiers).alias("tier"),
        "objects",
        "total_bytes",
    )
    zero_rows = [(day, tier.name, 0, 0) for day in range(days + 1) for tier in tiers]
    return (
        projected.unionByName(
            create_literal_table(inventory.sparkSession, zero_rows, projected.schema)
        )
        .groupBy(date_add(lit(as_of), "ahead").alias("as_of_date"), "tier")
        .agg(
            F.sum("objects").alias("objects"), F.sum("total_bytes").alias("total_bytes")
        )
    )
