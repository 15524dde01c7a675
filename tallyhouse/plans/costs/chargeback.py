"""Allocate spend to cost centers so that totals reconcile to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    signum,
    when,
)

from tallyhouse.functions.numbers import to_decimal, round_money, pro_rata
from tallyhouse.plans.costs.ledger import sum_spend, tag_value

ALLOCATION_KEY = ("usage_month", "tag_app")
CENT = to_decimal("0.01")


def allocate_costs(ledger: DataFrame) -> DataFrame:
    """Allocate each app's monthly spend to cost centers, splitting untagged spend by the largest remainder method.

    Untagged spend is prorated across cost centers with positive direct spend. If there are none, it stays on a row
    with a null cost center. Lines are pre-aggregated, so each app-month window partition has one row per cost center.
    """
    center_spend_df = ledger.groupBy(
        "usage_month", tag_value("app"), tag_value("costcenter")
    ).agg(sum_spend().alias("amount"))
    amount = col("amount")
    is_untagged = col("tag_costcenter").isNull()
    cents = (amount / CENT).cast("decimal(28,0)")
    window = Window.partitionBy(*ALLOCATION_KEY)

    weighted_df = center_spend_df.withColumn(
        "weight", when(~is_untagged & (amount > 0), cents)
    ).withColumns(
        {
            "weights": F.sum("weight").over(window),
            "to_share": F.sum(when(is_untagged, cents).otherwise(0)).over(window),
        }
    )
    whole_cents, remainder = pro_rata("abs(to_share)", "weight", "weights")
    prorated_df = weighted_df.withColumns({"whole": whole_cents, "fraction": remainder})

    remainder_rank = row_number().over(
        window.orderBy(desc_nulls_last("fraction"), "tag_costcenter")
    )
    unallocated_cents = F.abs("to_share") - F.sum("whole").over(window)
    share = (
        (col("whole") + (remainder_rank <= unallocated_cents).cast("int"))
        * signum("to_share").cast("int")
        * CENT
    )
    allocated_df = prorated_df.withColumns(
        {
            "direct_amount": round_money(when(is_untagged, 0).otherwise(amount)),
            "shared_amount": round_money(
                when(is_untagged, amount).otherwise(coalesce(share, lit(0)))
            ),
        }
    )
    charged = round_money(col("direct_amount") + col("shared_amount")).alias("charged")
    return allocated_df.filter(~is_untagged | col("weights").isNull()).select(
        *ALLOCATION_KEY, "tag_costcenter", "direct_amount", "shared_amount", charged
    )
