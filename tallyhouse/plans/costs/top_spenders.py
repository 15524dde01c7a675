"""Top apps and services by monthly spend, using sketches whose size is independent of the number of apps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.heavy_hitters import find_heavy_hitters
from tallyhouse.plans.costs.ledger import sum_spend, tag_value


def find_top_spenders(
    ledger: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every app and service pair with at least ``min_share`` of a month's gross spend (excluding credits).

    Spend is underestimated by less than ``max_error`` of the gross spend, and no pair below
    ``min_share - max_error`` is returned.
    """
    charges_df = ledger.filter(col("usage_date").isNotNull() & (col("amount") > 0))
    charges_df = charges_df.select("usage_month", tag_value("app"), "service", "amount")
    estimates_df = find_heavy_hitters(
        charges_df,
        ["usage_month"],
        ["tag_app", "service"],
        "amount",
        math.ceil(2 / max_error),
    )
    # Small enough to broadcast: one row per calendar month.
    gross_df = broadcast(
        charges_df.groupBy("usage_month").agg(sum_spend().alias("gross_spend"))
    )
    return (
        estimates_df.join(gross_df, "usage_month")
        .filter(col("estimate") >= (min_share - max_error / 2) * col("gross_spend"))
        .select(
            "usage_month",
            "tag_app",
            "service",
            "gross_spend",
            F.round("estimate", 2).alias("spend_estimate"),
        )
    )
