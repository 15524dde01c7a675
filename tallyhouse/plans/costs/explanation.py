"""Attribute each month's change in spend to a few non-overlapping slices."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import round_money, percent
from tallyhouse.functions.rows import create_literal_table
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.operators.joins import KEY_SLOTS, repartition_by_key
from tallyhouse.plans.costs.changes import delta, month_over_month
from tallyhouse.plans.costs.ledger import TAGS, tag_value
from tallyhouse.sources.workspace import materialize_table

DIMENSIONS = ("service", "usage_type", *[f"tag_{tag}" for tag in TAGS])
MISSING, REST = "(missing)", "(everything else)"

# A slice covering all of a month's spend needs this many times the change of a tiny slice to outrank it.
BREADTH_PENALTY = 4
SCORE_SQL = f"abs(change) / (1 + {BREADTH_PENALTY - 1} * try_divide(volume, whole))"

# Top cells per requested slice used to set the score threshold. Affects the number of search passes, not the result.
CELLS_PER_SLICE = 4


def explain_changes(ledger: DataFrame, max_slices: int = 5) -> DataFrame:
    """Split each month's change in spend into up to ``max_slices`` slices and a residual row that together sum to it.

    A slice constrains a subset of service, usage type and tags; the other dimensions are null. Slices are selected
    greedily by absolute change, penalized by their share of spend, so a spike is attributed to its app rather than
    just its environment. Each slice must differ from every earlier one on a dimension that both constrain, which
    guarantees that no line is counted twice.
    """
    dimension_cols = [col("service"), col("usage_type"), *map(tag_value, TAGS)]
    filled_cols = [
        coalesce(column, lit(MISSING)).alias(name)
        for name, column in zip(DIMENSIONS, dimension_cols)
    ]
    cells_df = materialize_table(month_over_month(ledger, filled_cols), "cells")
    return _sum_by_slice(cells_df, _select_slices(cells_df, max_slices))


def _overlaps_selected_slice() -> Column:
    """Build the join condition for overlap with a selected slice: same month, equal on dimensions both constrain."""
    conditions = [f"coalesce(pick.{name} = {name}, true)" for name in DIMENSIONS]
    return expr(" AND ".join(["usage_month = picked_month", *conditions]))


def _select_slices(cells_df: DataFrame, max_slices: int) -> DataFrame:
    """Greedily select each month's highest-scoring non-overlapping slices, with the selection order in ``index``.

    A cell is a slice that constrains every dimension, so any uncovered cell's score is a lower bound for the next
    selection. Each pass therefore aggregates only slices that can reach a threshold set by the top uncovered cells.
    A month that runs out of candidates is searched again with a lower threshold, and each pass selects at least one
    slice for it. The data collected to the driver is bounded by the number of months.
    """
    # Whole cents sum exactly as doubles, and several times faster than as decimals.
    cents_df = cells_df.selectExpr(
        "usage_month",
        *DIMENSIONS,
        "double(100 * (amount - previous_amount)) AS change",
        "double(100 * (abs(amount) + abs(previous_amount))) AS volume",
    )
    spark = cells_df.sparkSession
    volume_by_month = dict(
        cents_df.groupBy("usage_month").agg(F.sum("volume")).collect()
    )
    best_slice = min_by(
        struct(*DIMENSIONS), struct(-col("score"), "fixed", *DIMENSIONS)
    )
    schema = f"picked_month date, pick struct<{', '.join(f'{name}: string' for name in DIMENSIONS)}>, index int"
    selected_by_month = {month: [] for month in volume_by_month}

    def build_selected_df() -> DataFrame:
        rows = [
            (month, selected, index)
            for month, slices in selected_by_month.items()
            for index, selected in enumerate(slices)
        ]
        return create_literal_table(spark, rows, schema)

    def filter_non_overlapping(df: DataFrame, months: list[date]) -> DataFrame:
        volumes_df = create_literal_table(
            spark,
            [(month, volume_by_month[month]) for month in months],
            "usage_month date, whole double",
        )
        return df.join(broadcast(volumes_df), "usage_month").join(
            broadcast(build_selected_df()), _overlaps_selected_slice(), "anti"
        )

    def get_pending_months(months: Iterable[date]) -> list[date]:
        return [month for month in months if len(selected_by_month[month]) < max_slices]

    pending_months = get_pending_months(volume_by_month)
    while pending_months and (
        thresholds := _compute_score_thresholds(
            filter_non_overlapping(cents_df, pending_months),
            CELLS_PER_SLICE * max_slices,
        )
    ):
        months = list(thresholds)
        candidates_df = materialize_table(
            _find_candidate_slices(
                filter_non_overlapping(cents_df, months), thresholds
            ),
            "slices",
        )
        while months:
            best_by_month = dict(
                filter_non_overlapping(candidates_df, months)
                .groupBy("usage_month")
                .agg(best_slice)
                .collect()
            )
            for month, selected in best_by_month.items():
                selected_by_month[month].append(selected.asDict())
            months = get_pending_months(best_by_month)
        pending_months = get_pending_months(thresholds)
    return build_selected_df()


def _compute_score_thresholds(cells_df: DataFrame, top_n: int) -> dict[date, float]:
    """Return the lowest score among each month's ``top_n`` changed cells, omitting months with none."""
    scored_df = cells_df.filter("change != 0").selectExpr(
        "usage_month", f"{SCORE_SQL} AS score"
    )
    top_df = top_per_key(scored_df, ["usage_month"], ["score DESC"], top_n, "place")
    return dict(top_df.groupBy("usage_month").agg(F.min("score")).collect())


def _find_candidate_slices(
    cells_df: DataFrame, thresholds: dict[date, float]
) -> DataFrame:
    """Find all slices, over any subset of dimensions, whose score meets their month's threshold."""
    thresholds_df = create_literal_table(
        cells_df.sparkSession, thresholds.items(), "usage_month date, floor double"
    )
    month_cols = ["usage_month", "whole", "floor"]
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "volume")]
    pooled_df = (
        _pool_minor_values(cells_df, broadcast(thresholds_df))
        .groupBy(*month_cols, *DIMENSIONS)
        .agg(*sum_exprs)
    )

    # Bit n of the subset bitmask means the slice constrains dimension n, which requires a value that wasn't pooled.
    dimension_exprs = [
        f"if(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}"
        for bit, name in enumerate(DIMENSIONS)
    ]
    slice_totals_df = (
        repartition_by_key(pooled_df, "usage_month", "service", "usage_type", "tag_app")
        .withColumn("subset", explode(lit(list(range(1, 2 ** len(DIMENSIONS))))))
        .selectExpr(
            *month_cols,
            "bit_count(subset) AS fixed",
            *dimension_exprs,
            "change",
            "volume",
        )
        .filter(
            "fixed = " + " + ".join(f"int({name} IS NOT NULL)" for name in DIMENSIONS)
        )
        .groupBy(*month_cols, "fixed", *DIMENSIONS)
        .agg(*sum_exprs)
    )
    candidates_df = slice_totals_df.withColumn("score", expr(SCORE_SQL)).filter(
        "score >= floor"
    )
    return candidates_df.select("usage_month", "score", "fixed", *DIMENSIONS)


def _pool_minor_values(cells_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add each month's score threshold (``floor``) and null out dimension values whose slices cannot reach it.

    A slice's score is bounded by the larger of the total increase and total decrease across cells with any one of its
    values. Retained values are broadcast as a bounded set of hash buckets; collisions affect only performance.
    """
    hashes = {name: xxhash64("usage_month", lit(name), name) for name in DIMENSIONS}
    changes_df = cells_df.filter("change != 0").select(
        "usage_month", "change", explode(array(*hashes.values())).alias("id")
    )
    upper_bound = expr(
        "greatest(sum(greatest(change, 0D)), sum(greatest(-change, 0D))) AS reach"
    )
    retained_df = (
        changes_df.groupBy("usage_month", "id")
        .agg(upper_bound)
        .join(thresholds_df, "usage_month")
        .filter("reach >= floor")
    )
    buckets_df = materialize_table(
        retained_df.select(pmod("id", lit(KEY_SLOTS)).alias("slot")).distinct(), "slots"
    )
    for name, value_hash in hashes.items():
        joined_df = cells_df.join(
            broadcast(buckets_df),
            pmod(value_hash, lit(KEY_SLOTS)) == col("slot"),
            "left",
        )
        cells_df = joined_df.withColumn(
            name, when(col("slot").isNotNull(), col(name))
        ).drop("slot")
    return cells_df.join(thresholds_df, "usage_month")


def _sum_by_slice(cells_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Aggregate exact spend per selected slice, with a residual row for each month's unmatched cells."""
    # The broadcast is bounded by the month count. A placeholder cell per month keeps the residual row even if empty.
    assigned_df = cells_df.join(
        broadcast(selected_df), _overlaps_selected_slice(), "left"
    )
    assigned_df = assigned_df.unionByName(
        cells_df.select("usage_month").distinct(), allowMissingColumns=True
    )
    sum_exprs = [
        round_money(expr(f"coalesce(sum({name}), 0)")).alias(name)
        for name in ("previous_amount", "amount")
    ]
    slice_totals_df = assigned_df.groupBy(
        "usage_month", "index", *[f"pick.{name}" for name in DIMENSIONS]
    ).agg(*sum_exprs)

    month_window = Window.partitionBy("usage_month")
    slice_label = concat_ws(
        ", ", *[concat(lit(f"{name}="), name) for name in DIMENSIONS]
    )
    result_df = slice_totals_df.select(
        "usage_month",
        row_number().over(month_window.orderBy(asc_nulls_last("index"))).alias("place"),
        when(col("index").isNull(), REST).otherwise(slice_label).alias("slice"),
        *DIMENSIONS,
        "previous_amount",
        "amount",
        delta(),
        round_money(F.sum(delta()).over(month_window)).alias("month_delta"),
    )
    return result_df.withColumn("pct_of_change", percent("delta", "month_delta"))
