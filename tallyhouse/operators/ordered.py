"""Running sums, lag and lead over groups of any size.

A window function sends each group to a single task, which does not scale to hot keys or a global ordering. This
module first splits rows into range partitions of roughly equal size. Windows run within each partition, and a
small broadcast table carries sums and boundary values across the partitions of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.workspace import checkpoint

SLICE, POSITION = "_slice", "_position"


def range_partition(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` for ``scan_groups``. ``order_by`` sorts ascending, nulls first, and must be unique per key.

    Partition boundaries are sampled, so the result is checkpointed to keep them the same for all downstream reads.
    """
    with_position = df.withColumn(POSITION, struct(*order_by))
    partition_columns = [xxhash64(*key), *key] if key else []
    return checkpoint(
        with_position.repartitionByRange(*partition_columns, POSITION).withColumn(
            SLICE, spark_partition_id()
        )
    )


def scan_groups(
    partitioned: DataFrame,
    key: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ordered window columns per key to the output of ``range_partition``, or to any subset of its rows.

    Each mapping goes from output column name to input expression: cumulative sums including the current row
    (``running``), group totals (``overall``), lag (``previous``) and lead (``following``). Summed values must not
    be null.
    """
    running, overall, previous, following = (
        running or {},
        overall or {},
        previous or {},
        following or {},
    )
    local_window = Window.partitionBy(xxhash64(*key, SLICE), *key, SLICE).orderBy(
        POSITION
    )
    group_window = Window.partitionBy(*key).orderBy(SLICE)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    partition_summaries = partitioned.groupBy(*key, SLICE).agg(
        *[F.sum(value).alias(name) for name, value in {**running, **overall}.items()],
        *[max_by(value, POSITION).alias(name) for name, value in previous.items()],
        *[min_by(value, POSITION).alias(name) for name, value in following.items()],
    )
    carry_exprs = {
        **{
            name: F.sum(name).over(group_window.rowsBetween(start, -1))
            for name in running
        },
        **{
            name: F.sum(name).over(group_window.rowsBetween(start, end)) - col(name)
            for name in overall
        },
        **{name: lag(name).over(group_window) for name in previous},
        **{name: lead(name).over(group_window) for name in following},
    }
    carry_values = partition_summaries.select(
        *key,
        SLICE,
        struct(*[value.alias(name) for name, value in carry_exprs.items()]).alias(
            "_carried"
        ),
        count("*").over(group_window.rowsBetween(start, end)).alias("_slices"),
    )
    # Only a partition's first and last groups can cross its boundaries, so this has at most two rows per partition.
    carry_values = broadcast(carry_values.filter(col("_slices") > 1).drop("_slices"))

    def add_carry(name: str, local_sum: Column) -> Column:
        return local_sum + coalesce(col("_carried")[name], lit(0))

    def get_adjacent_value(name: str, value: Column, offset_fn) -> Column:
        at_boundary = offset_fn(col(SLICE)).over(local_window).isNull()
        return when(at_boundary, col("_carried")[name]).otherwise(
            offset_fn(value).over(local_window)
        )

    new_columns = {
        **{
            n: add_carry(n, F.sum(value).over(local_window.rowsBetween(start, 0)))
            for n, value in running.items()
        },
        **{
            n: add_carry(n, F.sum(value).over(local_window.rowsBetween(start, end)))
            for n, value in overall.items()
        },
        **{n: get_adjacent_value(n, value, lag) for n, value in previous.items()},
        **{n: get_adjacent_value(n, value, lead) for n, value in following.items()},
    }
    return (
        null_safe_join(partitioned, carry_values, [*key, SLICE], "left")
        .withColumns(new_columns)
        .drop("_carried")
    )
