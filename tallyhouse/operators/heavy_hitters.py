"""Weighted heavy hitters using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def find_heavy_hitters(
    df: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    weight_col: str,
    num_counters: int,
    buffer_rows: int = 500_000,
) -> DataFrame:
    """Return each group's heavy hitters with an ``estimate`` of their total weight. Weights must be positive.

    Each task retains at most ``num_counters`` items per group, which bounds the shuffle regardless of cardinality.
    Estimates never exceed the true total, and undercount by at most 1 / (``num_counters`` + 1) of the group's weight.
    Items missing from the result have an implicit estimate of 0.
    """
    keys = [*group_cols, *item_cols]

    def merge_and_prune(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        """Sum by item, subtract each group's (``num_counters`` + 1)-th largest sum, and keep positive estimates."""
        table = pa.Table.from_batches(batches)
        sums = table.group_by(keys, use_threads=False).aggregate([("estimate", "sum")])
        estimates = sums["estimate_sum"].to_numpy().copy()
        indexed = sums.select(group_cols).append_column(
            "row", pa.array(np.arange(len(sums)))
        )
        for group_rows in indexed.group_by(group_cols, use_threads=False).aggregate(
            [("row", "list")]
        )["row_list"]:
            if len(group_rows) > num_counters:
                indices = group_rows.values.to_numpy()
                estimates[indices] -= np.partition(
                    estimates[indices], -num_counters - 1
                )[-num_counters - 1]
        pruned = (
            sums.select(keys)
            .append_column("estimate", pa.array(estimates))
            .filter(estimates > 0)
        )
        return pruned.cast(table.schema).to_batches()

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            pending_rows += len(batch)
            if pending_rows >= buffer_rows:
                buffer, pending_rows = merge_and_prune(buffer), 0
        if buffer:
            yield from merge_and_prune(buffer)

    items = df.select(*keys, col(weight_col).cast("double").alias("estimate"))
    return (
        items.mapInArrow(summarize_partition, items.schema)
        .groupBy(*keys)
        .agg(F.sum("estimate").alias("estimate"))
    )
