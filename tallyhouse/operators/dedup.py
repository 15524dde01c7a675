"""Deduplication and top-N selection per key. Rows are chosen by value, so results are deterministic.

``order_by`` is a list of SQL sort expressions, such as ``["issued_at DESC", "salary"]``. Null keys compare equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted
from tallyhouse.sources.curated import rebalance_for_write

# Estimated table bytes per hash bucket (``_share``). Each bucket of an output partition is processed by one task.
BYTES_PER_SHARE = 64 * 2**20

# Types that have the same sort order in Arrow and Spark.
PRIMITIVE_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "decimal",
    "date",
    "timestamp",
    "timestamp_ntz",
    "string",
}


def _prepend_key_hash(key: Sequence[str]) -> list[str]:
    """Prefix the key columns with their hash. Grouping is unchanged, but most sort comparisons need only the hash."""
    columns = [quoted(name) for name in key]
    return [f"xxhash64({', '.join(columns)})", *columns]


def _row_number_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int, place: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in the column named by ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    return rows.selectExpr(
        "*", f"{_row_number_sql(_prepend_key_hash(key), order_by)} AS {place}"
    ).filter(f"{place} <= {n}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(rows, key, order_by, 1, "_place").drop("_place")


def dedup_sort_order(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the sort order for choosing among duplicates: non-key columns in schema order, ascending, nulls last."""
    return [f"{quoted(name)} NULLS LAST" for name in rows.columns if name not in key]


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key according to ``dedup_sort_order``."""
    order_by = dedup_sort_order(rows, key)
    return first_per_key(rows, key, order_by) if order_by else rows.distinct()


def deduplicate_with_counts(
    rows: DataFrame, key: Sequence[str], together: str | None = None
) -> DataFrame:
    """Keep the first row per key according to ``dedup_sort_order``, with the key's row count in ``_copies``.

    The result is clustered by the partition column ``together``, with few tasks per value, ready for a partitioned
    write. If that column is part of the key, a single shuffle and sort handles both deduplication and clustering.
    """
    if together in key and all(
        dtype.partition("(")[0] in PRIMITIVE_TYPES for _, dtype in rows.dtypes
    ):
        return _deduplicate_single_sort(rows, key, together)

    nulls_last_exprs = [
        f"{quoted(name)} IS NULL, {quoted(name)}"
        for name in rows.columns
        if name not in key
    ]
    result = rows.groupBy(*map(expr, _prepend_key_hash(key))).agg(
        expr(f"min(struct({', '.join(nulls_last_exprs)})) AS _least"),
        expr("count(*) AS _copies"),
    )
    result = result.selectExpr(
        *[("" if name in key else "_least.") + quoted(name) for name in rows.columns],
        "_copies",
    )
    return rebalance_for_write(result, together)


def _deduplicate_single_sort(
    rows: DataFrame, key: Sequence[str], together: str
) -> DataFrame:
    """Implement ``deduplicate_with_counts`` by sorting on ``together`` first, so a partitioned write needn't re-sort.

    The window buffers one key at a time, and receives at most one row per key from each input batch.
    """
    key_exprs = _prepend_key_hash(key)
    order_by = dedup_sort_order(rows, key) or [quoted(together)]
    bucketed = _deduplicate_per_batch(rows, key).selectExpr(
        "*", f"pmod({key_exprs[0]}, {_tasks_per_partition(rows)}) AS _share"
    )
    window = f"PARTITION BY {quoted(together)}, {', '.join(key_exprs)}, _share ORDER BY {', '.join(order_by)}"
    ranked = bucketed.repartition(quoted(together), "_share").selectExpr(
        *map(quoted, rows.columns),
        f"sum(_copies) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _copies",
        f"row_number() OVER ({window}) AS _place",
    )
    return ranked.filter("_place = 1").drop("_place")


def _tasks_per_partition(rows: DataFrame) -> int:
    """Return the task count per output partition, sized so no task is overloaded even if one partition has all rows."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min(math.ceil(estimated_bytes / BYTES_PER_SHARE), shuffle_partitions), 1)


def _deduplicate_per_batch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like ``deduplicate_with_counts``, but within each Arrow batch and without a shuffle.

    Spark does no map-side combine before a ``repartition``, so all rows of a hot key would otherwise go to one task.
    """
    # Use positional column names, since mapInArrow doesn't support names containing dots.
    renamed = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    key = [f"c{rows.columns.index(name)}" for name in key]
    sort_keys = [
        (name, "ascending") for name in renamed.columns if name not in key
    ] or [(key[0], "ascending")]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.sort_indices(batch, sort_keys=sort_keys)
            key_table = pa.table(batch.select(key).take(sort_indices)).append_column(
                "_row", sort_indices
            )
            key_stats = key_table.group_by(key, use_threads=False).aggregate(
                [("_row", "first"), ("_row", "count")]
            )
            deduplicated = pa.table(batch).take(key_stats["_row_first"])
            yield from deduplicated.append_column(
                "_copies", key_stats["_row_count"]
            ).to_batches()

    result = renamed.mapInArrow(
        deduplicate_batches, renamed.selectExpr("*", "bigint(NULL) AS _copies").schema
    )
    return result.toDF(*rows.columns, "_copies")


def drop_duplicates_per_batch(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` has no map-side step, so on its own it sends all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def flag_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key, the first according to ``order_by``.

    Rows are ranked within each input partition, and only the top row of each is ranked globally, so a hot key's rows
    never all land in one task.
    """
    order_by = [*order_by, "_split"]
    local_rank = _row_number_sql([*_prepend_key_hash(key), "_split"], order_by)
    global_rank = _row_number_sql(
        [*_prepend_key_hash(key), "if(_finalist, NULL, _split)"], order_by
    )
    return (
        rows.selectExpr("*", "spark_partition_id() AS _split")
        .selectExpr("*", f"{local_rank} = 1 AS _finalist")
        .selectExpr("*", f"_finalist AND {global_rank} = 1 AS {flag_col}")
        .drop("_split", "_finalist")
    )
