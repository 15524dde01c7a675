"""Many-to-one joins against lookup tables, with support for null and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.rows import create_literal_table

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Number of hash slots for tracking hot keys. Each slot costs two integers, regardless of key count or length.
KEY_SLOTS = 2**20


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key that one task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _get_task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, for compute-heavy work that AQE would underestimate from data size."""
    return df.repartition(_get_task_count(df.sparkSession), *key)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class KeySalter:
    """Salts hot keys to spread their rows across tasks, and replicates their lookup rows for each salt value.

    The few keys that share a hash slot with a hot key are also salted. All other keys are unaffected.
    """

    key: StructType
    hot_slots: DataFrame | None

    @classmethod
    def measure(
        cls, facts: DataFrame, key: Sequence[str], at_most_rows: int | None = None
    ) -> KeySalter:
        """Detect hot keys, whose row count exceeds the per-task limit.

        ``at_most_rows`` is an optional upper bound on rows per key. If it is within the limit, the scan is skipped.
        """
        spark = facts.sparkSession
        key_schema = facts.select(*key).schema
        limit = get_rows_per_task(spark)
        if at_most_rows is not None and at_most_rows <= limit:
            return cls(key_schema, None)
        hot_keys = (
            facts.groupBy(*key)
            .agg(count("*").alias("_rows"))
            .filter(f"_rows > {limit}")
        )
        # Keep salt buckets well below the row limit, because several can hash to the same task.
        num_salts = least(
            ceil(F.max("_rows") * 8 / limit), lit(8 * _get_task_count(spark))
        )
        hot_slots = hot_keys.groupBy(_slot(key_schema).alias("_slot")).agg(
            num_salts.alias("_splits")
        )
        rows = hot_slots.collect()
        return cls(
            key_schema,
            (
                broadcast(create_literal_table(spark, rows, hot_slots.schema))
                if rows
                else None
            ),
        )

    @property
    def join_columns(self) -> list[str]:
        return self.key.names if self.hot_slots is None else [*self.key.names, "_salt"]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt rows by hashing their values and partition ID, which spreads duplicates and is stable on task retry."""
        if self.hot_slots is None:
            return facts
        return self._with_salt(
            facts, lambda n: pmod(xxhash64(*facts.columns, spark_partition_id()), n)
        )

    def join(
        self, salted_facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.hot_slots is not None:
            lookup = self._with_salt(lookup, lambda n: explode(sequence(lit(0), n - 1)))
        return salted_facts.join(lookup, self.join_columns, how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt_fn: Callable) -> DataFrame:
        joined = df.withColumn("_slot", _slot(self.key)).join(
            self.hot_slots, "_slot", "left"
        )
        return joined.withColumn("_salt", salt_fn(coalesce("_splits", lit(1)))).drop(
            "_slot", "_splits"
        )


def _slot(key: StructType) -> Column:
    """Return the key's hash slot. Both join sides cast to the same types, as equal ints and longs hash differently."""
    return pmod(
        xxhash64(*[col(field.name).try_cast(field.dataType) for field in key]),
        lit(KEY_SLOTS),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    at_most_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``facts`` to ``lookup``, salting hot keys to spread them across tasks."""
    salter = KeySalter.measure(facts, key, at_most_rows)
    return salter.join(salter.spread(facts), lookup, how)


@contextmanager
def repeated_join(
    facts: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner joins ``facts`` to a lookup table.

    ``facts`` is salted, partitioned, sorted and cached once, so each join shuffles only its lookup table.
    The cache is released on exit, so checkpoint any results you need before leaving the block.
    """
    salter = KeySalter.measure(facts, key)
    join_cols = salter.join_columns
    cached_facts = (
        salter.spread(facts)
        .repartition(*join_cols)
        .sortWithinPartitions(*join_cols)
        .persist()
    )
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        cached_facts.count()
        yield lambda lookup: salter.join(cached_facts, lookup.hint("merge"))
    finally:
        cached_facts.unpersist()
