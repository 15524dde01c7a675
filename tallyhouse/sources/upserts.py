"""Row-level upserts and deletes on partitioned Parquet, with cost proportional to the changes rather than the table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.rows import create_literal_table, union_all
from tallyhouse.functions.text import quoted
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources import folders
from tallyhouse.sources.curated import rebalance_for_write, read_table
from tallyhouse.sources.partitions import CHANGES, finish_swaps, swap_partitions

PUT, DELETE = "put", "delete"
# Estimated cost of opening a change set, expressed in bytes read.
OPEN_COST_BYTES = 4 * 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``. Supports only one writer at a time.

    The key must determine ``partition_by``, a non-null calendar column such as season or month. For each key, the
    first version in ``best_first`` sort order is current, with ties resolved by the latest write.

    Upserts never modify existing files. They add a numbered change set under ``_changes`` in each affected partition,
    which ``read`` applies and other Parquet readers ignore until ``compact`` merges it into the base files. Compaction
    runs automatically once a partition has ``compact_after`` change sets and their read cost reaches half that of
    its base files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: str
    best_first: Sequence[str] = ()
    compact_after: int = 10

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``partitions``. The result is empty before the first write."""
        if not folders.exists(self.spark, self.path):
            return create_literal_table(self.spark, [], self.schema)
        base_df = read_table(self.spark, self.path, self.schema)
        pending = self._change_sets(partitions)
        base_df = (
            base_df if partitions is None else base_df.filter(self.within(partitions))
        )
        if not pending:
            return base_df

        paths = [
            path for partition_paths in pending.values() for path in partition_paths
        ]
        changes_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        version_dfs = [
            changes_df.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS _change"
            )
        ]
        affected_df = base_df.filter(self.within(pending))
        keys_df = changes_df.select(*self.key)
        if self.best_first:
            version_dfs.append(
                null_safe_join(affected_df, keys_df, self.key, "semi").withColumn(
                    "_change", lit("")
                )
            )
        deduped_df = first_per_key(
            union_all(version_dfs), self.key, [*self.best_first, "_change DESC"]
        )
        return union_all(
            [
                base_df.filter(f"NOT {self.within(pending)}"),
                null_safe_join(affected_df, keys_df, self.key, "anti"),
                deduped_df.filter(~col("_change").endswith(DELETE)).drop("_change"),
            ]
        )

    def within(self, partitions: Collection) -> str:
        """Return a SQL predicate that matches rows in any of ``partitions``."""
        data_type = self.schema[self.partition_by].dataType.simpleString()
        in_list = ", ".join(
            f"CAST('{partition}' AS {data_type})" for partition in partitions
        )
        return f"{quoted(self.partition_by)} IN ({in_list})" if partitions else "false"

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def upsert(self, changes_df: DataFrame, delete_if: Column | None = None) -> None:
        """Upsert ``changes_df``, reading and writing it once. Idempotent, even when retried after an interruption.

        Without ``best_first``, the input must have one row per key. A row that matches ``delete_if`` deletes its key.
        """
        self.recover()
        deduped_df = (
            first_per_key(changes_df, self.key, self.best_first)
            if self.best_first
            else changes_df
        )
        action = (
            lit(PUT) if delete_if is None else when(delete_if, DELETE).otherwise(PUT)
        )
        output_df = rebalance_for_write(
            deduped_df.select(*map(quoted, self.schema.names), action.alias("_action")),
            self.partition_by,
        )
        pending, affected = self._change_sets(), set()
        staging_dir = folders.ManagedFolder(self.spark, f"{self.path}/_staged")
        try:
            output_df.write.parquet(
                staging_dir.path, partitionBy=[self.partition_by, "_action"]
            )
            for staged_path in folders.glob_paths(
                self.spark, staging_dir.path, "*=*/_action=*"
            ):
                partition, action = (
                    segment.partition("=")[2] for segment in staged_path.split("/")[-2:]
                )
                partition_dir, sequence_number = self._folder(partition), len(
                    pending.get(partition, ())
                )
                if folders.exists(self.spark, partition_dir):
                    staging_dir.hand_over(
                        staged_path,
                        f"{partition_dir}/{CHANGES}/{sequence_number:09}-{action}",
                    )
                    affected.add(partition)
                elif action == PUT:
                    staging_dir.hand_over(staged_path, partition_dir)
        finally:
            staging_dir.remove()
        if to_compact := [
            name
            for name, paths in self._change_sets(affected).items()
            if self._is_due(name, len(paths))
        ]:
            self.compact(to_compact)

    def compact(self, partitions: Collection | None = None) -> None:
        """Merge pending change sets into the base Parquet files, optionally limited to ``partitions``."""
        self.recover()
        if not (pending := self._change_sets(partitions)):
            return
        swap_partitions(
            self.read(pending),
            self.path,
            self.partition_by,
            lambda df: rebalance_for_write(df, self.partition_by),
        )
        # Dynamic overwrite skips partitions with no output rows, so overwrite those explicitly by path.
        empty_df = create_literal_table(self.spark, [], self.schema).drop(
            self.partition_by
        )
        for empty_partition in self._change_sets(pending):
            empty_df.write.parquet(self._folder(empty_partition), mode="overwrite")

    def recover(self) -> None:
        """Complete any interrupted compaction."""
        finish_swaps(self.spark, self.path, self.partition_by)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by}={partition}"

    def _change_sets(
        self, partitions: Collection | None = None
    ) -> dict[str, list[str]]:
        """Return the change set paths for each partition with pending changes."""
        paths_by_partition = defaultdict(list)
        for path in folders.glob_paths(self.spark, self.path, f"*=*/{CHANGES}/*"):
            paths_by_partition[path.split("/")[-3].partition("=")[2]].append(path)
        selected = (
            paths_by_partition if partitions is None else set(map(str, partitions))
        )
        return {
            partition: paths
            for partition, paths in paths_by_partition.items()
            if partition in selected
        }

    def _is_due(self, partition: str, change_set_count: int) -> bool:
        if change_set_count < self.compact_after:
            return False
        directory = self._folder(partition)
        total_bytes, change_bytes = (
            folders.size(self.spark, path)
            for path in (directory, f"{directory}/{CHANGES}")
        )
        return (
            2 * (change_bytes + change_set_count * OPEN_COST_BYTES)
            >= total_bytes - change_bytes
        )
