"""Rewrite Parquet partitions in place, with crash recovery that prevents lost or duplicated rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, regexp_extract

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.functions.text import quoted
from tallyhouse.sources import folders

TARGET_FILE_BYTES = 128 * 2**20

# Directories that Parquet readers ignore: a table's staged partitions and a partition's pending row changes.
SWAPS, CHANGES = "_swaps", "_changes"
# Marker files in a staging directory: the staged write is complete, and a later run has recovered the swap.
READY, RECOVERED = "_READY", "_RECOVERED"


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Dynamically overwrite the partitions present in ``rows``. Only safe on its own if the rows can be recomputed."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def swap_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    repartition: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite partitions with rows read from the same table. ``repartition`` distributes them across write tasks.

    Spark overwrites a partition by deleting it and then renaming its replacement, so a crash in between would lose data
    permanently. The rows are therefore fully written to a staging directory first, so ``finish_swaps`` can recover.
    """
    spark = rows.sparkSession
    staging_dir = folders.ManagedFolder(spark, f"{path}/{SWAPS}")
    rows.write.parquet(staging_dir.path)
    folders.touch(spark, f"{staging_dir.path}/{READY}")
    replace_partitions(
        repartition(spark.read.schema(rows.schema).parquet(staging_dir.path)),
        path,
        partition_by,
    )
    # Delete the marker first so that a partially deleted directory is never treated as complete.
    staging_dir.remove(first=READY)


def finish_swaps(spark: SparkSession, path: str, partition_by: str) -> None:
    """Complete any partition swaps left by an interrupted run. Call this before modifying the table."""
    ready_dirs, recovered_dirs = (
        {
            marker_path.rpartition("/")[0]
            for marker_path in folders.glob_paths(
                spark, f"{path}/{SWAPS}", f"*/{marker}"
            )
        }
        for marker in (READY, RECOVERED)
    )
    for staging_dir in ready_dirs - recovered_dirs:
        replace_partitions(spark.read.parquet(staging_dir), path, partition_by)
        folders.touch(spark, f"{staging_dir}/{RECOVERED}")


def list_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per ``partition`` (a string) without opening any file."""
    partition_col = regexp_extract("path", "=([^/]*)/[^/]*$", 1).alias("partition")
    files_df = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(partition_col, "length")
    )
    grouped = files_df.filter("partition != ''").groupBy("partition")
    return grouped.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_small_files(
    spark: SparkSession,
    path: str,
    partition_by: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions whose average file size is under half of ``target_bytes`` into files of about the target size.

    ``partition_by`` must be a calendar column. Partitions with pending row changes are left to ``KeyedTable.compact``.
    Returns ``files_before``, ``bytes_before`` and ``files_after`` for every partition, including unchanged ones.
    """
    finish_swaps(spark, path, partition_by)
    table_df = spark.read.parquet(path, mergeSchema=True)
    stats_before = list_partition_stats(spark, path).collect()
    pending = {
        directory.split("/")[-2].partition("=")[2]
        for directory in folders.glob_paths(spark, path, f"*=*/{CHANGES}")
    }
    target_file_counts = {
        name: math.ceil(size_bytes / target_bytes)
        for name, file_count, size_bytes in stats_before
        if file_count > math.ceil(2 * size_bytes / target_bytes) and name not in pending
    }
    if target_file_counts:
        partition_col = col(quoted(partition_by)).cast("string")
        repartition = partial(
            _repartition_by_file_count,
            partition=partition_col,
            files=target_file_counts,
        )
        swap_partitions(
            table_df.filter(partition_col.isin(list(target_file_counts))),
            path,
            partition_by,
            repartition,
        )

    stats_df = create_literal_table(
        spark, stats_before, "partition string, files_before long, bytes_before long"
    )
    return stats_df.join(list_partition_stats(spark, path), "partition").select(
        col("partition")
        .cast(table_df.schema[partition_by].dataType)
        .alias(partition_by),
        *stats_df.columns[1:],
        col("files").alias("files_after"),
    )


def _repartition_by_file_count(
    rows: DataFrame, partition: Column, files: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, hashing source file name and row index so reruns are deterministic."""

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(list(files)), lit(values))[partition]

    file_counts = list(files.values())
    file_index = pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"),
        lookup_by_partition(file_counts),
    )
    assigned_df = rows.withColumn(
        "_task", lookup_by_partition(list(accumulate(file_counts))) - 1 - file_index
    )
    return assigned_df.repartitionById(sum(file_counts), "_task").drop("_task")
