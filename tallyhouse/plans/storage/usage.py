"""Storage usage reports: noncurrent versions, compaction candidates and totals by prefix."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import integer_divide, total
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.sources.partitions import TARGET_FILE_BYTES

SMALL_FILE_BYTES = 2**20


def noncurrent_versions(
    inventory: DataFrame, as_of: date, stale_days: int = 30
) -> DataFrame:
    """Summarize live keys and noncurrent versions per curated bucket.

    A version is stale if it was superseded at least ``stale_days`` before ``as_of``, which holds for all but the latest
    version created by that cutoff. Aggregates are enough to compute this, which avoids sorting a key's many versions
    in a single task.
    """
    is_stored = ~col("is_delete_marker")
    size = when(is_stored, coalesce("size_bytes", lit(0))).otherwise(0)
    version = struct(
        "created_at",
        "version_id",
        is_stored.cast("int").alias("stored"),
        size.alias("bytes"),
    )
    created_by_cutoff = col("created_at").cast("date") <= as_of - timedelta(stale_days)
    key_stats = (
        inventory.filter(col("lake_zone") == "curated")
        .groupBy(xxhash64("object_key"), "bucket_name", "object_key")
        .agg(
            F.max(version).alias("current"),
            count_if(is_stored).alias("versions"),
            F.sum(size).alias("bytes"),
            (
                F.sum(when(created_by_cutoff, size))
                - F.max(when(created_by_cutoff, version))["bytes"]
            ).alias("stale_bytes"),
        )
    )
    return key_stats.groupBy("bucket_name").agg(
        F.sum("current.stored").alias("live_keys"),
        F.sum(1 - col("current.stored")).alias("deleted_keys"),
        F.sum("current.bytes").alias("live_bytes"),
        F.sum(col("versions") - col("current.stored")).alias("old_versions"),
        F.sum(col("bytes") - col("current.bytes")).alias("old_bytes"),
        total("stale_bytes").alias("stale_bytes"),
    )


def _count_slashes(path_column: str) -> Column:
    return octet_length(path_column) - octet_length(replace(path_column, lit("/")))


def _path_prefix(path_column: str, depth: Column) -> Column:
    """Return the first ``depth`` path segments with a trailing slash, or an empty string at depth 0."""
    prefix = call_function("substring_index", col(path_column), lit("/"), depth)
    return when(depth > 0, concat(prefix, lit("/"))).otherwise("")


def _folder() -> Column:
    return _path_prefix("object_key", _count_slashes("object_key")).alias("folder")


def compaction_candidates(
    inventory: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find curated folders with multiple small live files and compute their file count after compaction.

    A file is small if it is non-empty and under a quarter of ``target_bytes``.
    """
    versions = inventory.filter(col("lake_zone") == "curated")
    current_versions = first_per_key(
        versions, ["bucket_name", "object_key"], ["created_at DESC", "version_id DESC"]
    )
    small_files = current_versions.filter(
        ~col("is_delete_marker") & col("size_bytes").between(1, target_bytes // 4 - 1)
    )
    folder_stats = small_files.groupBy("bucket_name", _folder()).agg(
        count("*").alias("small_files"),
        F.sum("size_bytes").alias("small_bytes"),
        integer_divide(
            f"sum(size_bytes) + {target_bytes - 1}", str(target_bytes)
        ).alias("files_after"),
    )
    return folder_stats.filter(col("small_files") > col("files_after"))


def summarize_by_prefix(
    inventory: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count versions, bytes and small files under every prefix of every bucket, at any depth.

    Objects are pre-aggregated by their parent folder, and only those totals are rolled up to ancestor prefixes.
    """
    folder_stats = (
        inventory.filter(~col("is_delete_marker"))
        .groupBy("bucket_name", _folder())
        .agg(
            count("*").alias("versions"),
            total("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
            F.max("created_at").alias("newest"),
        )
    )
    ancestors = folder_stats.withColumn(
        "slashes", explode(sequence(lit(0), _count_slashes("folder")))
    )
    return ancestors.groupBy(
        "bucket_name", _path_prefix("folder", col("slashes")).alias("prefix"), "slashes"
    ).agg(
        *[
            F.sum(name).alias(name)
            for name in ("versions", "total_bytes", "small_files")
        ],
        F.max("newest").cast("date").alias("newest_date"),
    )
