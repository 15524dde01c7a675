"""Plan a point-in-time restore of the versioned curated buckets. Nothing is restored or deleted here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64


def restore_plan(inventory: DataFrame, restore_point: date) -> DataFrame:
    """List the keys to ``revert``, ``undelete`` or ``delete`` to restore the exact state at ``restore_point``.

    ``restore_point`` is a UTC datetime or a date, interpreted as the start of that day. Using two max aggregates per
    key avoids sorting its versions.
    """
    version = struct(
        "created_at",
        "version_id",
        (~col("is_delete_marker")).alias("live"),
        "size_bytes",
    )
    existed_at_restore_point = col("created_at") <= lit(restore_point.isoformat()).cast(
        "timestamp_ntz"
    )
    key_versions = (
        inventory.filter(col("lake_zone") == "curated")
        .groupBy(xxhash64("object_key"), "bucket_name", "object_key")
        .agg(
            F.max(version).alias("current"),
            F.max(when(existed_at_restore_point, version)).alias("past"),
        )
    )
    was_live = col("past.live").eqNullSafe(True)
    is_live = col("current.live")
    target_version = when(was_live, col("past"))
    return key_versions.filter(
        (was_live | is_live) & ~col("past").eqNullSafe(col("current"))
    ).select(
        "bucket_name",
        "object_key",
        when(~was_live, "delete")
        .when(is_live, "revert")
        .otherwise("undelete")
        .alias("action"),
        col("current.version_id").alias("current_version_id"),
        target_version["version_id"].alias("restore_version_id"),
        target_version["size_bytes"].alias("restore_bytes"),
    )
