"""Storage reports built from a directory of raw tables.

``as_of`` is the inventory snapshot date and is never read from the system clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.storage import lifecycle, restore, usage
from tallyhouse.sources.raw import read_raw

INVENTORY_DATE = date(2025, 7, 1)


def _load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "storage_objects")


def retention_tiers(
    spark: SparkSession, data_dir: str, as_of: date = INVENTORY_DATE
) -> DataFrame:
    """Count landing objects and bytes per bucket and storage tier."""
    return lifecycle.retention_tiers(_load_inventory(spark, data_dir), as_of)


def lifecycle_actions(
    spark: SparkSession, data_dir: str, as_of: date = INVENTORY_DATE
) -> DataFrame:
    """Find landing objects that are overdue for a lifecycle transition or expiration."""
    return lifecycle.find_overdue_objects(_load_inventory(spark, data_dir), as_of)


def lifecycle_savings(
    spark: SparkSession, data_dir: str, as_of: date = INVENTORY_DATE
) -> DataFrame:
    """Compute lifecycle rule savings per landing bucket, weighted by actual object sizes and ages."""
    return lifecycle.savings(_load_inventory(spark, data_dir), as_of)


def retention_forecast(
    spark: SparkSession, data_dir: str, as_of: date = INVENTORY_DATE
) -> DataFrame:
    """Forecast the tier distribution of existing landing objects over the next 90 days."""
    return lifecycle.forecast(_load_inventory(spark, data_dir), as_of)


def noncurrent_versions(
    spark: SparkSession, data_dir: str, as_of: date = INVENTORY_DATE
) -> DataFrame:
    """Summarize the storage used by noncurrent versions from daily overwrites in the curated buckets."""
    return usage.noncurrent_versions(_load_inventory(spark, data_dir), as_of)


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated folders whose small live files would benefit from compaction."""
    return usage.compaction_candidates(_load_inventory(spark, data_dir))


def storage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and small files under every prefix to identify costly tables and fragmented partitions."""
    return usage.summarize_by_prefix(_load_inventory(spark, data_dir))


def restore_plan(
    spark: SparkSession, data_dir: str, restore_point: date = date(2025, 6, 1)
) -> DataFrame:
    """List the actions needed to roll the curated buckets back to ``restore_point``."""
    return restore.restore_plan(_load_inventory(spark, data_dir), restore_point)
