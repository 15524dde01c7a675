"""Reports on the delivered files in a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.datasets import SALARIES
from tallyhouse.plans.deliveries import (
    checks,
    evolution,
    habits,
    inference,
    records,
    salaries,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.workspace import new_folder


def salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all salary files into typed rows and flag malformed records."""
    files = read_raw(spark, data_dir, "landing_files")
    return records.salary_records(files.filter(col("dataset") == SALARIES.name))


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every delivered column and flag drift from its most frequent type."""
    return inference.type_drift(read_raw(spark, data_dir, "landing_files"))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's column count and missing required columns."""
    return checks.check_headers(read_raw(spark, data_dir, "landing_files"))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's distinct headers, reporting added, dropped or reordered columns."""
    return habits.header_layouts(read_raw(spark, data_dir, "landing_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and do not need to be ingested or stored again."""
    return habits.redelivered_files(read_raw(spark, data_dir, "landing_files"))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's total, valid and clean rows. Skipped rules and missing key columns are logged."""
    return checks.validate_files(read_raw(spark, data_dir, "landing_files"))


def evolved_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files with schema evolution and return the inferred columns with loaded and rescued value counts."""
    return evolution.load_with_schema_evolution(
        read_raw(spark, data_dir, "landing_files"), new_folder(spark, "loaded")
    )


def salary_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered files with the clean table, returning missing, extra and mismatched salaries."""
    return salaries.reconcile_salaries(
        read_raw(spark, data_dir, "landing_files"), SALARIES.clean(spark, data_dir)
    )
