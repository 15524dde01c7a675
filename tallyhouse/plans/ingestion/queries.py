"""Queries that curate raw Parquet tables into the shared working directory and read back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.datasets import COLLEGE_PLAYING, PEOPLE, SALARIES, Dataset
from tallyhouse.plans.ingestion.catalog import publish
from tallyhouse.plans.ingestion.daily import curate
from tallyhouse.sources.workspace import new_folder


def _round_trip_curated(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    curated_dir = new_folder(spark, "curated")
    curate(dataset.raw(spark, data_dir), dataset, curated_dir)
    return dataset.read_curated(spark, curated_dir)


def curated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an unpartitioned table with validated people records and read it back."""
    return _round_trip_curated(spark, data_dir, PEOPLE)


def curated_college_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validated college attendance to a table partitioned by year and read it back."""
    return _round_trip_curated(spark, data_dir, COLLEGE_PLAYING)


def cataloged_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register validated salaries, then read them back through the catalog."""
    return spark.table(
        publish(SALARIES.clean(spark, data_dir), SALARIES, new_folder(spark, "curated"))
    )
