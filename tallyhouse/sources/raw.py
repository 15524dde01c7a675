"""Batch and streaming readers for raw, unvalidated Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import SCHEMAS

BYTES_PER_BATCH = 8 * 2**30


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_raw(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively. A backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    ).parquet(input_dir)
