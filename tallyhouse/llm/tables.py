"""Helpers for reading corpus tables from a Parquet directory and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.training import is_held_out


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``label_column`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
