"""Ingest salary files as they land instead of once a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.plans.datasets import SALARIES
from tallyhouse.plans.deliveries.records import COLUMN_HEADERS, has
from tallyhouse.plans.deliveries.salaries import (
    LATEST_FILE_FIRST,
    LATEST_LINE_FIRST,
    REQUIRED_COLUMNS,
    parse_salary_headers,
    extract_valid_salary_lines,
)
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.streaming.runner import merge_each_batch

SALARY_LINES_SCHEMA = "playerid string, yearid int, teamid string, salary bigint, file_path string, delivered_at timestamp_ntz"
REJECTS_SCHEMA = (
    "file_path string, delivered_at timestamp_ntz, reason string, delivery_month date"
)


def salaries_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each player's latest salary per season and team, with its source file."""
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(SALARY_LINES_SCHEMA),
        SALARIES.rules.key,
        "yearid",
        LATEST_LINE_FIRST,
    )


def rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected files and their rejection reasons."""
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(REJECTS_SCHEMA),
        ["file_path"],
        "delivery_month",
        LATEST_FILE_FIRST,
    )


def _rejection_reason() -> Column:
    missing_columns = concat_matching_names(
        {COLUMN_HEADERS[name]: ~has(name) for name in REQUIRED_COLUMNS}
    )
    min_columns = SALARIES.rules.min_columns
    column_count_error = format_string(
        f"has %d columns but needs {min_columns}", "width"
    )
    return when(col("width") < min_columns, column_count_error).when(
        missing_columns != "", concat(lit("lacks "), missing_columns)
    )


def start_salary_ingestion(
    files: DataFrame,
    salaries: KeyedTable,
    rejects: KeyedTable,
    checkpoint: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Upsert valid salary lines into a ``salaries_table`` and record files with schema drift in a ``rejects_table``.

    Duplicate keys are resolved by latest delivery, then greatest file path, then lowest salary.
    """
    parsed_df = parse_salary_headers(files)
    is_rejected = col("reason").isNotNull()

    def upsert_rejects(batch_df: DataFrame) -> None:
        month = trunc(col("delivered_at").cast("date"), "month")
        rejects.upsert(batch_df.filter(is_rejected).withColumn("delivery_month", month))

    def upsert_salaries(batch_df: DataFrame) -> None:
        salaries.upsert(extract_valid_salary_lines(batch_df.filter(~is_rejected)))

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda step: step(batch_df),
            [upsert_rejects, upsert_salaries],
        )

    return merge_each_batch(
        parsed_df.withColumn("reason", _rejection_reason()),
        process_batch,
        checkpoint,
        until_drained,
    )
