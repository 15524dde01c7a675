"""Parse the salary files delivered by teams and reconcile them with the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.csv_text import UNSIGNED_PATTERN, parse_or_null
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.validation import valid_rows
from tallyhouse.plans.datasets import SALARIES
from tallyhouse.plans.deliveries.records import (
    field,
    records,
    with_header,
    with_column_positions,
)
from tallyhouse.plans.efficiency.report import TEAM_SEASON
from tallyhouse.sources.workspace import materialize_table

REQUIRED_COLUMNS = ("playerid", "yearid", "teamid", "salary")

# Sort orders for deduplicating files by path and records by key. The first row is kept.
LATEST_FILE_FIRST = ("delivered_at DESC", "file_path DESC")
LATEST_LINE_FIRST = (*LATEST_FILE_FIRST, "salary")


def parse_salary_headers(files: DataFrame) -> DataFrame:
    """Filter batch or streaming ``files`` to salary files and add the positions of ``REQUIRED_COLUMNS``."""
    return with_column_positions(
        with_header(files.filter(col("dataset") == SALARIES.name)), REQUIRED_COLUMNS
    )


def extract_valid_salary_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid salary records from ``parse_salary_headers`` output, with file path and delivery time."""
    typed_df = records(parsed_df).select(
        field("playerid").alias("playerid"),
        parse_or_null(field("yearid"), UNSIGNED_PATTERN, "int").alias("yearid"),
        field("teamid").alias("teamid"),
        parse_or_null(field("salary"), UNSIGNED_PATTERN, "bigint").alias("salary"),
        "file_path",
        "delivered_at",
    )
    return valid_rows(typed_df, SALARIES.rules)


def reconcile_salaries(files: DataFrame, salaries_df: DataFrame) -> DataFrame:
    """Return players whose latest delivered salary differs from the curated one, for delivered team-seasons only."""
    key_columns = list(SALARIES.rules.key)
    latest_df = first_per_key(
        extract_valid_salary_lines(parse_salary_headers(files)),
        key_columns,
        LATEST_LINE_FIRST,
    )
    delivered_df = materialize_table(
        latest_df.withColumnRenamed("salary", "delivered_salary"), "delivered"
    )
    curated_df = materialize_table(
        salaries_df.select(*key_columns, col("salary").alias("curated_salary")),
        "salaries",
    )
    in_scope_df = salted_join(
        curated_df, delivered_df.select(*TEAM_SEASON).distinct(), TEAM_SEASON
    )

    delivered_salary = col("delivered_salary")
    curated_salary = col("curated_salary")
    status = (
        when(curated_salary.isNull(), "only_delivered")
        .when(delivered_salary.isNull(), "only_curated")
        .otherwise("different")
    )
    mismatches_df = delivered_df.join(in_scope_df, key_columns, "full").filter(
        ~delivered_salary.eqNullSafe(curated_salary)
    )
    return mismatches_df.select(
        *key_columns,
        status.alias("status"),
        delivered_salary,
        curated_salary,
        "file_path",
    )
