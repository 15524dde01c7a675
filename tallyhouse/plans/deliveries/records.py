"""Explode CSV content from one row per file to one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
)

from tallyhouse.functions.csv_text import (
    INTEGER_PATTERN,
    first_line,
    parse_or_null,
    split_fields,
    split_lines,
)
from tallyhouse.operators.joins import repartition_by_key

LINES_PER_CHUNK = 2000

# Maps the curated column names used by rules and readers to their header names in delivered files.
COLUMN_HEADERS = {
    "playerid": "playerID",
    "yearid": "yearID",
    "stint": "stint",
    "teamid": "teamID",
    "lgid": "lgID",
    "schoolid": "schoolID",
    "salary": "salary",
    "ab": "AB",
    "h": "H",
    "hr": "HR",
}


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its non-empty ``lines`` (split only if used) and its parsed ``header`` fields."""
    # Exploding a single-element array stops Spark from rescanning the text for each reference to the first line.
    first_line_df = files.withColumn(
        "header", F.explode(array(first_line(col("csv_text"))))
    )
    header = coalesce(split_fields(col("header")), array().cast("array<string>"))
    return first_line_df.withColumns(
        {"lines": split_lines(col("csv_text")), "header": header}
    ).drop("csv_text")


def with_column_positions(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``header`` with its ``width`` and the ``positions`` of ``columns``, looked up once per file."""
    positions = ", ".join(
        f"int(array_position(header, '{COLUMN_HEADERS[name]}')) - 1 AS {name}"
        for name in columns
    )
    return parsed_df.selectExpr(
        "*", "size(header) AS width", f"struct({positions}) AS positions"
    ).drop("header")


def has(name: str) -> Column:
    """Return whether the file has the given column. Requires ``with_column_positions``."""
    return expr(f"positions.{name} >= 0")


def field(name: str) -> Column:
    """Return a record's raw value for a column, or null if empty or missing. Requires ``with_column_positions``."""
    return expr(f"nullif(get(fields, positions.{name}), '')")


def chunks(parsed_df: DataFrame) -> DataFrame:
    """Split each file's data ``lines`` into chunks and repartition them so large files are parsed in parallel.

    ``lines_before`` counts the data lines in earlier chunks. A file without data lines yields one empty chunk.
    """
    last_index = greatest(size("lines") - 2, lit(0))
    chunk_array = transform(
        sequence(lit(0), last_index, lit(LINES_PER_CHUNK)),
        lambda offset: struct(
            offset.alias("lines_before"),
            F.slice("lines", offset + 2, LINES_PER_CHUNK).alias("lines"),
        ),
    )
    other_columns = [name for name in parsed_df.columns if name != "lines"]
    return repartition_by_key(
        parsed_df.select(*other_columns, inline_outer(chunk_array)),
        "file_path",
        "lines_before",
    )


def records(parsed_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per data line, with its ``fields`` and 1-based ``record_no``.

    With ``keep_empty_files``, a file without data lines yields one row in which both are null.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    lines_df = chunks(parsed_df).select("*", explode("lines").alias("line_no", "line"))
    record_columns = {
        "record_no": col("lines_before") + col("line_no") + 1,
        "fields": split_fields(col("line")),
    }
    return lines_df.withColumns(record_columns).drop(
        "lines", "lines_before", "line_no", "line"
    )


def salary_records(files: DataFrame) -> DataFrame:
    """Parse salary files into typed rows, flagging those with a wrong field count or invalid number as ``malformed``."""
    records_df = records(
        with_column_positions(
            with_header(files), ["playerid", "yearid", "teamid", "lgid", "salary"]
        )
    )
    typed_df = records_df.withColumns(
        {
            "yearid": parse_or_null(field("yearid"), INTEGER_PATTERN, "int"),
            "salary": parse_or_null(field("salary"), INTEGER_PATTERN, "bigint"),
        }
    )
    parse_failures = [
        field(name).isNotNull() & col(name).isNull() for name in ("yearid", "salary")
    ]
    return typed_df.select(
        "file_path",
        "record_no",
        field("playerid").alias("playerid"),
        "yearid",
        field("teamid").alias("teamid"),
        field("lgid").alias("lgid"),
        "salary",
        (
            (size("fields") != col("width")) | parse_failures[0] | parse_failures[1]
        ).alias("malformed"),
    )
