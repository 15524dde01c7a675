"""Load delivered files without a declared schema, adding columns and widening numeric types as needed."""

from __future__ import annotations

import logging
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.csv_text import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_or_null,
)
from tallyhouse.functions.rows import create_literal_table
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.plans.deliveries.records import records, with_header
from tallyhouse.sources.curated import read_table, replace_table
from tallyhouse.sources.workspace import new_folder

log = logging.getLogger(__name__)

TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": DATE_PATTERN,
}


def table_path(output_dir: str, dataset: str) -> str:
    """Return the path of a dataset's table. The sender-supplied name is URL-encoded to prevent path traversal."""
    return f"{output_dir}/table-{quote(dataset, safe='')}"


def load_with_schema_evolution(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite one typed table per dataset in ``files``, plus ``rescued`` and ``malformed``, under ``output_dir``.

    A dataset's columns are the union of its lowercased header names. A column is typed as numeric or date if most of
    its values parse as such. The remaining values are loaded as null and preserved verbatim in ``rescued``.
    ``malformed`` lists records whose field count differs from their header's. Returns each column's type, counts
    and numeric total.
    """
    spark = files.sparkSession
    records_df = _parse_lines(files)
    profile_df = _profile_cells(_explode_cells(records_df))
    columns = sorted(
        profile_df.collect(),
        key=lambda column: (column.dataset, column.place, column.column_name),
    )
    profile_df = create_literal_table(spark, columns, profile_df.schema).drop("place")

    # Small enough to broadcast: at most one row per table column.
    types_df = broadcast(
        profile_df.filter("rescued > 0").select("dataset", "column_name", "column_type")
    )
    cast_checks = [
        when(col("column_type") == dtype, _cast_text(col("text"), dtype).isNotNull())
        for dtype in TYPE_PATTERNS
    ]
    rescued_df = (
        _explode_cells(records_df)
        .dropna(subset=["text"])
        .join(types_df, ["dataset", "column_name"])
        .filter(~coalesce(*cast_checks))
    )
    field_counts_df = records_df.selectExpr(
        "file_path", "record_no", "size(fields) AS fields", "size(names) AS expected"
    )
    tables = {
        f"{output_dir}/rescued": rescued_df.select(
            "dataset", "file_path", "record_no", "column_name", "text"
        ),
        f"{output_dir}/malformed": field_counts_df.dropna().filter(
            "fields != expected"
        ),
        **{
            table_path(output_dir, dataset): _build_typed_table(
                records_df, dataset, list(dataset_columns)
            )
            for dataset, dataset_columns in groupby(
                columns, lambda column: column.dataset
            )
        },
    }
    run_concurrently(
        spark, lambda path: replace_table(tables[path], path), list(tables)
    )
    if malformed_count := read_table(
        spark, f"{output_dir}/malformed", field_counts_df.schema
    ).count():
        log.warning(
            "%d lines have more or fewer fields than their header; see %s/malformed",
            malformed_count,
            output_dir,
        )
    return profile_df


def _parse_lines(files: DataFrame) -> DataFrame:
    """Parse each record's ``fields`` and header ``names``, and materialize the result partitioned by dataset.

    Empty header names and repeats of an earlier name are set to null.
    """
    parsed_df = with_header(files.select("file_path", "dataset", "csv_text"))
    parsed_df = parsed_df.withColumn(
        "header", transform("header", lambda name: ascii_lower(name))
    )
    names = expr(
        "transform(header, (name, at) -> if(array_position(header, name) > at, nullif(name, ''), NULL))"
    )
    records_df = records(
        parsed_df.withColumn("names", names).drop("header"), keep_empty_files=True
    )
    records_df = records_df.withColumn("dataset_key", xxhash64("dataset"))
    path = new_folder(files.sparkSession, "lines")
    records_df.write.parquet(path, partitionBy="dataset_key")
    return read_table(files.sparkSession, path, records_df.schema)


def _explode_cells(records_df: DataFrame) -> DataFrame:
    cells_df = records_df.select(
        "*", posexplode("names").alias("place", "column_name")
    ).dropna(subset=["column_name"])
    return cells_df.withColumn("text", nullif(get("fields", "place"), lit("")))


def _cast_text(text: Column, dtype: str) -> Column:
    return (
        parse_or_null(text, TYPE_PATTERNS[dtype], dtype)
        if dtype in TYPE_PATTERNS
        else text
    )


def _profile_cells(cells_df: DataFrame) -> DataFrame:
    typed_df = cells_df.withColumns(
        {dtype: _cast_text(col("text"), dtype) for dtype in (*TYPE_PATTERNS, "string")}
    )
    counts_df = typed_df.groupBy("dataset", "column_name").agg(
        F.min("place").alias("place"),
        F.sum("double").alias("total"),
        *[count(dtype).alias(dtype) for dtype in (*TYPE_PATTERNS, "string")],
    )
    is_number, is_date = (
        2 * col(dtype) > col("string") for dtype in ("double", "date")
    )
    number_type = when(col("bigint") == col("double"), "bigint").otherwise("double")
    loaded_count = (
        when(is_number, col("double"))
        .when(is_date, col("date"))
        .otherwise(col("string"))
    )
    return counts_df.select(
        "dataset",
        "column_name",
        when(is_number, number_type)
        .when(is_date, "date")
        .otherwise("string")
        .alias("column_type"),
        loaded_count.alias("loaded"),
        (col("string") - loaded_count).alias("rescued"),
        when(is_number, col("total")).alias("total"),
        "place",
    )


def _build_typed_table(
    records_df: DataFrame, dataset: str, columns: list[Row]
) -> DataFrame:
    typed_columns = {}
    for column in columns:
        text = get(
            "fields", array_position("names", column.column_name).cast("int") - 1
        )
        # Avoid name collisions: Spark resolves column names case-insensitively, including accented letters.
        name = column.column_name
        while name.lower() in typed_columns:
            name += "_"
        typed_columns[name.lower()] = _cast_text(
            nullif(text, lit("")), column.column_type
        ).alias(name)
    in_dataset = (col("dataset_key") == xxhash64(lit(dataset))) & (
        col("dataset") == dataset
    )
    return records_df.filter(in_dataset & col("record_no").isNotNull()).select(
        *typed_columns.values()
    )
