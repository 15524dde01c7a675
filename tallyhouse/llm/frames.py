"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from tallyhouse.functions.text import quoted
from tallyhouse.sources.workspace import materialize_table

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document's join and sort key: its id, plus a hash that distinguishes texts with the same id."""
    return struct(
        col(quoted(id_column)).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("version"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't conflict with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_column(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add ``expr`` under a unique name, and return the DataFrame and that name.

    Wrapping the expression in a generator prevents Spark from re-evaluating it for each downstream reference.
    """
    name = unique_column_name(df, "result")
    return df.withColumn(name, explode(array(expr))), name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, replacing existing columns with the same names."""
    computed, name = with_computed_column(df, struct_expr)
    fields = computed.schema[name].dataType.names
    return computed.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from ``lookup`` by left joining ``key`` to its ``doc`` column. Unmatched rows get nulls."""
    key_column = unique_column_name(df, "doc")
    struct_column = unique_column_name(df, "found")
    packed = lookup.select(
        col("doc").alias(key_column), struct(*columns).alias(struct_column)
    )
    joined = df.withColumn(key_column, key).join(packed, key_column, "left")
    return joined.withColumns(
        {name: col(struct_column)[name] for name in columns}
    ).drop(key_column, struct_column)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in the shared workspace and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_table(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
