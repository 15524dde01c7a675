"""Readers for landing-zone CSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    struct,
    substring_index,
    timestamp_add,
    try_to_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.text import quoted
from tallyhouse.sources import folders

# Maps lowercase headers to curated column names where the two differ by more than case.
HEADER_ALIASES = {
    "g": "games",
    "r": "runs",
    "2b": "h2b",
    "3b": "h3b",
    "date": "usage_date",
    "app": "tag_app",
    "env": "tag_env",
    "owner": "tag_owner",
    "costcenter": "tag_costcenter",
}

# FLAWS names a struct column of per-record parse issue flags, with fields such as "unreadable salary".
FLAWS = "_flaws"
MALFORMED = "wrong number of fields"
EXACT_DECIMAL_TYPE = "decimal(38,18)"


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    flaws: bool = False,
    date_format: str | None = None,
    missing: Sequence[str] = ("",),
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header. Empty fields are null; strings are not trimmed.

    Without ``schema``, types are inferred in an extra pass. With it, the data is read once and columns are matched
    by header rather than position: ``playerID`` or ``2B`` get their declared name and type in any column order,
    undeclared columns are appended as strings, and missing columns are not added. Integers may be written as ``180.0``.

    Values that can't be cast become null. With ``schema`` and ``flaws``, the ``FLAWS`` column flags failed casts
    (except for the ``missing`` tokens), rounded decimals, and malformed records with too few or too many fields.
    A newline inside quotes also produces malformed records unless ``multiline`` is set, which prevents Spark from
    splitting a file across tasks.
    """
    if schema is None:
        return _csv_reader(spark, multiline).csv(path, inferSchema=True)
    headers = _csv_reader(spark, multiline).csv(path).columns
    raw_schema = StructType(
        [StructField(header, StringType()) for header in (*headers, FLAWS)]
    )
    # When reading a directory, fail on a file with a mismatched header instead of mapping its columns by position.
    options = {
        "columnNameOfCorruptRecord": FLAWS,
        "enforceSchema": folders.is_file(spark, path),
    }
    raw_df = _csv_reader(spark, multiline).csv(path, schema=raw_schema, **options)

    raw_cols = {
        _resolve_field(header, schema): F.col(quoted(header)) for header in headers
    }
    fields = [field for field in schema if field in raw_cols] + [
        field for field in raw_cols if field not in schema.fields
    ]
    typed_cols = {
        field: _cast_text(raw_cols[field], field.dataType, date_format)
        for field in fields
    }
    columns = [col.alias(field.name) for field, col in typed_cols.items()]
    if not flaws:
        return raw_df.select(*columns)

    flags = {MALFORMED: F.col(FLAWS).isNotNull()}
    for field in (field for field in fields if field.dataType != StringType()):
        flags[f"unreadable {field.name}"] = typed_cols[field].isNull() & ~raw_cols[
            field
        ].isin(*missing)
        if isinstance(field.dataType, DecimalType):
            flags[f"rounded {field.name}"] = typed_cols[field] != _strip_commas(
                raw_cols[field]
            ).try_cast(EXACT_DECIMAL_TYPE)
    return raw_df.select(
        *columns,
        struct(*[flag.alias(name) for name, flag in flags.items()]).alias(FLAWS),
    )


def _cast_text(col: Column, data_type: DataType, date_format: str | None) -> Column:
    if isinstance(data_type, IntegralType):
        decimal_col = col.try_cast(EXACT_DECIMAL_TYPE)
        return coalesce(
            col.try_cast(data_type),
            when(decimal_col % 1 == 0, decimal_col.try_cast(data_type)),
        )
    if isinstance(data_type, DecimalType):
        return _strip_commas(col).try_cast(data_type)
    return (
        try_to_date(col, date_format)
        if isinstance(data_type, DateType) and date_format
        else col.try_cast(data_type)
    )


def _strip_commas(amount: Column) -> Column:
    return replace(amount, lit(","))


def _resolve_field(header: str, schema: StructType) -> StructField:
    candidate_names = (header.lower(), HEADER_ALIASES.get(header.lower()))
    return next(
        (field for field in schema if field.name.lower() in candidate_names),
        StructField(header, StringType()),
    )


def read_deliveries(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read each CSV file under ``input_dir`` as one ``landing_files`` row, deriving the dataset from the file name."""
    reader = spark.readStream if streaming else spark.read
    files_df = reader.text(
        input_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return files_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        substring_index("_metadata.file_name", ".", 1).alias("dataset"),
        timestamp_add("MICROSECOND", mtime_micros, epoch).alias("delivered_at"),
        F.col("value").alias("csv_text"),
    )
