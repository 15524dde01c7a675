"""Infer column types per file and detect type drift within each dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_and,
    bit_get,
    coalesce,
    col,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.csv_text import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_or_null,
    split_fields,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.deliveries.records import chunks, with_header
from tallyhouse.sources.workspace import checkpoint

# Ordered from narrowest to widest. Each type has one bit, and a value's bitmask marks all its compatible types.
TYPES = ("int", "bigint", "double", "date", "string")
TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPES)}


def _compatible_type_mask(text: Column) -> Column:
    def build_mask(*type_names: str) -> int:
        return sum(TYPE_BITS[name] for name in (*type_names, "string"))

    bigint_value = parse_or_null(text, INTEGER_PATTERN, "bigint")
    return coalesce(
        when(
            shiftright(bigint_value, 31).isin(0, -1),
            build_mask("int", "bigint", "double"),
        ),
        when(bigint_value.isNotNull(), build_mask("bigint", "double")),
        when(text.rlike(NUMBER_PATTERN), build_mask("double")),
        when(parse_or_null(text, DATE_PATTERN, "date").isNotNull(), build_mask("date")),
        lit(build_mask()),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return one row per file and column with the ``TYPES`` index of the narrowest type that fits all its values."""
    parsed_df = with_header(files.select("file_path", "dataset", "csv_text"))
    # Emit the header as line 0 of each file's first chunk so the text is read only once.
    lines_df = chunks(parsed_df).select(
        "*", posexplode(array_prepend("lines", "")).alias("line_no", "line")
    )
    is_header = col("line_no") == 0
    fields = when(~is_header, split_fields(col("line"))).when(
        col("lines_before") == 0, col("header")
    )
    cells_df = lines_df.select(
        "file_path", "dataset", "line_no", posexplode(fields).alias("at", "text")
    )
    type_mask = when(
        ~is_header & (col("text") != ""), _compatible_type_mask(col("text"))
    )
    group_keys = ["file_path", "dataset", "at"]
    header_name = when(is_header, col("text")).alias("heading")
    partial_masks_df = cells_df.groupBy(*group_keys, header_name).agg(
        bit_and(type_mask).alias("fits")
    )
    masks_df = partial_masks_df.groupBy(*group_keys).agg(
        F.max("heading").alias("heading"), bit_and("fits").alias("fits")
    )
    narrowest_type = coalesce(
        *[when(bit_get("fits", lit(index)) == 1, index) for index in range(len(TYPES))]
    )
    return masks_df.dropna(subset=["heading"]).select(
        "file_path",
        "dataset",
        (col("at") + 1).alias("column_no"),
        "heading",
        narrowest_type.alias("type_no"),
    )


def type_drift(files: DataFrame) -> DataFrame:
    """Compare each file's column types with the most frequent type for that dataset and column.

    Ties are broken in favor of the narrower type.
    """
    types_df = checkpoint(infer_column_types(files))
    type_counts_df = (
        types_df.filter(col("type_no").isNotNull())
        .groupBy("dataset", "heading", "type_no")
        .count()
    )
    baseline_df = type_counts_df.groupBy("dataset", "heading").agg(
        min_by("type_no", struct(-col("count"), "type_no")).alias("usual_no")
    )
    return salted_join(types_df, baseline_df, ["dataset", "heading"], "left").select(
        "file_path",
        "column_no",
        nullif("heading", lit("")).alias("column_name"),
        get(lit(list(TYPES)), "type_no").alias("inferred_type"),
        get(lit(list(TYPES)), "usual_no").alias("usual_type"),
        (col("type_no") != col("usual_no")).eqNullSafe(True).alias("drifted"),
    )
