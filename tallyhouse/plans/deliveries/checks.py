"""The datasets' quality rules, applied to each delivered file as it is."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.csv_text import parse_comparable_number
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.rules import ValidationRules
from tallyhouse.plans.datasets import DATASETS, RANGES
from tallyhouse.plans.deliveries.records import (
    COLUMN_HEADERS,
    field,
    has,
    records,
    with_header,
    with_column_positions,
)
from tallyhouse.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def _parse_headers(files: DataFrame) -> DataFrame:
    return with_column_positions(
        with_header(files.select("file_path", "dataset", "csv_text")),
        list(COLUMN_HEADERS),
    )


def _lookup_by_dataset(
    get_value: Callable[[ValidationRules], Column | int | str],
) -> Column:
    """Return ``get_value(rules)`` for the file's dataset, or null for an unknown dataset."""
    return coalesce(
        *[
            when(col("dataset") == dataset.name, get_value(dataset.rules))
            for dataset in DATASETS
        ]
    )


def _missing_headers(
    get_columns: Callable[[ValidationRules], list[str] | tuple[str, ...]],
) -> Column:
    """Return the header names of the columns in ``get_columns(rules)`` that are missing from the file."""
    missing = _lookup_by_dataset(
        lambda rules: concat_matching_names(
            {COLUMN_HEADERS[name]: ~has(name) for name in get_columns(rules)}
        )
    )
    return coalesce(missing, lit(""))


def _column_positions(
    get_columns: Callable[[ValidationRules], tuple[str, ...]],
) -> Column:
    """Return the header positions of the columns in ``get_columns(rules)``, with null for each missing column."""
    return _lookup_by_dataset(
        lambda rules: array(
            *[expr(f"nullif(positions.{name}, -1)") for name in get_columns(rules)]
        )
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Check each file's column count against its dataset's minimum and list any missing required columns."""
    min_columns = _lookup_by_dataset(lambda rules: rules.min_columns)
    return _parse_headers(files).select(
        "file_path",
        min_columns.alias("min_columns"),
        col("width").alias("actual_columns"),
        (col("width") >= coalesce(min_columns, lit(0))).alias("passed"),
        _missing_headers(lambda rules: rules.required).alias("missing_required"),
    )


def _validation_gaps() -> Column:
    """Return a struct of a file's skipped rules and missing key columns, or null if there are none."""
    gaps = {
        "not_null_skipped": _missing_headers(lambda rules: rules.required),
        "range_skipped": _missing_headers(
            lambda rules: [bounds.column for bounds in rules.ranges]
        ),
        "key_lacks": _missing_headers(lambda rules: rules.key),
    }
    return when(
        concat(*gaps.values()) != "",
        struct("dataset", *[gap.alias(name) for name, gap in gaps.items()]),
    )


def _log_validation_gaps(per_file_df: DataFrame) -> None:
    """Log one warning per known dataset and set of missing columns. The rules bound the number of rows collected."""
    counts_df = (
        per_file_df.filter("gaps IS NOT NULL")
        .groupBy("gaps")
        .agg(count("*").alias("files"))
    )
    for gap in counts_df.select("gaps.*", "files").collect():
        log.warning(
            "%(files)d %(dataset)s files skip not_null on [%(not_null_skipped)s] and range on [%(range_skipped)s], "
            "and their key is shortened by [%(key_lacks)s]",
            gap.asDict(),
        )


def validate_files(files: DataFrame) -> DataFrame:
    """Count each file's total rows, valid rows and valid rows remaining after deduplication.

    Rules on missing columns are skipped, and deduplication uses only the key columns present. Both cases are logged
    as warnings without rereading the input. Range checks also apply to unknown datasets.
    """
    positions = {
        "required": _column_positions(lambda rules: rules.required),
        "key": _column_positions(lambda rules: rules.key),
    }
    max_columns = max(
        len(columns)
        for dataset in DATASETS
        for columns in (dataset.rules.required, dataset.rules.key)
    )
    required_positions, key_positions = (
        [f"get({name}, {index})" for index in range(max_columns)] for name in positions
    )
    not_null_checks = [
        f"({position} IS NULL OR coalesce(get(fields, {position}) != '', false))"
        for position in required_positions
    ]
    range_checks = [
        f"(positions.{bounds.column} < 0 OR {bounds.condition()})" for bounds in RANGES
    ]

    records_df = records(
        _parse_headers(files).withColumns({**positions, "gaps": _validation_gaps()}),
        keep_empty_files=True,
    )
    records_df = records_df.withColumns(
        {bounds.column: field(bounds.column) for bounds in RANGES}
    )
    records_df = records_df.withColumns(
        {
            bounds.column: parse_comparable_number(col(bounds.column))
            for bounds in RANGES
        }
    )
    validated_df = records_df.selectExpr(
        "file_path",
        "record_no",
        "gaps",
        "array_max(key) IS NOT NULL AS keyed",
        f"{' AND '.join(['record_no IS NOT NULL', *not_null_checks, *range_checks])} AS valid",
        *[
            f"coalesce(get(fields, {position}), '') AS key_{index}"
            for index, position in enumerate(key_positions)
        ],
    )
    per_key_df = validated_df.groupBy(*validated_df.drop("record_no").columns).agg(
        count("record_no").alias("copies")
    )
    per_file_df = per_key_df.groupBy("file_path", "gaps").agg(
        total("copies").alias("total_rows"),
        total("copies", col("valid")).alias("valid_rows"),
        total(when(col("keyed"), 1).otherwise(col("copies")), col("valid")).alias(
            "clean_rows"
        ),
    )
    per_file_df = checkpoint(per_file_df)
    _log_validation_gaps(per_file_df)
    return per_file_df.drop("gaps")
