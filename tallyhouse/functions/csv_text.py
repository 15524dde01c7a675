"""Expressions for parsing CSV text stored in a column.

``from_csv`` requires one schema for all rows. Each input file has its own header and column count, so these
expressions return arrays of fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid stack overflows on very long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
FIRST_LINE_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"

# Accepted value formats.
UNSIGNED_PATTERN = r"\A[0-9]++\z"
INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: Column) -> Column:
    """Return the first element of ``split_lines`` without splitting the whole text, or null if there is none."""
    return nullif(regexp_extract(text, FIRST_LINE_PATTERN, 1), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Fields with malformed quoting are left unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.rlike(QUOTED_FIELD_PATTERN), unescaped
        ).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1), unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def parse_or_null(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_comparable_number(text: Column) -> Column:
    """Parse text as a double that preserves comparisons with integer bounds, or null if it is not numeric.

    Any nonzero fractional part becomes 0.5, so 0.99999999999999999999 stays below 1; a plain cast would round it to 1.
    """
    integer_part = substring_index(text, ".", 1).try_cast("double")
    signed_half = when(text.startswith("-"), -0.5).otherwise(0.5)
    has_fraction = text.contains(".") & text.rlike(r"\.0*+[1-9]")
    return when(
        text.rlike(NUMBER_PATTERN),
        when(has_fraction, integer_part + signed_half).otherwise(integer_part),
    )
