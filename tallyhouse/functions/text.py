"""String helpers for missing values and ASCII case-insensitive comparison."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, translate, when

WHITE_SPACE = r"\p{IsWhite_Space}"


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def quoted(name: str) -> str:
    """Quote a column name for use in SQL expressions. Names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def replace_tokens_with_null(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null in every string column."""
    tokens_sql = ", ".join(
        "'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens
    )
    string_columns = set(map(quoted, get_string_columns(df)))
    columns = map(quoted, df.columns)
    return df.selectExpr(
        *[
            f"if({c} IN ({tokens_sql}), NULL, {c}) AS {c}" if c in string_columns else c
            for c in columns
        ]
    )


def replace_empty_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as the CSV reader does."""
    return replace_tokens_with_null(df, [""])


def is_blank(name: str) -> Column:
    """Check whether a column is null or only Unicode whitespace; ``trim`` would miss tabs and non-breaking spaces."""
    return expr(
        f"{quoted(name)} IS NULL OR {quoted(name)} NOT RLIKE r'[^{WHITE_SPACE}]'"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
