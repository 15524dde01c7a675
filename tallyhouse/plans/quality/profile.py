"""Profile a table's columns in a single pass without shuffling its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays

from tallyhouse.functions.text import replace_empty_with_null, quoted


def distinct_estimate(
    expr: str, dtype: str = "bigint", log2_registers: int = 13
) -> str:
    """Build a HyperLogLog SQL aggregate that counts the distinct non-null values of ``expr`` with about 1% error."""
    sketch_input = (
        expr
        if dtype in ("int", "bigint", "string")
        else f"if({expr} IS NULL, NULL, xxhash64({expr}))"
    )
    return f"hll_sketch_estimate(hll_sketch_agg({sketch_input}, {log2_registers}))"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact null count, min and max as strings, and approximate distinct count."""

    def build_profile_expr(name: str, dtype: str) -> str:
        column = quoted(name)
        return f"""struct(
            count(*) AS total_rows,
            count(*) - count({column}) AS null_rows,
            string(min({column})) AS min_value,
            string(max({column})) AS max_value,
            {distinct_estimate(column, dtype)} AS distinct_estimate
        )"""

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype) for name, dtype in df.dtypes
    )
    profiles = replace_empty_with_null(df).selectExpr(
        f"array({profile_exprs}) AS profiles"
    )
    profile_entries = explode(map_from_arrays(lit(df.columns), "profiles")).alias(
        "column_name", "profile"
    )
    return profiles.select(profile_entries).select("column_name", "profile.*")
