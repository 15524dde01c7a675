"""The billing ledger used by all cost reports. Duplicate lines are separate charges, and null amounts count as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyhouse.functions.numbers import round_money, total
from tallyhouse.functions.text import is_blank, replace_tokens_with_null
from tallyhouse.operators.rules import SchemaDriftError
from tallyhouse.sources.landing import FLAWS, read_csv
from tallyhouse.sources.schemas import SCHEMAS

# Placeholders that billing exports use for missing values.
MISSING_VALUE_TOKENS = ("", "NA", "N/A", "n/a", "None", "NULL", "null", "NaN", "nan")

# The cost allocation tags; each has a column ``tag_<name>``.
TAGS = ("app", "env", "owner", "costcenter")


def to_ledger(billing_df: DataFrame) -> DataFrame:
    """Normalize raw batch or streaming billing lines: convert missing-value tokens to null and add ``usage_month``."""
    first_col, *other_cols = SCHEMAS["billing"].names
    cleaned_df = replace_tokens_with_null(billing_df, MISSING_VALUE_TOKENS)
    return cleaned_df.selectExpr(
        first_col,
        "trunc(usage_date, 'month') AS usage_month",
        *other_cols,
        *_flaw_columns(cleaned_df),
    )


def _flaw_columns(df: DataFrame) -> list[str]:
    return [FLAWS] if FLAWS in df.columns else []


def read_ledger(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    amount_type: DecimalType = SCHEMAS["billing"]["amount"].dataType,
    **options,
) -> DataFrame:
    """Read the ledger from a CSV file or directory. Raise ``SchemaDriftError`` if the header lacks a schema column.

    Amounts are rounded to ``amount_type`` (cents by default). ``options`` are passed to ``read_csv``, such as
    ``date_format`` for non-ISO dates and ``flaws`` to flag rounded or unparseable values.
    """
    fields = [
        StructField("amount", amount_type) if field.name == "amount" else field
        for field in SCHEMAS["billing"]
    ]
    billing_df = read_csv(
        spark,
        path,
        StructType(fields),
        multiline,
        **{"missing": MISSING_VALUE_TOKENS, **options},
    )
    if missing_cols := [
        name for name in SCHEMAS["billing"].names if name not in billing_df.columns
    ]:
        raise SchemaDriftError(
            f"The ledger at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return to_ledger(billing_df)


def tag_value(tag: str) -> Column:
    """Return the column for ``tag`` with blank values converted to null."""
    col_name = f"tag_{tag}"
    return when(~is_blank(col_name), col(col_name)).alias(col_name)


def filter_dated_app_lines(ledger: DataFrame) -> DataFrame:
    """Keep lines with a usage date and a non-blank app tag."""
    return ledger.filter(col("usage_date").isNotNull() & ~is_blank("tag_app"))


def sum_spend(condition: Column | None = None) -> Column:
    """Return an aggregate expression that sums ``amount``, optionally only for lines matching ``condition``."""
    return round_money(total("amount", condition))


def classified() -> Column:
    """Check whether a line has a service and usage type, and so counts toward the total for shares and savings."""
    return expr("service IS NOT NULL AND usage_type IS NOT NULL")


def with_counts_and_tag_flags(ledger: DataFrame) -> DataFrame:
    """Add line counts and missing-tag flags if absent, so reports work on line-level and pre-aggregated ledgers."""
    if "line_items" in ledger.columns:
        return ledger
    count_cols = {"line_items": lit(1), "priced_items": expr("int(amount IS NOT NULL)")}
    return ledger.withColumns(
        {**count_cols, **{f"lacks_{tag}": is_blank(f"tag_{tag}") for tag in TAGS}}
    )


def lacks(tag: str) -> Column:
    """Check whether a row is missing ``tag``. Requires ``with_counts_and_tag_flags``."""
    return col(f"lacks_{tag}")


def unattributable() -> Column:
    """Check whether a row lacks the owner or cost center for chargeback. Requires ``with_counts_and_tag_flags``."""
    return lacks("owner") | lacks("costcenter")


def preaggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate across apps, owners and cost centers to the cost report's grain, so size doesn't scale with lines."""
    group_keys = [
        "usage_date",
        "usage_month",
        "service",
        "usage_type",
        "tag_env",
        *_flaw_columns(ledger),
    ]
    groups = with_counts_and_tag_flags(ledger).groupBy(*group_keys, *map(lacks, TAGS))
    return groups.agg(
        sum_spend().alias("amount"),
        *[F.sum(name).alias(name) for name in ("line_items", "priced_items")],
    )


def flawed_lines(ledger: DataFrame) -> DataFrame:
    """Count the line items affected by each data quality issue found. Requires a ledger read with ``flaws=True``."""
    flaw_names = ledger.schema[FLAWS].dataType.names
    counts_df = with_counts_and_tag_flags(ledger).agg(
        *[total("line_items", col(FLAWS)[name]).alias(name) for name in flaw_names]
    )
    return counts_df.unpivot([], flaw_names, "flaw", "line_items").filter(
        "line_items > 0"
    )
