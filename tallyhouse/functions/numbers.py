"""Exact ratios and monetary sums. Division by zero returns null instead of raising."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY_TYPE = "decimal(28,2)"

Number = int | float | Decimal


def to_decimal(number: Number) -> Decimal:
    """Convert a number to ``Decimal`` via its string form, so that 0.1 is exactly one tenth."""
    return Decimal(str(number))


def integer_divide(numerator: str, denominator: str) -> Column:
    """Return the integer quotient of two SQL expressions, truncated toward zero."""
    return expr(f"({numerator}) div nullif({denominator}, 0)")


def pro_rata(amount: str, weight: str, total_weight: str) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``amount * weight / total_weight``.

    Arguments are decimal SQL expressions with non-negative integer values. The product can exceed 38 digits, so the
    amount's high and low digits are divided in turn, as in long division.
    """
    base = "10000000000BD"
    high = f"(({amount}) div {base}) * {weight}"
    low = f"({high} % {total_weight} * {base} + ({amount}) % {base} * {weight})"
    return expr(
        f"({high} div {total_weight}) * {base} + {low} div {total_weight}"
    ), expr(f"{low} % {total_weight}")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio of two SQL expressions as a double."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> Column:
    """Round ``factor * numerator / denominator`` half away from zero, for integer or decimal SQL expressions."""
    return expr(rounded_ratio_sql(numerator, denominator, places, factor))


def rounded_ratio_sql(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> str:
    """Build the SQL expression for ``rounded_ratio``.

    Dividing first would round twice and mishandle ties such as 57 / 2000, so half the denominator is added before a
    single integer division. Falls back to decimal arithmetic on 64-bit overflow.
    """

    def build_quotient(sql_type: str) -> str:
        scaled = (
            f"try_multiply({numerator}, CAST({2 * factor * 10**places} AS {sql_type}))"
        )
        offset = f"if(({numerator}) < 0, -abs({denominator}), abs({denominator}))"
        return f"try_add({scaled}, {offset}) div nullif(try_multiply({denominator}, CAST(2 AS {sql_type})), 0)"

    rounded = f"coalesce({build_quotient('bigint')}, {build_quotient('decimal(12,0)')}) / {10**places}D"
    # Once the scaled value reaches 2**53, a double has no fractional precision left to round.
    unrounded = f"{factor} * try_divide(double({numerator}), double({denominator}))"
    return f"if(abs({unrounded}) < {2**53 / 10**places}D, {rounded}, {unrounded})"


def percent(numerator: str, denominator: str, places: int = 1) -> Column:
    """Return ``numerator`` as a rounded percentage of ``denominator``."""
    return rounded_ratio(numerator, denominator, places, factor=100)


def round_money(amount: Column) -> Column:
    """Round a decimal amount to the nearest cent, with ties away from zero."""
    return amount.cast(MONEY_TYPE)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
