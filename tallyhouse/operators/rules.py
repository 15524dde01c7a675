"""Declarative quality rules for a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted, get_string_columns

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
RANGE = "range"
DUPLICATE = "duplicate"


class SchemaDriftError(ValueError):
    """Raised when input data is missing columns that its table requires."""


@dataclass(frozen=True)
class Range:
    """Inclusive bounds on a numeric column. Null is out of range."""

    column: str
    low: int | None = None
    high: int | None = None

    def condition(self, value_sql: str | None = None) -> str:
        """Build a SQL predicate that checks the column, or ``value_sql`` if given, against the bounds. Never null."""
        value_sql = value_sql or quoted(self.column)
        bounds = {">=": self.low, "<=": self.high}
        predicates = [
            f"{value_sql} {op} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        ]
        return " AND ".join([f"{value_sql} IS NOT NULL", *predicates])


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for a table, applied in order: required columns, ranges, then key uniqueness."""

    table: str
    min_columns: int = 0
    required: tuple[str, ...] = ()
    ranges: tuple[Range, ...] = ()
    key: tuple[str, ...] = ()

    def check_width(self, df: DataFrame) -> None:
        """Raise ``SchemaDriftError`` if there are too few columns. Added, renamed and reordered columns are allowed."""
        if len(df.columns) < self.min_columns:
            raise SchemaDriftError(
                f"{self.table} has {len(df.columns)} columns but needs {self.min_columns}"
            )

    def applicable_to(self, df: DataFrame) -> ValidationRules:
        """Return these rules restricted to the columns in ``df``, logging a warning for each rule affected."""
        available_columns = set(df.columns)
        for rule, name in self.row_rules:
            if name not in available_columns:
                log.warning(
                    "%s has no column %s, so its %s rule is skipped",
                    self.table,
                    name,
                    rule,
                )
        key = tuple(name for name in self.key if name in available_columns)
        if key != self.key:
            log.warning(
                "%s lacks key columns, so its key is shortened from %s to %s",
                self.table,
                self.key,
                key,
            )
        return replace(
            self,
            required=tuple(name for name in self.required if name in available_columns),
            ranges=tuple(
                bounds for bounds in self.ranges if bounds.column in available_columns
            ),
            key=key,
        )

    @property
    def row_rules(self) -> list[tuple[str, str]]:
        """The type and column of each row-level rule."""
        return [(NOT_NULL, name) for name in self.required] + [
            (RANGE, bounds.column) for bounds in self.ranges
        ]

    @property
    def in_order(self) -> list[tuple[str, str | None]]:
        """The type and column of every rule. The duplicate rule comes last and has no column."""
        return [*self.row_rules, (DUPLICATE, None)]

    def conditions(self, df: DataFrame) -> list[str]:
        """Build one SQL predicate per row-level rule, true for rows that pass.

        Empty strings count as null, and non-numeric strings are out of range.
        """
        string_columns = get_string_columns(df)
        not_null_checks = [
            f"{quoted(n)} IS NOT NULL"
            + (f" AND {quoted(n)} != ''" if n in string_columns else "")
            for n in self.required
        ]
        numeric_casts = {
            name: f"try_cast({quoted(name)} AS double)" for name in string_columns
        }
        return not_null_checks + [
            bounds.condition(numeric_casts.get(bounds.column)) for bounds in self.ranges
        ]

    def first_failed(self, df: DataFrame) -> Column:
        """Return the 1-based number of the first row-level rule that a row fails, or null for a valid row."""
        failures = [
            f"if({predicate}, NULL, {rule_no})"
            for rule_no, predicate in enumerate(self.conditions(df), 1)
        ]
        return expr(f"coalesce({', '.join([*failures, 'int(NULL)'])})")
