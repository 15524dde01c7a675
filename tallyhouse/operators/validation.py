"""Apply quality rules to a table, and account for every row that they remove."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    xxhash64,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rows import union_all
from tallyhouse.functions.text import replace_empty_with_null, quoted
from tallyhouse.operators.dedup import (
    flag_first,
    dedup_sort_order,
    deduplicate_by_key,
    deduplicate_with_counts,
)
from tallyhouse.operators.joins import KeySalter
from tallyhouse.operators.rules import Range, ValidationRules
from tallyhouse.sources.curated import rebalance_for_write
from tallyhouse.sources.workspace import materialize_table

FAILED_RULE = "_failed_rule"
IS_VALID_SQL = f"{FAILED_RULE} IS NULL"


def valid_rows(rows: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the rows that pass every row-level rule, with empty strings replaced by null. Supports streaming."""
    return replace_empty_with_null(
        rows.filter(" AND ".join(["true", *rules.applicable_to(rows).conditions(rows)]))
    )


def drop_missing(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null or empty value in any required column."""
    return valid_rows(rows, ValidationRules("The table", required=tuple(required)))


def drop_out_of_range(rows: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Drop rows that fail any range check."""
    return valid_rows(rows, ValidationRules("The table", ranges=tuple(ranges)))


def validate(
    rows: DataFrame, rules: ValidationRules, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop invalid rows, then deduplicate by key, keeping the first row in sort order.

    Filtering first ensures that an invalid duplicate never displaces a valid row.

    ``columns`` limits the result to those columns and the key. Columns after the last selected one cannot affect
    which values are kept, so they are neither read nor shuffled.
    """
    rules.check_width(rows)
    rules = rules.applicable_to(rows)
    output_columns = [
        name
        for name in rows.columns
        if columns is None or name in columns or name in rules.key
    ]
    dedup_columns = rows.columns[: rows.columns.index(output_columns[-1]) + 1]
    valid = valid_rows(rows, rules).selectExpr(*map(quoted, dedup_columns))
    return (deduplicate_by_key(valid, rules.key) if rules.key else valid).selectExpr(
        *map(quoted, output_columns)
    )


def summarize_validation(
    rows: DataFrame,
    rules: ValidationRules,
    by: Sequence[str] = (),
    flags: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Return the deduplicated valid rows plus one row per failed rule, with input row counts in ``_copies``.

    Valid rows have a null ``FAILED_RULE``. Rejected rows are counted separately for each value of ``by``, which must
    be key columns. This produces both the clean table and its audit trail in a single shuffle.

    ``flags`` names a struct column of booleans. Each flag is counted under a negative rule number and drops no rows.
    With ``partition_by``, the result is distributed for writing a table partitioned by that column.
    """
    failed_rule = rules.first_failed(rows)
    if flags:
        numbered_flags = enumerate(rows.schema[flags].dataType.names, 1)
        flag_codes_sql = ", ".join(
            f"if({flags}.{quoted(name)}, {-flag_no}, 0)"
            for flag_no, name in numbered_flags
        )
        failed_rule = explode(
            concat(
                array(failed_rule), expr(f"array_remove(array({flag_codes_sql}), 0)")
            )
        )
    annotated = replace_empty_with_null(
        rows.withColumn(FAILED_RULE, failed_rule).drop(*[flags] if flags else [])
    )
    if not rules.key:
        return rebalance_for_write(
            annotated.withColumn("_copies", lit(1)), partition_by
        )
    masked_keys = {
        name: expr(f"if({IS_VALID_SQL}, {quoted(name)}, NULL)")
        for name in rules.key
        if name not in by
    }
    return deduplicate_with_counts(
        annotated.withColumns(masked_keys),
        [*rules.key, FAILED_RULE],
        together=partition_by,
    )


def get_valid_rows(validation_summary: DataFrame) -> DataFrame:
    """Extract the clean table from the output of ``summarize_validation``."""
    return validation_summary.filter(IS_VALID_SQL).drop(FAILED_RULE, "_copies")


def _count_rows_where(condition: str, rows: str = "_copies") -> Column:
    return expr(f"coalesce(sum(if({condition}, {rows}, 0)), 0)")


def valid_row_count() -> Column:
    """Return an aggregate over ``summarize_validation`` output that counts the deduplicated valid rows."""
    return _count_rows_where(IS_VALID_SQL, "1")


def drop_counts(rules: ValidationRules) -> list[Column]:
    """Return aggregates over ``summarize_validation`` output that count the rows each rule drops, in rule order."""
    rejected_counts = [
        _count_rows_where(f"{FAILED_RULE} = {rule_no}")
        for rule_no in range(1, len(rules.row_rules) + 1)
    ]
    return [*rejected_counts, _count_rows_where(IS_VALID_SQL, "_copies - 1")]


def flag_counts(flags: int) -> list[Column]:
    """Return aggregates over ``summarize_validation`` output that count the rows with each flag set."""
    return [
        _count_rows_where(f"{FAILED_RULE} = {-flag_no}")
        for flag_no in range(1, flags + 1)
    ]


def rule_drops(rows: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the dropped row count for each rule. A row counts only toward the first rule that it fails."""
    rules = rules.applicable_to(rows)
    counts = summarize_validation(rows, rules).agg(
        array(*drop_counts(rules)).alias("drops")
    )
    counts_by_rule = counts.selectExpr("posexplode(drops)").selectExpr(
        "pos + 1 AS rule_no", "col AS dropped"
    )
    return counts_by_rule.select(
        "rule_no", *_describe_rule(rules, col("rule_no")), "dropped"
    )


def _describe_rule(rules: ValidationRules, rule_no: Column) -> list[Column]:
    """Look up the ``rule`` and ``column_name`` for a rule number."""
    rule_type, column_name = (
        get(lit(list(values)), rule_no - 1).cast("string")
        for values in zip(*rules.in_order)
    )
    return [rule_type.alias("rule"), column_name.alias("column_name")]


def pass_rate() -> Column:
    """Return ``clean_rows`` as a percentage of ``total_rows``, or 0 for empty input."""
    return coalesce(percent("clean_rows", "total_rows"), lit(0.0))


def summarize(
    rows: DataFrame, rules: ValidationRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return total, invalid, duplicate and clean row counts and the pass rate, optionally grouped by key columns."""
    counts = (
        summarize_validation(rows, rules.applicable_to(rows), by)
        .groupBy(*by)
        .agg(
            _count_rows_where("true").alias("total_rows"),
            _count_rows_where(f"NOT {IS_VALID_SQL}").alias("invalid_rows"),
            _count_rows_where(IS_VALID_SQL, "_copies - 1").alias("duplicate_rows"),
            valid_row_count().alias("clean_rows"),
        )
    )
    return counts.withColumn("pass_rate", pass_rate())


def split_rejected(
    rows: DataFrame, rules: ValidationRules
) -> tuple[DataFrame, DataFrame]:
    """Split the input into clean and rejected rows, labeling the latter with the failed ``rule`` and ``column_name``.

    Only valid rows with duplicate keys need ranking, so key hashes are used to isolate that small subset.
    """
    rules = rules.applicable_to(rows)
    clean = valid_rows(rows, rules)
    rejected = replace_empty_with_null(
        rows.withColumn(FAILED_RULE, rules.first_failed(rows)).filter(
            f"NOT {IS_VALID_SQL}"
        )
    )
    if rules.key:
        hashed = clean.withColumn("_key", xxhash64(*map(quoted, rules.key)))
        duplicate_keys = materialize_table(
            hashed.groupBy("_key").count().filter("count > 1"), "repeated-keys"
        )
        salter = KeySalter.measure(
            hashed,
            ["_key"],
            at_most_rows=duplicate_keys.agg(F.max("count")).first()[0] or 0,
        )
        unique_rows, dedup_candidates = (
            salter.join(salter.spread(hashed), duplicate_keys, how).drop("_key")
            for how in ("anti", "semi")
        )
        ranked = materialize_table(
            flag_first(
                dedup_candidates, rules.key, dedup_sort_order(rows, rules.key), "_least"
            ),
            "rivals",
        )
        clean = unique_rows.unionByName(ranked.filter("_least").drop("_least"))
        duplicates = (
            ranked.filter("NOT _least")
            .drop("_least")
            .withColumn(FAILED_RULE, lit(len(rules.in_order)))
        )
        rejected = rejected.unionByName(duplicates)
    return clean, rejected.select("*", *_describe_rule(rules, col(FAILED_RULE))).drop(
        FAILED_RULE
    )


def with_rejection_reasons(rows: DataFrame, rules: ValidationRules) -> DataFrame:
    """Label every input row with the failed ``rule`` and ``column_name``. Both are null for clean rows."""
    return union_all(split_rejected(rows, rules))
