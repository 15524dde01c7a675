"""Integrity checks for issues the ingestion rules miss: conflicting duplicates, orphan keys and inconsistent stats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.rows import union_all
from tallyhouse.functions.text import ascii_lower, concat_matching_names, quoted
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.rules import ValidationRules
from tallyhouse.operators.validation import valid_rows
from tallyhouse.sources.workspace import materialize_table


def duplicate_conflicts(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Find keys with conflicting valid rows, where the row that deduplication keeps affects the curated data."""
    non_key_columns = [name for name in df.columns if name not in rules.key]
    variants = (
        _filter_duplicate_key_candidates(valid_rows(df, rules), rules.key)
        .groupBy(*df.columns)
        .count()
    )
    # Comparing 64-bit hashes treats null as a distinct value and, unlike comparing strings, allows hash aggregation.
    hash_exprs = {name: f"xxhash64({quoted(name)})" for name in non_key_columns}
    has_conflict = {
        name: F.expr(f"min({expr}) != max({expr})") for name, expr in hash_exprs.items()
    }
    key_stats = variants.groupBy(*rules.key).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        concat_matching_names(has_conflict).alias("differing_columns"),
    )
    return key_stats.filter(col("variants") > 1)


def _filter_duplicate_key_candidates(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose key hash occurs more than once. Counting hashes shuffles only one number per row."""
    hashed = df.withColumn("_key", xxhash64(*key_columns))
    duplicate_hashes = materialize_table(
        hashed.groupBy("_key").count().filter("count > 1"), "repeated-keys"
    )
    max_count = duplicate_hashes.agg(F.max("count")).first()[0] or 0
    return salted_join(
        hashed, duplicate_hashes.select("_key"), ["_key"], at_most_rows=max_count
    ).drop("_key")


def orphan_keys(
    child_tables: Mapping[str, DataFrame], parent_table: DataFrame, id_column: str
) -> DataFrame:
    """Find ids in ``child_tables`` (keyed by dataset name) that are missing from ``parent_table``.

    ``suggested_id`` is the smallest parent id that matches after trimming spaces and ignoring ASCII case. Rows are
    aggregated per id before any join, so hot keys do not cause skew.
    """
    references = union_all(
        df.select(lit(name).alias("dataset"), col(id_column).alias("missing_id"))
        for name, df in child_tables.items()
    )
    parent_ids = parent_table.select(col(id_column).alias("missing_id"))
    id_counts = references.groupBy("dataset", "missing_id").agg(
        count("*").alias("orphan_rows")
    )
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every row by id.
    orphans = id_counts.join(
        parent_ids.withColumn("known", lit(True)), "missing_id", "left"
    ).filter("known IS NULL")

    normalized_id = ascii_lower(trim("missing_id")).alias("loose_id")
    suggestions = parent_ids.groupBy(normalized_id).agg(
        F.min("missing_id").alias("suggested_id")
    )
    return (
        orphans.select("*", normalized_id)
        .join(suggestions, "loose_id", "left")
        .select(
            "dataset",
            lit(id_column).alias("column_name"),
            "missing_id",
            "orphan_rows",
            "suggested_id",
        )
    )


def find_inconsistent_batting(batting: DataFrame) -> DataFrame:
    """Find issues that distort batting average or slugging, returning one row per clean batting record and finding."""
    hits = col("h")
    doubles = col("h2b")
    triples = col("h3b")
    extra_base_hits = sum(
        coalesce(col(name).cast("bigint"), lit(0)) for name in ("h2b", "h3b", "hr")
    )
    checks = {
        "hits_exceed_at_bats": hits > col("ab"),
        "extra_bases_exceed_hits": extra_base_hits > hits,
        "negative_extra_bases": (doubles < 0) | (triples < 0),
        "bases_unknown": doubles.isNull() | triples.isNull(),
    }
    finding = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    findings = batting.select(
        "playerid", "yearid", "stint", finding.alias("finding"), "teamid"
    )
    return findings.filter(col("finding").isNotNull())
