"""SCD Type 2 history of batting lines: every version with its validity period, so past reports can be reproduced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ordered import scan_groups, range_partition
from tallyhouse.operators.validation import valid_rows
from tallyhouse.plans.corrections.merge import (
    LINE_KEY,
    get_latest_versions,
    line_values,
)
from tallyhouse.plans.datasets import BATTING
from tallyhouse.sources.curated import read_table, replace_table


def versions(feed: DataFrame) -> DataFrame:
    """Return one version per valid message that changed its line, effective from ``issued_at`` until the next change."""
    columns = ["feed_id", *BATTING.schema.names]
    messages = valid_rows(feed, BATTING.rules).select(*columns, "issued_at").distinct()
    partitioned = range_partition(messages, LINE_KEY, ["issued_at", "feed_id"])
    with_previous = scan_groups(
        partitioned, LINE_KEY, previous={"earlier": line_values()}
    )
    changes = with_previous.filter(~col("earlier").eqNullSafe(line_values()))
    versioned = scan_groups(
        changes,
        LINE_KEY,
        running={"number": lit(1)},
        following={"valid_to": col("issued_at")},
    )
    return versioned.select(
        *columns,
        col("number").cast("int").alias("version_no"),
        col("issued_at").alias("valid_from"),
        "valid_to",
    )


def write_history(feed: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at ``path``, partitioned by season, and return it."""
    history = versions(feed)
    replace_table(history, path, BATTING.partition_by)
    return read_table(feed.sparkSession, path, history.schema)


def lines_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each line valid at ``as_of``, a UTC datetime or a date (taken as the start of that day)."""
    as_of_ts = _timestamp_literal(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )


def feed_as_of(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the same lines as ``lines_as_of`` directly from the feed. Messages issued after ``as_of`` are not read."""
    return get_latest_versions(
        feed.filter(col("issued_at") <= _timestamp_literal(as_of))
    )


def _timestamp_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")
