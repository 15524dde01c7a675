"""Incrementally merge the feed into the curated batting table without a full reload."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, struct, when

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.validation import valid_rows
from tallyhouse.plans.datasets import BATTING
from tallyhouse.sources import folders
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.sources.workspace import materialize_table

LINE_KEY = BATTING.rules.key

# Sort order for a line's versions, independent of arrival order and duplicate delivery.
NEWEST_FIRST = ("issued_at DESC", "feed_id DESC")

# Subdirectory of the curated batting table where each merge records its affected team-seasons.
AFFECTED_KEYS_PATH_PART = "_touched"


def line_values() -> Column:
    """Return a line's non-key columns as a struct, so that null fields compare equal."""
    return struct(*[name for name in BATTING.schema.names if name not in LINE_KEY])


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each batting line."""
    return first_per_key(valid_rows(feed, BATTING.rules), LINE_KEY, NEWEST_FIRST)


def get_batting_table(spark: SparkSession, curated_dir: str) -> KeyedTable:
    """Return the curated batting table as a ``KeyedTable`` for upserts."""
    return BATTING.keyed_table(spark, curated_dir)


def merge_feed(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each line in ``feed``, writing only new or changed lines.

    Affected team-seasons are recorded first, because the upsert overwrites a line's previous team.
    Returns the key, ``feed_id`` and ``outcome`` (inserted, updated or unchanged) of each line with a valid message.
    """
    table.recover()
    latest = materialize_table(get_latest_versions(feed), "messages")
    existing = null_safe_join(
        table.read(table.partitions_of(latest)), latest, LINE_KEY, "semi"
    )
    existing = existing.select(*LINE_KEY, line_values().alias("stored"))
    outcome = when(col("stored").isNull(), "inserted").when(
        col("stored") == line_values(), "unchanged"
    )
    compared = null_safe_join(latest, existing, LINE_KEY, "left").withColumn(
        "outcome", outcome.otherwise("updated")
    )
    compared = materialize_table(
        compared.withColumn("old_team", col("stored.teamid")).drop("stored"), "changes"
    )

    changes = compared.filter(col("outcome") != "unchanged")
    affected_keys = changes.select(
        "yearid", explode(array("teamid", "old_team")).alias("teamid")
    )
    affected_keys.dropna().distinct().write.parquet(
        f"{table.path}/{AFFECTED_KEYS_PATH_PART}/{uuid.uuid4().hex}"
    )
    table.upsert(changes)
    return compared.select(*LINE_KEY, "feed_id", "outcome")


def list_affected_key_tables(table: KeyedTable) -> dict[str, str]:
    """Map each merge ID to the path of its table of affected team-seasons."""
    return {
        path.rpartition("/")[2]: path
        for path in folders.glob_paths(
            table.spark, f"{table.path}/{AFFECTED_KEYS_PATH_PART}", "*"
        )
    }


def with_merge_outcomes(table: KeyedTable, outcomes: DataFrame) -> DataFrame:
    """Return every line of the merged table with its merge outcome. Lines without a message are marked ``kept``."""
    lines = table.read()
    partition_filter = expr(table.within(table.partitions_of(outcomes)))
    joined = null_safe_join(lines.filter(partition_filter), outcomes, LINE_KEY, "left")
    return joined.unionByName(
        lines.filter(~partition_filter), allowMissingColumns=True
    ).fillna({"outcome": "kept"})
