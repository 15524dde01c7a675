"""Streaming jobs for the batting feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    day,
    lit,
    make_timestamp_ntz,
    month,
    timestamp_add,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.dedup import first_per_key, drop_duplicates_per_batch
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.validation import valid_rows
from tallyhouse.plans.corrections.merge import LINE_KEY, NEWEST_FIRST
from tallyhouse.plans.corrections.team_table import (
    COUNTS,
    update_payroll,
    upsert_team_totals,
    recompute_team_totals,
)
from tallyhouse.plans.datasets import BATTING
from tallyhouse.plans.efficiency.report import TEAM_SEASON
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.sources.workspace import cached
from tallyhouse.streaming.runner import merge_each_batch

log = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "hour_start timestamp_ntz, messages bigint, null_drops bigint, range_drops bigint, late_messages bigint, "
    "pass_rate double, year int"
)


def latest_lines_table(
    spark: SparkSession, path: str, columns: list[str] | None = None
) -> KeyedTable:
    """Return the table of latest batting lines, with ``columns`` (default: all) and source message metadata."""
    column_names = [*(columns or BATTING.schema.names), "feed_id", "issued_at"]
    schema = StructType([SCHEMAS["batting_feed"][name] for name in column_names])
    return KeyedTable(spark, path, schema, LINE_KEY, BATTING.partition_by, NEWEST_FIRST)


def start_ingestion(
    feed: DataFrame, lines: KeyedTable, checkpoint: str, until_drained: bool = False
) -> StreamingQuery:
    """Validate messages, log drop counts per rule, and upsert each line's latest version into a ``latest_lines_table``.

    The table stores each version's issue time, so no other state is needed and a late-arriving older version
    never overwrites a newer one.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        counts = dict(
            batch_df.groupBy(BATTING.rules.first_failed(batch_df)).count().collect()
        )
        log.info(
            "%d messages read, %d valid", sum(counts.values()), counts.get(None, 0)
        )
        for rule_number, (rule, column) in enumerate(BATTING.rules.row_rules, 1):
            log.info("%d dropped by %s on %s", counts.get(rule_number, 0), rule, column)
        lines.upsert(valid_rows(batch_df, BATTING.rules))

    return merge_each_batch(feed, ingest_batch, checkpoint, until_drained)


def start_team_efficiency(
    feed: DataFrame,
    payroll: DataFrame,
    teams: KeyedTable,
    checkpoint: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Maintain the team table (see ``get_team_table``) from the feed's latest lines and the given ``payroll_totals``.

    A correction can move a line to another team, and a streaming aggregation can't retract the old value. The latest
    lines are therefore stored alongside the checkpoint and used to recompute team-seasons that gain or lose a line.
    On restart, existing rows are first updated to the given payroll so the table never mixes payroll snapshots.
    """
    lines = latest_lines_table(
        teams.spark, f"{checkpoint}/lines", [*LINE_KEY, "teamid", *COUNTS]
    )
    update_payroll(teams, payroll)

    def update_teams(batch_df: DataFrame) -> None:
        lines.recover()
        seasons = lines.partitions_of(batch_df)
        existing_df = lines.read(seasons)
        with cached(
            null_safe_join(existing_df, batch_df, LINE_KEY, "semi").unionByName(
                batch_df
            )
        ) as versions_df:
            latest_df = first_per_key(versions_df, LINE_KEY, NEWEST_FIRST)
            merged_df = null_safe_join(
                existing_df, batch_df, LINE_KEY, "anti"
            ).unionByName(latest_df)
            affected_df = versions_df.select(*TEAM_SEASON).distinct()
            upsert_team_totals(
                teams,
                recompute_team_totals(
                    affected_df, merged_df, payroll.filter(lines.within(seasons))
                ),
            )
        # Upsert the lines last so that a retried batch can still find each line's previous team.
        lines.upsert(batch_df)

    valid_df = valid_rows(feed, BATTING.rules).select(*lines.schema.names)
    return merge_each_batch(
        valid_df, update_teams, f"{checkpoint}/progress", until_drained
    )


def hourly_counts(feed: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Count messages, validation drops and late arrivals per hour of ``issued_at``, deduplicating by ``feed_id``."""
    issued = col("issued_at")
    failed_rule = col("failed")
    required_count = len(BATTING.rules.required)
    hour = make_timestamp_ntz(
        year(issued), month(issued), day(issued), F.hour(issued), lit(0), lit(0)
    )
    messages_df = feed.select(
        "feed_id",
        hour.alias("hour_start"),
        BATTING.rules.first_failed(feed).alias("failed"),
        (
            col("received_at")
            > timestamp_add("MINUTE", lit(late_after_minutes), issued)
        ).alias("late"),
    )
    deduped_df = drop_duplicates_per_batch(messages_df).dropDuplicates(["feed_id"])
    return deduped_df.groupBy("hour_start").agg(
        count("*").alias("messages"),
        count_if(failed_rule <= required_count).alias("null_drops"),
        count_if(failed_rule > required_count).alias("range_drops"),
        count_if("late").alias("late_messages"),
    )


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ``hourly_counts`` and pass rates, partitioned by ``year`` (0 when ``issued_at`` is null)."""
    return KeyedTable(
        spark, path, StructType.fromDDL(METRICS_SCHEMA), ["hour_start"], "year"
    )


def start_metrics(
    feed: DataFrame, metrics: KeyedTable, checkpoint: str, until_drained: bool = False
) -> StreamingQuery:
    """Maintain a ``metrics_table``, upserting only the hours that each micro-batch changes.

    The state store retains every message ID because duplicates can arrive at any time.
    """
    pass_rate = percent("messages - null_drops - range_drops", "messages")
    hourly_df = hourly_counts(feed).withColumns(
        {"pass_rate": pass_rate, "year": zeroifnull(year("hour_start"))}
    )
    return merge_each_batch(
        hourly_df, metrics.upsert, checkpoint, until_drained, cache=False
    )
