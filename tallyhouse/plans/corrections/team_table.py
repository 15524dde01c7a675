"""A materialized team efficiency table, refreshed incrementally from batting corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tallyhouse.plans.corrections.merge import list_affected_key_tables
from tallyhouse.plans.efficiency.report import TEAM_SEASON, hr_per_million
from tallyhouse.sources import folders
from tallyhouse.sources.curated import replace_table
from tallyhouse.sources.upserts import KeyedTable
from tallyhouse.sources.workspace import checkpoint

COUNTS = ("ab", "h", "hr")
COLUMNS = "yearid int, teamid string, total_payroll bigint, ab bigint, h bigint, hr bigint, hr_per_million double"


def get_team_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the team table at ``path``."""
    return KeyedTable(spark, path, StructType.fromDDL(COLUMNS), TEAM_SEASON, "yearid")


def _with_payroll(teams: DataFrame, payroll: DataFrame) -> DataFrame:
    return teams.join(payroll, list(TEAM_SEASON), "left").withColumn(
        "hr_per_million", hr_per_million()
    )


def _aggregate_team_totals(batting: DataFrame) -> DataFrame:
    return batting.groupBy(*TEAM_SEASON).agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )


def build_team_rows(batting: DataFrame, payroll: DataFrame) -> DataFrame:
    """Build team table rows from clean batting lines and ``payroll_totals``."""
    return _with_payroll(_aggregate_team_totals(batting), payroll)


def recompute_team_totals(
    affected_keys: DataFrame, batting: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Recompute rows for the team-seasons in ``affected_keys``. Those with no remaining lines get null counts."""
    lines = batting.join(affected_keys, list(TEAM_SEASON), "semi").select(
        *TEAM_SEASON, *COUNTS
    )
    return build_team_rows(
        lines.unionByName(affected_keys, allowMissingColumns=True), payroll
    )


def upsert_team_totals(table: KeyedTable, team_totals: DataFrame) -> None:
    """Upsert the result of ``recompute_team_totals``, deleting team-seasons with no batting lines."""
    table.upsert(team_totals, delete_if=col("ab").isNull())


def rebuild(table: KeyedTable, batting: DataFrame, payroll: DataFrame) -> None:
    """Recompute and overwrite the entire table."""
    replace_table(build_team_rows(batting, payroll), table.path, table.partition_by)


def refresh(table: KeyedTable, batting: KeyedTable, payroll: DataFrame) -> DataFrame:
    """Recompute the team-seasons affected by merges into ``batting`` since the last refresh.

    Totals are recomputed rather than incremented, so the refresh is idempotent and safe to retry if interrupted.
    Returns the affected team-seasons and whether their totals ``changed``.
    """
    spark = table.spark
    marker_dir = f"{table.path}/_refreshed"
    processed_ids = {
        path.rpartition("/")[2] for path in folders.glob_paths(spark, marker_dir, "*")
    }
    pending_merges = {
        merge_id: path
        for merge_id, path in list_affected_key_tables(batting).items()
        if merge_id not in processed_ids
    }
    affected_keys = spark.read.schema(
        StructType([table.schema[name] for name in TEAM_SEASON])
    ).parquet(*pending_merges.values())
    seasons = table.partitions_of(affected_keys)

    for keyed_table in (table, batting):
        keyed_table.recover()
    new_totals = recompute_team_totals(
        affected_keys, batting.read(seasons), payroll.filter(table.within(seasons))
    )
    old_totals = table.read(seasons).select(
        *TEAM_SEASON, struct(*COUNTS).alias("before")
    )
    changes = checkpoint(new_totals.join(old_totals, list(TEAM_SEASON), "left"))
    upsert_team_totals(table, changes)
    for merge_id in pending_merges:
        folders.touch(spark, f"{marker_dir}/{merge_id}")
    return changes.select(
        *TEAM_SEASON, (~col("before").eqNullSafe(struct(*COUNTS))).alias("changed")
    )


def update_payroll(table: KeyedTable, payroll: DataFrame) -> None:
    """Update each stored team-season with its total from ``payroll``, writing only rows whose payroll changed."""
    table.recover()
    updated = _with_payroll(
        table.read().withColumnRenamed("total_payroll", "earlier"), payroll
    )
    changes = updated.filter(~col("earlier").eqNullSafe(col("total_payroll")))
    if not changes.isEmpty():
        table.upsert(changes)
