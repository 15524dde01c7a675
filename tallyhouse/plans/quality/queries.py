"""Data quality reports built from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.rows import union_all
from tallyhouse.functions.text import replace_empty_with_null
from tallyhouse.operators import validation
from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.rules import ValidationRules
from tallyhouse.plans.datasets import (
    BATTING,
    COLLEGE_PLAYING,
    DATASETS,
    PEOPLE,
    SALARIES,
    SCHOOLS,
    Dataset,
)
from tallyhouse.plans.quality import integrity
from tallyhouse.plans.quality.profile import profile_columns
from tallyhouse.plans.quality.quarantine import curate_with_quarantine
from tallyhouse.plans.quality.suggestions import suggest_rules
from tallyhouse.sources.workspace import new_folder


def _run_per_dataset(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, ValidationRules], DataFrame],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    def run_report(dataset: Dataset) -> DataFrame:
        return report_fn(dataset.raw(spark, data_dir), dataset.rules).select(
            lit(dataset.name).alias("dataset"), "*"
        )

    return union_all(run_concurrently(spark, run_report, datasets))


def salaries_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary rows that have a player, season and team."""
    return validation.drop_missing(
        SALARIES.raw(spark, data_dir), SALARIES.rules.required
    )


def salaries_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary rows whose season and amount pass the range rules."""
    return validation.drop_out_of_range(
        SALARIES.raw(spark, data_dir), SALARIES.rules.ranges
    )


def deduplicated_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate salaries by player, season and team, keeping the row that sorts first even if it is invalid."""
    return deduplicate_by_key(
        replace_empty_with_null(SALARIES.raw(spark, data_dir)), SALARIES.rules.key
    )


def validated_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all validation rules to the batting table without writing the result."""
    return BATTING.clean(spark, data_dir)


def rule_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule drops from each landing table, in rule order."""
    return _run_per_dataset(spark, data_dir, validation.rule_drops)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landing table's pass rate under the ingestion rules."""
    return _run_per_dataset(spark, data_dir, validation.summarize)


def summary_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates per raw season to expose bad batches that a table-level rate would hide."""
    seasonal_datasets = [
        dataset for dataset in DATASETS if dataset.partition_by == "yearid"
    ]
    return _run_per_dataset(
        spark,
        data_dir,
        lambda df, rules: validation.summarize(df, rules, ["yearid"]),
        seasonal_datasets,
    )


def quarantined_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batting row that ingestion rejects, with the first rule it fails."""
    lake_dir = new_folder(spark, "lake")
    return curate_with_quarantine(
        BATTING.raw(spark, data_dir),
        BATTING,
        f"{lake_dir}/curated",
        f"{lake_dir}/quarantine",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batting keys with conflicting duplicates and list the columns that differ."""
    return integrity.duplicate_conflicts(BATTING.raw(spark, data_dir), BATTING.rules)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player and school ids in the clean tables that are missing from People and Schools."""
    keys = {
        dataset.name: dataset.clean(spark, data_dir, *dataset.rules.key)
        for dataset in DATASETS
    }

    def find_orphans(
        children: Sequence[Dataset], parent: Dataset, id_column: str
    ) -> DataFrame:
        return integrity.orphan_keys(
            {d.name: keys[d.name] for d in children}, keys[parent.name], id_column
        )

    orphan_players = find_orphans(
        [BATTING, SALARIES, COLLEGE_PLAYING], PEOPLE, "playerid"
    )
    return orphan_players.unionByName(
        find_orphans([COLLEGE_PLAYING], SCHOOLS, "schoolid")
    )


def stat_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batting rows that pass validation but distort batting average or slugging."""
    return integrity.find_inconsistent_batting(
        BATTING.clean(spark, data_dir, "teamid", "ab", "h", "h2b", "h3b", "hr")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, min, max and approximate distinct count of every landing table column."""
    return _run_per_dataset(spark, data_dir, lambda df, _: profile_columns(df))


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer not-null, range and key rules from the landing tables, with a violation count for each."""
    return _run_per_dataset(spark, data_dir, suggest_rules)
