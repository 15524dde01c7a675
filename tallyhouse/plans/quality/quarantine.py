"""Quarantine rejected rows with their rejection reason so they can be fixed and reprocessed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.validation import split_rejected
from tallyhouse.plans.datasets import Dataset
from tallyhouse.sources.curated import read_table, replace_table


def curate_with_quarantine(
    df: DataFrame, dataset: Dataset, curated_dir: str, quarantine_dir: str
) -> DataFrame:
    """Split ``df`` between ``<curated_dir>/<name>`` and ``<quarantine_dir>/<name>``, and return the quarantine table.

    Every input row is written to exactly one of the two tables. A rerun overwrites both.
    """
    dataset.rules.check_width(df)
    clean, rejected = split_rejected(df, dataset.rules)
    dataset.write_curated(clean, curated_dir)
    path = f"{quarantine_dir}/{dataset.name}"
    replace_table(rejected.hint("rebalance"), path)
    return read_table(df.sparkSession, path, rejected.schema)
