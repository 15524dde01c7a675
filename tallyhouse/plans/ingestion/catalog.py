"""Curated datasets under catalog names: views such as ``curated_batting``, or tables such as ``curated.batting``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.rows import union_all
from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.plans.datasets import BATTING, DATASETS, SALARIES, Dataset
from tallyhouse.plans.efficiency.report import team_efficiency_sql
from tallyhouse.plans.ingestion.daily import ingest_table
from tallyhouse.sources.curated import (
    register_table,
    count_registered_partitions,
    replace_table,
)

EFFICIENCY_VIEW = "team_efficiency"


@dataclass(frozen=True)
class Zone:
    """A data lake zone: a storage directory and the catalog schema its tables are registered in."""

    folder: str
    schema: str


def table_name(dataset: Dataset, schema: str | None = None) -> str:
    """Return the table name in ``schema`` (optionally catalog-qualified), or the temporary view name if omitted."""
    name = dataset.raw_table or dataset.name
    return f"{schema}.{name}" if schema else f"curated_{name}"


def register(
    spark: SparkSession, dataset: Dataset, curated_dir: str, schema: str | None = None
) -> str:
    """Register a dataset's curated table in the session catalog and return its name.

    With ``schema``, create a table instead of a temporary view. It outlives the session if the catalog is persistent.
    The table is read as plain Parquet, so pending changes are compacted first; re-register after an ingestion or merge.
    """
    name = table_name(dataset, schema)
    if schema is None:
        dataset.read_curated(spark, curated_dir).createOrReplaceTempView(name)
        return name
    if keyed_table := dataset.keyed_table(spark, curated_dir):
        keyed_table.compact()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    register_table(spark, name, dataset.curated_path(curated_dir))
    return name


def publish(clean_df: DataFrame, dataset: Dataset, curated_dir: str) -> str:
    """Write validated rows to the dataset's curated table, register it and return its name."""
    dataset.write_curated(clean_df, curated_dir)
    return register(clean_df.sparkSession, dataset, curated_dir)


def publish_lake(
    spark: SparkSession,
    landing_dir: str,
    raw: Zone,
    curated: Zone,
    multiline: bool = False,
) -> DataFrame:
    """Write and register the landing tables in the raw and curated zones, and create the efficiency report view.

    A rerun overwrites the tables and their registered partitions. Returns row and partition counts per table or view.
    """

    def publish_dataset(dataset: Dataset) -> None:
        if dataset.partition_by:
            ingest_table(
                spark, dataset, landing_dir, curated.folder, multiline, raw=raw.folder
            )
        else:
            # Validate unpartitioned tables from CSV: validation sorts each input split, and Parquet splits hold more rows.
            ingest_table(spark, dataset, landing_dir, curated.folder, multiline)
            replace_table(
                dataset.read_landing(spark, landing_dir, multiline),
                f"{raw.folder}/{dataset.name}",
            )
        register(spark, dataset, curated.folder, curated.schema)
        register_table(
            spark, table_name(dataset, raw.schema), f"{raw.folder}/{dataset.name}"
        )

    def get_table_stats(zone_name: str, name: str) -> DataFrame:
        return spark.table(name).select(
            lit(zone_name).alias("zone"),
            lit(name.rpartition(".")[2]).alias("table_name"),
            count("*").alias("row_count"),
            lit(count_registered_partitions(spark, name))
            .cast("bigint")
            .alias("partition_count"),
        )

    for zone in (raw, curated):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {zone.schema}")
    run_concurrently(spark, publish_dataset, DATASETS)
    view = f"{curated.schema}.{EFFICIENCY_VIEW}"
    source_tables = [
        table_name(dataset, curated.schema) for dataset in (BATTING, SALARIES)
    ]
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {team_efficiency_sql(*source_tables)}")

    zones = {"raw": raw, "curated": curated}
    table_stats = [
        get_table_stats(name, table_name(ds, zone.schema))
        for name, zone in zones.items()
        for ds in DATASETS
    ]
    return union_all([*table_stats, get_table_stats("curated", view)])
