"""Curated Parquet tables, written by full overwrite and read by path or catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.functions.text import quoted
from tallyhouse.sources import folders


def rebalance_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid writing one small file per task in every partition.

    Adaptive query execution (AQE) splits partitions that are too large for one task and coalesces small ones.
    """
    return (
        rows.hint("rebalance", partition_by) if partition_by in rows.columns else rows
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None, laid_out: bool = False
) -> None:
    """Overwrite the whole table, so reruns are idempotent and partitions missing from the input are dropped.

    The table is partitioned if ``rows`` has the ``partition_by`` column, and remains readable when empty.
    Set ``laid_out`` if ``rebalance_for_write`` has already been applied.
    """
    if partition_by not in rows.columns:
        rows.write.parquet(path, mode="overwrite")
        return
    writer = (
        rows if laid_out else rebalance_for_write(rows, partition_by)
    ).write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    if not folders.has_subfolders(rows.sparkSession, path):
        # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
        create_literal_table(rows.sparkSession, [], rows.schema).write.parquet(
            path, mode="append"
        )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a curated table. With ``schema``, the partition column keeps its declared position and type."""
    if schema is None:
        return spark.read.parquet(path)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def register_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Register the table at ``path`` in the catalog with its current schema and partitions.

    An external table of the same name is replaced without modifying any files. Any other name conflict is an error.
    """
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(table_name, folders.qualify_path(spark, path), "parquet")
    if _is_partitioned(spark, table_name):
        spark.catalog.recoverPartitions(table_name)


def count_registered_partitions(spark: SparkSession, table_name: str) -> int:
    """Return the number of partitions registered in the catalog for a table or view."""
    return (
        spark.sql(f"SHOW PARTITIONS {table_name}").count()
        if _is_partitioned(spark, table_name)
        else 0
    )


def _is_partitioned(spark: SparkSession, table_name: str) -> bool:
    return any(
        row.col_name == "# Partition Information"
        for row in spark.sql(f"DESCRIBE {table_name}").collect()
    )
