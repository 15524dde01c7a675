"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate tables written so far during the current ``materialize_with_cleanup`` call.
_intermediate_folders: ContextVar[list[ManagedFolder]] = ContextVar("steps")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name that folder. Only a local session falls back to a temporary one, which goes at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None) or _local_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this allows column pruning and accurate size estimates."""
    spark = rows.sparkSession
    output_dir = ManagedFolder(spark, f"{shared_folder(spark)}/{prefix}")
    _intermediate_folders.get([]).append(output_dir)
    rows.write.parquet(output_dir.path)
    return spark.read.schema(rows.schema).parquet(output_dir.path)


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Write the result of ``compute`` with ``materialize_table``, then delete its intermediate tables."""
    intermediate_dirs = []
    token = _intermediate_folders.set(intermediate_dirs)
    try:
        try:
            result_df = compute()
        finally:
            _intermediate_folders.reset(token)
        return materialize_table(result_df, prefix)
    finally:
        for directory in intermediate_dirs:
            directory.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. The cache is populated eagerly so the planner knows its size."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
