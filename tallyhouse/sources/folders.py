"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory) + f"/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def has_subfolders(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has any subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return any(status.isDirectory() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedFolder:
    """A uniquely named directory owned by this run. A run may only delete directories that it created."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self.path = f"{parent_dir}/{uuid.uuid4().hex}"

    def hand_over(self, source: str, target: str) -> None:
        """Publish completed output by moving ``source`` from this directory to ``target``, which must not exist."""
        (fs, source_path), (_, target_path) = _get_fs_and_path(
            self._spark, source
        ), _get_fs_and_path(self._spark, target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(
                f"Could not move {source} to {target}; is another writer at work?"
            )

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file ``first`` if given."""
        for path in [f"{self.path}/{first}", self.path] if first else [self.path]:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
