"""Python data source implementing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

The reader splits files into byte ranges and supports filter pushdown on header columns. Headers are parsed first, so
the content block of a filtered-out record is never decompressed or decoded. Any PyArrow filesystem is supported.
"""

from __future__ import annotations

import io
import operator
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_records import Record, pack_record, scan_records

# Column name to WARC header field. All other fields go in the "headers" map column, keyed by lowercase name.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = ", ".join(
    [
        *[f"{name} string" for name in HEADER_FIELDS],
        "content_length long, file string, offset long",
    ]
    + ["headers map<string, string>"]
)
BLOCK_COLUMNS = "http_headers string, payload binary"

ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
OFFSETS_SUFFIX = ".offsets"
SPLIT_BYTES, FILE_BYTES = 16 * 2**20, 2**30
BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 4096
OFFSET_SPACING = 2**16

COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the archive or directory of archives at ``path``, returning one row per record matching ``where``.

    Filters on header columns are evaluated before a content block is read, and ``payloads=False`` skips all blocks.
    Missing header fields are null, a directory with no archives returns no rows, and a corrupt archive fails the job.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads, splitBytes=split_bytes, pushFilters=True
    )
    # Spark won't push filters past a nondeterministic one, so every scan of this DataFrame gets the same filters.
    return reader.load(path).where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Append archives of about ``file_bytes`` each to a directory. All ``read_warc`` columns are optional."""
    register_warc(records.sparkSession)
    records.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        path
    )


class WarcDataSource(api.DataSource):
    """Data source for WARC archives.

    Read options: ``payloads``, ``splitBytes`` and ``pushFilters``. Write options: ``fileBytes`` and ``gzipLevel``.

    Spark 4.1 applies the filters last pushed to a Python source to every scan of the loaded DataFrame. ``pushFilters``
    is therefore off by default, and is only safe when all scans use the same filters, which ``read_warc`` guarantees.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        include_blocks = self.options.get("payloads", "true").lower() == "true"
        return (
            f"{HEADER_COLUMNS}, {BLOCK_COLUMNS}" if include_blocks else HEADER_COLUMNS
        )

    def reader(self, schema: StructType) -> WarcReader:
        split_bytes = int(self.options.get("splitBytes", SPLIT_BYTES))
        pushdown_enabled = self.options.get("pushFilters", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, split_bytes, pushdown_enabled)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never replaced; append to them, or write to a new folder"
            )
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        gzip_level = int(self.options.get("gzipLevel", 1))
        return WarcWriter(self.options["path"], file_bytes, gzip_level)


@dataclass
class FileRanges(api.InputPartition):
    """Input partition of ``(file, start, end, file_size)`` splits. Each covers the records that start in its range."""

    ranges: list[tuple[str, int, int, int]]


class WarcReader(api.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, split_bytes: int, pushdown_enabled: bool
    ):
        self.files, self.path = _resolve_filesystem(path)
        self.schema = to_arrow_schema(schema)
        self.split_bytes = split_bytes
        self.takes_filters = pushdown_enabled
        self.predicates: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for condition in filters:
            if self.takes_filters and (predicate := _header_predicate(condition)):
                self.predicates.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[FileRanges]:
        """Plan input partitions, splitting files that have an offset index and bin-packing small files."""
        is_file = self.files.get_file_info(self.path).is_file
        selector = (
            [self.path, self.path + OFFSETS_SUFFIX]
            if is_file
            else fs.FileSelector(self.path, recursive=True)
        )
        entries = self.files.get_file_info(selector)
        sizes = {
            entry.path: entry.size
            for entry in entries
            if entry.is_file and entry.base_name[0] not in "._"
        }
        partitions = [FileRanges([])]
        remaining_bytes = self.split_bytes
        for file in sorted(
            file
            for file in sizes
            if file.endswith(ARCHIVE_SUFFIXES) or file == self.path
        ):
            file_size = sizes[file]
            step = (
                self.split_bytes
                if file + OFFSETS_SUFFIX in sizes
                else max(file_size, 1)
            )
            for start in range(0, file_size, step):
                end = min(start + step, file_size)
                if end - start > remaining_bytes and partitions[-1].ranges:
                    partitions.append(FileRanges([]))
                    remaining_bytes = self.split_bytes
                partitions[-1].ranges.append((file, start, end, file_size))
                remaining_bytes -= end - start
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, file: str, start: int, end: int, file_size: int) -> Iterator[dict]:
        if end - start < file_size:
            with self.files.open_input_file(file + OFFSETS_SUFFIX) as index_file:
                offsets = [*map(int, index_file.read().split()), file_size]
            start = offsets[bisect_left(offsets, start)]
            end = offsets[bisect_left(offsets, end)]
        block_columns = {"payload", "http_headers"} & set(self.schema.names)
        with io.BufferedReader(self.files.open_input_file(file), 2**20) as stream:
            for record in scan_records(stream, start, end):
                row = _header_row(record, file)
                if all(predicate(row) for predicate in self.predicates):
                    yield row | _block_row(record) if block_columns else row


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files and renames them on job commit, so readers never see output from failed tasks."""

    def __init__(self, path: str, file_bytes: int, gzip_level: int):
        self.files, self.path = _resolve_filesystem(path)
        self.file_bytes = file_bytes
        self.level = gzip_level
        self.files.create_dir(self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        gzip_members = (
            self._packed(row) for chunk in chunks for row in chunk.to_pylist()
        )
        file_names = []
        for first_member in gzip_members:
            name, offsets, bytes_written = f"part-{uuid.uuid4().hex}.warc.gz", [0], 0
            with self.files.open_output_stream(
                f"{self.path}/.{name}", compression=None, buffer_size=2**20
            ) as archive:
                for member in chain([first_member], gzip_members):
                    if bytes_written - offsets[-1] >= OFFSET_SPACING:
                        offsets.append(bytes_written)
                    bytes_written += archive.write(member)
                    if bytes_written >= self.file_bytes:
                        break
            with self.files.open_output_stream(
                f"{self.path}/.{name}{OFFSETS_SUFFIX}"
            ) as index_file:
                index_file.write("".join(f"{offset}\n" for offset in offsets).encode())
            file_names += name + OFFSETS_SUFFIX, name
        return WrittenFiles(file_names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        for name in chain.from_iterable(message.names for message in messages):
            self.files.move(f"{self.path}/.{name}", f"{self.path}/{name}")

    def _packed(self, row: dict) -> bytes:
        fields = {field: row.get(column) for column, field in HEADER_FIELDS.items()}
        headers = {
            key: value
            for key, value in (fields | dict(row.get("headers") or ())).items()
            if value is not None
        }
        block = (row.get("http_headers") or "").encode() + (row.get("payload") or b"")
        return pack_record(headers, block, self.level)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if re.match(r"\w+:/", path) else os.path.abspath(path)
    )


def _header_predicate(condition: api.Filter) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a predicate on header columns, or return None if it can't be pushed down.

    The predicate follows SQL three-valued logic, returning None for unknown.
    """
    if isinstance(condition, api.Not):
        child_predicate = _header_predicate(condition.child)
        return child_predicate and (
            lambda row: (
                None if child_predicate(row) is None else not child_predicate(row)
            )
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column not in (
        *HEADER_FIELDS,
        "content_length",
        "file",
        "offset",
    ):
        return None
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return lambda row: row[column] == condition.value
    if isinstance(condition, api.In) and None in condition.value:
        return None
    compare = COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )


def _header_row(record: Record, file: str) -> dict:
    headers = {
        name: value
        for name, value in record.headers.items()
        if name != "content-length"
    }
    fields = {
        column: headers.pop(field.lower(), None)
        for column, field in HEADER_FIELDS.items()
    }
    return {
        **fields,
        "content_length": record.length,
        "file": file,
        "offset": record.offset,
        "headers": headers,
    }


def _block_row(record: Record) -> dict:
    """Split a content block into HTTP headers (with the trailing blank line) and payload.

    For non-HTTP records, the entire block is the payload.
    """
    block = record.read_block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"http_headers": None, "payload": block}
    blank_line = re.search(rb"\r?\n\r?\n|\Z", block)
    return {
        "http_headers": block[: blank_line.end()].decode(errors="replace"),
        "payload": block[blank_line.end() :],
    }
