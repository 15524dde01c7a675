"""Tests for reading and writing WARC files, including page round trips."""

import base64
import gzip
import hashlib
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.warc_records import pack_record
from tallyhouse.llm.warc_source import read_warc, write_warc
from tallyhouse.llm.web_archive import archive_pages, read_archived_pages
from tests.support import get_executed_plan, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def make_warc_record(record_type, record_id, block):
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\nNote: one\r\n two\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    edge_html = "é\r\n\r\nWARC/1.1\r\n\r\n\x00"
    large_html = random.Random(0).randbytes(900_000).hex()
    rows = [
        (5, "a", edge_html),
        (2, "b\r\nWARC-Type: x", edge_html),
        (3, None, None),
        (4, "c", ""),
        (6, "d", large_html),
    ]
    rows += [(5, "a", edge_html), (None, "e", edge_html)]
    pages_df = create_literal_table(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "original": lit(2), "doc": lit(3)}
    )
    archive_pages(pages_df, str(tmp_path), CAPTURED_AT)

    def make_expected_row(page_id, html, refers_to=None):
        payload = html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            digest,
            record_type,
            refers_to,
            None if refers_to else payload,
        )

    assert collect_sorted(read_archived_pages(spark, str(tmp_path)).drop("url")) == [
        *[
            make_expected_row(2, edge_html),
            make_expected_row(3, ""),
            make_expected_row(4, "", 3),
            make_expected_row(5, edge_html, 2),
            make_expected_row(5, edge_html, 2),
        ],
        *[make_expected_row(6, large_html), make_expected_row(None, edge_html)],
    ]
    record_ids, referenced_ids = zip(
        *collect_sorted(
            read_warc(spark, str(tmp_path), payloads=False), "record_id", "refers_to"
        )
    )
    assert set(referenced_ids) - {None} < set(record_ids)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.gz")
    )


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, tmp_path
):
    pages_df = create_literal_table(
        spark,
        [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")],
        PAGES_SCHEMA,
    )
    archive_pages(pages_df.limit(0), str(tmp_path), CAPTURED_AT)
    assert read_archived_pages(spark, str(tmp_path)).isEmpty()
    archive_pages(pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    actual = collect_sorted(
        read_archived_pages(spark, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, None), (4, 3)]


def test_splits_large_files_and_ignores_partial_output_from_failed_tasks(
    spark, tmp_path
):
    rows = [
        (f"<{index:03}>", random.Random(index).randbytes(9_000)) for index in range(100)
    ]
    write_warc(
        create_literal_table(spark, rows, "record_id string, payload binary").coalesce(
            1
        ),
        str(tmp_path),
        500_000,
    )
    (tmp_path / ".part-unfinished.warc.gz").write_bytes(b"\x1f\x8b")
    records_df = read_warc(spark, str(tmp_path), split_bytes=150_000).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_sorted(records_df, "record_id", "payload", "file", "task")
    assert [row[:2] for row in actual] == rows
    assert len({row[2] for row in actual}) == 2 and len({row[3] for row in actual}) >= 6


def test_reads_third_party_archives_in_all_compression_layouts(spark, tmp_path):
    record_types = ["warcinfo", "request", "resource"]
    records = [
        make_warc_record(record_type, index, b"x" * 40_000 * index)
        for index, record_type in enumerate(record_types)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    result_df = read_warc(spark, str(tmp_path), where="record_type != 'request'")
    result_df = result_df.select("record_id", length("payload"), col("headers")["note"])
    assert (
        collect_sorted(result_df)
        == [("<0>", 0, "one two")] * 3 + [("<2>", 80_000, "one two")] * 3
    )


def test_header_filters_are_pushed_down_and_skipped_payloads_are_not_decompressed(
    spark, tmp_path
):
    # Deliberately corrupt the first record's payload, well past its headers.
    corrupt_record = bytearray(
        pack_record({"WARC-Type": "request"}, random.Random(0).randbytes(99_000), 1)
    )
    corrupt_record[-5_000:-4_000] = bytes(1_000)
    valid_record = pack_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "http://example.org/"}, b"kept", 1
    )
    (tmp_path / "one.warc.gz").write_bytes(corrupt_record + valid_record)

    predicate = "record_type IN ('resource', 'x') AND target_uri LIKE 'http:%' AND NOT content_length > 4"
    filtered_df = read_warc(spark, str(tmp_path), where=predicate)
    assert collect_sorted(filtered_df, "payload") == [(b"kept",)] and not re.search(
        r"Filter \(.*#", get_executed_plan(filtered_df)
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(PythonException):
        read_warc(spark, str(tmp_path)).collect()


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_warc_record("request", 1, b"a") + make_warc_record("resource", 2, b"b")
    )
    records_df = read_warc(spark, str(tmp_path))
    requests_df, resources_df = (
        records_df.filter(col("record_type") == record_type)
        for record_type in ("request", "resource")
    )
    assert collect_sorted(requests_df, "payload") == [(b"a",)]
    assert (
        collect_sorted(records_df, "payload")
        == collect_sorted(requests_df.union(resources_df), "payload")
        == [(b"a",), (b"b",)]
    )
