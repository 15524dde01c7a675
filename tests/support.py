"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.statements import load_sql_statement, with_shared_ctes


def _to_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def make_raw_df(spark, table_name, records):
    """Create a DataFrame from dictionaries using a raw table's schema. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(output_dir, **records_by_table):
    """Write every raw table as Parquet and return the directory path. Tables without records are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, records_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def batting_line(**changes):
    """Return a valid batting row with optional field overrides."""
    defaults = {"playerid": "ana", "yearid": 2020, "stint": 1, "teamid": "AAA"}
    return {**defaults, "ab": 10, "h": 3, "h2b": 1, "h3b": 0, "hr": 1, **changes}


def salary_line(**changes):
    """Return a valid salary row with optional field overrides."""
    return {
        "playerid": "ana",
        "yearid": 2020,
        "teamid": "AAA",
        "lgid": "L",
        "salary": 100,
        **changes,
    }


def feed_message(hour, **changes):
    """Return a valid feed message issued and received at the given hour, which is also its feed ID."""
    issued_at = datetime(2025, 4, 1, hour)
    return (
        batting_line(feed_id=hour, issued_at=issued_at, received_at=issued_at) | changes
    )


def collect_sorted(df, *columns):
    """Collect rows as tuples, sorted so that their order does not depend on the query plan."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows):
    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9e}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _run_duckdb(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sql_rows(data_dir, statement):
    """Run a DuckDB query against the raw tables and the library's shared CTEs, and return its rows."""
    return _run_duckdb(data_dir, with_shared_ctes(statement))[1]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(report, spark, data_dir):
    """Assert that a report returns the same columns and rows as its reference SQL."""
    expected_columns, expected_rows = _run_duckdb(data_dir, load_sql_statement(report))
    result_df = report(spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    record_counts = []
    jvm_context.addJobTag(job_tag)
    try:
        yield record_counts
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_context.statusTracker().getJobIdsForTag(job_tag)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    record_counts += [
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
