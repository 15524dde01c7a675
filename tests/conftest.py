"""Shared fixtures for the Spark session and raw table directories."""

from __future__ import annotations

import os

import pytest

from tallyhouse.operators.concurrent import run_concurrently
from tallyhouse.session import build_session
from tests import odd_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with cross joins disabled and a DST time zone to expose time-zone-dependent results."""
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.fallback": "false",
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Force large-scale code paths on small data: many partitions, no broadcasts, and a hot-key threshold of 5 rows."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.tallyhouse.rowsPerTask": "5",
        },
    ):
        yield


def _get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_all_tables(spark, sample_dir, odd_dir, empty_dir):
    """Return a function that runs ``check(spark, data_dir)`` concurrently on the sample, edge-case and empty tables."""

    def run(check):
        run_concurrently(
            spark,
            lambda data_dir: check(spark.newSession(), data_dir),
            [sample_dir, odd_dir, empty_dir],
        )

    return run
