"""Tests for the physical plan and working directory properties that affect how jobs run on a cluster."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhouse.operators.validation import split_rejected
from tallyhouse.plans.corrections import queries as corrections
from tallyhouse.plans.costs import queries as costs
from tallyhouse.plans.datasets import BATTING
from tallyhouse.plans.deliveries.checks import check_headers, validate_files
from tallyhouse.plans.deliveries.inference import infer_column_types
from tallyhouse.plans.efficiency import queries as efficiency
from tallyhouse.plans.players.factors import fit_home_run_factors
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.storage import queries as storage
from tallyhouse.sources import folders
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.workspace import (
    checkpoint,
    materialize_with_cleanup,
    shared_folder,
    materialize_table,
)
from tests.support import get_executed_plan, collect_sorted, settings


def get_file_scans(spark, df):
    """Return the pushed filters and read columns of each file scan in the executed plan."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        scans = re.findall(
            r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", get_executed_plan(df)
        )
    return [(filters, re.findall(r"(\w+):", schema)) for filters, schema in scans]


def test_validation_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    [(filters, columns)] = get_file_scans(
        spark, BATTING.clean(spark, sample_dir, "teamid")
    )
    assert columns == ["playerid", "yearid", "stint", "teamid", "ab", "h", "hr"]
    assert (
        "GreaterThanOrEqual(yearid,1800)" in filters
        and "IsNotNull(playerid)" in filters
    )


def test_reports_prune_unused_columns(spark, sample_dir):
    assert [
        columns
        for _, columns in get_file_scans(
            spark, costs.category_totals(spark, sample_dir)
        )
    ] == [["service", "usage_type", "amount"]]
    [(filters, columns)] = get_file_scans(
        spark, storage.retention_tiers(spark, sample_dir)
    )
    assert "EqualTo(lake_zone,landing)" in filters and "object_key" not in columns


def test_as_of_filter_is_pushed_down_to_feed_scan(spark, sample_dir):
    pushed_filters = [
        filters
        for filters, _ in get_file_scans(
            spark, corrections.teams_as_of(spark, sample_dir)
        )
    ]
    assert any("LessThanOrEqual(issued_at" in filters for filters in pushed_filters)


def test_quarantine_ranks_only_rows_with_duplicate_keys(spark, sample_dir):
    for split_df in split_rejected(BATTING.raw(spark, sample_dir), BATTING.rules):
        assert not re.search("Window|Exchange hash", get_executed_plan(split_df))


def test_landing_files_are_scanned_once_and_split_into_lines_only_when_needed(
    spark, sample_dir
):
    files = read_raw(spark, sample_dir, "landing_files")
    assert len(
        get_file_scans(spark, infer_column_types(files))
    ) == 1 and not get_file_scans(spark, validate_files(files))
    assert "array_remove" not in get_executed_plan(check_headers(files))


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    _, pre_shuffle_plan = get_executed_plan(BATTING.clean(spark, sample_dir)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_orphan_keys_aggregates_before_joining(spark, sample_dir):
    plan = (
        quality.orphan_keys(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        len(re.findall(r"Join LeftOuter, \(missing_id.*\n.*Aggregate .*count", plan))
        == 2
    )


@pytest.mark.parametrize(
    "report", [costs.savings_by_app, efficiency.payroll_concentration]
)
def test_rankings_over_unbounded_groups_are_partitioned_by_slice(
    spark, sample_dir, report
):
    plan = get_executed_plan(report(spark, sample_dir))
    outermost_window = re.search(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan
    )
    assert re.search(r"_slice#\d+, _position", outermost_window[1])


def test_checkpoint_uses_reliable_storage(spark):
    lineage = checkpoint(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_iterative_job_releases_cache_and_returns_uncached_result(
    spark, cluster_like, odd_dir
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    factors = fit_home_run_factors(BATTING.clean(spark, odd_dir), passes=2)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert "InMemory" not in get_executed_plan(factors) and not factors.isEmpty()


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_input_and_result(
    spark,
):
    input_df = materialize_table(spark.range(3), "given")
    intermediates = []

    def double_twice():
        intermediates.append(
            materialize_with_cleanup(
                lambda: input_df.selectExpr("2 * id AS id"), "step"
            )
        )
        intermediates.append(
            materialize_table(intermediates[0].selectExpr("2 * id AS id"), "step")
        )
        return intermediates[1]

    assert (
        collect_sorted(materialize_with_cleanup(double_twice, "result"))
        == [(0,), (4,), (8,)]
        and input_df.count() == 3
    )
    assert not any(
        folders.exists(spark, file) for df in intermediates for file in df.inputFiles()
    )


def mock_cluster_session(conf):
    return SimpleNamespace(
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
        conf=conf,
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    shared_folder(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))
