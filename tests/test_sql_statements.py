"""Tests that each report with a SQL statement returns the same rows as that statement."""

from functools import partial

import pytest

from tallyhouse.reports import all_reports
from tallyhouse.statements import load_sql_statement
from tests.support import assert_matches_sql

REPORTS_WITH_SQL = {
    name: report for name, report in all_reports().items() if load_sql_statement(report)
}


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql(on_all_tables, name):
    on_all_tables(partial(assert_matches_sql, REPORTS_WITH_SQL[name]))


@pytest.mark.parametrize(
    "name",
    [
        "corrections.batting_history",
        "costs.savings_by_app",
        "deliveries.type_drift",
        "efficiency.payroll_concentration",
        "quality.duplicate_conflicts",
    ],
)
def test_report_matches_sql_with_sliced_groups_and_salted_keys(
    spark, cluster_like, odd_dir, name
):
    assert_matches_sql(REPORTS_WITH_SQL[name], spark, odd_dir)


@pytest.mark.parametrize(
    "name", ["deliveries.salary_records", "deliveries.file_validation"]
)
def test_report_matches_sql_with_files_split_into_many_chunks(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("tallyhouse.plans.deliveries.records.LINES_PER_CHUNK", 2)
    assert_matches_sql(REPORTS_WITH_SQL[name], spark, odd_dir)
