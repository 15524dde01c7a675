"""Test reports against hand-calculated results for small datasets. All names and figures are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.storage import lifecycle
from tallyhouse.reports import all_reports
from tallyhouse.sources.raw import read_raw
from tests.support import batting_line, collect_sorted, salary_line, write_tables

INVENTORY_DATE = date(2025, 7, 1)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
APRIL = {day: datetime(2025, 4, day) for day in range(1, 6)}
USUAL_HEADER = "playerID,yearID,teamID,lgID,salary"


def version(version_id, zone, key, age_days, size_bytes, storage_class="STANDARD"):
    """Build an object version created at 23:59, `age_days` before the inventory. A null size means a delete marker."""
    return {
        **{
            "version_id": version_id,
            "bucket_name": zone,
            "lake_zone": zone,
            "object_key": key,
            "size_bytes": size_bytes,
        },
        "created_at": datetime(2025, 7, 1, 23, 59) - timedelta(age_days),
        "storage_class": storage_class,
        "is_delete_marker": size_bytes is None,
    }


def make_billing_record(month, day, service, usage_type, amount, app, env, owner):
    tags = {"tag_app": app, "tag_env": env, "tag_owner": owner}
    usage = {
        "usage_date": date(2025, month, day),
        "service": service,
        "usage_type": usage_type,
    }
    return {**usage, "amount": Decimal(amount), **tags}


def delivery(day, dataset, csv_text):
    return {
        "file_path": f"f{day}",
        "dataset": dataset,
        "delivered_at": APRIL[day],
        "csv_text": csv_text,
    }


TABLES = {
    "storage_objects": [
        version(1, "landing", "a/1", 6, 100),
        version(2, "landing", "a/2", 7, 200),
        version(3, "landing", "a/3", 29, 400, "STANDARD_IA"),
        version(4, "landing", "a//4", 30, 800, "STANDARD_IA"),
        version(5, "landing", "5", 89, 1600, "DEEP_ARCHIVE"),
        version(6, "landing", "6", 90, 1900, "DEEP_ARCHIVE"),
        version(7, "landing", "7", 99, None),
        version(11, "curated", "t/overwritten", 50, 10),
        version(12, "curated", "t/overwritten", 30, 20),
        version(13, "curated", "t/overwritten", 29, 40),
        version(14, "curated", "t/deleted", 60, 2**20),
        version(15, "curated", "t/deleted", 1, None),
        version(16, "curated", "t/new", 2, 5),
        version(17, "curated", "old", 70, 7),
    ],
    # The 3rd of May is a Saturday.
    "billing": [
        make_billing_record(
            5, 1, "AmazonEC2", "BoxUsage:a", "80", "shop", "prod", "ops"
        ),
        make_billing_record(5, 3, "AmazonEC2", "BoxUsage:a", "20", "shop", "dev", None),
        make_billing_record(5, 5, "AmazonS3", "Storage", "10", "shop", "prod", "Ops"),
        make_billing_record(5, 6, "AmazonS3", "Requests", "-40", "shop", "prod", "ops"),
        make_billing_record(
            6, 2, "AmazonEC2", "SpotUsage:a", "30", "blog", "prod", " "
        ),
        make_billing_record(6, 2, "AmazonS3", "Storage", "100", None, "prod", "ops"),
    ],
    "landing_files": [
        delivery(
            1,
            "Salaries",
            f"{USUAL_HEADER}\nana,2020,AAA,L,7\nana,2020,AAA,L,9\ned,2020,AAA,L,1",
        ),
        delivery(
            2,
            "Salaries",
            '\N{BYTE ORDER MARK}\r\nsalary,playerID,note\r\n1.5,"b,o"\r\n0,cy,\r\n',
        ),
        delivery(3, "Awards", "day\n2020-02-29\n"),
        delivery(4, "Awards", "day\r\n\r\n2020-02-29"),
        delivery(5, "Schools", ""),
    ],
    "batting": [
        batting_line(ab=200, h=60, h2b=10, hr=10),
        batting_line(ab=200, h=70, h2b=10, hr=20),
        batting_line(stint=2, ab=100, h=30, h2b=0, hr=0),
        batting_line(playerid="bo", ab=100, h=10, h2b=None, hr=10),
        batting_line(playerid="cy", teamid="BBB", ab=100, h=4, h2b=0, hr=8),
        batting_line(
            playerid="cy", teamid="BBB", yearid=2021, ab=10, h=11, h2b=0, hr=1
        ),
    ],
    "salaries": [
        salary_line(salary=3_000_000),
        salary_line(playerid="di", salary=1_000_000),
        salary_line(playerid="cy", teamid="BBB", salary=2_000_000),
        salary_line(playerid="cy", teamid="BBB", yearid=2021, salary=1_000_000),
    ],
    "people": [
        {"playerid": "ana", "namefirst": "Ana", "namelast": "Elm", "birthyear": 1990},
        {"playerid": "cy", "birthyear": 1991},
        {"playerid": "BO "},
    ],
    "schools": [{"schoolid": "s1", "schoolname": "Oak"}],
    "college_playing": [
        {"playerid": player, "schoolid": school, "yearid": year}
        for player, school, year in [
            ("ana", "s1", 2010),
            ("ana", "s1", 2011),
            ("di", "s1", 2010),
            ("ana", "s2", 2012),
        ]
    ],
}

EXPECTED = {
    "storage.retention_tiers": [
        ("landing", "STANDARD", 1, 100),
        ("landing", "STANDARD_IA", 2, 600),
        ("landing", "DEEP_ARCHIVE", 2, 2400),
        ("landing", "EXPIRED", 1, 1900),
    ],
    "storage.lifecycle_actions": [
        (2, "landing", "a/2", "STANDARD", 200, "STANDARD_IA", 0),
        (4, "landing", "a//4", "STANDARD_IA", 800, "DEEP_ARCHIVE", 0),
        (6, "landing", "6", "DEEP_ARCHIVE", 1900, "EXPIRED", 0),
    ],
    "storage.lifecycle_savings": [
        ("landing", 5000, 300 + 660 + 175, 100 + 330 + 120, 89.0)
    ],
    "storage.noncurrent_versions": [
        ("curated", 3, 1, 40 + 5 + 7, 3, 10 + 20 + 2**20, 10)
    ],
    "storage.compaction_candidates": [("curated", "t/", 2, 45, 1)],
    "storage.storage_by_prefix": [
        ("landing", "", 0, 6, 5000, 6, date(2025, 6, 25)),
        ("landing", "a/", 1, 4, 1500, 4, date(2025, 6, 25)),
        ("landing", "a//", 2, 1, 800, 1, date(2025, 6, 1)),
        ("curated", "", 0, 6, 82 + 2**20, 5, date(2025, 6, 29)),
        ("curated", "t/", 1, 5, 75 + 2**20, 4, date(2025, 6, 29)),
    ],
    "storage.restore_plan": [
        ("curated", "t/overwritten", "revert", 13, 11, 10),
        ("curated", "t/deleted", "undelete", 15, 14, 2**20),
        ("curated", "t/new", "delete", 16, None, None),
    ],
    "costs.budget_breach_day": [
        ("shop", MAY, date(2025, 5, 3), 100, date(2025, 5, 5), 70)
    ],
    "costs.spend_by_group": [
        ("AmazonEC2", "BoxUsage:a", 100, 50.0),
        ("AmazonS3", None, 70, 35.0),
        ("AmazonEC2", "SpotUsage:a", 30, 15.0),
    ],
    "costs.top_movers": [
        (JUNE, 1, "shop", "AmazonEC2", 100, 0, -100),
        (JUNE, 2, None, "AmazonS3", 0, 100, 100),
        (JUNE, 3, "blog", "AmazonEC2", 0, 30, 30),
        (JUNE, 4, "shop", "AmazonS3", -30, 0, 30),
    ],
    "costs.tag_backfill": [
        ("shop", date(2025, 5, 3), 1, 20, MAY, "ops"),
        ("blog", date(2025, 6, 2), 1, 30, None, None),
    ],
    "costs.tag_spelling_variants": [
        ("owner", "ops", "ops", "ops", 3, 140),
        ("owner", "Ops", "ops", "ops", 1, 10),
    ],
    "costs.savings_by_app": [
        ("shop", 100, -30, 70 - 12, 100 - 15, 1, 58),
        (None, 0, 100, 40, 50, 2, 98),
        ("blog", 0, 0, 0, 0, 3, 98),
    ],
    "costs.idle_weekend_spend": [("shop", 100, 20, 20.0)],
    "deliveries.salary_records": [
        ("f1", 1, "ana", 2020, "AAA", "L", 7, False),
        ("f1", 2, "ana", 2020, "AAA", "L", 9, False),
        ("f1", 3, "ed", 2020, "AAA", "L", 1, False),
        ("f2", 1, "b,o", None, None, None, None, True),
        ("f2", 2, "cy", None, None, None, 0, False),
    ],
    "deliveries.header_check": [
        ("f1", 5, 5, True, ""),
        ("f2", 5, 3, False, "yearID,teamID"),
        ("f3", None, 1, True, ""),
        ("f4", None, 1, True, ""),
        ("f5", 5, 0, False, "schoolID"),
    ],
    "deliveries.file_validation": [
        ("f1", 3, 3, 2),
        ("f2", 2, 1, 1),
        ("f3", 1, 1, 1),
        ("f4", 1, 1, 1),
        ("f5", 0, 0, 0),
    ],
    "deliveries.type_drift": [
        ("f1", 1, "playerID", "string", "string", False),
        ("f1", 2, "yearID", "int", "int", False),
        ("f1", 3, "teamID", "string", "string", False),
        ("f1", 4, "lgID", "string", "string", False),
        ("f1", 5, "salary", "int", "int", False),
        ("f2", 1, "salary", "double", "int", True),
        ("f2", 2, "playerID", "string", "string", False),
        ("f2", 3, "note", None, None, False),
        ("f3", 1, "day", "date", "date", False),
        ("f4", 1, "day", "date", "date", False),
    ],
    "deliveries.header_layouts": [
        ("Salaries", USUAL_HEADER, 1, APRIL[1], APRIL[1], True, "", "", False),
        (
            "Salaries",
            "salary,playerID,note",
            1,
            APRIL[2],
            APRIL[2],
            False,
            "note",
            "yearID,teamID,lgID",
            True,
        ),
        ("Awards", "day", 2, APRIL[3], APRIL[4], True, "", "", False),
    ],
    "deliveries.redelivered_files": [("f4", "Awards", APRIL[4], 1, "f3")],
    "deliveries.evolved_columns": [
        ("Salaries", "playerid", "string", 5, 0, None),
        ("Salaries", "yearid", "bigint", 3, 0, 6060.0),
        ("Salaries", "teamid", "string", 3, 0, None),
        ("Salaries", "lgid", "string", 3, 0, None),
        ("Salaries", "salary", "double", 5, 0, 18.5),
        ("Salaries", "note", "string", 0, 0, None),
        ("Awards", "day", "date", 2, 0, None),
    ],
    "deliveries.salary_differences": [
        ("ana", 2020, "AAA", "different", 7, 3_000_000, "f1"),
        ("ed", 2020, "AAA", "only_delivered", 1, None, "f1"),
        ("di", 2020, "AAA", "only_curated", None, 1_000_000, None),
    ],
    "efficiency.efficiency_trend": [
        (2020, "AAA", 5.0, 1, None, 5.0),
        (2020, "BBB", 4.0, 2, None, 4.0),
        (2021, "BBB", 1.0, 1, 1, 3.0),
    ],
    "efficiency.efficiency_rollup": [
        ("season", 2020, None, 2, 6_000_000, 500, 28, 104 / 500, 158 / 500, 28 / 6),
        ("season", 2021, None, 1, 1_000_000, 10, 1, 1.1, 1.4, 1.0),
        ("team", None, "AAA", 1, 4_000_000, 400, 20, 0.25, 130 / 400, 5.0),
        ("team", None, "BBB", 2, 3_000_000, 110, 9, 15 / 110, 42 / 110, 3.0),
        ("all", None, None, 3, 7_000_000, 510, 29, 115 / 510, 172 / 510, 29 / 7),
    ],
    "efficiency.raw_against_clean": [
        (2020, "AAA", 600, 400, 40, 20, 4_000_000, 4_000_000)
    ],
    "efficiency.payroll_coverage": [
        (2020, "AAA", 2, 2, 1, 10, 1, 1_000_000),
        (2020, "BBB", 1, 1, 0, 0, 0, 0),
        (2021, "BBB", 1, 1, 0, 0, 0, 0),
    ],
    "efficiency.payroll_concentration": [
        (2020, "AAA", 2, 4_000_000, 2e6, 1.0, 0.25),
        (2020, "BBB", 1, 2_000_000, 2e6, 1.0, 0.0),
        (2021, "BBB", 1, 1_000_000, 1e6, 1.0, 0.0),
    ],
    # The linear regression fits exactly with two teams and has zero slope with one.
    "efficiency.expected_home_runs": [
        (2020, "AAA", 400, 20, 4_000_000, 20.0),
        (2020, "BBB", 100, 8, 2_000_000, 8.0),
        (2021, "BBB", 10, 1, 1_000_000, 1.0),
    ],
    "players.efficiency_by_age": [
        (29, 1, 0.04, 1, 2e6, 4.0),
        (30, 2, 101 / 310, 2, 2e6, 11 / 4),
        (None, 1, 0.1, 0, None, None),
    ],
    "players.career_records": [
        ("ana", "Ana", "Elm", 2020, 2020, 1, 1, 300, 90, 10, 0.3, 3_000_000),
        ("bo", None, None, 2020, 2020, 1, 1, 100, 10, 10, 0.1, None),
        ("cy", None, None, 2020, 2021, 2, 1, 110, 15, 9, 15 / 110, 3_000_000),
    ],
    "players.season_value": [
        ("ana", 2020, 3_000_000, 300, 10, 0.3, 0.433, 3.33),
        ("bo", 2020, None, 100, 10, 0.1, None, None),
        ("cy", 2020, 2_000_000, 100, 8, 0.04, 0.28, 4.0),
        ("cy", 2021, 1_000_000, 10, 1, 1.1, 1.4, 1.0),
    ],
    "players.season_leaders": [
        (2020, "hr", "ana", 10.0, 1),
        (2020, "hr", "bo", 10.0, 1),
        (2020, "hr", "cy", 8.0, 3),
        (2020, "ba", "ana", 0.3, 1),
        (2020, "slg", "ana", 130 / 300, 1),
        (2021, "hr", "cy", 1.0, 1),
    ],
    "players.alumni_output": [
        ("s1", "Oak", 2, 1, 1, 10, 4_000_000),
        ("s2", None, 1, 1, 1, 10, 3_000_000),
    ],
    "quality.duplicate_conflicts": [("ana", 2020, 1, 2, 2, "h,hr")],
    "quality.orphan_keys": [
        ("Batting", "playerid", "bo", 1, "BO "),
        ("Salaries", "playerid", "di", 1, None),
        ("CollegePlaying", "playerid", "di", 1, None),
        ("CollegePlaying", "schoolid", "s2", 1, None),
    ],
    "quality.stat_consistency": [
        ("bo", 2020, 1, "bases_unknown", "AAA"),
        ("cy", 2020, 1, "extra_bases_exceed_hits", "BBB"),
        ("cy", 2021, 1, "hits_exceed_at_bats", "BBB"),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture
def report(spark, worked_dir):
    return lambda name: all_reports()[name](spark, worked_dir)


def test_tier_age_thresholds_are_configurable(spark, worked_dir):
    tiers = [
        lifecycle.StorageTier("WARM", 0, 1),
        lifecycle.StorageTier("COLD", 29, 0.1),
    ]
    result_df = lifecycle.retention_tiers(
        read_raw(spark, worked_dir, "storage_objects"), INVENTORY_DATE, tiers
    )
    assert collect_sorted(result_df) == [
        ("landing", "COLD", 4, 4700),
        ("landing", "WARM", 2, 300),
    ]


def test_retention_forecast_transitions_objects_at_age_threshold(report):
    rows = report("storage.retention_forecast").collect()
    sizes = {((day - INVENTORY_DATE).days, tier): size for day, tier, _, size in rows}
    by_day = {
        day: [sizes[day, tier.name] for tier in lifecycle.TIERS]
        for day in (0, 1, 83, 84)
    }
    assert by_day == {
        0: [100, 600, 2400, 1900],
        1: [0, 300, 1200, 3500],
        83: [0, 0, 100, 4900],
        84: [0, 0, 0, 5000],
    }


def test_spend_cube_distinguishes_untagged_spend_from_grand_total(report):
    app_spend_df = report("costs.spend_cube").filter("rolled_up >= 14")
    assert collect_sorted(
        app_spend_df, "rolled_up", "tag_app", "line_items", "amount"
    ) == [
        (14, "blog", 1, 30),
        (14, "shop", 4, 70),
        (14, None, 1, 100),
        (15, None, 6, 200),
    ]


def test_file_validation_logs_skipped_rules_and_missing_key_columns(report, caplog):
    report("deliveries.file_validation")
    assert sorted(caplog.messages) == [
        "1 Salaries files skip not_null on [yearID,teamID] and range on [yearID], "
        "and their key is shortened by [yearID,teamID]",
        "1 Schools files skip not_null on [schoolID] and range on [], and their key is shortened by [schoolID]",
    ]
