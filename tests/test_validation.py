"""Tests for data quality rules, using hand-written rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.operators import validation
from tallyhouse.operators.rules import Range, ValidationRules, SchemaDriftError
from tallyhouse.plans.datasets import BATTING
from tests.support import batting_line, make_raw_df, collect_sorted


def test_width_check_fails_only_with_too_few_columns(spark):
    batting = make_raw_df(spark, "batting", [batting_line()])
    BATTING.rules.check_width(batting)
    BATTING.rules.check_width(batting.withColumn("extra", lit(1)))
    with pytest.raises(SchemaDriftError, match="Batting has 21 columns but needs 22"):
        validation.validate(batting.drop("gidp"), BATTING.rules)


def test_ranges_are_inclusive_and_reject_null_and_non_numeric_values(spark):
    df = create_literal_table(
        spark,
        [(v,) for v in (None, "0", "0.5", "1", "10", "11", "n/a")],
        "salary string",
    )
    assert collect_sorted(
        validation.drop_out_of_range(df, [Range("salary", 1, 10)])
    ) == [("1",), ("10",)]


def test_dropped_row_is_attributed_to_first_failed_rule(spark):
    rows = [
        batting_line(playerid="", ab=-1),
        batting_line(ab=None, hr=-1),
        batting_line(),
        batting_line(h=9),
    ]
    drop_counts = validation.rule_drops(
        make_raw_df(spark, "batting", rows), BATTING.rules
    )
    assert drop_counts.count() == 8
    assert collect_sorted(drop_counts.filter("dropped > 0")) == [
        (1, "not_null", "playerid", 1),
        (5, "range", "ab", 1),
        (8, "duplicate", None, 1),
    ]


@pytest.mark.parametrize("partitions", [1, 3])
def test_deduplication_keeps_first_valid_row_in_sort_order_regardless_of_partitioning(
    spark, partitions
):
    duplicates = [
        {"lgid": "A", "ab": -1},
        {"lgid": ""},
        {"lgid": "B", "games": None},
        {"lgid": "B", "games": 7, "hr": 3},
    ]
    batting = make_raw_df(
        spark,
        "batting",
        [batting_line(stint=None, **overrides) for overrides in duplicates],
    ).repartition(partitions)
    valid_df = validation.validate(batting, BATTING.rules)
    assert collect_sorted(valid_df, "lgid", "games", "hr") == [("B", 7, 3)]
    assert collect_sorted(validation.validate(batting, BATTING.rules, ["hr"])) == [
        ("ana", 2020, None, 3)
    ]
    assert collect_sorted(
        validation.validate(valid_df, BATTING.rules)
    ) == collect_sorted(valid_df)


def test_missing_columns_skip_rules_and_shorten_key_with_warning(spark, caplog):
    batting = make_raw_df(
        spark, "batting", [batting_line(stint=1, hr=-1), batting_line(stint=2)]
    )
    renamed = batting.withColumnsRenamed({"stint": "spell", "hr": "homers"})
    assert collect_sorted(
        validation.validate(renamed, BATTING.rules), "spell", "homers"
    ) == [(1, -1)]
    assert "range rule is skipped" in caplog.text and "key is shortened" in caplog.text


def test_table_without_key_is_not_deduplicated(spark):
    rules = ValidationRules("Other", ranges=(Range("n", 0),))
    df = create_literal_table(spark, [(1,), (1,), (-1,)], "n int")
    assert collect_sorted(validation.validate(df, rules)) == [(1,), (1,)]
    assert collect_sorted(validation.summarize(df, rules)) == [(3, 1, 0, 2, 66.7)]
    assert collect_sorted(validation.with_rejection_reasons(df, rules)) == [
        (-1, "range", "n"),
        (1, None, None),
        (1, None, None),
    ]


def test_deduplication_keeps_one_row_across_partitions(spark, cluster_like):
    batting = make_raw_df(
        spark, "batting", [batting_line(ab=10 + n % 3) for n in range(90)]
    ).repartition(7)
    reason_counts = Counter(
        collect_sorted(
            validation.with_rejection_reasons(batting, BATTING.rules), "ab", "rule"
        )
    )
    assert reason_counts == {
        (10, None): 1,
        (10, "duplicate"): 29,
        (11, "duplicate"): 30,
        (12, "duplicate"): 30,
    }
