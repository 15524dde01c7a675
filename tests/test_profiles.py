"""Tests for column profiling and validation rule inference."""

from datetime import date, timedelta

import pytest

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.operators.distinct import estimate_distinct_counts
from tallyhouse.operators.rules import ValidationRules
from tallyhouse.plans.datasets import DATASETS, SALARIES
from tallyhouse.plans.quality import queries
from tallyhouse.plans.quality.suggestions import suggest_rules
from tests.support import collect_sorted, sql_rows


def test_column_profiles_are_exact_except_for_distinct_estimate(on_all_tables):
    def check(spark, data_dir):
        profiles = {
            row[:2]: row[2:]
            for row in queries.column_profile(spark, data_dir).collect()
        }
        assert len(profiles) == 59
        for dataset in DATASETS:
            rows = sql_rows(data_dir, f"SELECT * FROM {dataset.raw_table}")
            for index, name in enumerate(dataset.schema.names):
                values = [row[index] for row in rows if row[index] not in (None, "")]
                min_max = [
                    str(aggregate(values)) if values else None
                    for aggregate in (min, max)
                ]
                *exact_stats, estimate = profiles[dataset.name, name]
                assert exact_stats == [len(rows), len(rows) - len(values), *min_max]
                assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))

    on_all_tables(check)


def test_suggested_rules_flag_only_injected_errors(spark):
    start = date(2000, 1, 1)
    rows = [
        [
            f"p{n // 4}",
            n % 4,
            60 + n % 20,
            1000 * 2 ** (n % 12),
            start + timedelta(n),
            None,
        ]
        for n in range(400)
    ]
    rows[0][2], rows[1][2], rows[2][3], rows[3][4], rows[4][0], rows[5][5] = (
        999,
        -1,
        0,
        date(1, 1, 1),
        "",
        "rare",
    )
    df = create_literal_table(
        spark,
        rows + rows[-3:],
        "id string, part int, height int, pay bigint, day date, note string",
    )
    suggestions = suggest_rules(
        df, ValidationRules("Table", required=("id",))
    ).collect()
    assert {(row.rule, row.column_names): row.violations for row in suggestions} == {
        **{("not_null", name): 0 for name in ("part", "height", "pay", "day")},
        ("not_null", "id"): 1,
        ("range", "part"): 0,
        ("range", "height"): 2,
        ("range", "pay"): 1,
        ("range", "day"): 1,
        ("key", "id,part"): 3,
    }
    assert [row.column_names for row in suggestions if row.declared] == ["id"]


def test_declared_rules_are_inferred_from_sample_tables(spark, sample_dir):
    suggestions = queries.rule_suggestions(spark, sample_dir).collect()
    inferred_rules = {(row.dataset, row.rule, row.column_names) for row in suggestions}
    assert {
        (dataset.name, *rule)
        for dataset in DATASETS
        for rule in dataset.rules.row_rules
    } <= inferred_rules
    expected_keys = {dataset.name: ",".join(dataset.rules.key) for dataset in DATASETS}
    # No player in the sample attends two schools in one year, so the inferred key is narrower than the declared key.
    expected_keys["CollegePlaying"] = "playerid,yearid"
    assert {
        dataset: columns for dataset, rule, columns in inferred_rules if rule == "key"
    } == expected_keys
    assert not [
        row
        for row in suggestions
        if row.rule == "not_null" and row.column_names.startswith("death")
    ]
    ranges = {
        row.column_names: (row.low, row.high)
        for row in suggestions
        if row.rule == "range"
    }
    assert ranges["birthmonth"] == ranges["deathmonth"] == ("1", "12")
    assert [ranges["birthday"]] == sql_rows(
        sample_dir, "SELECT min(birthday)::TEXT, max(birthday)::TEXT FROM people"
    )


def test_inferred_key_is_independent_of_column_order(spark, sample_dir):
    salaries = SALARIES.raw(spark, sample_dir).select(
        "salary", "lgid", "yearid", "teamid", "playerid"
    )
    key_rule = suggest_rules(salaries, SALARIES.rules).filter("rule = 'key'")
    assert collect_sorted(key_rule, "column_names", "declared") == [
        ("playerid,yearid,teamid", True)
    ]


@pytest.mark.parametrize("measures", [{"color": 6}, {"color": 6, "grams": 900}])
def test_infers_four_column_key_among_measure_columns(spark, measures):
    key_exprs = [
        f"int(id DIV {6**index} % 6) AS {name}"
        for index, name in enumerate(["hall", "rack", "shelf", "slot"])
    ]
    measure_exprs = [
        f"pmod(hash(id, {cardinality}), {cardinality}) AS {name}"
        for name, cardinality in measures.items()
    ]
    df = spark.range(6**4).selectExpr(*measure_exprs, *key_exprs)
    key_rule = suggest_rules(df, ValidationRules("Stock")).filter("rule = 'key'")
    assert collect_sorted(key_rule, "column_names", "violations") == [
        ("hall,rack,shelf,slot", 0)
    ]


def test_two_column_key_search_takes_one_scan(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = spark.range(0, 400, 1, 1).selectExpr(
        "string(id DIV 20) AS rack", "string(id % 20) AS slot", "'x' AS hall"
    )
    key_rule = suggest_rules(
        df.mapInArrow(count_scans, df.schema), ValidationRules("Stock")
    ).filter("rule = 'key'")
    assert collect_sorted(key_rule, "column_names", "violations") == [("rack,slot", 0)]
    # The other two scans build the column sketches and count key violations.
    assert scan_count.value == 3


def test_distinct_counts_are_exact_at_low_cardinality_and_independent_of_partitioning(
    spark,
):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "id % 7 AS b", "id % 1000 AS `c.d`"
    )
    exact = {frozenset(["a"]): 7, frozenset(["a", "b"]): 7, frozenset(["c.d"]): 1000}
    approximate = {frozenset(["a", "c.d"]): 7000, frozenset(["id", "b"]): 60_000}
    counts = estimate_distinct_counts(df, [*exact, *approximate], kept=4096)
    assert counts == exact | {
        columns: pytest.approx(count, rel=0.05)
        for columns, count in approximate.items()
    }
    assert (
        estimate_distinct_counts(df.repartition(5), list(counts), kept=4096) == counts
    )
    assert estimate_distinct_counts(df.limit(0), list(exact)) == dict.fromkeys(exact, 0)


def test_no_rules_are_inferred_from_empty_tables(spark, empty_dir):
    assert queries.rule_suggestions(spark, empty_dir).isEmpty()


def test_rules_inferred_from_edge_case_tables_meet_minimum_pass_rate(spark, odd_dir):
    assert all(
        row.pass_rate >= 85
        for row in queries.rule_suggestions(spark, odd_dir).collect()
    )
