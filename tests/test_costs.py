"""Tests for cost reports: hand-calculated figures, parameters, and reports with no SQL equivalent."""

import logging
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.operators.rules import SchemaDriftError
from tallyhouse.plans.costs import (
    breakdowns,
    budgets,
    changes,
    chargeback,
    queries,
    savings,
)
from tallyhouse.plans.costs.cost_centers import classify_cost_centers
from tallyhouse.plans.costs.explanation import (
    BREADTH_PENALTY,
    DIMENSIONS,
    MISSING,
    REST,
    explain_changes,
)
from tallyhouse.plans.costs.forecast import forecast_spend
from tallyhouse.plans.costs.ledger import read_ledger, to_ledger
from tallyhouse.plans.costs.report import cost_report
from tallyhouse.sources.raw import read_raw
from tests.landing import LEDGER_CSV
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_raw_df,
    collect_sorted,
    shuffled_rows,
    sql_rows,
)

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def line(amount, **overrides):
    defaults = {
        "usage_date": MAY,
        "service": "AmazonEC2",
        "usage_type": "BoxUsage:a",
        "tag_app": "shop",
    }
    return {**defaults, "amount": Decimal(amount), **overrides}


def make_ledger(spark, lines):
    return to_ledger(make_raw_df(spark, "billing", lines))


def test_cost_report_matches_expected_figures_and_reads_file_once(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    report = cost_report(spark, f"{tmp_path}/ledger.csv")
    assert "FileScan" not in get_executed_plan(report)
    figures = {
        "/".join(row[:3]): (str(row.figure), row.pct) for row in report.collect()
    }
    expected = {
        "service/AmazonEC2/BoxUsage:tiny": ("100.00", 62.5),
        "env/dev/": ("39.75", 24.8),
        "month/2024-03/": ("120.25", 75.2),
        "tag/owner/": ("3.00", 75.0),
        "category/compute/": ("135.75", 84.8),
        "category/unattributable/": ("24.25", 15.2),
        "savings/lifecycle/high": ("12.13", 7.6),
        "savings/combined/low": ("79.70", 49.8),
    }
    assert {name: figures[name] for name in expected} == expected
    for message in (
        "records=4, first_date=2024-03-02, last_date=2024-05-20, total=160.00",
        "tag_env=prod, total_spend=120.25, line_items=2, pct=75.2, prod_dev_ratio=3.0",
        "delta=-80.50, pct=-66.9, direction=DOWN",
        "tag=costcenter, service=AmazonS3, usage_type=Requests-Put, tag_env=dev",
        "storage=20.25, requests=4.00, s3_total=24.25",
        "new_low=47.88, new_high=80.30",
    ):
        assert message in caplog.text


def test_report_rerun_overwrites_tables_and_counts_parse_issues(
    spark, tmp_path, caplog
):
    header = LEDGER_CSV.splitlines()[0]
    amounts = ["0.004"] * 3 + ['"1,000.50"', "N/A", "free"]
    lines = [f"01/15/2025,S,U,{amount},shop,prod,ops,1" for amount in amounts] + [
        "soon,S,U,1,shop,prod,ops,1",
        "N/A,S",
    ]
    (tmp_path / "ledger.csv").write_text("\n".join([header, *lines]))
    for date_format in (None, "MM/dd/yyyy"):
        report = cost_report(
            spark, f"{tmp_path}/ledger.csv", f"{tmp_path}/out", date_format=date_format
        )
    assert collect_sorted(report.filter("section = 'month'"), "item", "figure") == [
        ("2025-01", Decimal("1000.50"))
    ]
    assert dict(collect_sorted(spark.read.parquet(f"{tmp_path}/out/flawed_lines"))) == {
        "rounded amount": 3,
        "unreadable amount": 1,
        "unreadable usage_date": 1,
        "wrong number of fields": 1,
    }
    assert "flaw=unreadable usage_date, line_items=7" in caplog.text


def test_missing_ledger_column_raises_schema_drift_error(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV.replace("Owner", "Team"))
    with pytest.raises(SchemaDriftError, match="tag_owner"):
        read_ledger(spark, f"{tmp_path}/ledger.csv")


def test_breakdowns_are_sorted(spark, sample_dir, cluster_like):
    amounts = [
        row.amount for row in queries.spend_by_service(spark, sample_dir).collect()
    ]
    months = [
        row.usage_month for row in queries.monthly_trend(spark, sample_dir).collect()
    ]
    assert amounts == sorted(amounts, reverse=True) and months == sorted(months)


def test_undefined_ratios_are_null_and_zero_delta_is_labeled_down(spark):
    ledger = make_ledger(
        spark, [line("0", tag_env="prod"), line("0", tag_env="prod", usage_date=JUNE)]
    )
    assert collect_sorted(breakdowns.by_env(ledger), "pct", "prod_dev_ratio") == [
        (None, None)
    ]
    assert collect_sorted(breakdowns.monthly_changes(ledger)) == [
        (JUNE, 0, None, "DOWN")
    ]


def test_budget_alerts_strictly_above_threshold(spark):
    ledger = make_ledger(spark, [line("80.00"), line("80.01", tag_app="Shop")])
    assert collect_sorted(budgets.alerts(ledger), "tag_app", "alert") == [
        ("Shop", True),
        ("shop", False),
    ]
    custom_alerts = budgets.alerts(
        ledger, budgets.Budget(limit=159.99, threshold_pct=50), app="shop"
    )
    assert collect_sorted(custom_alerts, "pct_of_limit", "alert") == [(50.0, True)]


def test_savings_projection_accepts_custom_levers(spark):
    levers = [savings.SavingsLever("reserve", "compute", 0.125, 0.25)]
    projection_df = savings.projection(make_ledger(spark, [line("10.10")]), levers)
    assert collect_sorted(projection_df, "lever", "savings_low", "new_low") == [
        ("combined", Decimal("1.26"), Decimal("7.58")),
        ("reserve", Decimal("1.26"), Decimal("7.58")),
    ]


def test_shared_credit_is_allocated_by_largest_remainder(spark):
    costs = {"a": "1", "b": "1", "c": "4", "refunded": "-1", None: "-0.10"}
    allocated_df = chargeback.allocate_costs(
        make_ledger(
            spark, [line(amount, tag_costcenter=name) for name, amount in costs.items()]
        )
    )
    shares = {
        row.tag_costcenter: str(row.shared_amount) for row in allocated_df.collect()
    }
    assert shares == {"a": "-0.02", "b": "-0.02", "c": "-0.06", "refunded": "0.00"}


def test_maximum_amounts_keep_full_precision(spark):
    max_amount = "9999999999999999.99"
    ledger = make_ledger(
        spark,
        [
            line(max_amount, tag_costcenter=center)
            for center in ["a", "b", "b", None] * 10
        ],
    )
    assert sum(
        row.charged for row in chargeback.allocate_costs(ledger).collect()
    ) == 40 * Decimal(max_amount)
    assert collect_sorted(breakdowns.by_service(ledger), "amount", "pct_of_total") == [
        (40 * Decimal(max_amount), 100.0)
    ]


@pytest.mark.parametrize(
    ("history", "spike", "found"), [(14, "15.01", 1), (14, "15.00", 0), (13, "99", 0)]
)
def test_anomaly_requires_minimum_history_and_spend_above_threshold(
    spark, history, spike, found
):
    baseline_lines = [
        line("5", usage_date=date(2025, 5, 1 + day)) for day in range(history)
    ]
    out_of_window_line = line("5", usage_date=date(2025, 4, 30))
    ledger = make_ledger(
        spark,
        [
            out_of_window_line,
            *baseline_lines,
            line(spike, usage_date=date(2025, 5, 29)),
        ],
    )
    assert changes.detect_daily_anomalies(ledger).count() == found


def test_explanation_slices_are_disjoint_and_sum_to_monthly_delta(on_all_tables):
    def check(spark, data_dir):
        monthly_spend = defaultdict(Counter)
        columns = (
            'usage_month, dollars, service, usage_type, app, env, "owner", costcenter'
        )
        dated_rows = sql_rows(
            data_dir, f"SELECT {columns} FROM ledger_lines WHERE usage_date IS NOT NULL"
        )
        for month, amount, *values in dated_rows:
            monthly_spend[month.year * 12 + month.month][
                tuple(value or MISSING for value in values)
            ] += amount
        explanations = defaultdict(list)
        for row in (
            queries.change_explanation(spark, data_dir).orderBy("place").collect()
        ):
            explanations[row.usage_month.year * 12 + row.usage_month.month].append(row)
        assert explanations.keys() == {
            m
            for billed in monthly_spend
            for m in (billed, billed + 1)
            if min(monthly_spend) < m <= max(monthly_spend)
        }

        for month, rows in explanations.items():
            assert [row.place for row in rows] == list(
                range(1, len(rows) + 1)
            ) and rows[-1].slice == REST
            for column, spend_by_cell in (
                ("amount", monthly_spend[month]),
                ("previous_amount", monthly_spend[month - 1]),
            ):
                totals = Counter()
                for cell, amount in spend_by_cell.items():
                    matches = [
                        r
                        for r in rows
                        if all(
                            r[name] in (None, value)
                            for name, value in zip(DIMENSIONS, cell)
                        )
                    ]
                    assert len(matches) <= 2
                    totals[matches[0].place] += amount
                assert [row[column] for row in rows] == [
                    totals[row.place] for row in rows
                ]
            assert sum(row.delta for row in rows) == rows[0].month_delta

    on_all_tables(check)


def test_explanation_attributes_change_to_narrow_slice(spark):
    cells = [
        {"tag_app": app, "service": service, "tag_env": "prod"}
        for app in "abc"
        for service in "xyz"
    ]
    baseline_lines = [
        line("100", usage_date=month, **cell) for cell in cells for month in (MAY, JUNE)
    ]
    explanation_df = explain_changes(
        make_ledger(spark, [*baseline_lines, line("70", usage_date=JUNE, **cells[4])])
    )
    assert collect_sorted(explanation_df, "place", "slice", "delta") == [
        (1, "service=y, tag_app=b", 70),
        (2, REST, 0),
    ]


def test_explanation_finds_three_dimension_slices_even_for_small_deltas(spark):
    cells = [
        {"tag_app": app, "service": service, "tag_env": env}
        for app in "ab"
        for service in "xy"
        for env in "pq"
    ]
    baseline_lines = [
        line("100", usage_date=month, **cell) for cell in cells for month in (MAY, JUNE)
    ]
    spikes = [
        line("70", usage_date=JUNE, **cells[5]),
        line("0.01", usage_date=JUNE, **cells[2]),
    ]
    assert collect_sorted(
        explain_changes(make_ledger(spark, baseline_lines + spikes)),
        "place",
        "slice",
        "delta",
    ) == [
        (1, "service=x, tag_app=b, tag_env=q", 70),
        (2, "service=y, tag_app=a, tag_env=p", Decimal("0.01")),
        (3, REST, 0),
    ]


def reference_slices(spend_by_cell, max_slices):
    """Score all slices and greedily select disjoint ones, given each cell's spend in cents for two months."""
    totals, selected = defaultdict(Counter), []
    for cell, (before, after) in spend_by_cell.items():
        for slice_key in product(*[("", value) for value in cell]):
            totals[slice_key].update(
                change=after - before, volume=abs(after) + abs(before)
            )
    total_volume = totals.pop(("",) * len(DIMENSIONS))["volume"]

    def sort_key(slice_key):
        score = abs(totals[slice_key]["change"]) / (
            1 + (BREADTH_PENALTY - 1) * (totals[slice_key]["volume"] / total_volume)
        )
        return -score, sum(map(bool, slice_key)), slice_key

    for slice_key in sorted(
        (slice_key for slice_key in totals if totals[slice_key]["change"]), key=sort_key
    ):
        if len(selected) < max_slices and all(
            any(a and b and a != b for a, b in zip(slice_key, other))
            for other in selected
        ):
            selected.append(slice_key)
    return [tuple(value or None for value in slice_key) for slice_key in selected]


def collect_selected_slices(spark, spend_by_cell, max_slices):
    lines = [
        line(Decimal(cents) / 100, usage_date=month, **dict(zip(DIMENSIONS, cell)))
        for cell, amounts in spend_by_cell.items()
        for month, cents in zip((MAY, JUNE), amounts)
    ]
    explanation_df = explain_changes(make_ledger(spark, lines), max_slices).filter(
        col("slice") != REST
    )
    return [row[1:] for row in collect_sorted(explanation_df, "place", *DIMENSIONS)]


def test_slice_search_prunes_candidates_before_aggregation(spark):
    rng = random.Random(1)
    cells = [
        (f"s{n % 3}", f"u{n % 2}", f"app{n}", f"e{n % 5}", f"team{n // 3}", f"c{n % 4}")
        for n in range(2000)
    ]
    spend_by_cell = {cell: (9000, 9000 + rng.randint(-5, 20)) for cell in cells}
    spend_by_cell |= {
        cell: (9000, rng.randint(0, 18000)) for cell in rng.sample(cells, 25)
    }
    with shuffled_rows(spark) as shuffle_counts:
        assert collect_selected_slices(spark, spend_by_cell, 5) == reference_slices(
            spend_by_cell, 5
        )
    assert sum(shuffle_counts) < 15 * len(cells)


def test_slice_search_expands_when_broad_slice_covers_top_cells(spark):
    spend_by_cell = {
        ("x", "u", f"app{n}", "prod", f"team{n}", "c"): (0, 5000 + n) for n in range(30)
    }
    spend_by_cell |= {
        ("y", "v", f"app{n}", "dev", f"team{n % 4}", "d"): (10**6, 10**6 + n % 4 - 2)
        for n in range(30)
    }
    selected = collect_selected_slices(spark, spend_by_cell, 5)
    assert selected == reference_slices(spend_by_cell, 5) and len(selected) == 4


@pytest.mark.parametrize("billing_day", [1, 20])
def test_forecast_equals_flat_fee_for_single_app(spark, caplog, billing_day):
    caplog.set_level(logging.INFO, "tallyhouse")
    fees = [
        line("50", usage_date=date(2023 + month // 12, month % 12 + 1, billing_day))
        for month in range(6, 30)
    ]
    assert collect_sorted(
        forecast_spend(make_ledger(spark, fees), date(2025, 6, 15)), "forecast", "warn"
    ) == [(50, False)]
    assert "error for 2025-06: 0.00, against 50.00 by extrapolation" in caplog.text


def test_dominant_spender_estimates_are_within_error_bounds(on_all_tables):
    def check(spark, data_dir):
        pairs = sql_rows(
            data_dir,
            """SELECT usage_month, app, service, sum(sum(dollars)) OVER (PARTITION BY usage_month), sum(dollars)
            FROM ledger_lines WHERE usage_date IS NOT NULL AND amount > 0 GROUP BY 1, 2, 3""",
        )
        estimates = {
            row[:4]: row.spend_estimate
            for row in queries.dominant_spenders(spark, data_dir).collect()
        }
        shares = {pair[:4]: float(pair[4] / pair[3]) for pair in pairs}
        assert {
            pair for pair, share in shares.items() if share >= 0.005
        } <= estimates.keys()
        for pair, estimate in estimates.items():
            assert (
                shares[pair] >= 0.004
                and abs(estimate / float(pair[3]) - shares[pair]) <= 0.001
            )

    on_all_tables(check)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_forecast_covers_active_apps_and_beats_run_rate_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = queries.spend_forecast(spark, data_dir).collect()
    expected = sql_rows(
        data_dir,
        """SELECT app, coalesce(sum(dollars) FILTER (usage_date BETWEEN '2025-06-01' AND '2025-06-15'), 0),
            coalesce(sum(dollars) FILTER (usage_month = '2025-06-01'), 0)
        FROM ledger_lines WHERE app IS NOT NULL
        GROUP BY app HAVING bool_or(usage_date BETWEEN '2025-05-01' AND '2025-06-15')""",
    )
    assert_same_rows(
        [(row.tag_app, row.spend_so_far, row.actual) for row in rows], expected
    )
    assert all(row.warn == (row.forecast > 80) for row in rows)
    if len(rows) >= 200:
        baseline_error = sum(abs(2 * row.spend_so_far - row.actual) for row in rows)
        assert sum(
            abs(row.forecast - float(row.actual)) for row in rows
        ) <= 0.9 * float(baseline_error)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_cost_center_classifier_covers_new_lines_and_beats_per_app_mode(
    spark, request, folder, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    data_dir = request.getfixturevalue(folder)
    rows = queries.cost_center_proposals(spark, data_dir).collect()
    new_lines_sql = """app, "owner", env, service, {} FROM ledger_lines WHERE usage_date >= '2025-06-01'"""
    counts_sql = new_lines_sql.format("count(costcenter), count(*) - count(costcenter)")
    assert_same_rows(
        [row[:6] for row in rows],
        sql_rows(data_dir, f"SELECT {counts_sql} GROUP BY ALL"),
    )
    assert all(row.predicted_costcenter for row in rows)

    holdout_rows = sql_rows(
        data_dir,
        f"SELECT {new_lines_sql.format('costcenter')} AND costcenter IS NOT NULL",
    )
    if len(holdout_rows) >= 1000:
        baseline_sql = "SELECT app, mode(costcenter) FROM ledger_lines WHERE usage_date < '2025-06-01' GROUP BY app"
        mode_by_app = dict(sql_rows(data_dir, baseline_sql))
        predictions = {row[:4]: row[6] for row in rows}
        num_correct = sum(predictions[row[:4]] == row[4] for row in holdout_rows)
        assert num_correct > sum(
            mode_by_app.get(row[0]) == row[4] for row in holdout_rows
        )
        assert (
            f"Right on {num_correct} of {len(holdout_rows)} later tagged lines"
            in caplog.text
        )


def test_models_have_no_data_leakage_past_cutoff(spark, sample_dir):
    ledger = to_ledger(read_raw(spark, sample_dir, "billing"))
    cutoff = date(2025, 6, 15)
    masked_amounts_df = ledger.withColumn(
        "amount", expr(f"if(usage_date > '{cutoff}', 0, amount)")
    )
    forecasts = [
        collect_sorted(forecast_spend(df, cutoff), "tag_app", "forecast")
        for df in (ledger, masked_amounts_df)
    ]
    assert_same_rows(*forecasts)
    masked_centers_df = ledger.withColumn(
        "tag_costcenter", expr(f"if(usage_date >= '{JUNE}', 'x', tag_costcenter)")
    )
    proposals = [classify_cost_centers(df, JUNE) for df in (ledger, masked_centers_df)]
    assert_same_rows(
        *[
            collect_sorted(proposal.drop("tagged_lines", "untagged_lines"))
            for proposal in proposals
        ]
    )
