"""Learn quality rules from a dirty table.

A rule is worth proposing if nearly every row already keeps it: the few that don't are then the dirt it would catch.
Sketches of each column and of candidate keys give the proposals, and what each would reject is counted exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rows import create_literal_table
from tallyhouse.functions.text import replace_empty_with_null, quoted
from tallyhouse.operators.distinct import estimate_distinct_counts
from tallyhouse.operators.rules import NOT_NULL, RANGE, ValidationRules
from tallyhouse.plans.quality.profile import distinct_estimate

KEY_RULE = "key"
SCHEMA = "rule string, column_names string, low string, high string, violations bigint"

# Values between these quantiles (the bulk range) are assumed to be valid.
BULK_QUANTILES = (0.05, 0.95)
# Suggested ranges are padded by this fraction of the bulk range's width to allow for future values.
MARGIN = 0.1
# If a column's bulk range starts above this threshold, 0 is treated as a placeholder rather than a valid value.
SMALL_COUNT = 10
# A column of consecutive integers no larger than this, such as month or day, is a closed domain and is not padded.
SMALL_DOMAIN = 60

# Minimum relative gain in distinct count that justifies a wider candidate key.
MIN_KEY_GAIN = 0.04


def suggest_rules(
    rows: DataFrame,
    declared: ValidationRules,
    tolerance: float = 0.05,
    key_tolerance: float = 0.15,
) -> DataFrame:
    """Suggest not-null, range and key rules with a violation rate of at most ``tolerance`` (``key_tolerance`` for keys).

    Each suggestion includes the exact number of ``violations``, the ``pass_rate`` and whether a rule of that type is
    already ``declared`` on those columns. Unlike declared ranges, suggested ranges ignore nulls.
    """
    rows = replace_empty_with_null(rows)
    row_count, sketches = _sketch_columns(rows)
    null_counts = {
        name: row_count - sketch.filled
        for name, sketch in sketches.items()
        if sketch.filled
    }
    required = [
        name for name in null_counts if null_counts[name] <= tolerance * row_count
    ]

    suggestions = [(NOT_NULL, name, None, None, null_counts[name]) for name in required]
    ranges = _find_ranges(
        rows, {name: sketch for name, sketch in sketches.items() if sketch.bulk}
    )
    suggestions += [
        suggestion for suggestion in ranges if suggestion[-1] <= tolerance * row_count
    ]
    inferred_key = _find_key(
        rows,
        {name: sketches[name] for name in required},
        (1 - key_tolerance) * row_count,
    )
    if key := (
        declared.key
        if inferred_key == set(declared.key)
        else [name for name in rows.columns if name in inferred_key]
    ):
        duplicate_count = (
            row_count - rows.selectExpr(*map(quoted, key)).distinct().count()
        )
        suggestions.append((KEY_RULE, ",".join(key), None, None, duplicate_count))

    declared_ids = [f"{rule}:{name}" for rule, name in declared.row_rules] + [
        f"{KEY_RULE}:{','.join(declared.key)}"
    ]
    return create_literal_table(rows.sparkSession, suggestions, SCHEMA).withColumns(
        {
            "pass_rate": percent(f"{row_count} - violations", str(row_count), places=2),
            "declared": concat_ws(":", "rule", "column_names").isin(declared_ids),
        }
    )


def _numeric_expressions(df: DataFrame) -> dict[str, str]:
    """Map each integer or date column to a SQL expression that converts it to bigint."""
    templates = {"int": "bigint({})", "bigint": "{}", "date": "bigint(unix_date({}))"}
    return {
        name: templates[dtype].format(quoted(name))
        for name, dtype in df.dtypes
        if dtype in templates
    }


def _sketch_columns(df: DataFrame) -> tuple[int, dict[str, Row]]:
    numeric_exprs = _numeric_expressions(df)

    def build_sketch_expr(name: str, dtype: str) -> str:
        quantiles = (
            f"percentile_approx({numeric_exprs[name]}, array{BULK_QUANTILES}, 1000)"
            if name in numeric_exprs
            else "NULL"
        )
        distinct_count = distinct_estimate(quoted(name), dtype)
        is_code = (
            f"avg(int(contains({quoted(name)}, ' '))) < 0.5"
            if dtype == "string"
            else "false"
        )
        return f"struct(count({quoted(name)}) AS filled, {distinct_count} AS distinct_values, {quantiles} AS bulk, {is_code} AS code)"

    row_count, *sketches = df.selectExpr(
        "count(*)", *starmap(build_sketch_expr, df.dtypes)
    ).first()
    return row_count, dict(zip(df.columns, sketches))


def _find_ranges(df: DataFrame, sketches: dict[str, Row]) -> list[tuple]:
    """Suggest a range rule for each column that has a bulk range.

    Values outside the bulk range are binned by their distance from it on a log scale, giving a few hundred bins at most.
    """
    if not sketches:
        return []
    numeric_exprs = _numeric_expressions(df)
    tail_bins = defaultdict(list)
    struct_exprs = [
        f"struct({index} AS at, {numeric_exprs[name]} AS value, {sketch.bulk[0]}L AS low, {sketch.bulk[1]}L AS high)"
        for index, (name, sketch) in enumerate(sketches.items())
    ]
    tail_values = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        "value NOT BETWEEN low AND high"
    )
    bin_expr = "floor(4 * log2(greatest(low - double(value), double(value) - high)))"
    bins = tail_values.groupBy(
        "at", *map(expr, ["value > high", "sign(value)", bin_expr])
    )
    for row in bins.agg(F.min("value"), F.max("value"), F.count("*")).collect():
        tail_bins[row.at].append(row[-3:])

    suggestions, dtypes = [], dict(df.dtypes)
    for index, (name, sketch) in enumerate(sketches.items()):
        low, high = _extend_bounds(
            *sketch.bulk, tail_bins[index], sketch.distinct_values
        )
        violations = sum(
            count
            for bin_min, bin_max, count in tail_bins[index]
            if bin_max < low or bin_min > high
        )
        suggestions.append(
            (
                RANGE,
                name,
                _format_bound(low, dtypes[name]),
                _format_bound(high, dtypes[name]),
                violations,
            )
        )
    return suggestions


def _extend_bounds(
    low: int, high: int, bins: list[tuple[int, int, int]], distinct_count: int
) -> tuple[int, int]:
    """Extend the bulk range into each tail, stopping at the first large gap.

    Valid extreme values taper off gradually, whereas bad values tend to be isolated outliers.
    """
    spread = max(high - low, 2)
    midpoint = (low + high) / 2
    min_allowed = -math.inf if low < 0 else int(low > SMALL_COUNT)
    for bin_min, bin_max, _ in sorted(bins):
        if 0 < bin_min - high <= max(high - midpoint, spread / 2):
            high = bin_max
    for bin_min, bin_max, _ in sorted(bins, reverse=True):
        if bin_min >= min_allowed and 0 < low - bin_max <= max(
            midpoint - low, spread / 2
        ):
            low = bin_min
    is_closed_domain = (
        low in (0, 1) and high <= SMALL_DOMAIN and distinct_count > high - low
    )
    margin = 0 if is_closed_domain else int(MARGIN * spread)
    return max(low - margin, min_allowed if low <= 0 else 1), high + margin


def _format_bound(bound: int, dtype: str) -> str:
    if dtype != "date":
        return str(bound)
    return str(
        date.fromordinal(
            min(max(bound + date(1970, 1, 1).toordinal(), 1), date.max.toordinal())
        )
    )


def _find_key(
    df: DataFrame, sketches: dict[str, Row], min_cardinality: float
) -> frozenset[str]:
    """Find the lowest-cost column set that is about as unique as all columns combined, regardless of column order.

    A few measure columns can be unique together by chance, but only in a much larger value space than a key needs.
    A set's cost is therefore the size of its value space in bits, doubled for columns other than codes (strings that
    mostly contain no spaces). Each pass expands the sets not dominated by a cheaper one or, failing that, drops a
    column from the best key. The search stops when neither step yields a new candidate.
    """
    if not sketches:
        return frozenset()
    bits = {
        name: math.log2(max(sketch.distinct_values, 2)) * (1 if sketch.code else 2)
        for name, sketch in sketches.items()
    }
    all_columns = frozenset(sketches)
    cardinalities = {
        frozenset([name]): sketch.distinct_values for name, sketch in sketches.items()
    }

    def cost(columns: frozenset[str]) -> float:
        return math.fsum(bits[name] for name in columns)

    def expand_candidates(
        threshold: float, best_key: frozenset[str]
    ) -> set[frozenset[str]]:
        candidates, max_cardinality = set(), 0
        for columns in sorted(
            cardinalities, key=lambda columns: (cost(columns), sorted(columns))
        ):
            if (
                (1 + MIN_KEY_GAIN) * max_cardinality
                < cardinalities[columns]
                < threshold
            ):
                max_cardinality = cardinalities[columns]
                candidates |= {
                    superset
                    for name in all_columns
                    if cost(superset := columns | {name}) < cost(best_key)
                }
        return candidates

    # An extra scan costs far more than an extra column set per scan, so precompute likely candidates in the first one.
    initial_key = min(
        [
            all_columns,
            *[
                columns
                for columns in cardinalities
                if cardinalities[columns] >= min_cardinality
            ],
        ],
        key=cost,
    )
    cached_counts = estimate_distinct_counts(
        df, {all_columns} | expand_candidates(min_cardinality, initial_key)
    )
    cardinalities[all_columns] = cached_counts[all_columns]
    if cardinalities[all_columns] < max(min_cardinality, 1):
        return frozenset()
    threshold = max(min_cardinality, cardinalities[all_columns] / (1 + MIN_KEY_GAIN))

    while True:
        keys = [
            columns for columns in cardinalities if cardinalities[columns] >= threshold
        ]
        best_key = min(
            keys,
            key=lambda columns: (
                round(cost(columns) - math.log2(cardinalities[columns])),
                -cardinalities[columns],
                sorted(columns),
            ),
        )
        subsets = {best_key - {name} for name in best_key if len(best_key) > 1}
        if not (
            pending := expand_candidates(threshold, best_key) - cardinalities.keys()
            or subsets - cardinalities.keys()
        ):
            return best_key
        cached_counts |= estimate_distinct_counts(df, pending - cached_counts.keys())
        cardinalities |= {columns: cached_counts[columns] for columns in pending}
