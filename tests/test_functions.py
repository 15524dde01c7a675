"""Tests for column expressions, checked against exact Python arithmetic and Python's csv module."""

import csv
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.csv_text import (
    parse_comparable_number,
    split_fields,
    split_lines,
)
from tallyhouse.functions.numbers import percent, rounded_ratio
from tallyhouse.functions.rows import create_literal_table
from tallyhouse.functions.text import is_blank, replace_tokens_with_null
from tests.support import settings


def round_half_away_from_zero(value, places):
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**places


def evaluate(spark, texts, expression):
    df = create_literal_table(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounded_ratio_is_exact_on_ties_signs_and_overflow(spark, ansi):
    pairs = [(n, d) for n in range(-130, 131) for d in (-2000, -16, 7, 80, 2000)]
    pairs += [
        (285 * 10**15 // 10 - 1, 10**18),
        (2**63 - 1, 2**62),
        (-(2**63) + 1, 2**63 - 1),
        (2**62, -2),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = (
            create_literal_table(spark, pairs, "n bigint, d bigint")
            .select("*", rounded_ratio("n", "d", 3))
            .collect()
        )
    assert [row[2] for row in rows] == [
        round_half_away_from_zero(Fraction(n, d), 3) for n, d in pairs
    ]


def test_percent_of_decimals_is_null_for_zero_divisor_or_null_input(spark):
    amounts = [
        ("6.25", "100"),
        ("-6.25", "100"),
        ("0.01", "-0.03"),
        ("1", "0"),
        ("1", None),
        (None, "1"),
    ]
    rows = [[value and Decimal(value) for value in pair] for pair in amounts]
    df = create_literal_table(spark, rows, "part decimal(28,2), whole decimal(28,2)")
    assert [row[0] for row in df.select(percent("part", "whole")).collect()] == [
        6.3,
        -6.3,
        -33.3,
        None,
        None,
        None,
    ]


def test_is_blank_matches_only_null_empty_or_unicode_whitespace(spark):
    blank = [None, "", " \t\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\x85"]
    non_blank = [" a ", "\N{ZERO WIDTH SPACE}", "\x1f"]
    assert evaluate(spark, blank + non_blank, is_blank("text")) == [True] * len(
        blank
    ) + [False] * len(non_blank)


def test_null_tokens_match_exactly_including_special_characters(spark):
    df = create_literal_table(
        spark, [("it's",), ("\\N",), ("N",), ("NA",), ("na",)], "`a.b` string"
    )
    assert [
        row[0] for row in replace_tokens_with_null(df, ["it's", "\\N", "NA"]).collect()
    ] == [None, None, "N", None, "na"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv(spark, quoting):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(1 + n % 4)]
        for n in range(400)
    ]
    records.append(['x"' * 50_000, "y" * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate(spark, buffer.getvalue().split("\r\n")[:-1], split_fields(col("text")))
        == records
    )


def test_split_lines_removes_only_bom_line_endings_and_empty_lines(spark):
    texts = ["\N{BYTE ORDER MARK}a\r\n\r\n b \n\nc\r", "", "\n", "a\rb\r\r\n"]
    assert evaluate(spark, texts, split_lines(col("text"))) == [
        ["a", " b ", "c\r"],
        [],
        [],
        ["a\rb\r"],
    ]


def test_numeric_strings_compare_exactly_with_integer_bounds(spark):
    numbers = [
        "0",
        "-0.0",
        "-0." + "0" * 400 + "1",
        "0." + "9" * 40,
        "1",
        "1.000",
        "1." + "0" * 40 + "1",
        "9" * 400,
    ]
    in_range = parse_comparable_number(col("text")).between(0, 1)
    assert evaluate(spark, numbers, in_range) == [
        0 <= Fraction(number) <= 1 for number in numbers
    ]
    assert set(
        evaluate(
            spark,
            ["+1", "1.", ".5", "1e0", " 1", "1\n", "\N{ARABIC-INDIC DIGIT ONE}"],
            in_range,
        )
    ) == {None}
