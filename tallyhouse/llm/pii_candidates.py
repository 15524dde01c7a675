"""Spans that are, or might be, personal data, and the features by which a model tells which. All are SQL expressions.

The patterns are possessive, and start only where a run of their characters starts. That finds the same matches as
their plain forms, in linear time and without deep recursion on long runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    transform,
    when,
)

from tallyhouse.llm.arrays import let, exclusive_scan, record, total

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))

# Strict patterns. A match is always treated as PII if it passes ``_is_valid``.
BASE_PATTERNS = (
    (
        EMAIL,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    (IP, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    (CARD, r"[0-9](?:[ -]?[0-9])++"),
    (PHONE, r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Loose patterns: obfuscated emails, IPv6, defanged IPv4, and card and national phone numbers in any digit grouping.
AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ ?|@ ?)"
DOT_PATTERN = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
CANDIDATE_PATTERNS = (
    (
        EMAIL,
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{AT_PATTERN}[a-z0-9-]{{1,63}}+(?:{DOT_PATTERN}[a-z0-9-]{{1,63}}+){{1,8}}+",
    ),
    (IP, r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}+(?![\w:])"),
    (IP, rf"\d(?<!\w\d)\d{{0,2}}+(?:{DOT_PATTERN}\d{{1,3}}+){{3}}(?!\d)"),
    (CARD, r"\d(?<!\w\d)\d{12,18}+(?!\w)"),
    (CARD, r"\d(?<!\w\d)\d{3}([ ./-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\w)"),
    (
        PHONE,
        r"[+(\d](?<!\w.)(?:\d{0,3}[ .-]?\(?)??\d{2,3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    ),
    (PHONE, r"[(0](?<![\w+].)\d{1,5}+\)?(?:[ ./-]\d{2,8}+){1,5}+(?!\w)"),
)

# Texts that don't match this pattern are skipped.
PREFILTER_PATTERN = (
    r"[0-9@]|:[:a-fA-F]| (?i:at [a-z0-9-]++(?:\.[a-z]| dot | ?[\[({]))|[\[({](?i:at)"
)

CONTEXT_BEFORE, CONTEXT_AFTER = 32, 4

# Binary features for a candidate's format and its left and right context.
FORMAT_PATTERNS = (
    r"@",
    r"(?i)[\[({]at",
    r"(?i)\bdot\b|\[\.\]",
    r"(?i)\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$",
    r"(?i)www",
    r"^\+",
    r"^\(?0",
    r"^[3-6]",
    r"\(\d+\)",
    r"::",
    r"(?i)(?:^|:)[0-9a-f]{3,4}(?::|$)",
    r"^\d\d[./-]\d\d[./-](?:19|20)\d\d",
    r"(?<!\d)(?:25[6-9]|2[6-9]\d|[3-9]\d\d)(?!\d)",
)
LEFT_CONTEXT_PATTERNS = (
    r"(?i)mail|contact|write|reach|courriel|correo",
    r"(?i)\bip|host|server|client|login|addr",
    r"(?i)card|visa|amex|credit|karte|carte|tarjeta",
    r"(?i)phone|call|\bt[eé]l|mobil|fax|cell|móvil",
    r"(?i)order|invoice|isbn|version|release|serial|track|\bref|\bid\b|part|build|time|total|section|\bmac\b",
    r"\d[ .,/-]$",
    r"[=#/$]$",
)
RIGHT_CONTEXT_PATTERNS = (r"^[.,/-]\d", r"^ \d", r"^/")

# Count features: characters, letters, digits, digit groups, digits in the first and last group, and separators.
COUNT_FEATURE_PATTERNS = (
    r"(?s).",
    r"[A-Za-z]",
    r"\d",
    r"\d+",
    r"(?:^\D*|\G)\d",
    r"\d(?=\d*$)",
    r" ",
    r"-",
    r"\.",
    r":",
)


def base_spans(text: Column) -> Column:
    """Return the leftmost matches of each base pattern that pass validation, as ``(start, kind, end)``."""
    valid_matches = F.filter(
        _find_matches(text, BASE_PATTERNS),
        lambda match: _is_valid(match["kind"], match["value"]),
    )
    return transform(
        valid_matches,
        lambda match: record(
            start=match["start"], kind=match["kind"], end=match["end"]
        ),
    )


def candidate_spans(text: Column) -> Column:
    """Return the matches of all candidate patterns as ``(start, kind, end, features)``. Spans may overlap."""

    def featurize(match: Column) -> Column:
        value = match["value"]
        pattern_groups = (
            (value, FORMAT_PATTERNS),
            (match["before"], LEFT_CONTEXT_PATTERNS),
            (match["after"], RIGHT_CONTEXT_PATTERNS),
        )
        features = [
            match["kind"],
            (luhn_sum(value) % 10 == 0).cast("int"),
            *[regexp_count(value, lit(pattern)) for pattern in COUNT_FEATURE_PATTERNS],
            *[
                segment.rlike(pattern).cast("int")
                for segment, patterns in pattern_groups
                for pattern in patterns
            ],
        ]
        return record(
            start=match["start"],
            kind=match["kind"],
            end=match["end"],
            features=array(*features),
        )

    return transform(_find_matches(text, CANDIDATE_PATTERNS), featurize)


def luhn_sum(value: Column) -> Column:
    """Compute the Luhn checksum of the digits in ``value``. It is a multiple of 10 for a valid card number."""
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    weighted_digits = transform(digits, lambda digit, i: digit * (i % 2 + 1))
    return total(weighted_digits, lambda term: when(term > 9, term - 9).otherwise(term))


def _find_matches(text: Column, patterns: tuple[tuple[int, str], ...]) -> Column:
    """Return all matches with code point offsets, derived from the lengths of the matches and the gaps between them."""

    def make_result_builder(kind: int, pattern: str) -> Callable[[Column], Column]:
        gaps = split(text, pattern)
        return lambda values: record(
            kind=lit(kind), values=values, gaps=when(size(values) > 0, gaps)
        )

    def locate_matches(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )

        def build_match(offset: Column, i: Column) -> Column:
            start = offset + length(gaps[i])
            context = {
                "before": gaps[i].substr(-CONTEXT_BEFORE, CONTEXT_BEFORE),
                "after": gaps[i + 1].substr(1, CONTEXT_AFTER),
            }
            return record(
                kind=result["kind"],
                start=start,
                end=start + length(values[i]),
                value=values[i],
                **context,
            )

        return transform(
            exclusive_scan(segment_lengths, lambda acc, x: acc + x), build_match
        )

    results = [
        let(
            regexp_extract_all(text, lit(pattern), 0),
            make_result_builder(kind, pattern),
        )
        for kind, pattern in patterns
    ]
    non_empty_results = F.filter(
        array(*results), lambda result: result["gaps"].isNotNull()
    )
    return flatten(transform(non_empty_results, locate_matches))


def _is_valid(kind: Column, value: Column) -> Column:
    digit_count = regexp_count(value, lit("[0-9]"))
    octets = split(value, r"\.")
    return (
        when(
            kind == IP,
            forall(
                octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
            ),
        )
        .when(kind == CARD, digit_count.between(14, 19) & (luhn_sum(value) % 10 == 0))
        .when(kind == PHONE, digit_count.between(10, 15))
        .otherwise(True)
    )
