"""Rule-based text cleaning with Spark SQL functions: drop failing lines, then flag documents that lost too much text.

All computation is per row, so there is no shuffle and no skew from large sources or duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import index_range, let, record, total
from tallyhouse.llm.frames import text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？]"""
STRAY_PUNCTUATION_PATTERN = r"[#*$%&<>!?]"
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·]\s"
REPEAT_WINDOW = 5
RULES = ("navigation", "boilerplate", "punctuation")

# Phrases typical of legal notices, consent banners and site templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class CleaningRules:
    """Settings for the line-level and document-level quality filters.

    A line is *navigation* if it has at least ``min_menu_separators`` separators and its entries average fewer than
    ``menu_entry_length`` characters. It is *boilerplate* if it contains a ``boilerplate`` phrase and has at most
    ``notice_length`` characters, so longer prose that mentions a phrase is kept. It fails on *punctuation* if it has
    no sentence terminator, or if its count of symbols, exclamation marks and question marks exceeds both three and
    ``max_stray_share`` of its length.
    """

    min_menu_separators: int = 2
    menu_entry_length: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_length: int = 300
    max_stray_share: float = 0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def clean_lines(
    docs: DataFrame, rules: CleaningRules = CleaningRules(), text_column: str = "text"
) -> DataFrame:
    """Add the cleaned text, pass/fail flags and quality metrics.

    - Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``clean_text``: the text with failing lines removed. Each is counted under the first rule it fails, in
      ``n_navigation_lines``, ``n_boilerplate_lines`` or ``n_punctuation_lines``. Blank lines are preserved.
    - ``lost_share``: the fraction of characters removed, excluding newlines.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null or empty text has all counts 0 and is not kept. Maximums are inclusive. See the package docstring for
    duplicate rows and column name collisions.
    """
    text = text_or_empty(text_column)

    def evaluate_document(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        n_repeat_words = parsed["repeated"]
        non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
        failed_lines = F.filter(lines, lambda line: line["broken"].isNotNull())
        removed_fraction = total(failed_lines["size"]) / greatest(
            total(lines["size"]), lit(1)
        )
        n_words = size(words).cast("long")
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        return record(
            n_words=n_words,
            word_chars=F.length(concat_ws("", words)).cast("long"),
            n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=let(
                non_blank_lines,
                lambda values: size(values) - size(array_distinct(values)),
            ).cast("long"),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            clean_text=array_join(
                F.filter(lines, lambda line: line["broken"].isNull())["line"], "\n"
            ),
            **{
                f"n_{rule}_lines": _count_occurrences(lines["broken"], rule)
                for rule in RULES
            },
            lost_share=removed_fraction,
            kept=~base_failed & (removed_fraction <= rules.max_lost_share),
        )

    def apply_line_rules(line: Column) -> Column:
        return let(F.length(line), lambda length: _evaluate_line(line, length, rules))

    def parse_document(words: Column) -> Column:
        return record(
            words=words,
            lines=transform(split(text, "\n"), apply_line_rules),
            repeated=_count_repeated_words(words),
        )

    return with_struct_fields(
        docs,
        let(
            let(regexp_extract_all(text, lit(WORD_PATTERN), 0), parse_document),
            evaluate_document,
        ),
    )


def _evaluate_line(line: Column, length: Column, rules: CleaningRules) -> Column:
    """Return a struct of the line, its length and the first rule it fails (null if it passes)."""
    separator_count = regexp_count(line, lit(MENU_SEPARATOR_PATTERN))
    is_menu = let(
        separator_count,
        lambda n: (n >= rules.min_menu_separators)
        & (length / (n + 1) < rules.menu_entry_length),
    )
    boilerplate_pattern = (
        "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate) or "(?!)"
    )
    has_excess_punctuation = regexp_count(
        line, lit(STRAY_PUNCTUATION_PATTERN)
    ) > greatest(lit(3), length * rules.max_stray_share)
    failed_rule = (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu, "navigation")
        .when(
            (length <= rules.notice_length) & line.rlike(f"(?i){boilerplate_pattern}"),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN) | has_excess_punctuation, "punctuation")
    )
    return record(line=line, size=length, broken=failed_rule)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The sort is skipped when all n-gram hashes are distinct."""
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)["window"]
            next_ngram = get(sorted_ngrams, i + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            transform(
                duplicate_starts,
                lambda start, i: least(
                    get(duplicate_starts, i + 1) - start, lit(REPEAT_WINDOW)
                ),
            )
        )

    n_distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    )
    ngrams = transform(
        starts,
        lambda start: record(window=concat_ws(" ", get_ngram(start)), start=start),
    )
    return when(
        n_distinct_hashes > size(words) - REPEAT_WINDOW, lit(0).cast("long")
    ).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
