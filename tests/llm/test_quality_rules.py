"""Tests for line-level quality rules, and for base counts against a reference implementation."""

import random
import re
from collections import Counter

from tallyhouse.llm.quality_rules import clean_lines
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * num_repeated_words > 20 * len(words)


def test_base_counts_match_reference(spark):
    rng = random.Random(7)
    parts = ["a ", "b ", "😀 ", "a\n", "#|\t", "\r\n", "\x0b", "  "]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 8)], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        "a\n" * 40_000,
        f"a b c d e {prose(2, 40)} a b c d e",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_doc_id(clean_lines(documents(spark, texts)), *columns) == [
        reference_counts(text or "") for text in texts
    ]


def test_removes_failing_lines_and_rejects_documents_losing_over_half_their_text(spark):
    valid_line = prose(1, 60)
    navigation_line = "Home | News | Shop | About us."
    texts = [
        f"{navigation_line}\n{valid_line}\n\nAll Rights Reserved.\nno sentence ends here\nBUY!! NOW!! $$$.",
        f"{valid_line}\n{'x' * len(valid_line)}",
        f"{valid_line}\n{'x' * len(valid_line)}x",
        f"{valid_line} It is licensed under a tree. {prose(2, 60)} and goes on",
        None,
    ]
    columns = (
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert collect_by_doc_id(clean_lines(documents(spark, texts)), *columns) == [
        (f"{valid_line}\n", 1, 1, 2, True),
        (valid_line, 0, 0, 1, True),
        (valid_line, 0, 0, 1, False),
        (texts[3], 0, 0, 0, True),
        ("", 0, 0, 0, False),
    ]
