"""Tests for benchmark overlap detection against a brute-force n-gram search."""

import random
import re

import pytest

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    _apply_bloom_filter,
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import get_executed_plan


def items(spark, rows):
    return create_literal_table(spark, rows, "item_id long, text string")


def words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlap(text, benchmark):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text))
        for item_id, item_text in benchmark
        if words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    "bound, join",
    [
        (2**20, "BroadcastHashJoin [hash"),
        (2**10, "BroadcastHashJoin [block"),
        (0, "SortMergeJoin [hash"),
    ],
)
def test_overlap_matches_reference_for_each_join_strategy(spark, bound, join):
    rng = random.Random(9)
    benchmark = [
        (seed, prose(seed, size))
        for seed, size in enumerate([30, 30, 14, 13, 12, 5, 2])
    ]
    benchmark += [(7, "ÉA"), (8, None), (9, "?!"), (10, prose(0, 20))]
    benchmark += [(2, "Twice listed"), (None, "no id"), benchmark[0]]
    parts = [text for _, text in benchmark if text] + [
        prose(0, 15).upper(),
        "éa",
        "Éa_",
        *map(prose, range(50, 60)),
    ]
    texts = [", ".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join([prose(1, 30)] * 400),
        "Éa" + " x" * 19,
        "Éa" + " x" * 20,
    ]
    rule = ContaminationRule(max_broadcast_bytes=bound)
    result_df = find_contamination(
        documents(spark, texts), items(spark, benchmark), rule
    )
    actual = collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == [
        reference_overlap(text, benchmark) for text in texts
    ] and join in get_executed_plan(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ngrams_df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS hash")
    filtered_df = _apply_bloom_filter(
        ngrams_df, spark.range(2_000).selectExpr("xxhash64(id) AS hash"), blocks=1_000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 2000)", "count_if(id >= 2000)"
    ).first()
    assert true_positives == 2_000 and false_positives < 1_000


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = documents(
        spark,
        [
            "-Red fox; RED fox, runs. A red\nfox",
            f"{prose(1, 99)} Red fox.",
            "Blue fox",
            None,
        ],
    )
    benchmark_df = items(spark, [(1, "red fox")])
    cleaned_df = remove_hit_spans(find_contamination(docs_df, benchmark_df))
    assert collect_by_doc_id(cleaned_df, "text") == [
        "-runs. A ",
        f"{prose(1, 99)} ",
        "Blue fox",
        None,
    ]
    assert collect_by_doc_id(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        1,
        2,
        3,
    ]
    assert drop_contaminated(docs_df, items(spark, [])).count() == 4
