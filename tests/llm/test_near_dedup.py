"""Tests for weighted MinHash signatures, and for near-duplicate clustering against an all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.linking import BlockSize
from tallyhouse.llm.near_dedup import (
    EMPTY_SIGNATURE_VALUE,
    SimilarityConfig,
    _split_by_prefix_filter,
    dart_minhash_signatures,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    min_index_per_component,
    prose,
)
from tests.support import collect_sorted


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def alike(one, other):
    return 5 * (one & other).total() >= 4 * (one | other).total()


@pytest.mark.parametrize(
    "size, scale", [(1, 0.3), (3, 40.0), (200, 1.0), (30_000, 2.5)]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size, scale):
    elements, (left_weights, right_weights) = (
        np.arange(size, dtype=np.uint64),
        np.random.default_rng(size).random((2, size)) * scale,
    )
    empty_set = (elements[:0], left_weights[:0])
    signatures = dart_minhash_signatures(
        [(elements, left_weights), empty_set, (elements, right_weights)], 4096
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (signatures[1] == EMPTY_SIGNATURE_VALUE).all() and (
        signatures[0] != EMPTY_SIGNATURE_VALUE
    ).all()
    assert (
        dart_minhash_signatures([(elements, right_weights)], 4096)[0] == signatures[2]
    ).all()


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(rows=7)], ids=["whole", "split groups"]
)
def test_clusters_match_all_pairs_comparison(spark, block):
    rng, texts = random.Random(3), []
    for seed, num_copies in enumerate([70, 12, 5, 2, 2, 1, 1, 1]):
        variants = [prose(seed, 60 + 30 * seed).split()]
        for _ in range(num_copies):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(999)}"
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{prose(99, 30)} {prose(seed, 9)}" for seed in range(100, 130)] + [
        "Ka lo",
        "ka, LO!",
        "ka lo mi",
    ]
    # The last two texts have eight and ten shingles, so their similarity is exactly at the threshold.
    texts += [
        "ta " * 40,
        "ta " * 44,
        "ta " * 90,
        " ".join("abcdefghijkl"),
        " ".join("abcdefghijklmn"),
    ]
    rng.shuffle(texts)

    expected = min_index_per_component(list(map(shingles, texts)), alike)
    result_df = near_duplicate_classes(documents(spark, texts), block=block)
    assert collect_by_doc_id(result_df, "class_id", "class_size") == [
        (class_id, expected.count(class_id)) for class_id in expected
    ]


def test_rebands_buckets_skewed_by_shared_passage_without_losing_matches(
    spark, group_sizes
):
    texts = [f"{prose(0, 64)} {prose(seed, 45)}" for seed in range(1, 300)]
    texts += [f"{text} {prose(-i, 15)}" for i, text in enumerate(texts[::3])]
    expected = min_index_per_component(
        [set(shingles(text)) for text in texts],
        lambda a, b: 5 * len(a & b) >= 4 * len(a | b),
    )
    result_df = near_duplicate_classes(
        documents(spark, texts), block=BlockSize(rows=4, crowd=3)
    )
    assert (
        collect_by_doc_id(result_df, "class_id") == expected
        and len(set(expected)) == 299
    )
    assert len(group_sizes) > 2 and group_sizes[1] < group_sizes[0] / 2


def test_splits_group_just_below_similarity_threshold_without_losing_matches(
    spark, group_sizes
):
    texts = [f"{prose(0, 124)} {prose(seed, 18 + seed % 5)}" for seed in range(1, 150)]
    texts += [f"{text} {prose(-i, 9)}" for i, text in enumerate(texts[::5], 1)]
    # This text shares only the template with those that add 18 words, and their similarity is exactly at the threshold.
    texts.append(f"{prose(0, 124)} {prose(999, 12)}")
    expected = min_index_per_component(
        [set(shingles(text)) for text in texts],
        lambda a, b: 5 * len(a & b) >= 4 * len(a | b),
    )
    result_df = near_duplicate_classes(
        documents(spark, texts), block=BlockSize(rows=20, crowd=4)
    )
    assert (
        collect_by_doc_id(result_df, "class_id") == expected
        and expected.count(expected[-1]) >= 30
    )
    assert group_sizes[-2] == len(texts) and group_sizes[-1] < len(texts) / 4


@pytest.mark.parametrize("percent", [50, 80])
def test_prefix_filter_puts_every_similar_pair_in_a_shared_group(spark, percent):
    rng = random.Random(percent)
    parts = [prose(seed, 3 + 4 * seed) for seed in range(8)]
    texts = [
        " ".join(sorted(rng.choices(parts, k=rng.randint(1, 9)))) for _ in range(200)
    ]
    rows = [(0, node, len(text), {"text": text}) for node, text in enumerate(texts)]
    candidates_df = spark.createDataFrame(
        rows, "group long, node long, size int, payload struct<text: string>"
    ).coalesce(1)
    groups_by_node = defaultdict(set)
    shingle_counts = list(map(shingles, texts))
    for row in _split_by_prefix_filter(
        candidates_df, SimilarityConfig(threshold=percent / 100)
    ).collect():
        groups_by_node[row.node].add(row.group)
    pairs = combinations(enumerate(shingle_counts), 2)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * (a & b).total() >= percent * (a | b).total()
    ]
    assert len(similar_pairs) > 20 and all(
        groups_by_node[i] & groups_by_node[j] for i, j in similar_pairs
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    long_text = prose(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, long_text),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, "b"),
        (None, "B"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_literal_table(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted(deduplicated_df) == [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, long_text),
        (None, "B"),
    ]
