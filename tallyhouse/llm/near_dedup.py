"""Near-duplicate document detection with weighted MinHash (Christiani, "DartMinHash", 2020).

Documents are weighted sets of word shingles, compared by weighted Jaccard similarity (the sum of minimum weights over
the sum of maximum weights). Each shingle's hash seeds random points ("darts") in a weight-by-rank plane. Darts below
the shingle's weight are assigned to a signature coordinate, and each coordinate keeps its minimum rank. The
probability that two signatures match at a coordinate is then exactly the similarity of their documents.

Documents that share an LSH band and have similar sketches form candidate clusters, and texts are compared only within
a cluster. Oversized buckets, caused by dissimilar documents sharing a passage, are rebanded with different bands.
Oversized clusters, caused by templated documents just below the threshold, are split losslessly by prefix filtering.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import exp, factorial, inf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.arrays import index_range
from tallyhouse.llm.blocks import (
    TokenizedBlock,
    combine,
    expand_counts,
    to_list_array,
    mix_hash,
    make_block_udf,
    iter_text_blocks,
)
from tallyhouse.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup_columns,
)
from tallyhouse.llm.linking import (
    BlockSize,
    Matcher,
    PairPredicate,
    cluster_similar_nodes,
    variety,
)
from tallyhouse.operators.dedup import first_per_key

# CDF of the number of darts in a unit-area cell (Poisson with mean 1), scaled to 32 bits.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]) * 2**32
).astype(np.uint64)

# A dart's rank (arrival time) is its strip index followed by this many random bits.
TIME_BITS = 40
EMPTY_SIGNATURE_VALUE = np.iinfo(np.uint64).max

# Relative tolerance on similarity bounds, so that rounding can't exclude a pair exactly at the threshold.
ROUNDING_SLACK = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    Shingles are ``shingle_words`` consecutive lowercased words, or all words of a shorter text. ``weigh`` maps shingle
    counts to positive weights. A pair exactly at the default ``threshold`` shares a band with probability 0.99994 and
    still shares a bucket after rebanding with probability 0.999. Both are higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    weigh: Callable[[np.ndarray], np.ndarray] = np.asarray

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum fraction of matching coordinates, set 4.5 standard deviations below the threshold."""
        return self.threshold - 4.5 * sqrt(
            self.threshold * (1 - self.threshold) / self.coordinates
        )


def near_duplicate_classes(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id`` and ``class_size``: the minimum id and size of each connected component of near-duplicates.

    Every match is verified on the full texts, and the threshold is inclusive. Texts with no words match only if they
    are equal, with null treated as empty. Rows with the same id and text count as one document. See the package
    docstring for null ids and column name collisions.
    """
    clusters = _cluster_documents(
        docs, resemblance, block, id_column, text_column
    ).withColumn("class_id", col("first.id"))
    return with_lookup_columns(
        docs, document_key(id_column, text_column), clusters, ["class_id", "class_size"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unmodified row with the minimum id from each cluster found by ``near_duplicate_classes``."""
    key_column = unique_column_name(docs, "doc")
    duplicates = _cluster_documents(
        docs, resemblance, block, id_column, text_column
    ).filter("doc != first")
    keyed_docs = docs.withColumn(key_column, document_key(id_column, text_column))
    return (
        keyed_docs.join(
            duplicates.select(col("doc").alias(key_column)), key_column, "anti"
        )
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def weighted_shingles(
    texts: list[str], resemblance: SimilarityConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct shingle hashes and their weights for each text."""
    tokens = TokenizedBlock(texts)
    width = resemblance.shingle_words
    hashes = tokens.hashes()
    remaining = tokens.counts[tokens.owners] - tokens.positions
    shingles = hashes
    for offset in range(1, width):
        shingles = combine(shingles, np.roll(hashes, -offset) * (remaining > offset))
    starts = np.cumsum(tokens.counts) - tokens.counts
    ends = starts + np.where(
        tokens.counts >= width, tokens.counts - width + 1, tokens.counts > 0
    )
    shingle_counts = (
        np.unique(shingles[start:end], return_counts=True)
        for start, end in zip(starts, ends)
    )
    return [
        (elements, resemblance.weigh(counts)) for elements, counts in shingle_counts
    ]


def dart_minhash_signatures(
    weighted_sets: list[tuple[np.ndarray, np.ndarray]], num_hashes: int
) -> np.ndarray:
    """Return each weighted set's minimum dart rank per coordinate, or ``EMPTY_SIGNATURE_VALUE`` for an empty set.

    Each plane is divided into cells of one weight unit by one rank strip. A set starts with the number of strips
    expected to fill its signature and adds more until it is full, so cost scales with set size rather than with set
    size times ``num_hashes``.
    """
    elements, weights = (np.concatenate(arrays) for arrays in zip(*weighted_sets))
    set_ids = np.repeat(
        np.arange(len(weighted_sets)),
        [len(set_elements) for set_elements, _ in weighted_sets],
    )
    total_weights = np.bincount(set_ids, weights, len(weighted_sets))
    element_idx, weight_offsets = expand_counts(np.ceil(weights).astype(np.intp))
    unit_hashes = combine(elements[element_idx], weight_offsets)
    residual_weights = weights[element_idx] - weight_offsets
    set_ids = set_ids[element_idx]

    signatures = np.full((len(weighted_sets), num_hashes), EMPTY_SIGNATURE_VALUE)
    strip_offsets = np.zeros(len(weighted_sets), np.intp)
    target_darts = num_hashes * (log(num_hashes) + 1)
    while len(unit_hashes):
        strip_counts = np.ceil(
            target_darts / np.where(total_weights > 0, total_weights, 1)
        ).astype(np.intp)
        unit_idx, strip_idx = expand_counts(strip_counts[set_ids])
        strip_idx += strip_offsets[set_ids][unit_idx]
        cell_hashes = combine(unit_hashes[unit_idx], strip_idx)
        cell_idx, dart_idx = expand_counts(
            np.searchsorted(POISSON_CDF_THRESHOLDS, cell_hashes >> 32, side="right")
        )
        dart_hashes = combine(cell_hashes[cell_idx], dart_idx)
        unit_idx = unit_idx[cell_idx]

        # A dart hash's high bits give its rank and its low bits its coordinate. Rehashing gives its weight position.
        ranks = strip_idx[cell_idx].astype(np.uint64) << TIME_BITS | dart_hashes >> (
            64 - TIME_BITS
        )
        signature_idx = set_ids[unit_idx] * num_hashes + (
            (dart_hashes & 0xFFFFFF).astype(np.intp) * num_hashes >> 24
        )
        fractional_idx = np.flatnonzero((residual_weights < 1)[unit_idx])
        ranks[
            fractional_idx[
                mix_hash(dart_hashes[fractional_idx]) / 2**64
                > residual_weights[unit_idx[fractional_idx]]
            ]
        ] = EMPTY_SIGNATURE_VALUE
        np.minimum.at(signatures.reshape(-1), signature_idx, ranks)

        unfilled = (signatures == EMPTY_SIGNATURE_VALUE).any(axis=1)[set_ids]
        unit_hashes = unit_hashes[unfilled]
        residual_weights = residual_weights[unfilled]
        set_ids = set_ids[unfilled]
        strip_offsets = strip_offsets + strip_counts
        target_darts = 3 * num_hashes
    return signatures


def _cluster_documents(
    docs: DataFrame,
    resemblance: SimilarityConfig,
    block: BlockSize,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per ``doc``, with its cluster's minimum document key (``first``) and ``class_size``."""
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    digests = {
        "high": col("doc.version"),
        "low": xxhash64(lit(1), "text"),
        "size": octet_length("text"),
    }
    signatures = stored(
        with_struct_fields(texts, _lsh_signature(resemblance))
        .withColumns(digests)
        .drop("text"),
        "signatures",
    )

    # Collapse exact duplicates into one node before LSH bucketing.
    nodes = first_per_key(signatures, ["high", "low"], ["doc"]).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = stored(nodes, "texts")
    buckets = nodes.select(
        "node",
        lit(resemblance.coordinates).alias("size"),
        explode("bands").alias("group"),
    )
    sketches = nodes.select("node", col("sketch").alias("payload"))
    splitter = partial(_reband_oversized_buckets, resemblance=resemblance)
    candidate_clusters = cluster_similar_nodes(
        buckets, sketches, _make_sketch_matcher(resemblance), block, splitter
    ).toDF("node", "group")

    candidates = stored(
        nodes.select("node", "doc", "size", "sketch").join(candidate_clusters, "node"),
        "families",
    )
    text_payloads = texts.join(candidates, "doc").dropDuplicates(["doc"])
    text_payloads = text_payloads.select(
        "node", struct("sketch", "text").alias("payload")
    )
    memberships = candidates.select("group", "node", "size")
    splitter = partial(_split_by_prefix_filter, resemblance=resemblance)
    verified_clusters = cluster_similar_nodes(
        memberships, text_payloads, _make_text_matcher(resemblance), block, splitter
    )

    roots = nodes.join(verified_clusters, "node", "left").select(
        "high", "low", coalesce("root", "node").alias("root")
    )
    members = stored(
        signatures.select("doc", "high", "low").distinct().join(roots, ["high", "low"]),
        "classes",
    )
    cluster_stats = members.groupBy("root").agg(
        F.min("doc").alias("first"), count("*").alias("class_size")
    )
    return members.join(stored(cluster_stats, "class-sizes"), "root").select(
        "doc", "first", "class_size"
    )


def _lsh_signature(resemblance: SimilarityConfig) -> Column:
    """Compute the LSH band keys (``bands``) and a one-byte-per-coordinate ``sketch`` of the ``text`` column."""

    def compute_signatures(texts: list[str]) -> dict:
        signatures = dart_minhash_signatures(
            weighted_shingles(texts, resemblance), resemblance.coordinates
        )
        has_words = signatures[:, 0] != EMPTY_SIGNATURE_VALUE
        hashes = combine(signatures, np.arange(resemblance.coordinates))
        band_keys = hashes[has_words].reshape(-1, resemblance.band_rows).sum(axis=1)
        return {
            "bands": to_list_array(
                band_keys.view(np.int64), has_words * resemblance.bands
            ),
            "sketch": list(map(bytes, hashes.astype(np.uint8))),
        }

    return make_block_udf(compute_signatures, "bands array<long>, sketch binary")(
        col("text")
    )


def _reband_oversized_buckets(
    crowds: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Split oversized buckets by assigning coordinates to new bands round-robin, spreading those that vary evenly."""
    sketch_bytes = transform(
        index_range(length("payload")), lambda i: substr("payload", i + 1, lit(1))
    )
    sorted_coordinates = sort_array(collect_list(struct("variety", "at")))["at"].alias(
        "deck"
    )
    coordinate_orders = stored(
        variety(crowds, sketch_bytes).groupBy("group").agg(sorted_coordinates), "decks"
    )
    bands = crowds.join(coordinate_orders, "group").withColumn(
        "band", explode(index_range(lit(resemblance.bands)))
    )
    band_coordinates = [
        col("deck")[col("band") + row * resemblance.bands]
        for row in range(resemblance.band_rows)
    ]
    bucket_key = xxhash64(
        "group", "band", *[substr("payload", i + 1, lit(1)) for i in band_coordinates]
    )
    return bands.select(
        col("group").alias("crowd"), bucket_key.alias("group"), "node", "size"
    )


def _split_by_prefix_filter(
    crowds: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Split oversized clusters losslessly with prefix and positional filtering (Xiao et al., "PPJoin", 2008).

    The overlap of two documents is bounded by each one's suffix weight (``rest``), starting at their rarest shared
    passage. This gives an upper bound (``reach``) on the total weight of a match. A document stays in a passage's
    group only if its total weight and bound are each compatible with some document in that group.
    """
    threshold = resemblance.threshold * (1 - ROUNDING_SLACK)
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("crowd", "node").orderBy(desc("holders"), "group")
    )
    prefixes = (
        _find_shared_passages(crowds, resemblance)
        .withColumn("rest", suffix_weight)
        .filter(f"rest >= {threshold!r}D * total")
    )
    max_match_weight = try_divide("rest", lit(threshold / (1 + threshold))) - col(
        "total"
    )
    prefixes = stored(
        prefixes.withColumn("reach", coalesce(max_match_weight, lit(inf))),
        "rare-passages",
    )
    bounds = prefixes.groupBy("group").agg(
        F.min("total").alias("lightest"), F.max("reach").alias("farthest")
    )
    candidates = prefixes.join(stored(bounds, "limits"), "group").filter(
        "lightest <= reach AND total <= farthest"
    )
    return candidates.select("crowd", "group", "node", "size")


def _find_shared_passages(
    crowds: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each document's ``weight`` in each shared passage.

    A passage is a ``group`` of shingles that occur in the same two or more documents, counted in ``holders``.
    """

    def compute_shingles(texts: list[str]) -> dict:
        elements, weights = zip(*weighted_shingles(texts, resemblance))
        columns = [
            np.concatenate(elements).view(np.int64),
            np.concatenate(weights).astype(float),
        ]
        shingles = to_list_array(
            pa.StructArray.from_arrays(columns, ["shingle", "weight"]),
            list(map(len, weights)),
        )
        return {
            "shingles": shingles,
            "total": [float(doc_weights.sum()) for doc_weights in weights],
        }

    shingle_udf = make_block_udf(
        compute_shingles,
        "shingles array<struct<shingle: long, weight: double>>, total double",
    )
    members = with_struct_fields(
        crowds.withColumnRenamed("group", "crowd"), shingle_udf(col("payload.text"))
    )
    postings = stored(
        members.select("crowd", "node", "size", "total", inline("shingles")), "shingles"
    )
    passage_key = xxhash64("crowd", count("*"), bit_xor(xxhash64("node"))).alias(
        "group"
    )
    passages = (
        postings.groupBy("crowd", "shingle")
        .agg(count("*").alias("holders"), passage_key)
        .filter("holders > 1")
    )
    shared_postings = postings.join(stored(passages, "passages"), ["crowd", "shingle"])
    return shared_postings.groupBy(
        "crowd", "node", "size", "total", "holders", "group"
    ).agg(F.sum("weight").alias("weight"))


def _make_sketch_matcher(resemblance: SimilarityConfig) -> Matcher:
    def build_predicate(payloads: pa.Array) -> PairPredicate:
        sketches = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8).reshape(
            len(payloads), -1
        )
        min_matches = resemblance.least_agreement * resemblance.coordinates
        return (
            lambda left, right: (sketches[left] == sketches[right]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    return build_predicate


def _make_text_matcher(resemblance: SimilarityConfig) -> Matcher:
    def build_predicate(payloads: pa.Array) -> PairPredicate:
        sketches_match = _make_sketch_matcher(resemblance)(payloads.field("sketch"))
        shingle_sets = [
            shingle_set
            for texts in iter_text_blocks(payloads.field("text"))
            for shingle_set in weighted_shingles(texts, resemblance)
        ]
        total_weights = [float(weights.sum()) for _, weights in shingle_sets]

        def weighted_jaccard(left: int, right: int) -> float:
            (left_elements, left_weights), (right_elements, right_weights) = (
                shingle_sets[left],
                shingle_sets[right],
            )
            idx = left_elements.searchsorted(right_elements, side="right") - 1
            intersection = float(
                np.minimum(left_weights[idx], right_weights)
                @ (left_elements[idx] == right_elements)
            )
            return intersection / (
                total_weights[left] + total_weights[right] - intersection
            )

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketches_match(left, right)
            is_match[is_match] = [
                weighted_jaccard(*pair) >= resemblance.threshold
                for pair in zip(left[is_match], right[is_match])
            ]
            return is_match

        return are_similar

    return build_predicate
