"""A fastText-style quality classifier on word and subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into one embedding table, and a text is represented by their mean
embedding. A softmax layer predicts the label from that mean. Both are trained jointly by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import (
    TokenizedBlock,
    as_written,
    combine,
    make_block_udf,
    iter_text_blocks,
)
from tallyhouse.llm.frames import text_or_empty, with_struct_fields
from tallyhouse.llm.training import SampleLimits, sample_labelled_documents

BUCKET_BITS = 18
SHORTEST_GRAM, LONGEST_GRAM = 3, 5

# The 32-bit golden ratio constant, used for multiplicative hashing of character n-grams.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax layer's weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def extract_subword_features(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets, in text order, and the feature count per text for each feature type.

    Case and punctuation are preserved as quality signals. An n-gram may include the boundary at either end of its
    word. All bigrams of a repeated word share one bucket, so repetition is detected even for unseen words.
    """
    tokens = TokenizedBlock(texts, as_written)
    hashes = tokens.hashes()
    yield hashes >> (64 - BUCKET_BITS), tokens.counts

    prev_hashes = np.roll(hashes, 1)
    bigram_hashes = np.where(prev_hashes == hashes, 0, combine(prev_hashes, hashes))[
        tokens.positions > 0
    ]
    yield bigram_hashes >> (64 - BUCKET_BITS), np.maximum(tokens.counts - 1, 0)

    padded_codes = np.append(tokens.codes, np.zeros(LONGEST_GRAM, np.uint32))
    ngram_hashes = np.zeros_like(tokens.codes)
    within_word = np.ones(len(tokens.codes), bool)
    for length in range(1, LONGEST_GRAM + 1):
        last_codes = padded_codes[length - 1 :][: len(ngram_hashes)]
        ngram_hashes = (ngram_hashes + last_codes + 1) * NGRAM_HASH_MULTIPLIER
        if length >= SHORTEST_GRAM:
            starts = np.flatnonzero(within_word)
            yield ngram_hashes[starts] >> (32 - BUCKET_BITS), np.diff(
                np.searchsorted(starts, tokens.text_starts - 1)
            )
        if length > 1:
            within_word &= last_codes != 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(rows=2_000, characters=4_000_000),
    embedding_dim: int = 8,
    steps: int = 16_000,
    learning_rate: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on documents with a ``label`` of 0 or 1 in ``labels``, sampled up to ``sample_limits``.

    Runs ``steps`` SGD updates of one document each, with ``learning_rate`` decaying linearly to zero. Null labels are
    ignored. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels.select(id_column, "label"), sample_limits, id_column, text_column
    )
    feature_bags = [
        bag
        for texts in iter_text_blocks(sample.rows["text"])
        for bag in _iter_feature_bags(texts)
    ]
    targets = np.eye(2, dtype=np.float32)[sample.labels]

    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    for step, example_idx in enumerate(
        np.resize(rng.permutation(len(feature_bags)), steps if feature_bags else 0)
    ):
        buckets, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        scaled_error = (
            learning_rate
            * (1 - step / steps)
            * (targets[example_idx] - _softmax(mean @ output_weights + bias))
        )
        # Divide by the squared norm of the frequencies so the mean embedding moves equally for long and short texts.
        embeddings[buckets] = vectors + np.outer(
            frequencies / (frequencies @ frequencies or 1),
            output_weights @ scaled_error,
        )
        output_weights += np.outer(mean, scaled_error) / (1 + mean @ mean)
        bias += scaled_error
    return QualityModel(embeddings, output_weights, bias + [0, sample.prior_shift])


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality``, the probability of label 1. Null, empty or blank text is scored from the biases alone.

    Averaging and the output layer are both linear, so tasks receive precomputed logits per bucket instead of
    embeddings. No shuffle is needed. See the package docstring for duplicate rows and column name collisions.
    """
    bucket_logits = model.embeddings @ model.output
    bias = model.bias

    def score(texts: list[str]) -> dict:
        logit_sums = np.zeros((len(texts), 2))
        feature_counts = np.zeros(len(texts))
        for buckets, counts in extract_subword_features(texts):
            starts = (np.cumsum(counts) - counts)[counts > 0]
            logits = bucket_logits.take(buckets.astype(np.intp), axis=0)
            logit_sums[counts > 0] += np.add.reduceat(logits, starts, dtype=np.float64)
            feature_counts += counts
        return {
            "quality": _softmax(
                logit_sums / np.maximum(feature_counts, 1)[:, None] + bias
            )[:, 1]
        }

    return with_struct_fields(
        docs, make_block_udf(score, "quality double")(text_or_empty(text_column))
    )


def _iter_feature_bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature buckets and their relative frequencies for each text."""
    features = extract_subword_features(texts)
    buckets_by_type = [
        np.split(buckets.astype(np.int32), np.cumsum(counts)[:-1])
        for buckets, counts in features
    ]
    for text_buckets in zip(*buckets_by_type):
        buckets, counts = np.unique(np.concatenate(text_buckets), return_counts=True)
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
