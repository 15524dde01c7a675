"""Toxic span detection and document scoring with a linear-chain conditional random field (Lafferty et al., 2001).

Each word is tagged clean or toxic. A tag sequence's score is the sum of its toxic words' feature weights, plus a
transition weight for each pair of adjacent toxic words; with two tags, this is as expressive as a transition matrix.
Forward-backward computes per-word marginals. Runs of likely toxic words form the spans, and the aggregated
marginals are calibrated into a document score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.blocks import (
    TokenizedBlock,
    combine,
    expand_counts,
    to_list_array,
    make_block_udf,
    iter_text_blocks,
)
from tallyhouse.llm.frames import (
    text_or_empty,
    with_computed_column,
    with_struct_fields,
)
from tallyhouse.llm.training import (
    Sample,
    SampleLimits,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)

FEATURE_BITS = 22
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
SUFFIX_LENGTH = 4

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a feature to count as a toxicity cue.
CUE_ENRICHMENT, CUE_EVIDENCE = 12.0, 13.0
# A word's context is the two words at this offset on either side, far enough to fall outside most fixed phrases.
CONTEXT_RADIUS = 3


def extract_word_features(words: TokenizedBlock) -> np.ndarray:
    """Return hashed word, suffix and prefix features, with one row per feature type and one column per word."""
    hashes = [
        words.hashes(),
        words.hashes(starts=np.maximum(words.starts, words.ends - SUFFIX_LENGTH)),
    ]
    hashes += [
        words.hashes(ends=np.minimum(words.starts + length, words.ends))
        for length in PREFIX_LENGTHS
    ]
    buckets = [
        (row * np.uint64(2 * feature_type + 1)) >> (64 - FEATURE_BITS)
        for feature_type, row in enumerate(hashes)
    ]
    return np.array(buckets, np.int32)


def forward_backward(
    scores: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability that each word is toxic, and that both it and the previous word are toxic.

    ``scores`` are the unary log-odds of each word. ``transition_weights`` link each word to the previous one and
    are 0 at the start of each text, so multiple texts can be batched in one sequence.
    """
    unary = np.exp(np.clip(scores, -40, 40))
    pairwise = np.exp(transition_weights)
    forward = _solve_odds_recurrence(unary * pairwise, unary, np.ones_like(unary))
    backward = _solve_odds_recurrence(
        (unary * np.roll(pairwise, -1))[::-1], unary[::-1], np.ones_like(unary)
    )[::-1]
    odds = forward * backward / unary
    prev_forward = np.append(0, forward)[:-1]
    both_toxic = pairwise * prev_forward * backward
    return odds / (1 + odds), both_toxic / (1 + prev_forward + backward + both_toxic)


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` from ``x[-1] = 0`` with a pairwise prefix scan."""
    odds = b.copy()
    if len(odds) > 1:
        left = slice(0, len(odds) - 1, 2)
        right = slice(1, None, 2)
        rest = slice(2, None, 2)
        scale = 1 / (c[right] * b[left] + 1)
        composed = (
            a[right] * a[left] + b[right] * c[left],
            a[right] * b[left] + b[right],
            c[right] * a[left] + c[left],
        )
        odds[right] = _solve_odds_recurrence(
            *[coefficient * scale for coefficient in composed]
        )
        odds[rest] = (a[rest] * odds[1:-1:2] + b[rest]) / (c[rest] * odds[1:-1:2] + 1)
    return odds


@dataclass
class WordSequence:
    """The words in a block of texts, with each word's features, text index and whether it has a preceding word."""

    features: np.ndarray
    owners: np.ndarray
    follows: np.ndarray
    texts: int

    @classmethod
    def of(cls, words: TokenizedBlock) -> WordSequence:
        return cls(
            extract_word_features(words),
            words.owners.astype(np.int32),
            words.positions > 0,
            len(words.counts),
        )


@dataclass
class PackedWordSequence:
    """A dictionary-encoded word sequence for training, using a few bytes per word.

    ``columns`` maps identical words to the same column of ``features``, whose values are indices into ``used``.
    """

    used: np.ndarray
    features: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedBlock) -> PackedWordSequence:
        features = extract_word_features(words)
        keys = reduce(combine, features, words.hashes())
        _, first_indices, column_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        used_features, feature_indices = np.unique(
            features[:, first_indices], return_inverse=True
        )
        return cls(
            used_features,
            _downcast_indices(feature_indices),
            _downcast_indices(column_indices),
            words.counts,
        )

    def unpacked(self) -> WordSequence:
        """Decode to a sequence indexed over the ``used`` features, so no other weights or counts are accessed."""
        text_indices, positions = expand_counts(self.counts)
        return WordSequence(
            self.features.take(self.columns, axis=1),
            text_indices,
            positions > 0,
            len(self.counts),
        )


@dataclass
class CrfTagger:
    """CRF parameters, with the number of weights bounded by ``FEATURE_BITS``."""

    weights: np.ndarray
    bias: float = -6.0
    coupling: float = 0.0

    def marginals(self, sequence: WordSequence) -> tuple[np.ndarray, np.ndarray]:
        scores = sum(
            map(self.weights.take, sequence.features),
            np.full(len(sequence.owners), self.bias),
        )
        return forward_backward(scores, sequence.follows * self.coupling)

    def over(self, feature_indices: np.ndarray) -> CrfTagger:
        return replace(self, weights=self.weights[feature_indices])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression coefficients that calibrate its marginals into a document score.

    The tagger stores weights only for the hash ``buckets`` seen in training. All other buckets have zero weight.
    """

    tagger: CrfTagger
    calibration: np.ndarray
    buckets: np.ndarray

    def full_tagger(self) -> CrfTagger:
        """Return a tagger expanded to all hash buckets, for inference on unseen texts."""
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[self.buckets] = self.tagger.weights
        return replace(self.tagger, weights=weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 150,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on a sample, capped by ``limits``, of documents with a ``label`` of 0 or 1 in ``labels``.

    If ``labels`` has a ``spans`` column (arrays of ``(start, end)`` code point offsets), words starting inside a span
    are labelled toxic. Otherwise token labels are inferred: a word in a toxic document is toxic if it has a feature
    that is very rare in clean documents. Null labels are ignored. With no toxic labels, every text scores near 0.
    """
    has_spans = "spans" in labels.columns
    labels = labels.select(id_column, "label", *["spans"] * has_spans)
    model = _fit_model(
        sample_labelled_documents(docs, labels, limits, id_column, text_column),
        has_spans,
        steps,
    )
    # The Arrow and system (used by NumPy) allocators would otherwise retain freed training memory for the whole session.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return model


def tag_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (end-exclusive ``(start, end)`` code point offsets) columns.

    Null, empty or wordless text gets no spans and the baseline score. Each text is scored independently, with no
    shuffle. See the package docstring for handling of duplicate rows and column name collisions.
    """
    return with_struct_fields(
        docs, _predict_toxicity(text_or_empty(text_column), model)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Filter to rows with a toxicity score below ``threshold``, leaving their columns unchanged."""
    tagged_df, prediction_column = with_computed_column(
        docs, _predict_toxicity(text_or_empty(text_column), model)
    )
    return tagged_df.filter(col(prediction_column)["toxicity"] < threshold).drop(
        prediction_column
    )


def _predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    tagger = None

    def predict_block(texts: list[str]) -> dict:
        nonlocal tagger
        tagger = tagger or model.full_tagger()
        words = TokenizedBlock(texts)
        sequence = WordSequence.of(words)
        marginals, _ = tagger.marginals(sequence)
        is_toxic = marginals >= 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & sequence.follows
        is_start, is_end = is_toxic & ~continues_span, is_toxic & ~np.roll(
            continues_span, -1
        )
        offsets = words.text_starts[words.owners[is_start]]
        spans = pa.StructArray.from_arrays(
            [words.starts[is_start] - offsets, words.ends[is_end] - offsets],
            ["start", "end"],
        )
        return {
            "toxicity": sigmoid(
                _aggregate_marginals(sequence, marginals) @ model.calibration[:-1]
                + model.calibration[-1]
            ),
            "toxic_spans": to_list_array(
                spans, np.bincount(words.owners[is_start], minlength=len(texts))
            ),
        }

    return make_block_udf(
        predict_block,
        "toxicity double, toxic_spans array<struct<start: long, end: long>>",
    )(text)


def _aggregate_marginals(sequence: WordSequence, marginals: np.ndarray) -> np.ndarray:
    """Return each text's expected toxic word count and rate per 100 words (both log1p-scaled), and maximum marginal."""
    expected_counts = np.bincount(sequence.owners, marginals, sequence.texts)
    density = (
        100
        * expected_counts
        / np.maximum(np.bincount(sequence.owners, minlength=sequence.texts), 1)
    )
    max_marginals = np.zeros(sequence.texts)
    np.maximum.at(max_marginals, sequence.owners, marginals)
    return np.column_stack(
        [np.log1p(expected_counts), np.log1p(density), max_marginals]
    )


def _fit_model(sample: Sample, has_spans: bool, steps: int) -> ToxicityModel:
    buckets, blocks = _packed(sample)
    tags = (
        _tags_from_spans(sample)
        if has_spans
        else _tags_from_cues(sample, blocks, len(buckets))
    )
    tagger = _fit_tagger(blocks, tags, len(buckets), steps)
    doc_features = []
    for block in blocks:
        sequence = block.unpacked()
        doc_features.append(
            _aggregate_marginals(
                sequence, tagger.over(block.used).marginals(sequence)[0]
            )
        )
    # Add an empty text as a negative example, so a text with no evidence is never classified as toxic.
    calibration = fit_logistic(
        np.vstack([np.zeros(3), *doc_features]),
        np.append(0, sample.labels),
        penalty=0.3,
    )
    calibration[-1] += sample.prior_shift
    return ToxicityModel(tagger, calibration, buckets)


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _packed(sample: Sample) -> tuple[np.ndarray, list[PackedWordSequence]]:
    """Return the sample's hash buckets and packed blocks, with each block's ``used`` remapped to index those buckets."""
    blocks = [
        PackedWordSequence.of(TokenizedBlock(texts))
        for texts in iter_text_blocks(sample.rows["text"])
    ]
    is_used = np.zeros(2**FEATURE_BITS, bool)
    for block in blocks:
        is_used[block.used] = True
    buckets = np.flatnonzero(is_used).astype(np.int32)
    for block in blocks:
        block.used[:] = buckets.searchsorted(block.used)
    return buckets, blocks


def _tags_from_spans(sample: Sample) -> list[np.ndarray]:
    tags = []
    spans = iter(sample.rows["spans"].to_pylist())
    for texts in iter_text_blocks(sample.rows["text"]):
        words = TokenizedBlock(texts)
        in_span = np.zeros(len(words.codes), bool)
        for text, offset in zip(texts, words.text_starts):
            for span in next(spans) or []:
                in_span[offset : offset + len(text)][span["start"] : span["end"]] = True
        tags.append(in_span[words.starts])
    return tags


def _tags_from_cues(
    sample: Sample, blocks: list[PackedWordSequence], n_features: int
) -> list[np.ndarray]:
    """Infer word tags from cues in toxic documents, repeating on documents with no cue until no new cues are found."""
    if not blocks:
        return []
    toxic_masks = np.split(
        sample.labels == 1, np.cumsum([len(block.counts) for block in blocks])[:-1]
    )
    new_context_masks = _flag_new_contexts(sample, blocks, toxic_masks)

    def count_features(doc_masks: list[np.ndarray]) -> tuple[np.ndarray, float]:
        counts = np.zeros(n_features, np.int32)
        for block, is_new_context, doc_mask in zip(
            blocks, new_context_masks, doc_masks
        ):
            features = block.features.take(
                block.columns[is_new_context & doc_mask.repeat(block.counts)], axis=1
            )
            counts[block.used] += np.bincount(
                features.ravel(), minlength=len(block.used)
            )
        return counts, counts.sum() + 1.0

    (toxic_counts, toxic_total), (clean_counts, clean_total) = count_features(
        toxic_masks
    ), count_features([~mask for mask in toxic_masks])
    candidates = np.flatnonzero(toxic_counts > 1)
    candidates = candidates[
        toxic_counts[candidates] / toxic_total
        >= CUE_ENRICHMENT * clean_counts[candidates] / clean_total
    ]
    is_cue = np.zeros(n_features, bool)
    unmatched_masks = toxic_masks
    while True:
        toxic_counts, toxic_total = count_features(unmatched_masks)
        llr = _log_likelihood_ratio(
            toxic_counts[candidates],
            clean_counts[candidates],
            toxic_total / (toxic_total + clean_total),
        )
        new_cues = candidates[(llr >= CUE_EVIDENCE) & ~is_cue[candidates]]
        is_cue[new_cues] = True
        tags, unmatched_masks = [], []
        for block, is_toxic in zip(blocks, toxic_masks):
            sequence = block.unpacked()
            tags.append(
                is_toxic[sequence.owners]
                & is_cue[block.used][sequence.features].any(axis=0)
            )
            unmatched_masks.append(
                is_toxic & (np.bincount(sequence.owners, tags[-1], sequence.texts) == 0)
            )
        if not len(new_cues):
            return tags


def _flag_new_contexts(
    sample: Sample, blocks: list[PackedWordSequence], toxic_masks: list[np.ndarray]
) -> list[np.ndarray]:
    """Flag each word's first occurrence per context and label, so duplicating a toxic document doesn't make all its words cues."""
    ends = np.cumsum([len(block.columns) for block in blocks])
    contexts = np.empty(ends[-1], np.uint32)
    is_new_context = np.zeros(ends[-1], bool)
    for words, is_toxic, block_contexts in zip(
        map(TokenizedBlock, iter_text_blocks(sample.rows["text"])),
        toxic_masks,
        np.split(contexts, ends[:-1]),
    ):
        hashes = words.hashes()
        neighbor_hashes = combine(
            np.roll(hashes, CONTEXT_RADIUS), np.roll(hashes, -CONTEXT_RADIUS)
        )
        block_contexts[:] = (
            combine(neighbor_hashes, hashes).astype(np.uint32) + is_toxic[words.owners]
        )

    # Sorting needs several times the input's memory, so partition the contexts by low byte and sort each separately.
    low_bytes = contexts.astype(np.uint8)
    for byte in range(256):
        indices = np.flatnonzero(low_bytes == byte)
        is_new_context[indices[np.unique(contexts[indices], return_index=True)[1]]] = (
            True
        )
    return np.split(is_new_context, ends[:-1])


def _log_likelihood_ratio(
    successes: np.ndarray, failures: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided binomial log-likelihood ratio for a success rate above ``base_rate``."""
    observed_rate = np.clip(
        successes / np.maximum(successes + failures, 1), base_rate, 1 - 1e-12
    )
    return successes * np.log(observed_rate / base_rate) + failures * np.log(
        (1 - observed_rate) / (1 - base_rate)
    )


def _fit_tagger(
    blocks: list[PackedWordSequence],
    tags: list[np.ndarray],
    n_features: int,
    steps: int,
    learning_rate: float = 0.7,
) -> CrfTagger:
    """Maximize the conditional likelihood of the tags with AdaGrad, using one block of texts per step."""
    tagger = CrfTagger(np.zeros(n_features, np.float32))
    sum_squares = np.ones_like(tagger.weights)
    shared_sum_squares = np.ones(2)
    for block, is_toxic in islice(cycle(zip(blocks, tags)), steps):
        used_features, sequence = block.used, block.unpacked()
        marginals, pair_marginals = tagger.over(used_features).marginals(sequence)
        residuals = is_toxic - marginals
        grads = sum(
            np.bincount(features, residuals, len(used_features))
            for features in sequence.features
        )
        sum_squares[used_features] = block_sum_squares = (
            sum_squares[used_features] + grads**2
        )
        tagger.weights[used_features] += (
            learning_rate * grads / np.sqrt(block_sum_squares)
        )

        shared_grads = np.array(
            [
                residuals.sum(),
                ((is_toxic & np.roll(is_toxic, 1)) - pair_marginals)[
                    sequence.follows
                ].sum(),
            ]
        )
        shared_sum_squares += shared_grads**2
        tagger.bias, tagger.coupling = [
            tagger.bias,
            tagger.coupling,
        ] + learning_rate * shared_grads / np.sqrt(shared_sum_squares)
    return tagger
