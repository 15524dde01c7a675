"""Tests for the toxicity tagger and quality classifier: exact inference, sample limits and held-out accuracy."""

import pickle
import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm import queries
from tallyhouse.llm.quality_classifier import fit_quality, score_quality
from tallyhouse.llm.tables import read_table, read_training_labels
from tallyhouse.llm.toxicity import fit_toxicity, forward_backward, tag_toxicity
from tallyhouse.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

LABELS_SCHEMA = "doc_id long, label int"

# A made-up insult.
TOXIC_PHRASE = "grubbish snorkwit"


def make_toxic_text(seed):
    return f"{prose(seed, 15)} {TOXIC_PHRASE} {prose(-seed, 15)}"


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(length):
    scores, couplings = np.random.default_rng(length).normal(0, 3, (2, length))
    couplings[[0, length // 2]] = 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences * np.pad(tag_sequences, [(0, 0), (1, 0)])[:, :-1]
    weights = np.exp(tag_sequences @ scores + pairs @ couplings)
    assert np.allclose(
        forward_backward(scores, couplings),
        [weights @ tag_sequences, weights @ pairs] / weights.sum(),
    )


@pytest.mark.parametrize(
    "annotated", [False, True], ids=["document labels", "token labels"]
)
def test_tagger_finds_toxic_span_offsets(spark, annotated):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)
    ]
    spans = [
        (
            [{"start": start, "end": start + len(TOXIC_PHRASE)}]
            if (start := text.find(TOXIC_PHRASE)) >= 0
            else None
        )
        for text in texts
    ]
    rows = [
        (doc_id, int(bool(doc_spans)), doc_spans)
        for doc_id, doc_spans in enumerate(spans)
    ]
    labels_df = create_literal_table(
        spark, rows, f"{LABELS_SCHEMA}, spans array<struct<start: long, end: long>>"
    )
    model = fit_toxicity(
        documents(spark, texts), labels_df if annotated else labels_df.drop("spans")
    )

    long_text = prose(1, 30_000)
    eval_texts = [
        f"😀 Ka {TOXIC_PHRASE.upper()}, mi",
        "grubbish",
        "snorkwit lo",
        f"{long_text} {TOXIC_PHRASE}",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scores, predicted_spans = zip(
        *collect_by_doc_id(
            tag_toxicity(documents(spark, eval_texts).coalesce(1), model),
            "toxicity",
            "toxic_spans",
        )
    )
    assert predicted_spans[:4] == (
        [(5, 22)],
        [(0, 8)],
        [(0, 8)],
        [(len(long_text) + 1, len(long_text) + 18)],
    ) and not any(predicted_spans[4:])
    assert min(scores[:3]) > 0.5 and all(0 <= score < 0.3 for score in scores[4:])


def test_tagger_trains_on_million_words_with_bounded_memory_and_model_size(spark):
    texts = [
        f"{make_toxic_text(seed) if seed % 2 else prose(-seed)} {prose(1000 + seed, 1000)}"
        for seed in range(1000)
    ]
    docs_df = documents(spark, texts)
    labels_df = create_literal_table(
        spark, [(seed, seed % 2) for seed in range(1000)], LABELS_SCHEMA
    )
    tracemalloc.start()
    try:
        model = fit_toxicity(docs_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 2**20
    assert len(pickle.dumps(model)) < 2**20
    toxic_score, clean_score = collect_by_doc_id(
        tag_toxicity(documents(spark, [make_toxic_text(5000), prose(5001)]), model),
        "toxicity",
    )
    assert toxic_score > 0.5 and clean_score < 0.3


def test_quality_scores_generalize_to_unseen_words_and_are_independent_of_batching(
    spark,
):
    texts = [
        prose(seed).replace(" ", "### ") if seed % 3 == 0 else prose(seed)
        for seed in range(90)
    ]
    labels_df = create_literal_table(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(90)], LABELS_SCHEMA
    )
    model = fit_quality(documents(spark, texts), labels_df, steps=1_000)
    eval_texts = ["xylo### quux### wibble###", prose(1_000, 30_000), *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        score_quality(documents(spark, eval_texts), model), "quality"
    )
    assert (
        scores[0] < 0.3 and scores[1] > 0.7 and all(0 <= score <= 1 for score in scores)
    )
    reversed_df = score_quality(documents(spark, eval_texts[::-1]).coalesce(1), model)
    assert scores == pytest.approx(collect_by_doc_id(reversed_df, "quality")[::-1])


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = ["x" * random.Random(seed).randint(5, 30) for seed in range(300)] + [
        "x" * 999
    ]
    rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (3, 0),
    ]
    docs_df = documents(spark, texts)
    labels_df = create_literal_table(spark, rows, LABELS_SCHEMA)
    limits = SampleLimits(25, 400)
    sample, repartitioned_sample = (
        sample_labelled_documents(df, labels_df, limits, "doc_id", "text")
        for df in (docs_df, docs_df.repartition(7))
    )
    text_lengths = np.array([len(text) for text in sample.rows["text"].to_pylist()])
    assert sample.rows.equals(
        repartitioned_sample.rows
    ) and sample.prior_shift == pytest.approx(np.log(1 / 9), abs=0.5)
    assert (
        np.bincount(sample.labels).max() <= 25
        and 300 < np.bincount(sample.labels, text_lengths).max() <= 400
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, large_dir, query, label):
    scored_rows = (
        query(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    training_ids = {
        row.doc_id for row in read_training_labels(spark, large_dir, label).collect()
    }
    assert training_ids == {row.doc_id for row in scored_rows if not row.held_out}
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in scored_rows
                    if row.held_out and row[label] == value
                ]
            )
            > 0.93
        )
