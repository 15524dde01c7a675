"""Queries that run each corpus operator with its production parameters on a full table in a Parquet directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import dedupe_lines
from tallyhouse.llm.near_dedup import near_duplicate_classes
from tallyhouse.llm.pii import find_pii, fit_pii
from tallyhouse.llm.pii_candidates import PII_KINDS
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.quality_classifier import fit_quality, score_quality
from tallyhouse.llm.quality_rules import clean_lines
from tallyhouse.llm.tables import (
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from tallyhouse.llm.token_counts import count_tokens, load_word_pieces
from tallyhouse.llm.toxicity import fit_toxicity, tag_toxicity
from tallyhouse.llm.training import is_held_out
from tallyhouse.llm.web_archive import archive_pages, read_archived_pages
from tallyhouse.sources.workspace import new_folder

TOXIC_FROM, GOOD_FROM = 0.3, 0.7
BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    tagged_df = tag_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    return tagged_df.select(*_prediction_columns("toxicity", TOXIC_FROM), "toxic_spans")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and removed line numbers."""
    deduped_df = dedupe_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    archive_dir = new_folder(spark, "archives")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return read_archived_pages(spark, archive_dir).drop("url", "payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    )
    return scored_df.select(*_prediction_columns("quality", GOOD_FROM))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by kind and a digest of each document's definite PII spans, plus all spans including model predictions."""

    def format_spans(spans_column: str) -> Column:
        return transform(
            spans_column,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    pii_df = find_pii(
        _read_texts(spark, data_dir), fit_pii(generate_synthetic_examples(spark))
    )
    counts = [
        expr(
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PII_KINDS
    ]
    spans = concat_ws(",", format_spans("pii_spans")).alias("spans")
    return pii_df.select(
        "doc_id",
        *counts,
        _digest(format_spans("base_spans")).alias("base_sha256"),
        spans,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the canonical copy."""
    is_canonical = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return near_duplicate_classes(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", is_canonical
    )


def cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-line counts, and whether it passes the quality filter."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    line_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    ]
    return clean_lines(_read_texts(spark, data_dir)).select(
        "doc_id", *base_columns, "kept", *line_columns
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = load_word_pieces(
        resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return encode_with_digests(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document as ``token_ids``, with a token count and digests for verification."""
    return encode_texts(
        docs, resolve_tokenizer_path(BPE_FILE, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _prediction_columns(score_column: str, threshold: float) -> list[Column]:
    predicted = (col(score_column) >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col(score_column).alias("score"),
        predicted.alias("predicted"),
    ]


def _digest(values: Column) -> Column:
    return sha2(concat_ws(",", values), 256)
