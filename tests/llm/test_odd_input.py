"""Contract tests for how every operator handles nulls, duplicate rows, empty tables and extra columns."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import dedupe_lines
from tallyhouse.llm.near_dedup import near_duplicate_classes
from tallyhouse.llm.pii import find_pii, fit_pii
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.quality_classifier import fit_quality, score_quality
from tallyhouse.llm.quality_rules import clean_lines
from tallyhouse.llm.tables import resolve_tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import fit_toxicity, tag_toxicity
from tests.llm.support import CONFLICTING_COLUMN_NAMES

# The email address is synthetic.
TEXT = "Ka lo mi ne su ta ri ban dor fel gim hup, a@b.example."
ROWS = [(None, TEXT), (1, None), (2, ""), (3, TEXT), (3, TEXT), (3, "Ka")]


def make_unusable_labels(docs_df):
    return create_literal_table(
        docs_df.sparkSession, [(None, 1), (3, None)], "doc_id long, label int"
    )


def benchmark(docs_df):
    items_df = create_literal_table(
        docs_df.sparkSession, [(1, "mi ne"), (None, None)], "item_id long, text string"
    )
    return items_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))


# Each entry is (operator, output column to check, expected values for ROWS).
OPERATORS = {
    "toxicity": (
        lambda df: tag_toxicity(df, fit_toxicity(df, make_unusable_labels(df))),
        "toxic_spans",
        [[]] * 6,
    ),
    "quality": (
        lambda df: score_quality(df, fit_quality(df, make_unusable_labels(df))),
        "quality",
        [0.5] * 6,
    ),
    "line dedup": (dedupe_lines, "removed_lines", [[], [], [], [0], [0], []]),
    "near dedup": (near_duplicate_classes, "class_id", [None, 1, 1, None, None, 3]),
    "quality rules": (clean_lines, "kept", [True, False, False, True, True, False]),
    "token counts": (
        lambda df: count_tokens(df, ["K", "##a"]),
        "n_tokens",
        [20, 0, 0, 20, 20, 2],
    ),
    "decontamination": (
        lambda df: find_contamination(df, benchmark(df)),
        "n_hit",
        [2, 0, 0, 2, 2, 0],
    ),
    "personal data": (
        lambda df: find_pii(
            df, fit_pii(generate_synthetic_examples(df.sparkSession, 600))
        ),
        "pii_spans",
        [[("email", 42, 53)] if text == TEXT else [] for _, text in ROWS],
    ),
    "bpe": (
        lambda df: encode_texts(
            df, resolve_tokenizer_path("byte_bpe_50k.json"), round_trip=True
        ),
        "decoded_text",
        [text or "" for _, text in ROWS],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_extra_columns_and_keeps_schema_on_empty_input(spark, name):
    operator, output_column, expected = OPERATORS[name]

    def create_input_df(rows):
        indexed_df = create_literal_table(
            spark,
            [(i, *row) for i, row in enumerate(rows)],
            "at int, doc_id long, text string",
        )
        return indexed_df.repartition(2).withColumns(
            dict.fromkeys([*CONFLICTING_COLUMN_NAMES, output_column], lit("other"))
        )

    result_df = operator(create_input_df(ROWS))
    empty_df = operator(create_input_df([]))
    rows = sorted(result_df.collect(), key=lambda row: row["at"])
    assert [row[output_column] for row in rows] == expected
    assert {
        row[column]
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column != output_column
    } == {"other"}
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
