"""Tests for the full pipeline with one injected case per stage, and for each stage on edge-case input."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.tables import resolve_tokenizer_path
from tests.llm.support import CONFLICTING_COLUMN_NAMES, prose
from tests.support import collect_sorted

# A made-up insult.
TOXIC_PHRASE = "grubbish snorkwit"
PASSAGE = prose(900, 60)
QUESTION = prose(901, 20)
ESSAY = prose(902, 200)

CLEAN_DOCS = {
    doc_id: f"{prose(doc_id)}\n{prose(1000 + doc_id)}" for doc_id in range(100)
}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 20)} {TOXIC_PHRASE} {prose(1000 + doc_id, 20)}"
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: f"{prose(200)}\n{PASSAGE}",
    201: f"{PASSAGE[:-1]}?\n{prose(201)}",
    202: CLEAN_DOCS[7],
    203: ESSAY,
    204: f"{ESSAY} With a few more words.",
    205: f"{prose(205)} {QUESTION.replace(' ', ', ')}",
    206: f"{prose(206, 500)} {QUESTION}",
}


def documents(spark, rows):
    df = create_literal_table(spark, rows, "doc_id long, text string").repartition(2)
    return df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    documents(spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_literal_table(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_its_injected_case_from_previous_stage_output(
    spark, corpus_dir, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        def run(session, docs_df, data_dir):
            assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert docs_df.filter("n_chars != length(text)").isEmpty()
            stage_inputs.append(dict(collect_sorted(docs_df, "doc_id", "text")))
            return stage(session, docs_df, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    token_ids_by_doc = dict(
        collect_sorted(corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids")
    )

    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [set(TOXIC_DOCS), {202}, {204}, {205}]
    assert stage_inputs[-1] == CLEAN_DOCS | {
        doc_id: INJECTED_DOCS[doc_id] for doc_id in (200, 203, 206)
    } | {201: prose(201)}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert token_ids_by_doc == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in stage_inputs[-1].items()
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [1, 2, 3, 3, 500, None]),
        ("line_dedup", [1, 2, 3, 3, 500, None]),
        ("near_dedup", [1, 3, 500, None]),
        ("decontamination", [1, 2, 3, 3, 500, None]),
        ("bpe", [1, 2, 3, 3, 500, None]),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(
    spark, corpus_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, "No id."),
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (500, prose(500, 30_000)),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    )
    result_df = stage(spark, docs_df, corpus_dir)
    empty_df = stage(spark, docs_df.limit(0), corpus_dir)
    assert [row[0] for row in collect_sorted(result_df)] == kept
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
