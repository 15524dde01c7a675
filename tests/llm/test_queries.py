"""Tests for the corpus jobs on full tables: SQL equivalence, query plans and the CLI."""

import re

import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm import queries
from tallyhouse.llm.tables import read_table
from tests.llm.support import assert_matches_statement
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.archive_round_trip]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_statement(query, spark, sample_dir)


@pytest.mark.parametrize(
    "query, absent",
    [
        (queries.personal_data, "Python|Arrow|Exchange"),
        (queries.cleaning_verdicts, "Python|Arrow|Exchange"),
        (queries.benchmark_overlap, "Python|Arrow|SortMergeJoin"),
        (queries.word_piece_counts, "Exchange|BatchEvalPython"),
        (queries.bpe_round_trip, "Exchange|BatchEvalPython"),
    ],
)
def test_plans_prune_columns_and_avoid_expensive_operators(
    spark, sample_dir, query, absent
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan and not re.search(
        absent, plan
    )


def test_line_rules_keep_good_documents_and_reject_bad_ones_missed_by_base_filters(
    spark, sample_dir
):
    labeled_df = queries.cleaning_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_cli_writes_one_row_per_document(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["token-counts", "--data", sample_dir, "--output", f"{tmp_path}/out"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == read_table(spark, sample_dir, "documents").count()
    )
