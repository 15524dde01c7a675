"""Turn raw documents into token ids: filter toxicity, deduplicate lines and documents, decontaminate, then tokenize.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve their
input columns, regardless of name. Empty input yields empty output, texts are never truncated, null ids sort first,
and duplicate rows are kept or dropped together until near-duplicate removal keeps one of them.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import TOXIC_FROM, encode_with_digests
from tallyhouse.llm.tables import read_table, read_training_labels
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including those with null or empty text."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXIC_FROM,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop emptied documents and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% of their words in benchmark passages, including those with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip digests. Null or empty text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder to write the token ids to"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
