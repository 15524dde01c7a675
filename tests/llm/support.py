"""Small test corpora and reference implementations for verifying the corpus operators."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import duckdb

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.statements import load_sql_statement
from tests.support import assert_same_rows

SYLLABLES = "ka lo mi ne su ta ri vé zö ban dor fel gim hup".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "\x00",
    "😀 é́ İß 日本語。",
    "﻿a b\x85c",
    "a" * 50_000,
]

# Names of the operators' intermediate columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc doc_ Result found kept words lines line node root group payload hash start length size label id first "
    "candidate spans count a.b `c"
).split()


def prose(seed, words=40):
    """Generate a deterministic sentence of synthetic words."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
        ).capitalize()
        + "."
    )


def documents(spark, texts):
    """Create a multi-partition DataFrame of texts with ``doc_id`` starting at 0."""
    return create_literal_table(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def collect_by_doc_id(df, *columns):
    """Collect values in ``doc_id`` order, as tuples if several columns are given."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def min_index_per_component(items, is_similar):
    """Return the smallest index in each item's connected component, where ``is_similar`` defines the edges."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and is_similar(items[i], items[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def assert_matches_statement(query, spark, data_dir):
    """Assert that a corpus query returns the same columns and rows as its SQL statement does in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_statement(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
