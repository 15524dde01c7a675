"""Detect header drift and duplicate file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.deliveries.records import with_header
from tallyhouse.sources.workspace import checkpoint


def header_layouts(files: DataFrame) -> DataFrame:
    """Compare each dataset's distinct headers with its most frequent header.

    The column count check misses added, renamed and reordered columns. This reports them and when they first appeared.
    """
    time_range_aggs = [
        F.min("delivered_at").alias("first_seen"),
        F.max("delivered_at").alias("last_seen"),
    ]
    layouts_df = (
        with_header(files)
        .groupBy("dataset", "header")
        .agg(count("*").alias("files"), *time_range_aggs)
    )
    layouts_df = checkpoint(layouts_df).filter("size(header) > 0")
    baseline_df = first_per_key(
        layouts_df, ["dataset"], ["files DESC", "header"]
    ).selectExpr("dataset", "header AS usual")
    return salted_join(layouts_df, baseline_df, ["dataset"]).selectExpr(
        "dataset",
        "array_join(header, ',') AS layout",
        "files",
        "first_seen",
        "last_seen",
        "header = usual AS is_usual",
        "array_join(array_except(header, usual), ',') AS added",
        "array_join(array_except(usual, header), ',') AS dropped",
        "array_intersect(header, usual) != array_intersect(usual, header) AS reordered",
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file of the same dataset, along with the original's path.

    Line endings, empty lines and byte-order marks are ignored. Only a digest of each file's content is shuffled.
    """
    digest_expr = (
        "if(size(lines) > 1, sha2(array_join(lines, '\\n'), 256), NULL) AS digest"
    )
    digests_df = (
        with_header(files)
        .selectExpr("*", "size(lines) - 1 AS records", digest_expr)
        .drop("lines", "header")
    )
    digests_df = checkpoint(digests_df).dropna(subset=["digest"])
    originals_df = first_per_key(
        digests_df, ["digest", "dataset"], ["delivered_at", "file_path"]
    )
    originals_df = originals_df.selectExpr(
        "digest", "dataset", "file_path AS original_path"
    )
    duplicates_df = salted_join(digests_df, originals_df, ["digest", "dataset"]).filter(
        "file_path != original_path"
    )
    return duplicates_df.select(
        "file_path", "dataset", "delivered_at", "records", "original_path"
    )
