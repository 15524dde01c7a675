"""Cost allocation tag coverage and suggested fixes for missing or inconsistent tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    last,
    length,
    min_by,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.functions.numbers import percent, total
from tallyhouse.functions.rows import any_of, explode_records
from tallyhouse.functions.text import WHITE_SPACE, ascii_lower
from tallyhouse.plans.costs.ledger import (
    TAGS,
    with_counts_and_tag_flags,
    filter_dated_app_lines,
    lacks,
    sum_spend,
    tag_value,
    unattributable,
)


def compute_tag_coverage(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Count the line items that have each tag. The status is OK only at full coverage."""
    counts_df = with_counts_and_tag_flags(ledger).agg(
        total("line_items").alias("lines"),
        *[total("line_items", ~lacks(tag)).alias(tag) for tag in tags],
    )
    coverage_df = counts_df.select(
        explode_records(
            {"tag": tag, "covered": counts_df[tag], "total_rows": counts_df.lines}
            for tag in tags
        )
    )
    status = when(coverage_df.covered == coverage_df.total_rows, "OK").otherwise("!!")
    return coverage_df.withColumns(
        {"pct": percent("covered", "total_rows"), "status": status}
    )


def gaps(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Return the line item count and spend missing each tag, by service, usage type and environment."""
    missing_tag = explode(array(*[when(lacks(tag), tag) for tag in tags]))
    untagged_df = (
        with_counts_and_tag_flags(ledger)
        .filter(any_of(map(lacks, tags)))
        .withColumn("tag", missing_tag)
        .filter(col("tag").isNotNull())
    )
    grouped = untagged_df.groupBy("tag", "service", "usage_type", "tag_env")
    return grouped.agg(
        total("line_items").alias("line_items"), sum_spend().alias("amount")
    )


def unattributable_by_month(ledger: DataFrame) -> DataFrame:
    """Return monthly spend without an owner or a cost center. Undated line items are grouped under a null month."""
    monthly_df = (
        with_counts_and_tag_flags(ledger)
        .groupBy("usage_month")
        .agg(
            total("line_items", unattributable()).alias("line_items"),
            sum_spend(unattributable()).alias("amount"),
            sum_spend().alias("total"),
        )
    )
    return monthly_df.withColumn("pct", percent("amount", "total"))


def backfill_owners(ledger: DataFrame) -> DataFrame:
    """For each app and day with missing owners, propose the most frequent owner from the latest day that had one.

    This is an as-of lookup without a join: line items are aggregated to one row per app and day, then the owner is
    forward-filled over a window whose size is bounded by the number of calendar days.
    """
    by_owner = filter_dated_app_lines(ledger).groupBy(
        "tag_app", "usage_date", tag_value("owner")
    )
    by_owner = by_owner.agg(count("*").alias("lines"), sum_spend().alias("amount"))
    has_owner = col("tag_owner").isNotNull()
    daily_df = by_owner.groupBy("tag_app", "usage_date").agg(
        total("lines", ~has_owner).alias("line_items"),
        sum_spend(~has_owner).alias("amount"),
        F.min(when(has_owner, struct(-col("lines"), "tag_owner", "usage_date"))).alias(
            "usual"
        ),
    )
    fill_window = (
        Window.partitionBy("tag_app")
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = daily_df.withColumn(
        "usual", last("usual", ignorenulls=True).over(fill_window)
    )
    proposal_columns = {
        "source_date": col("usual.usage_date"),
        "proposed_owner": col("usual.tag_owner"),
    }
    return (
        filled_df.filter(col("line_items") > 0)
        .withColumns(proposal_columns)
        .drop("usual")
    )


def find_spelling_variants(ledger: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Find tag values that differ only in ASCII case, hyphens, underscores or whitespace.

    The most frequent variant is reported as the preferred spelling.
    """
    values_df = ledger.select(
        "amount",
        explode_records({"tag": tag, "spelling": col(f"tag_{tag}")} for tag in tags),
    )
    spellings_df = (
        values_df.groupBy("tag", "spelling")
        .agg(count("*").alias("line_items"), sum_spend().alias("amount"))
        .withColumn(
            "normal_form",
            ascii_lower(regexp_replace("spelling", f"[-_{WHITE_SPACE}]", "")),
        )
    )
    variant_window = Window.partitionBy("tag", "normal_form")
    variants_df = spellings_df.withColumns(
        {
            "spellings": count("*").over(variant_window),
            "preferred_spelling": min_by(
                "spelling", struct(-col("line_items"), "spelling")
            ).over(variant_window),
        }
    )
    # A single predicate prevents pushdown below the aggregate, which would recompute normal_form for every line item.
    has_variants = when(col("spellings") > 1, length("normal_form")) > 0
    return variants_df.filter(has_variants).select(
        "tag", "spelling", "normal_form", "preferred_spelling", "line_items", "amount"
    )
