"""Predict missing cost centers for new billing lines with a model trained on tagged lines."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rows import explode_records
from tallyhouse.operators.joins import null_safe_join, salted_join
from tallyhouse.plans.costs.ledger import TAGS, tag_value
from tallyhouse.sources.workspace import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("tag_app", "tag_owner", "tag_env", "service")

# Voting weight of each context (a subset of the features).
CONTEXT_WEIGHTS = {
    ("tag_app", "tag_owner", "tag_env", "service"): 2.0,
    ("tag_app", "tag_owner"): 1.0,
    ("tag_app",): 0.5,
    ("tag_owner",): 0.25,
}
# Fixed-point scale for weights and votes. Integer sums don't depend on aggregation order.
SCALE = 10**7
# Total sample weight at which smoothing halves a context's confidence: about that of one line a few days old.
CONFIDENCE_SMOOTHING = SCALE // 20


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one per context with a non-null first feature. Keys are structs, so nulls compare equal."""

    def build_context(index: int, feature_names: tuple[str, ...]) -> dict:
        values = [
            when(lit(name in feature_names), col(name)).alias(name) for name in FEATURES
        ]
        key = struct(lit(index).alias("index"), *values)
        return {
            "context": when(col(feature_names[0]).isNotNull(), key),
            "worth": CONTEXT_WEIGHTS[feature_names],
        }

    exploded_df = df.select(
        "*",
        explode_records(
            build_context(index, names) for index, names in enumerate(CONTEXT_WEIGHTS)
        ),
    )
    return exploded_df.filter(col("context").isNotNull())


def _fit_context_model(training_df: DataFrame) -> DataFrame:
    """Return each context's highest-weighted cost center, with its smoothed share of the weight as ``confidence``."""
    weights_df = (
        _explode_contexts(training_df)
        .groupBy("context", "tag_costcenter")
        .agg(F.sum("weight").alias("weight"))
    )
    return weights_df.groupBy("context").agg(
        min_by("tag_costcenter", struct(-col("weight"), "tag_costcenter")).alias(
            "center"
        ),
        (F.max("weight") / (F.sum("weight") + CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )


def classify_cost_centers(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict a cost center for each combination of app, owner, environment and service billed on or after ``cutoff``.

    Each context, from all features down to app or owner alone, votes for its highest-weighted cost center. Lines are
    weighted by the inverse square of their age, because app ownership changes. If no context matches, the prediction
    falls back to the most frequent cost center. Logs accuracy on the tagged lines dated on or after ``cutoff``.
    """
    is_new = col("usage_date") >= cutoff
    recency_weight = ceil(
        SCALE / F.pow(greatest(datediff(lit(cutoff), "usage_date"), lit(1)), 2)
    )
    groups = ledger.filter(is_new.isNotNull()).groupBy(
        is_new.alias("later"), "service", *map(tag_value, TAGS)
    )
    groups = checkpoint(
        groups.agg(count("*").alias("lines"), F.sum(recency_weight).alias("weight"))
    )
    is_tagged = col("tag_costcenter").isNotNull()
    training_df = groups.filter(~col("later") & is_tagged)
    inference_df = groups.filter("later")

    votes_df = salted_join(
        _explode_contexts(inference_df.select(*FEATURES).distinct()),
        _fit_context_model(training_df),
        ["context"],
    )
    weighted_vote = ceil(SCALE * col("worth") * col("confidence"))
    top_centers_df = (
        votes_df.groupBy(*FEATURES, "center")
        .agg(F.sum(weighted_vote).alias("votes"))
        .groupBy(*FEATURES)
        .agg(min_by("center", struct(-col("votes"), "center")).alias("center"))
    )
    center_counts_df = training_df.groupBy("tag_costcenter").agg(
        F.sum("lines").alias("lines")
    )
    fallback_center = center_counts_df.select(
        min_by("tag_costcenter", struct(-col("lines"), "tag_costcenter"))
    ).scalar()
    predictions_df = null_safe_join(inference_df, top_centers_df, FEATURES, "left")
    predictions_df = checkpoint(
        predictions_df.withColumn(
            "predicted_costcenter", coalesce("center", fallback_center)
        )
    )

    is_correct = col("predicted_costcenter") == col("tag_costcenter")
    correct_count, tagged_count = predictions_df.agg(
        total("lines", is_correct), total("lines", is_tagged)
    ).first()
    log.info(
        "Right on %d of %d later tagged lines, accuracy %.1f%%",
        correct_count,
        tagged_count,
        100 * correct_count / max(tagged_count, 1),
    )
    proposals_df = predictions_df.groupBy(*FEATURES, "predicted_costcenter").agg(
        total("lines", is_tagged).alias("tagged_lines"),
        total("lines", ~is_tagged).alias("untagged_lines"),
    )
    return proposals_df.select(
        *FEATURES, "tagged_lines", "untagged_lines", "predicted_costcenter"
    )
