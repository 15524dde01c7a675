"""Deterministic k-means from initial labels. MLlib initializes from a sample, so its results depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted

# Fixed-point scale. Coordinates are summed as integer multiples of 1 / GRID, so means don't depend on summation order.
GRID = 2**24

Center = list[float]


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    initial_label_col: str,
    k: int,
    tolerance: float = 0.01,
) -> Column:
    """Return 0-based cluster labels such that at most a ``tolerance`` fraction of rows are closer to another center.

    Features should be standardized. Each iteration is one small aggregation over ``df`` and never increases the sum of
    squared distances. Empty clusters are reseeded at the farthest point, so all ``k`` labels are used if there are
    enough distinct points.
    """
    features = [quoted(name) for name in feature_cols]
    label_sql = quoted(initial_label_col)
    means, _ = _compute_centers(df, features, label_sql, label_sql)
    while means:
        centers = _reseed_empty_clusters(df, features, means, k)
        next_label_sql = _nearest_center_sql(features, centers)
        next_means, reassigned_fraction = _compute_centers(
            df, features, next_label_sql, label_sql
        )
        if reassigned_fraction <= tolerance and len(centers) == len(means):
            break
        if next_means == means:
            return expr(next_label_sql)
        label_sql, means = next_label_sql, next_means
    return expr(label_sql)


def _squared_distance_sql(features: list[str], center: Center) -> str:
    return " + ".join(
        f"pow({feature} - {coordinate!r}D, 2D)"
        for feature, coordinate in zip(features, center)
    )


def _nearest_center_sql(
    features: list[str], centers: list[Center], field: str = "label"
) -> str:
    """Build SQL for the ``label`` of the nearest center, or the squared ``distance`` to it."""
    structs = [
        f"struct({_squared_distance_sql(features, c)} AS distance, {i} AS label)"
        for i, c in enumerate(centers)
    ]
    return f"array_min(array({', '.join(structs)})).{field}"


def _compute_centers(
    df: DataFrame, features: list[str], label: str, previous_label: str
) -> tuple[list[Center], float]:
    """Return the mean of each non-empty cluster and the fraction of rows whose label changed."""
    labeled = df.selectExpr(
        f"{label} AS _label", f"{previous_label} AS _earlier", *features
    )
    sums_sql = ", ".join(
        f"sum(bigint(rint({feature} * {GRID}D)))" for feature in features
    )
    summary = expr(
        f"struct(count(*) AS size, count_if(_label != _earlier) AS moved, array({sums_sql}) AS sums)"
    )
    clusters = [
        stats for _, stats in sorted(labeled.groupBy("_label").agg(summary).collect())
    ]
    reassigned_fraction = sum(stats.moved for stats in clusters) / max(
        sum(stats.size for stats in clusters), 1
    )
    return [
        [total / stats.size / GRID for total in stats.sums] for stats in clusters
    ], reassigned_fraction


def _reseed_empty_clusters(
    df: DataFrame, features: list[str], centers: list[Center], k: int
) -> list[Center]:
    while len(centers) < k:
        farthest = f"max(struct({_nearest_center_sql(features, centers, 'distance')}, array({', '.join(features)})))"
        squared_distance, farthest_point = df.selectExpr(farthest).first()[0]
        if squared_distance <= len(features) / GRID**2:
            break
        centers = [*centers, farthest_point]
    return centers
