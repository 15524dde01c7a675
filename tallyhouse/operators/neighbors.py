"""Exact k-nearest neighbors for low-dimensional data, using a k-d tree with one DataFrame per level."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array

from tallyhouse.functions.text import quoted
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.operators.joins import salted_join, repartition_by_key
from tallyhouse.sources.workspace import checkpoint

FAN_OUT = 4
MAX_BROADCAST_CELLS = FAN_OUT**8
# Recomputing a few broadcast joins is cheaper than checkpointing every point at each level.
LEVELS_PER_CHECKPOINT = 4
QUERY_BATCH_SIZE = 64


def find_nearest_neighbors(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbors with their rank (``place``), ``neighbor_id`` and Euclidean ``distance``.

    The space is partitioned into cells of at most ``cell_size`` points. Each point searches its own cell, then only
    the cells closer than its current k-th neighbor. Each search emits only its top ``k`` candidates.
    """
    axes = [f"x{axis}" for axis in range(len(features))]
    coordinates = [
        f"{quoted(name)} + 0D AS {axis}" for name, axis in zip(features, axes)
    ]
    points = df.selectExpr(f"{quoted(id_column)} AS id", *coordinates)
    # Duplicate points cannot be split across cells. Keep k + 1 representatives, since any others would only tie.
    representatives = checkpoint(
        top_per_key(points, axes, ["id"], k + 1, "copy").selectExpr("*", "0L AS cell")
    )
    indexed_points, levels = _build_tree(representatives, axes, max(cell_size, k + 1))

    id_type = points.schema["id"].dataType.simpleString()
    point_schema = ", ".join(
        [f"id {id_type}", *[f"{axis} double" for axis in axes], "cell bigint"]
    )
    result_schema = (
        f"{point_schema}, neighbor_id array<{id_type}>, distance array<double>"
    )

    def search_cells(cells: DataFrame) -> DataFrame:
        return (
            repartition_by_key(cells, "cell")
            .groupBy("cell")
            .applyInArrow(_make_cell_search(axes, k), result_schema)
        )

    local_neighbors = checkpoint(search_cells(indexed_points))
    cross_cell_neighbors = search_cells(
        _find_candidate_cells(local_neighbors, levels, axes, k).unionByName(
            indexed_points, allowMissingColumns=True
        )
    )
    candidates = local_neighbors.unionByName(cross_cell_neighbors).selectExpr(
        "id", "inline(arrays_zip(neighbor_id, distance))"
    )
    if not representatives.filter(f"copy > {k}").isEmpty():
        candidates = candidates.unionByName(
            _duplicate_point_neighbors(points, representatives, axes, k)
        )
    top_k = top_per_key(candidates, ["id"], ["distance", "neighbor_id"], k, "place")
    return top_k.selectExpr(
        f"id AS {quoted(id_column)}", "place", "neighbor_id", "distance"
    )


def _join_tree_level(df: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    """Join rows to a tree level. Upper levels have a few hot cells and are broadcast; deeper levels are not skewed."""
    return df.join(broadcast(cells) if _is_broadcast_level(depth) else cells, "cell")


def _is_broadcast_level(depth: int) -> bool:
    return FAN_OUT**depth <= MAX_BROADCAST_CELLS


def _build_tree(
    points: DataFrame, axes: list[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Starting from cell 0, split oversized cells at the quantiles of their highest-variance axis until none remain.

    Returns the points with their leaf ``cell``, and each level's cells with their bounding boxes.
    """
    quantiles = tuple(i / FAN_OUT for i in range(1, FAN_OUT))
    split_candidates = [
        f"struct(if(min({x}) < max({x}), var_pop({x}), NULL) AS spread, {axis} AS axis, max({x}) AS top, "
        f"percentile_approx({x}, array{quantiles}, 100) AS cuts)"
        for axis, x in enumerate(axes)
    ]
    cell_aggs = [
        expr(f"{bound}({x}) AS {bound}_{x}") for x in axes for bound in ("min", "max")
    ]
    cell_aggs.append(
        expr(
            f"if(count(*) > {cell_size}, array_max(array({', '.join(split_candidates)})), NULL) AS split"
        )
    )

    axis_value = f"get(array({', '.join(axes)}), split.axis)"
    quantile_bucket = " + ".join(
        f"int({axis_value} > split.cuts[{index}])" for index in range(FAN_OUT - 1)
    )
    # Always assign the maximum to the last child, so a cell splits even if most of its points share that value.
    child_index = (
        f"coalesce(if({axis_value} = split.top, {FAN_OUT - 1}, {quantile_bucket}), 0)"
    )

    indexed_points = points.select("id", *axes, "cell")
    levels = []
    while True:
        levels.append(checkpoint(indexed_points.groupBy("cell").agg(*cell_aggs)))
        if levels[-1].filter("split IS NOT NULL").isEmpty():
            return indexed_points, levels
        depth = len(levels) - 1
        with_splits = _join_tree_level(
            indexed_points, levels[-1].select("cell", "split"), depth
        )
        indexed_points = with_splits.selectExpr(
            "id", *axes, f"cell * {FAN_OUT} + {child_index} AS cell"
        )
        if len(levels) % LEVELS_PER_CHECKPOINT == 0 or not _is_broadcast_level(depth):
            indexed_points = checkpoint(indexed_points)


def _find_candidate_cells(
    local_neighbors: DataFrame, levels: list[DataFrame], axes: list[str], k: int
) -> DataFrame:
    """Pair each point with every other leaf ``cell`` whose bounding box intersects its search ``radius``."""
    squared_distance = " + ".join(
        f"pow(greatest(min_{x} - {x}, {x} - max_{x}, 0D), 2D)" for x in axes
    )
    radius = f"coalesce(get(distance, {k - 1}), double('inf')) AS radius"
    children = ", ".join(
        f"cell * {FAN_OUT} + {child_index}" for child_index in range(FAN_OUT)
    )
    candidates = local_neighbors.selectExpr(
        "id", *axes, radius, "cell AS home", "0L AS cell"
    )
    for depth, cells in enumerate(levels[1:], 1):
        expanded = candidates.selectExpr(
            "id", *axes, "radius", "home", f"explode(array({children})) AS cell"
        )
        candidates = _join_tree_level(expanded, cells.drop("split"), depth).filter(
            f"sqrt({squared_distance}) < radius"
        )
    return candidates.filter("cell != home").select("id", *axes, "cell", "radius")


def _duplicate_point_neighbors(
    points: DataFrame, representatives: DataFrame, axes: list[str], k: int
) -> DataFrame:
    """Assign each duplicate point excluded from the search its representatives as zero-distance neighbors."""
    ids_by_point = representatives.groupBy(*axes).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    duplicates = salted_join(
        points, ids_by_point.filter(f"size(ids) > {k}"), axes
    ).filter("NOT array_contains(ids, id)")
    return duplicates.selectExpr("id", "explode(ids) AS neighbor_id", "0D AS distance")


def _make_cell_search(axes: list[str], k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-cell search as a closure, so executors can run it without this package installed.

    Without a ``radius`` column, each point is queried against the other points in the cell. Otherwise, rows with a
    radius are the query points and rows with a null radius are the reference points.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        is_local = "radius" not in cell.column_names
        references, queries = (
            (cell, cell)
            if is_local
            else (cell.filter(cell["radius"].is_null()), cell.drop_null())
        )
        ref_coords, query_coords = (
            np.column_stack([table[x].to_numpy() for x in axes])
            for table in (references, queries)
        )

        nearest = np.empty(
            (len(query_coords), min(k, len(ref_coords) - is_local)), dtype=np.int64
        )
        half_squared_norms = (ref_coords * ref_coords).sum(axis=1) / 2
        for start in range(0, len(query_coords), QUERY_BATCH_SIZE):
            distance_scores = (
                half_squared_norms
                - query_coords[start : start + QUERY_BATCH_SIZE] @ ref_coords.T
            )
            row_indices = np.arange(len(distance_scores))
            if is_local:
                distance_scores[row_indices, row_indices + start] = np.inf
            for rank in range(nearest.shape[1]):
                nearest[row_indices + start, rank] = min_indices = (
                    distance_scores.argmin(axis=1)
                )
                distance_scores[row_indices, min_indices] = np.inf

        distances = np.linalg.norm(
            ref_coords[nearest] - query_coords[:, None, :], axis=2
        )
        within_radius = distances < (
            np.inf if is_local else queries["radius"].to_numpy()[:, None]
        )
        offsets = pa.array(np.append(0, within_radius.sum(axis=1).cumsum()), pa.int32())
        neighbor_ids = references["id"].combine_chunks().take(nearest[within_radius])
        return (
            queries.select(["id", *axes, "cell"])
            .append_column(
                "neighbor_id", pa.ListArray.from_arrays(offsets, neighbor_ids)
            )
            .append_column(
                "distance",
                pa.ListArray.from_arrays(offsets, pa.array(distances[within_radius])),
            )
        )

    return search_cell
