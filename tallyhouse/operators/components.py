"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.workspace import (
    checkpoint,
    materialize_with_cleanup,
    materialize_table,
)

# With a fixed seed, a star graph contracts in two passes. Reseeding periodically keeps long chains shrinking.
PASSES_PER_SEED = 3


def connected_components(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per member with its ``component_id`` (the component's smallest member) and ``component_size``.

    Members are connected through shared groups, except groups with a null in any key column. Each member is first
    contracted into one of its groups, which yields a graph of groups without generating member pairs. Each later pass
    merges a constant fraction of the remaining nodes, so a chain of length n takes about log n passes.
    """
    memberships = checkpoint(
        memberships.select(col(member_col).alias("node"), *group_cols)
    )
    row_count = memberships.count()

    def find_roots() -> DataFrame:
        roots, edges = _merge_into_groups(memberships, group_cols, row_count)
        return _compose_root_mappings([(roots, row_count), *_contract_graph(edges)])

    labels = materialize_with_cleanup(find_roots, "labels")
    components = labels.groupBy("root").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    labeled = salted_join(labels, components, ["root"], at_most_rows=row_count)
    return labeled.select(
        col("node").alias(member_col), "component_id", "component_size"
    )


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component, ignoring self-loops."""
    edges = _write_distinct_edges(pairs.toDF("one", "other"), "one", "other")
    mappings = _contract_graph(edges)
    return _compose_root_mappings(mappings) if mappings else edges.toDF("node", "root")


def merge_rank(node: Column | str, seed: int = 0) -> Column:
    """Return a node's pseudorandom merge rank. A star centered on its lowest-ranked node contracts in one pass."""
    return xxhash64(lit(seed), node)


def _merge_into_groups(
    memberships: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each member's lowest group ID, and the edges from that group to the member's other groups.

    A group's ID is its smallest member.
    """
    valid = memberships.dropna(subset=list(group_cols))
    groups = (
        valid.groupBy(*group_cols)
        .agg(F.min("node").alias("name"), count("*").alias("size"))
        .filter("size > 1")
    )
    node_groups = checkpoint(
        salted_join(valid, groups, group_cols, at_most_rows=max_rows).select(
            "node", "name"
        )
    )
    all_nodes = node_groups.unionByName(
        memberships.select("node"), allowMissingColumns=True
    )
    roots = materialize_table(
        all_nodes.groupBy("node").agg(coalesce(F.min("name"), "node").alias("root")),
        "roots",
    )
    return roots, _write_distinct_edges(
        salted_join(node_groups, roots, ["node"], at_most_rows=max_rows), "name", "root"
    )


def _write_distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    normalized = pairs.selectExpr(
        f"least({src_col}, {dst_col}) AS low", f"greatest({src_col}, {dst_col}) AS high"
    )
    # A checkpoint would retain the optimizer's size estimate, which is cubed on each pass until planning takes minutes.
    return materialize_table(normalized.filter("low != high").distinct(), "edges")


def _contract_graph(edges: DataFrame) -> list[tuple[DataFrame, int]]:
    """Contract edges until none remain. Return each pass's node-to-root mapping and an upper bound on its row count."""
    mappings = []
    while edge_count := edges.count():
        roots = _merge_neighbors(
            edges, seed=len(mappings) // PASSES_PER_SEED, at_most_nodes=2 * edge_count
        )
        mappings.append((roots, 2 * edge_count))
        for endpoint in ("low", "high"):
            edges = salted_join(
                edges,
                roots.toDF(endpoint, f"{endpoint}_root"),
                [endpoint],
                at_most_rows=edge_count,
            )
        edges = _write_distinct_edges(edges, "low_root", "high_root")
    return mappings


def _merge_neighbors(edges: DataFrame, seed: int, at_most_nodes: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbors, then apply one step of pointer jumping."""
    min_node = when(
        merge_rank("low", seed) <= merge_rank("high", seed), col("low")
    ).otherwise(col("high"))
    endpoints = edges.select(
        min_node.alias("first"), explode(array("low", "high")).alias("node")
    )
    parents = endpoints.groupBy("node").agg(
        min_by("first", merge_rank("first", seed)).alias("parent")
    )
    grandparents = salted_join(
        parents, parents.toDF("parent", "root"), ["parent"], at_most_rows=at_most_nodes
    )
    return materialize_table(grandparents.select("node", "root"), "roots")


def _compose_root_mappings(mappings: list[tuple[DataFrame, int]]) -> DataFrame:
    """Compose the per-pass node-to-root mappings, starting from the last, which is the smallest."""
    composed, _ = mappings[-1]
    for roots, max_rows in reversed(mappings[:-1]):
        joined = salted_join(
            roots,
            composed.toDF("root", "final"),
            ["root"],
            "left",
            at_most_rows=max_rows,
        )
        composed = joined.select("node", coalesce("final", "root").alias("root"))
    return composed
