"""Multi-source breadth-first search over a bipartite graph of members and groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tallyhouse.functions.rows import create_literal_table, union_all
from tallyhouse.operators.joins import repeated_join
from tallyhouse.sources.workspace import checkpoint

LEVELS_PER_UNION = 32


def find_nearest_sources(
    edges: DataFrame, member_col: str, group_cols: Sequence[str], sources: Sequence
) -> DataFrame:
    """Return each reachable member with its nearest ``source`` and the distance to it in ``steps``.

    ``edges`` links members to groups, and members that share a group are one step apart. ``sources`` should be small;
    ties go to the smallest source. The search alternates between members and groups, so its cost is linear rather
    than quadratic in group size. It stops when no new members are reached.
    """
    sources = sorted(sources)
    member_type = edges.schema[member_col].dataType.simpleString()
    seeds = [(source, 0, i) for i, source in enumerate(sources)]
    levels = [
        create_literal_table(
            edges.sparkSession,
            seeds,
            f"{member_col} {member_type}, steps int, source_no int",
        )
    ]

    with repeated_join(edges, [member_col]) as join_on_member, repeated_join(
        edges, group_cols
    ) as join_on_group:
        while not levels[-1].isEmpty():
            depth = len(levels)
            groups = (
                join_on_member(levels[-1])
                .groupBy(*group_cols)
                .agg(F.min("source_no").alias("source_no"))
            )
            candidates = join_on_group(groups).select(
                member_col, lit(depth).alias("steps"), "source_no"
            )
            # A neighbor of the frontier is either unvisited or in one of the last two levels.
            nearest = union_all([candidates, *levels[-2:]]).groupBy(member_col)
            nearest = nearest.agg(
                F.min("steps").alias("steps"), F.min("source_no").alias("source_no")
            )
            levels.append(checkpoint(nearest.filter(col("steps") == depth)))

    while len(levels) > LEVELS_PER_UNION:
        levels = [
            *levels[LEVELS_PER_UNION:],
            checkpoint(union_all(levels[:LEVELS_PER_UNION])),
        ]
    source = get(lit(sources), "source_no").cast(member_type)
    return union_all(levels).select(member_col, "steps", source.alias("source"))
