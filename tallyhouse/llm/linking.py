"""Cluster similar items from candidate groups without materializing all pairs or sending a whole group to one task.

Each group is split into blocks bounded by rows and bytes, with the group's hub (a representative node) replicated to
every block, and a task links the members of a block. This resolves a group of near-duplicates of any size in one linear
pass. Members not linked to their hub are then compared with every block of their group, so no link is missed. Only
these unmatched members take superlinear time, so a group with many of them, such as distinct items that share a
template, is first split into subgroups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.blocks import expand_counts
from tallyhouse.llm.frames import stored
from tallyhouse.operators.components import component_roots, merge_rank
from tallyhouse.operators.joins import repartition_by_key

# A matcher preprocesses payloads and returns a similarity predicate over pairs of their row indices.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], PairPredicate]
# A splitter maps memberships with payloads to subgroup memberships in which similar nodes still share a group. Each
# output row holds its parent group in the "crowd" column.
Splitter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BlockSize:
    """Approximate row and byte limits per block. A group is oversized at ``crowd`` blocks of unmatched members."""

    rows: int = 400
    bytes: int = 2 * 2**20
    crowd: int = 12

    def count(self) -> Column:
        """Return an aggregate expression for the number of blocks a group needs."""
        return ceil(
            F.sum(greatest("size", lit(self.bytes // self.rows))) / self.bytes
        ).cast("int")


def cluster_similar_nodes(
    memberships: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block: BlockSize,
    splitter: Splitter | None = None,
) -> DataFrame:
    """Return the connected component ``root`` of every ``node`` that is similar to another node in one of its groups.

    ``memberships`` has distinct rows of ``group``, ``node`` and payload ``size``, and is read twice.
    ``payloads`` has one ``payload`` per ``node`` and is read once. The joins on ``group`` exclude payloads and have
    materialized tables on both sides, which lets AQE split a skewed group across tasks.
    """
    return component_roots(_find_links(memberships, payloads, matcher, block, splitter))


def variety(members: DataFrame, symbols: Column) -> DataFrame:
    """Compute the min-entropy (``variety``) of ``symbols`` per ``group`` and position ``at``; 0 if all are equal."""
    exploded = members.select("group", posexplode(symbols).alias("at", "symbol"))
    counts_by_position = (
        exploded.groupBy(*exploded.columns).count().groupBy("group", "at")
    )
    return counts_by_position.agg(log(F.sum("count") / F.max("count")).alias("variety"))


def _find_links(
    memberships: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block: BlockSize,
    splitter: Splitter | None,
) -> DataFrame:
    linked = _link_blocks(memberships, payloads, matcher, block)
    links = linked.select("node", "root")
    multi_block_members = linked.filter("blocks > 1")
    unmatched = multi_block_members.filter("root != hub")
    if unmatched.isEmpty():
        return links
    bucket_counts = stored(
        unmatched.groupBy("group").agg(block.count().alias("parties")), "parties"
    )
    members = multi_block_members.join(bucket_counts, "group")
    is_oversized = col("parties") >= block.crowd
    if splitter and not bucket_counts.filter(is_oversized).isEmpty():
        distinct_members = members.filter(is_oversized).filter(
            "node != hub OR block = 0"
        )
        oversized_groups = stored(
            distinct_members.select("group", "node", "size", "payload"), "crowds"
        )
        subgroups = stored(splitter(oversized_groups), "finer-groups")
        effective_splits = stored(
            _filter_effective_splits(oversized_groups, subgroups), "eased"
        )
        subgroups = stored(
            subgroups.join(effective_splits, "crowd").drop("crowd"), "finer-groups"
        )
        links = links.union(
            _find_links(
                subgroups,
                oversized_groups.select("node", "payload").distinct(),
                matcher,
                block,
                splitter,
            )
        )
        members = members.join(effective_splits.toDF("group"), "group", "anti")
    return links.union(_link_unmatched_members(members, matcher))


def _filter_effective_splits(
    oversized_groups: DataFrame, subgroups: DataFrame
) -> DataFrame:
    """Return each parent group (``crowd``) whose split at least halves its pairs. The rest are better left unsplit."""
    parents = oversized_groups.select(
        col("group").alias("crowd"), "group", lit(1.0).alias("sign")
    )
    combined = parents.union(subgroups.select("crowd", "group", lit(-2.0)))
    savings = F.sum(col("sign") * col("count") * (col("count") - 1)).alias("saved")
    return (
        combined.groupBy(*combined.columns)
        .count()
        .groupBy("crowd")
        .agg(savings)
        .filter("saved >= 0")
        .drop("saved")
    )


def _link_blocks(
    memberships: DataFrame, payloads: DataFrame, matcher: Matcher, block: BlockSize
) -> DataFrame:
    """Find each member's ``root`` within its ``block``. Payloads are retained only for multi-block groups."""
    hub = min_by("node", merge_rank("node")).alias("hub")
    groups = memberships.groupBy("group").agg(
        F.count("*").alias("members"), block.count().alias("blocks"), hub
    )
    members = memberships.join(
        stored(groups.filter("members > 1").drop("members"), "groups"), "group"
    )
    block_ids = when(col("node") == col("hub"), _all_buckets("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    blocks = members.join(payloads, "node").withColumn("block", explode(block_ids))
    blocks = blocks.withColumns(
        {"tile": xxhash64("group", "block"), "leads": lit(True), "root": col("node")}
    )
    linked = _link_tiles(blocks, matcher).filter("blocks > 1 OR root != node")
    return stored(
        linked.withColumn("payload", when(col("blocks") > 1, col("payload"))), "blocks"
    )


def _link_unmatched_members(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Hash each group's unmatched members into ``parties`` buckets, and compare every bucket with every block."""

    def assign_tile(bucket_id: Column, block_id: Column, leads: bool) -> Column:
        return struct(
            xxhash64("group", bucket_id, block_id).alias("tile"),
            lit(leads).alias("leads"),
        )

    member_tiles = transform(
        _all_buckets("parties"),
        lambda bucket_id: assign_tile(bucket_id, col("block"), leads=False),
    )
    probe_tiles = transform(
        _all_buckets("blocks"),
        lambda block_id: assign_tile(_hash_bucket("parties"), block_id, leads=True),
    )
    assignments = when(
        col("root") != col("hub"), concat(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    tiles = members.select(
        "node", "root", col("root").alias("was"), "payload", inline(assignments)
    )
    return _link_tiles(tiles, matcher).select("was", "root")


def _all_buckets(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _hash_bucket(count_column: str) -> Column:
    return pmod(F.hash("node"), count_column)


def _link_tiles(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Update ``root`` by comparing each row flagged with ``leads`` against all later rows in its ``tile``."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tiles, roots, leads = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("tile", "root", "leads")
            )
            labels = _cluster_rows(tiles, roots, leads, matcher(batch["payload"]))
            field_index = batch.schema.get_field_index("root")
            yield batch.set_column(
                field_index, batch.schema.field(field_index), pa.array(roots[labels])
            )

    ordered = repartition_by_key(rows, "tile").sortWithinPartitions(
        "tile", desc("leads"), merge_rank("node")
    )
    return ordered.mapInArrow(link_partition, rows.schema).drop("tile", "leads")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = 4 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches without splitting a tile across batches."""
    pending = []
    for batch in batches:
        step = max(1, len(batch) * slice_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            rows = pa.concat_batches([*pending, batch.slice(start, step)])
            tiles = rows["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            pending = [rows.slice(last_tile_start)]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
    yield from pending


def _cluster_rows(
    tiles: np.ndarray, roots: np.ndarray, leads: np.ndarray, is_similar: PairPredicate
) -> np.ndarray:
    """Label each row with the index of the first row in its cluster.

    Comparisons are vectorized across tiles, and pairs already in the same cluster are skipped.
    """
    _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
    tile_indices, positions = expand_counts(sizes)
    n_steps = np.minimum(positions, np.bincount(tile_indices, leads)[tile_indices])
    cluster_keys = tile_indices * len(roots) + np.unique(roots, return_inverse=True)[1]
    _, labels, cluster_indices = np.unique(
        cluster_keys, return_index=True, return_inverse=True
    )
    labels = labels[cluster_indices]
    pending = np.arange(len(roots))
    for step in range(int(n_steps.max())):
        pending = pending[n_steps[pending] > step]
        probes = starts[tile_indices[pending]] + step
        is_unlinked = labels[probes] != labels[pending]
        left = probes[is_unlinked]
        right = pending[is_unlinked]
        if len(left) and (is_match := is_similar(left, right)).any():
            left = labels[left[is_match]]
            right = labels[right[is_match]]
            label_map = np.arange(len(roots))
            np.minimum.at(label_map, left, right)
            label_map[right] = label_map[left]
            labels = label_map[labels]
    return labels
