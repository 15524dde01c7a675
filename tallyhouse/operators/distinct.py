"""Approximate distinct counts for many column sets in a single pass.

Each set has a k-minimum values (KMV) sketch of its smallest distinct hashes: the higher the cardinality, the closer
they are to zero. Most rows need only one vectorized comparison per set, whereas a sketch aggregate runs row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from tallyhouse.functions.text import quoted

SKETCH_SCHEMA = "at int, hashes binary, size bigint"
# Mixes combined hashes into the high bits. The multiplier is odd, so it introduces no collisions.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def estimate_distinct_counts(
    df: DataFrame, column_sets: Collection[frozenset[str]], kept: int = 2**16
) -> dict[frozenset[str], int]:
    """Estimate the number of distinct values of each column set, counting null as a value.

    ``kept`` is the sketch size, and counts below it are exact. Larger counts have a relative standard error of
    ``1 / sqrt(kept)``, 0.4% by default, and are independent of row order and partitioning.
    """
    if not column_sets:
        return {}
    names = sorted(set().union(*column_sets))
    indices_by_set = [
        [names.index(name) for name in columns] for columns in column_sets
    ]

    def merge_min_hashes(chunks: list[np.ndarray]) -> np.ndarray:
        hashes = np.sort(np.concatenate(chunks))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])][:kept].copy()

    def build_kmv(
        set_hashes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        pending_counts = defaultdict(int)
        thresholds = {}
        for set_id, hashes in set_hashes:
            candidates = (
                hashes[hashes < thresholds[set_id]] if set_id in thresholds else hashes
            )
            if len(candidates):
                buffers[set_id].append(candidates)
                pending_counts[set_id] += len(candidates)
            if 2 * pending_counts[set_id] >= kept:
                buffers[set_id], pending_counts[set_id] = [
                    merge_min_hashes(buffers[set_id])
                ], 0
                if len(buffers[set_id][0]) == kept:
                    thresholds[set_id] = buffers[set_id][0][-1]
        schema = pa.schema(
            {"at": pa.int32(), "hashes": pa.binary(), "size": pa.int64()}
        )
        for set_id, chunks in buffers.items():
            hashes = merge_min_hashes(chunks)
            estimate = (
                len(hashes)
                if len(hashes) < kept
                else (kept - 1) * 2**64 // int(hashes[-1])
            )
            yield pa.record_batch(
                [[set_id], [hashes.tobytes()], [estimate]], schema=schema
            )

    def hash_column_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            column_hashes = (
                batch["cells"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, len(names))
                .T.copy()
            )
            for set_id, indices in enumerate(indices_by_set):
                yield set_id, reduce(
                    np.bitwise_xor, [column_hashes[i] for i in indices]
                ) * np.uint64(HASH_MULTIPLIER)

    def decode_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for set_id, hashes in zip(batch["at"], batch["hashes"]):
                yield set_id.as_py(), np.frombuffer(hashes.as_py(), np.uint64)

    # A single array column transfers to Python faster than one column per hash.
    hashed = df.select(
        array(*[xxhash64(xxhash64(lit(name)), quoted(name)) for name in names]).alias(
            "cells"
        )
    )
    partials = hashed.mapInArrow(
        lambda batches: build_kmv(hash_column_sets(batches)), SKETCH_SCHEMA
    )
    merged = partials.repartition("at").mapInArrow(
        lambda batches: build_kmv(decode_sketches(batches)), SKETCH_SCHEMA
    )
    estimates = dict(merged.select("at", "size").collect())
    return {
        columns: estimates.get(set_id, 0) for set_id, columns in enumerate(column_sets)
    }
