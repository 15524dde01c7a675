"""Array expressions for operators that process an entire document within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK_SIZE = 64


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct with named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, exclusive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each array element and return the sum as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or maximum of an array of non-negative integers, starting from 0.

    Appending to an array copies it, so the scan runs within small blocks and then over the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        prefixes = aggregate(
            items,
            array(initial).cast("array<int>"),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )
        return F.slice(prefixes, 1, size(items))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(zip_with(blocks, scan(block_totals, lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        num_blocks = ceil(size(items) / SCAN_BLOCK_SIZE).cast("int")
        return transform(
            index_range(num_blocks),
            lambda i: F.slice(items, i * SCAN_BLOCK_SIZE + 1, SCAN_BLOCK_SIZE),
        )

    return let(let(values, split_into_blocks), scan_blocks)
