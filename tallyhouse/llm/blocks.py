"""Executor-side helpers that batch texts into size-bounded blocks and tokenize them into NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 250_000
ROW_BYTES = 500

# The golden ratio and the two multipliers of the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
MIX_ONE = 0xBF58476D1CE4E5B9
MIX_TWO = 0x94D049BB133111EB


def iter_block_ranges(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """Split rows into ranges that fit in the CPU cache. A range exceeds ``BLOCK_BYTES`` by at most one row."""
    block_ids = (
        np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES)
        // BLOCK_BYTES
    )
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield blocks of complete texts. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    raw = texts.cast(pa.large_binary())
    for start, end in iter_block_ranges(pc.binary_length(raw)):
        yield [
            (text or b"").decode(errors="replace")
            for text in raw[start:end].to_pylist()
        ]


def make_block_udf(
    func: Callable[[list[str]], Mapping[str, Sequence]], schema_ddl: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to each text block and returns a struct matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(func, iter_text_blocks(batch)):
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(process_batches, schema)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_ONE)
    values ^= values >> 27
    values *= np.uint64(MIX_TWO)
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix_hash(
        hashes * np.uint64(GOLDEN) + others.astype(np.uint64, copy=False) + np.uint64(1)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, joined and surrounded by newlines, and each text's start offset.

    The last offset is the total length.
    """
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([1, *[len(text) + 1 for text in texts]])


def lower_alphanumeric(character: str) -> int:
    """Return the lowercase code point of a letter, mark or number, or 0 (a word separator) for anything else."""
    return ord(character.lower()[0]) if category(character)[0] in "LMN" else 0


def as_written(character: str) -> int:
    """Return the character's code point unchanged, or 0 (a word separator) for whitespace."""
    return 0 if character.isspace() else ord(character)


class TokenizedBlock:
    """A block of texts split into words. ``normalize`` maps a character to its code, or to 0 for a word separator."""

    def __init__(
        self, texts: Sequence[str], normalize: Callable[[str], int] = lower_alphanumeric
    ):
        codes, self.text_starts = to_code_points(texts)
        codes = codes.astype(np.intp)
        lookup = np.bincount(codes).astype(np.uint32)
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [normalize(chr(code)) for code in distinct_codes]
        self.codes = lookup[codes]

        boundaries = np.flatnonzero(np.diff(self.codes != 0)) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners, self.positions = expand_counts(self.counts)

        powers = np.cumprod(np.full(len(codes), GOLDEN, np.uint64))
        self._sums = np.cumsum(powers * self.codes)
        self._unshift = powers[::-1] * np.uint64(pow(GOLDEN, -len(codes), 2**64))

    def hashes(
        self, starts: np.ndarray | None = None, ends: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a polynomial hash of each word, or of the given span of it, independent of the rest of the block."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix_hash(
            (self._sums[ends - 1] - self._sums[starts - 1]) * self._unshift[starts]
        )
