"""Byte-level BPE encoding and decoding, with caching of chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks regardless of its
offset. Spark counts chunks across the corpus, encodes the repeated ones once and broadcasts the results.

A chunk boundary can split a token, so the text around each boundary is re-encoded. That region extends in both
directions, across whole chunks if necessary, to a position where chunk-level and full-text encoding must agree:
the end of a word followed by whitespace, which no pre-token spans and no pre-tokenizer rule looks across.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    inline,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.functions.text import quoted
from tallyhouse.llm.blocks import (
    iter_block_ranges,
    to_code_points,
    to_list_array,
    make_block_udf,
)
from tallyhouse.llm.frames import stored, text_or_empty, with_struct_fields

# The split pattern used by byte-level pre-tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches from the first to the last word end that is followed by whitespace.
STABLE_SPAN_PATTERN = re.compile(r"(?<=\S)[ \n].*\S(?=[ \n])", re.DOTALL)

# Outside these stable Unicode blocks, regex engines may disagree on which characters are letters.
UNSAFE_CHARACTER_PATTERN = re.compile(
    r"[^\x00-\u052F\u1E00-\u206F\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]"
)

# The 32-bit golden ratio constant, used as the base of the rolling hash.
ROLLING_BASE = 0x9E3779B1
ROLLING_WINDOW = 16


@dataclass(frozen=True)
class ChunkCacheConfig:
    """Chunking and cache size settings. These never affect the output tokens.

    Chunks average ``mean_length`` characters and are capped at ``max_length``. The top ``shared_chunks`` by work saved
    are encoded once per corpus, which bounds the broadcast size. Each task caches ``task_chunks`` more locally.
    """

    mean_length: int = 256
    max_length: int = 1024
    shared_chunks: int = 20_000
    task_chunks: int = 30_000


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file, which is only needed on the driver."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        spec = json.loads(self._definition)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer, so joins can't be repaired"
            )
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._pieces = pa.array([*_token_bytes(spec), b""], pa.binary())
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        self._merged = np.array(
            [vocab["".join(pair).replace(" ", "")] for pair in merges]
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding | None:
        """A faster tiktoken encoder that uses token ids as merge ranks, or None if the ids are not in merge order."""
        if (np.diff(self._merged) < 0).any():
            return None
        merged_ids = set(self._merged.tolist())
        ranks = {
            piece: i
            for i, piece in enumerate(self._pieces.to_pylist())
            if len(piece) == 1 or i in merged_ids
        }
        return tiktoken.Encoding(
            "chunks",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> bytes:
        """Encode a text into token ids packed as 32-bit integers."""
        needs_fallback = len(text) > 4096 or any(map(text.__contains__, self._added))
        if (
            needs_fallback
            or not self._quick
            or not text.isascii()
            and UNSAFE_CHARACTER_PATTERN.search(text)
        ):
            return array(
                "i", self._general.encode(text, add_special_tokens=False).ids
            ).tobytes()
        return array("i", self._quick.encode_ordinary(text)).tobytes()

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids into a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        pieces = self._pieces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(
                pieces, pc.list_value_length(token_ids).fill_null(0).to_numpy()
            ),
            b"",
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def content_defined_chunks(
    texts: list[str], config: ChunkCacheConfig
) -> list[list[str]]:
    """Split each text after every window whose rolling hash is under a threshold, and at the maximum chunk length."""
    hashes, offsets = to_code_points(texts)
    width = 1
    while width < ROLLING_WINDOW:
        hashes = (
            hashes[:-width] * np.uint32(pow(ROLLING_BASE, width, 2**32))
            + hashes[width:]
        )
        width *= 2
    boundaries = (
        np.flatnonzero(
            (hashes + 1) * np.uint32(ROLLING_BASE) <= (2**32 - 1) // config.mean_length
        )
        + ROLLING_WINDOW
    )
    lows = np.searchsorted(boundaries, offsets[:-1] + ROLLING_WINDOW)
    highs = np.searchsorted(boundaries, offsets[1:] - 1)
    return [
        [
            text[pos : min(pos + config.max_length, end)]
            for start, end in pairwise(
                [0, *(boundaries[low:high] - offset).tolist(), len(text)]
            )
            for pos in range(start, end, config.max_length)
        ]
        for text, offset, low, high in zip(texts, offsets, lows, highs)
    ]


def shared_chunks(
    docs: DataFrame,
    config: ChunkCacheConfig = ChunkCacheConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``config.shared_chunks`` repeated chunks by duplicate bytes, as a ``chunk`` column.

    Counting shuffles only hashes. Each selected chunk is then recovered by re-chunking one text that contains it.
    """
    texts = docs.select(text_or_empty(text_column).alias("text")).withColumn(
        "source", xxhash64("text")
    )
    chunk_counts = (
        texts.select("source", _explode_chunks(config, "hash", "size"))
        .groupBy("hash", "size")
        .agg((count("*") - 1).alias("repeats"), F.min("source").alias("source"))
    )
    top_chunks = (
        chunk_counts.filter("repeats > 0")
        .orderBy(expr("repeats * size").desc(), "hash")
        .limit(config.shared_chunks)
    )
    top_chunks = broadcast(stored(top_chunks, "chunks"))
    chunks = texts.join(top_chunks, "source", "semi").select(
        _explode_chunks(config, "hash", "chunk")
    )
    return stored(
        chunks.join(top_chunks, "hash", "semi").select("chunk").distinct(), "chunks"
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    config: ChunkCacheConfig = ChunkCacheConfig(),
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids``, identical to encoding the full text without truncation, padding or added special tokens.

    With ``round_trip``, the same task also adds ``decoded_text`` as in ``decode_tokens``. A special token that appears
    literally in a text is encoded as its id. Null or empty texts produce no ids. Texts are never shuffled. See the
    package docstring for how duplicate rows and column name conflicts are handled.
    """
    tokenizer = ByteBpe(tokenizer_file)

    def encode_chunks(chunks: list[str]) -> dict:
        return dict(
            zip(
                ("start", "end", "ids"),
                zip(*[_encode_chunk(tokenizer, chunk) for chunk in chunks]),
            )
        )

    chunk_encoding = make_block_udf(encode_chunks, "start int, end int, ids binary")(
        col("chunk")
    )
    encoded_chunks = with_struct_fields(
        shared_chunks(docs, config, text_column), chunk_encoding
    ).collect()
    encoding_by_chunk = {
        chunk: (start, end, bytes(ids)) for chunk, start, end, ids in encoded_chunks
    }
    shared_cache = docs.sparkSession.sparkContext.broadcast(encoding_by_chunk)
    task_cache = {}

    def encode(texts: list[str]) -> dict:
        if len(task_cache) > config.task_chunks:
            task_cache.clear()
        packed = [
            _merge_chunk_tokens(tokenizer, chunks, shared_cache.value, task_cache)
            for chunks in content_defined_chunks(texts, config)
        ]
        token_ids = to_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )
        return {
            "token_ids": token_ids,
            "decoded_text": tokenizer.decode(token_ids) if round_trip else None,
        }

    schema = (
        "token_ids array<int>, decoded_text string"
        if round_trip
        else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, make_block_udf(encode, schema)(text_or_empty(text_column))
    )


def decode_tokens(
    encoded: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, keeping special tokens and replacing invalid UTF-8 with U+FFFD.

    Null and out-of-vocabulary ids are skipped; a null or empty array decodes to an empty string.
    """
    tokenizer = ByteBpe(tokenizer_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_block_ranges(pc.list_value_length(batch)):
                yield pa.array(tokenizer.decode(batch[start:end]), pa.string())

    return encoded.withColumn(
        "decoded_text", arrow_udf(decode, "string")(col(quoted(ids_column)))
    )


def _explode_chunks(config: ChunkCacheConfig, *fields: str) -> Column:
    """Explode ``text`` into one row per chunk, with the requested fields out of ``hash``, ``size`` and ``chunk``."""

    def chunk_texts(texts: list[str]) -> dict:
        chunks_by_text = content_defined_chunks(texts, config)
        chunks = [
            chunk.encode() for text_chunks in chunks_by_text for chunk in text_chunks
        ]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )
        chunk_strings = pa.array(chunks, pa.binary()).cast(pa.string())
        columns = {
            "hash": hashes,
            "size": pc.binary_length(chunk_strings),
            "chunk": chunk_strings,
        }
        rows = pa.StructArray.from_arrays([columns[name] for name in fields], fields)
        return {
            "chunks": to_list_array(
                rows, [len(text_chunks) for text_chunks in chunks_by_text]
            )
        }

    types = {"hash": "long", "size": "int", "chunk": "string"}
    fields_ddl = ", ".join(f"{name}: {types[name]}" for name in fields)
    return inline(
        make_block_udf(chunk_texts, f"chunks array<struct<{fields_ddl}>>")(col("text"))[
            "chunks"
        ]
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE in which only the split pattern is sensitive to whitespace."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    has_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_whitespace_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in added_tokens
    )
    return (
        spec["model"]["type"] == "BPE"
        and has_standard_split
        and not spec["normalizer"]
        and not has_whitespace_tokens
    )


def _token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes for each token id. The file stores printable bytes as is and others as code points from 256."""
    byte_decoder = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == ord(" ") or not chr(byte).isprintable()
            ),
            256,
        )
    )
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _encode_chunk(tokenizer: ByteBpe, chunk: str) -> tuple[int, int, bytes]:
    """Return the start, end and token ids of the chunk's stable span, whose encoding is independent of context."""
    match = STABLE_SPAN_PATTERN.search(chunk)
    return (*match.span(), tokenizer.encode(match[0])) if match else (0, 0, b"")


def _merge_chunk_tokens(
    tokenizer: ByteBpe, chunks: list[str], shared_cache: Mapping, task_cache: dict
) -> bytes:
    """Concatenate the token ids of a text's chunks, re-encoding the text around chunk boundaries."""
    ids, boundary_parts = [], []
    for chunk in chunks:
        cached = shared_cache.get(chunk) or task_cache.get(chunk)
        start, end, stable_ids = cached or task_cache.setdefault(
            chunk, _encode_chunk(tokenizer, chunk)
        )
        if stable_ids:
            ids += (
                tokenizer.encode("".join([*boundary_parts, chunk[:start]])),
                stable_ids,
            )
            boundary_parts = []
        boundary_parts.append(chunk[end:])
    return b"".join([*ids, tokenizer.encode("".join(boundary_parts))])
