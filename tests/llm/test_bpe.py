"""Tests for chunked BPE encoding and decoding against the tokenizers library."""

import random
from array import array

import pytest
from tokenizers import Tokenizer

from tallyhouse.functions.rows import create_literal_table
from tallyhouse.llm.bpe import (
    UNSAFE_CHARACTER_PATTERN,
    ByteBpe,
    ChunkCacheConfig,
    content_defined_chunks,
    decode_tokens,
    encode_texts,
    shared_chunks,
)
from tallyhouse.llm.tables import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize(
    "reuse",
    [ChunkCacheConfig(), ChunkCacheConfig(8, 12, 50, 20)],
    ids=["usual", "tiny chunks"],
)
def test_chunked_encoding_matches_full_text_encoding_and_round_trips(
    spark, path, reuse
):
    parts = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        "\x1c",
        "'s",
        "'ll",
        "'",
        "the",
        "é",
        "😀",
        "日本",
        "42",
        "...",
    ]
    parts += ["<|endoftext|>"]
    rng = random.Random(10)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 9_000,
        prose(0, 30_000),
        *[f"{prose(seed)} {prose(0, 400)}" for seed in range(9)],
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    result_df = encode_texts(documents(spark, texts), path, reuse, round_trip=True)
    assert collect_by_doc_id(result_df, "token_ids", "decoded_text") == expected
    assert (
        collect_by_doc_id(
            decode_tokens(result_df.drop("decoded_text"), path),
            "token_ids",
            "decoded_text",
        )
        == expected
    )


def test_fast_encoder_matches_library_on_all_safe_characters(path):
    encoder = ByteBpe(path)
    tokenizer = Tokenizer.from_file(path)
    safe_chars = [
        chr(code_point)
        for code_point in range(0x10000)
        if not UNSAFE_CHARACTER_PATTERN.match(chr(code_point))
    ]
    for start in range(0, len(safe_chars), 200):
        text = "".join(
            f"a{char}'s {char}1  {char}{char}."
            for char in safe_chars[start : start + 200]
        )
        assert array("i", encoder.encode(text)).tolist() == tokenizer.encode(text).ids


def test_shared_passage_yields_same_chunks_at_different_offsets(spark):
    passage = prose(0, 2_000)
    texts = [f"{prose(1, 7)} {passage}", f"{prose(2, 90)}\n{passage} {prose(3)}"]
    first_chunks, second_chunks = content_defined_chunks(texts, ChunkCacheConfig())
    shared = {row.chunk for row in shared_chunks(documents(spark, texts)).collect()}
    assert ["".join(first_chunks), "".join(second_chunks)] == texts and shared == set(
        first_chunks
    ) & set(second_chunks)
    assert sum(map(len, shared)) > 0.8 * len(passage)


def test_decoding_arbitrary_ids_matches_library(spark, path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    id_sequences = [rng.choices(range(400), k=30) for _ in range(50)] + [
        list(range(50_300)),
        [],
    ]
    encoded_df = create_literal_table(
        spark,
        enumerate([*id_sequences, None, [None, -1, 64]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert collect_by_doc_id(decode_tokens(encoded_df, path), "decoded_text") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))
