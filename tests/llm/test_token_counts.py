"""Tests comparing WordPiece token counts with greedy matching and the tokenizers library."""

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.tables import resolve_tokenizer_path
from tallyhouse.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    load_word_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def greedy_token_count(word, vocabulary):
    token_count = 0
    while word:
        prefix = "##" if token_count else ""
        match_length = max(
            (
                end
                for end in range(1, len(word) + 1)
                if prefix + word[:end] in vocabulary
            ),
            default=0,
        )
        if not match_length:
            return None
        word, token_count = word[match_length:], token_count + 1
    return token_count


def test_automaton_count_equals_greedy_longest_match_count():
    rng = random.Random(8)

    def generate_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(300):
        vocabulary = {
            rng.choice(["", "##", "##"]) + generate_word(5)
            for _ in range(rng.randint(0, 40))
        }
        automaton = WordPieceAutomaton(vocabulary)
        for word in (generate_word(12) for _ in range(40)):
            assert automaton.count(word) == greedy_token_count(word, vocabulary), (
                word,
                vocabulary,
            )


def test_token_counts_match_word_piece_tokenizer(spark):
    vocabulary = load_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    token_to_id = {token: index for index, token in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "ab" * 200,
        "Don't ##stop—«now», 3.14 𒀀x!",
        prose(0, 30_000),
        *map(prose, range(20)),
    ]
    expected_ids = [tokenizer.encode(text or "").ids for text in texts]
    counts_df = count_tokens(documents(spark, texts), vocabulary)
    assert collect_by_doc_id(counts_df, "n_tokens", "n_unknown") == [
        (len(ids), ids.count(0)) for ids in expected_ids
    ]


def test_long_word_is_counted_without_truncation():
    assert (
        WordPieceAutomaton(["a", "##a", "##aaa", "##" + "a" * 50 + "b"]).count(
            "a" * 300_002
        )
        == 100_002
    )
