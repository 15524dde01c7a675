"""Greedy WordPiece token counting in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

The vocabulary is stored in a trie. When a character has no matching edge, a failure link points to the node for the
suffix left after popping the longest matching tokens, and each node stores the number of tokens popped. This avoids
backtracking and never materializes the tokens.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from itertools import groupby
from string import punctuation
from unicodedata import category

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.blocks import make_block_udf
from tallyhouse.llm.frames import text_or_empty, with_struct_fields

CONTINUATION, WORD_START = "##", "▁"
ROOT, CONTINUATION_ROOT = 0, 1

# Per-task token count cache limits: maximum number of entries and maximum word length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40

# Pack the unknown-word count above the token count at this bit offset, so a single sum aggregates both.
UNKNOWN_SHIFT = 32


class WordPieceAutomaton:
    """Counts the WordPiece tokens in a word, using a vocabulary whose continuation tokens start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)

        queue = deque([ROOT, CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = CONTINUATION_ROOT, 1
                    continue
                fallback = self.failure[parent]
                n_popped = self.popped[parent]
                while fallback is not None and character not in self.edges[fallback]:
                    fallback, n_popped = (
                        self.failure[fallback],
                        n_popped + self.popped[fallback],
                    )
                if fallback is not None:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][character],
                        n_popped,
                    )

    def _insert(self, piece: str) -> int:
        unprefixed = piece.removeprefix(CONTINUATION) or piece
        node = ROOT if unprefixed == piece else CONTINUATION_ROOT
        for character in unprefixed:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def count(self, word: str) -> int | None:
        """Return the word's longest-match-first token count, or None if it cannot be tokenized."""
        edges, node, n_tokens = self.edges, ROOT, 0
        for character in word:
            while character not in edges[node]:
                node, n_tokens = self.failure[node], n_tokens + self.popped[node]
                if node is None:
                    return None
            node = edges[node][character]
        while node != CONTINUATION_ROOT:
            node, n_tokens = self.failure[node], n_tokens + self.popped[node]
            if node is None:
                return None
        return n_tokens


def load_word_pieces(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters may also start a word."""
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix(WORD_START)
        for piece in pieces
        if piece.startswith(WORD_START) or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION + piece for piece in pieces}
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and WORD_START not in piece
    )


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` (whitespace-delimited), ``n_tokens`` and ``n_unknown`` columns.

    As in standard WordPiece, each punctuation mark is tokenized as a separate word, and a word that cannot be
    tokenized counts as one unknown token. Words have no length limit. All counts are 0 for null, empty or blank text.
    No shuffle is required. See the package docstring for handling of duplicate rows and column name collisions.
    """
    cache = _TokenCountCache(WordPieceAutomaton(vocabulary))

    def count_block(texts: list[str]) -> dict:
        words_per_text = [text.split() for text in texts]
        totals = [
            divmod(sum(map(cache.__getitem__, words)), 1 << UNKNOWN_SHIFT)
            for words in words_per_text
        ]
        unknown_counts, token_counts = zip(*totals)
        return {
            "n_words": list(map(len, words_per_text)),
            "n_tokens": token_counts,
            "n_unknown": unknown_counts,
        }

    return with_struct_fields(
        docs,
        make_block_udf(count_block, "n_words long, n_tokens long, n_unknown long")(
            text_or_empty(text_column)
        ),
    )


class _TokenCountCache(dict):
    """Cache of packed token and unknown counts per whitespace-delimited word, computed on a cache miss."""

    def __init__(self, automaton: WordPieceAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        parts = [word] if word.isalnum() else _split_on_punctuation(word)
        if len(parts) > 1:
            packed_counts = sum(map(self.__getitem__, parts))
        else:
            packed_counts = self.automaton.count(word) or 1 + (1 << UNKNOWN_SHIFT)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = packed_counts
        return packed_counts


def _split_on_punctuation(word: str) -> list[str]:
    runs = groupby(
        word,
        lambda character: character in punctuation or category(character)[0] == "P",
    )
    return [
        part
        for is_punctuation, run in runs
        for part in (run if is_punctuation else ["".join(run)])
    ]
