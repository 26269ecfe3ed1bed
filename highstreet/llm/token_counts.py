"""Count greedy WordPiece tokens in linear time without materializing the tokens.

The vocabulary is compiled into a trie with failure links (Song et al., "Fast WordPiece
Tokenization", 2021). When the next byte has no edge, the failure link leads to the node for the
remaining suffix and pops a precomputed number of tokens, so matching never backtracks.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from highstreet.llm.corpus import select_id_and_text, read_documents
from highstreet.llm.text_batches import (
    encode_whitespace_words,
    sum_segments,
    slice_text_batches,
)
from highstreet.llm.vocabularies import read_word_pieces

_ROOT = 0
# Each distinct word is tokenized once per slice, so larger slices reduce repeated work.
_TEXT_BYTES_PER_SLICE = 4 * 2**20


class LongestMatchAutomaton(NamedTuple):
    """A trie storing each node's edges by byte, failure link and failure pop count."""

    edges: list[dict[int, int]]
    links: list[int | None]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "LongestMatchAutomaton":
        """Build the automaton from word pieces. Word-initial pieces must start with a space."""
        automaton = cls([{}], [None], [0])
        terminals = {automaton._insert(piece) for piece in pieces}
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in automaton.edges[parent].items():
                failure = (
                    (_ROOT, 1)
                    if node in terminals
                    else automaton._failure_after(parent, byte)
                )
                automaton.links[node], automaton.pops[node] = failure
                queue.append(node)
        return automaton

    def count_pieces(self, word: bytes) -> int:
        """Count a word's longest-match-first pieces, or return 0 if it cannot be tokenized."""
        edges, links, pops = self
        node, num_pieces = _ROOT, 0
        for byte in b" " + word:
            while byte not in edges[node]:
                num_pieces += pops[node]
                if (node := links[node]) is None:
                    return 0
            node = edges[node][byte]
        while node != _ROOT:
            num_pieces += pops[node]
            if (node := links[node]) is None:
                return 0
        return num_pieces

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self.edges[node].setdefault(byte, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
                self.links.append(None)
                self.pops.append(0)
        return node

    def _failure_after(self, parent: int, byte: int) -> tuple[int | None, int]:
        """Follow the parent's failure links until ``byte`` matches, summing the pop counts."""
        node = self.links[parent]
        num_pops = self.pops[parent]
        while node is not None and byte not in self.edges[node]:
            node, num_pops = self.links[node], num_pops + self.pops[node]
        return (None, 0) if node is None else (self.edges[node][byte], num_pops)


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` for each row without a shuffle.

    Words are split on ASCII whitespace and case is preserved. A word that cannot be tokenized
    counts as one unknown token. All three counts are zero for a text with no words.
    """
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(
        tuple(LongestMatchAutomaton.of(pieces))
    )

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = LongestMatchAutomaton(*broadcast_trie.value)
        for batch in slice_text_batches(batches, _TEXT_BYTES_PER_SLICE):
            words = encode_whitespace_words(batch["text"])
            unique_words = words.vocabulary.cast(pa.large_binary()).to_pylist()
            counts = np.fromiter(map(automaton.count_pieces, unique_words), np.int64)[
                words.codes
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.lengths,
                    "n_tokens": sum_segments(np.maximum(counts, 1), words.lengths),
                    "n_unknown": sum_segments(counts == 0, words.lengths),
                }
            )

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return select_id_and_text(docs).mapInArrow(count_batch_tokens, schema)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    return count_tokens(
        read_documents(spark, data_dir), read_word_pieces(tokenizer_path)
    )
