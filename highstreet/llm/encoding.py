"""Executor-side encoding of texts to token ids with the ``tokenizers`` library.

A byte-level tokenizer never merges a non-whitespace character with following whitespace, or a letter
with punctuation. Texts can be split at these boundaries, so each distinct word is encoded once.
"""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from highstreet.llm.text_batches import (
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
    sum_segments,
)

MAX_CACHE_BYTES = 64 * 2**20

# The tokenizer is fastest on strings of about this many words.
_WORDS_PER_STRING = 64


class Encoder:
    """Encodes whole texts with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core; extra threads would only add CPU and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )


class WordCachingEncoder(Encoder):
    """Encoder for plain byte-level tokenizers, with a size-bounded cache of token ids per word."""

    def __init__(self, definition: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._max_cache_bytes = max_cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        cache_idx = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_idx][codes]
        counts = np.diff(self._offsets)[cache_idx][codes]
        words_per_text = np.diff(np.searchsorted(word_offsets, text_offsets))
        return self._ids[concat_ranges(starts, counts)], sum_segments(
            counts, words_per_text
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._max_cache_bytes
        ):
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        """Encode words as concatenated strings, split the ids by byte length, and cache them."""
        data, offsets = to_byte_buffer(words)
        is_string_boundary = ~_safe_split_mask(data)[offsets]
        is_string_boundary[::_WORDS_PER_STRING] = True
        ids, _ = super().encode(from_byte_buffer(data, offsets[is_string_boundary]))
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], side="right"
        )
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        self._words = pa.chunked_array([*self._words.chunks, words])
        pa.default_memory_pool().release_unused()


def create_encoder(definition: str) -> Encoder:
    """Return the fastest encoder that matches the library's ids for a JSON tokenizer definition."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_stays_within_word, config["added_tokens"]))
    )
    return (
        WordCachingEncoder(definition) if is_plain_byte_level else Encoder(definition)
    )


def _stays_within_word(token: dict) -> bool:
    data = np.frombuffer(token["content"].encode(), np.uint8)
    uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return _between(data, 0x21, 0x7E).all() and not (
        uses_context or _safe_split_mask(data).any()
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where a split cannot change the encoding.

    Non-ASCII whitespace has the UTF-8 lead byte C2 if it is two bytes long, and E1 to E3 if three.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & ~_between(prev3, 0xE1, 0xE3)
    is_letter = _between(padded[2:] | 0x20, ord("a"), ord("z"))
    is_line_end = after_non_space & (current == ord("\n"))

    can_split = is_line_end | after_non_space & (current == ord(" "))
    can_split |= is_letter[:-1] & ((current == ord(",")) | (current == ord(".")))
    can_split[1:] |= is_line_end[:-1] & is_letter[2:]
    return can_split


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)
