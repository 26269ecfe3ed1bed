"""Executor-side helpers for slicing Arrow text batches by size and tokenizing them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_SLICE = 2 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary``; text i has ``lengths[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def slice_bounds(
    texts: pa.Array, max_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[slice]:
    """Return row slices of roughly ``max_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*start_rows, len(texts)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]


def encode_whitespace_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    token_counts = tokens.value_lengths().to_numpy()
    lengths = sum_segments(is_word.to_numpy(zero_copy_only=False), token_counts)
    return EncodedWords(words.dictionary, words.indices.to_numpy(), lengths)


def encode_alphanumeric_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase alphanumeric words and dictionary-encode them."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N}\p{M} ]+", " "
    )
    return encode_whitespace_words(normalized)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths. Empty segments sum to 0."""
    totals = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    is_nonempty = lengths > 0
    starts = np.cumsum(lengths) - lengths
    totals[is_nonempty] = np.add.reduceat(
        values, starts[is_nonempty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
