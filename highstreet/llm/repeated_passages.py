"""Remove repeated passages from a corpus using a distributed suffix array.

Only the first ``min_length`` bytes of each suffix (its window) are compared. Windows are bucketed
by their anchor, the substring with the minimum hash (a minimizer), so identical windows land in the
same bucket. Adjacent windows usually share an anchor and are shuffled together as one piece of
text. A bucket with a single anchor cannot contain a repeat, so its bytes are never fetched.

Pieces are deduplicated, then the suffixes in each bucket are sorted by
:mod:`highstreet.llm.suffix_sorting`; ties indicate repeats. Buckets with too many distinct pieces
are split recursively using longer anchors, up to the full window. The rolling hash is used only for
bucketing: window equality is checked on the raw bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.corpus import select_id_and_text, read_documents, row_key, stored
from highstreet.llm.suffix_sorting import KEY_BYTES, suffix_ranks
from highstreet.llm.text_batches import to_byte_buffer, concat_ranges, slice_bounds
from highstreet.operators.joins import skew_join, spread

MIN_LENGTH = 400
MAX_PIECES_PER_BUCKET = 256

# Anchor lengths as fractions of the window length. Shorter anchors produce fewer pieces; longer
# anchors produce smaller buckets.
_ANCHOR_LENGTH_RATIOS = (0.4, 0.9, 1.0)
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 2**16
_BYTES_PER_SORT = 2**18


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return each row's UTF-8 ``data`` and its maximal repeated ``spans``.

    A byte is repeated if it belongs to a substring of ``min_length`` bytes that also occurs at
    another position in the same row or any other row. Every occurrence counts, including the first,
    so a duplicate row is fully covered unless it is shorter than ``min_length``. Each span has a
    ``start`` and an exclusive ``end``.
    """
    if min_length < KEY_BYTES:
        raise ValueError(f"min_length must be at least {KEY_BYTES}")
    data = F.col("text").cast("binary").alias("data")
    texts = select_id_and_text(docs).select(
        row_key(), data, F.lit(1).cast("bigint").alias("copies")
    )
    anchor_lengths = [round(ratio * min_length) for ratio in _ANCHOR_LENGTH_RATIOS]
    repeats = _find_repeats(texts, min_length, anchor_lengths, max_pieces)
    return skew_join(texts, repeats, "key", "left").select(
        "key.doc_id", "data", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return each row's ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    ``kept`` stays binary because a span may start or end inside a multi-byte character.
    """
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")("data", "spans").alias(
        "kept"
    )
    return find_repeated_spans(docs, min_length, max_pieces).select(
        "doc_id",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        "spans",
        remaining_bytes,
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; report per-document counts and a hash of the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _find_repeats(
    texts: DataFrame, min_length: int, anchor_lengths: Sequence[int], max_pieces: int
) -> DataFrame:
    """Return the repeated ``spans`` per ``key``, omitting keys with no repeats.

    Each input row represents ``copies`` occurrences of its ``data``.
    """
    anchor_length, *remaining_anchor_lengths = anchor_lengths
    pieces = _fetch_shared_pieces(texts, min_length, anchor_length)
    content_hash = F.unhex(F.sha2("data", 256))
    distinct_pieces = stored(
        pieces.groupBy("bucket", "data").agg(F.sum("copies").alias("copies"))
    ).rows.withColumn("key", content_hash)
    oversized_buckets = stored(
        distinct_pieces.groupBy("bucket").count().filter(F.col("count") > max_pieces),
        buckets=F.count("*"),
    )

    if remaining_anchor_lengths and oversized_buckets.figures["buckets"]:
        to_sort = skew_join(
            distinct_pieces, oversized_buckets.rows, "bucket", "left_anti"
        )
        to_split = skew_join(
            distinct_pieces, oversized_buckets.rows, "bucket", "left_semi"
        ).drop("bucket")
        split_repeats = _find_repeats(
            to_split, min_length, remaining_anchor_lengths, max_pieces
        )
        repeats = _find_repeats_in_buckets(to_sort, min_length).union(
            split_repeats.select("key", F.inline("spans"))
        )
    else:
        repeats = _find_repeats_in_buckets(distinct_pieces, min_length)

    piece_offsets = pieces.select(
        "key", F.col("start").alias("offset"), content_hash.alias("piece")
    )
    absolute_range = F.expr("struct(offset + start AS start, offset + end AS end)")
    return stored(
        skew_join(piece_offsets, repeats.withColumnRenamed("key", "piece"), "piece")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(absolute_range)).alias("ranges"))
        .select("key", _merge_ranges(F.col("ranges")).alias("spans"))
    ).rows


def _fetch_shared_pieces(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the pieces in buckets with more than one anchor, including each piece's ``data``."""
    key_type = texts.schema["key"].dataType.simpleString()
    split_batches = partial(
        _split_into_pieces, min_length=min_length, anchor_length=anchor_length
    )
    schema = f"key {key_type}, start long, length long, bucket long, anchors long"
    pieces = stored(texts.mapInArrow(split_batches, schema))
    shared_buckets = (
        pieces.rows.groupBy("bucket")
        .agg(F.sum("anchors").alias("total"))
        .filter("total > 1")
    )
    pieces_by_key = (
        skew_join(pieces.rows, shared_buckets, "bucket", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length", "bucket")).alias("pieces"))
    )
    pieces_by_key = stored(pieces_by_key).rows
    pieces.discard()

    def with_data(piece: Column) -> Column:
        start = (piece["start"] + 1).cast("int")
        length = piece["length"].cast("int")
        return piece.withField("data", F.substring("data", start, length))

    piece_columns = F.inline(F.transform(F.sort_array("pieces"), with_data))
    return stored(
        skew_join(texts, pieces_by_key, "key").select("key", "copies", piece_columns)
    ).rows


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    splitter = _AnchorSplitter(min_length, anchor_length)
    for batch in batches:
        data, offsets = to_byte_buffer(batch["data"])
        row_indices, chunks = [], []
        for row in np.flatnonzero(np.diff(offsets) >= min_length):
            for chunk in splitter.cut(data[offsets[row] : offsets[row + 1]]):
                row_indices.append(np.full(chunk.shape[1], row))
                chunks.append(chunk)
        if chunks:
            source_rows = batch.select(["key", "copies"]).take(
                np.concatenate(row_indices)
            )
            starts, lengths, buckets, anchor_counts = np.concatenate(chunks, axis=1)
            yield pa.record_batch(
                [
                    source_rows["key"],
                    starts,
                    lengths,
                    buckets,
                    anchor_counts * source_rows["copies"].to_numpy(),
                ],
                ["key", "start", "length", "bucket", "anchors"],
            )


class _AnchorSplitter:
    """Split texts wherever the window's anchor changes, using a polynomial rolling hash."""

    def __init__(self, min_length: int, anchor_length: int):
        self._min_length = min_length
        self._anchor_length = anchor_length
        self._choices = min_length - anchor_length + 1
        size = _WINDOWS_PER_CHUNK + min_length
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64(2 ** size.bit_length() - 1)
        self._powers = np.uint64(_HASH_BASE) ** self._positions
        self._inverse_powers = np.uint64(pow(_HASH_BASE, -1, 2**64)) ** self._positions

    def cut(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a four-row array per text chunk: piece starts, lengths, buckets and anchor counts.

        Periodic text produces consecutive identical anchors. A piece can then contain several
        anchors, but is capped at twice the usual number of windows so that the pieces within a
        long run are identical and can be deduplicated.
        """
        overlap = self._min_length - 1
        for chunk_start in range(0, len(text) - overlap, _WINDOWS_PER_CHUNK):
            chunk = text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + overlap]
            change_points, buckets = self._anchors(chunk)
            blocks = change_points // self._choices
            is_boundary = (buckets[1:] != buckets[:-1]) | (blocks[1:] != blocks[:-1])
            boundary_indices = np.flatnonzero(
                np.concatenate([[True], is_boundary, [True]])
            )
            bounds = np.append(change_points, len(chunk) - overlap)[boundary_indices]
            lengths = np.diff(bounds) + overlap
            anchor_counts = np.diff(boundary_indices)
            yield np.stack(
                [
                    chunk_start + bounds[:-1],
                    lengths,
                    buckets[boundary_indices[:-1]],
                    anchor_counts,
                ]
            )

    def _anchors(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor changes and the hash of each new anchor."""
        length = self._anchor_length
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._inverse_powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[length:] - prefix_sums[:-length]) * self._powers[
            length : len(prefix_sums)
        ]
        minima = hashes & ~self._position_mask | self._positions[: len(hashes)]
        width = 1
        while step := min(width, self._choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        return change_points, hashes[minima[change_points] & self._position_mask].view(
            np.int64
        )


def _find_repeats_in_buckets(pieces: DataFrame, min_length: int) -> DataFrame:
    """Return the repeated ranges within each distinct piece."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_ranges(batch, min_length)
            for batch in _rebatch_by_bucket(batches)
        )

    sorted_pieces = spread(pieces, "bucket").sortWithinPartitions("bucket")
    return stored(
        sorted_pieces.mapInArrow(process_partition, "key binary, start long, end long")
    ).rows


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces already sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for row_slice in slice_bounds(batch["data"], _BYTES_PER_SORT):
            combined = pa.concat_batches([*pending, batch[row_slice]])
            buckets = combined["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [combined[last_bucket_start:]]
            if last_bucket_start:
                yield combined[:last_bucket_start]
    yield from pending


def _find_repeated_ranges(pieces: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    text, offsets = to_byte_buffer(pieces["data"])
    window_counts = np.diff(offsets) - min_length + 1
    piece_indices = np.repeat(np.arange(len(pieces)), window_counts)
    window_starts = concat_ranges(offsets[:-1], window_counts)
    ranks = suffix_ranks(
        text, window_starts, pieces["bucket"].to_numpy()[piece_indices], min_length
    )
    occurrences = np.bincount(ranks, pieces["copies"].to_numpy()[piece_indices])[ranks]

    is_repeated = np.zeros(len(text), bool)
    is_repeated[window_starts] = occurrences > 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, side="right") - 1
    start = run_starts - offsets[rows]
    end = run_ends + min_length - 1 - offsets[rows]
    return pa.record_batch(
        {"key": pieces["key"].take(rows), "start": start, "end": end}
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(ranges, index - 1)["end"] < F.get(ranges, index)["start"]
        return F.coalesce(has_gap, F.lit(True))

    first_ranges = F.filter(ranges, lambda _, index: has_gap_before(index))
    last_ranges = F.filter(ranges, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        (remove_from_text(text.as_py(), text_spans) for text, text_spans in rows),
        pa.binary(),
    )
