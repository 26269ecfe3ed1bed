"""Tests for the token store's lossless round trip and file layout."""

import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highstreet.llm.encoding import WordCachingEncoder, create_encoder
from highstreet.llm.token_store import (
    TokenLayout,
    read_token_store,
    token_store_checksums,
    write_token_store,
)
from highstreet.llm.vocabularies import read_tokenizer_definition
from tests.llm.corpora import create_corpus_df, load_sample_docs
from tests.support.comparing import assert_rows
from tests.support.plans import get_physical_plan

FRAGMENTS = [*"   \n\t\x00\x1c\x85\xa0 　é日😀7.,'\nZ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordCachingEncoder(read_tokenizer_definition(), max_cache_bytes=2000)


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(token_ids, np.cumsum(counts))[:-1]]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=6)
)
def test_word_cache_does_not_change_token_ids(forgetful_encoder, library_ids, texts):
    assert encode_texts(forgetful_encoder, texts) == list(map(library_ids, texts))


def test_normalizing_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "Some  WORDS,\nand more "]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(create_encoder(read_tokenizer_definition(path)), texts) == [
        e.ids for e in expected
    ]


def test_round_trip_preserves_token_ids_and_sorts_by_doc_id(
    spark, tmp_path, library_ids, docs
):
    write_token_store(create_corpus_df(spark, reversed(docs)), str(tmp_path / "store"))
    store_df = read_token_store(spark, str(tmp_path / "store"))

    expected = [(doc.doc_id, [*library_ids(doc.text), 0]) for doc in docs]
    assert_rows(store_df.select("doc_id", "token_ids"), expected)
    rows = store_df.orderBy("start").collect()
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) for row in rows),
    ][:-1]


def test_job_returns_offsets_and_checksums(spark, sample_dir, library_ids):
    expected, offset = [], 0
    for doc in sorted(load_sample_docs(sample_dir)):
        token_ids = [*library_ids(doc.text), 0]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((doc.doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert_rows(token_store_checksums(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_file_layout_supports_selective_reads(
    spark, sample_dir, tmp_path, encoding, name
):
    docs = load_sample_docs(sample_dir)
    store_dir = tmp_path / "store"
    layout = TokenLayout(encoding, row_group_bytes=30_000, page_bytes=5_000)
    write_token_store(create_corpus_df(spark, docs), str(store_dir), layout=layout)

    files = [pq.ParquetFile(path) for path in sorted(store_dir.glob("*.parquet"))]
    stored_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == sorted(doc.doc_id for doc in docs)
    assert all(file.num_row_groups > 1 for file in files)
    id_column, token_column = (
        files[0].metadata.row_group(0).column(index) for index in (0, 4)
    )
    assert id_column.has_column_index and token_column.has_offset_index
    assert name in token_column.encodings

    store_df = read_token_store(spark, str(store_dir))
    assert "EqualTo(doc_id,7)" in get_physical_plan(store_df.filter("doc_id = 7"))
    assert "token_ids" not in get_physical_plan(
        store_df.select("doc_id", "start", "n_tokens")
    )
