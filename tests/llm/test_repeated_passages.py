"""Tests for suffix sorting and repeated passage removal against brute-force window counting."""

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from highstreet.llm.repeated_passages import (
    remove_repeated_passages,
    repeated_passage_removal,
)
from highstreet.llm.suffix_sorting import suffix_ranks
from tests.llm.corpora import (
    Doc,
    edited,
    create_corpus_df,
    make_edge_case_docs,
    prose,
    load_sample_docs,
)
from tests.support.comparing import assert_rows


def compute_expected_rows(docs: list[Doc], length: int) -> list[tuple]:
    texts = [(doc.text or "").encode() for doc in docs]
    windows = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc, text, doc_windows in zip(docs, texts, windows):
        is_duplicate = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                is_duplicate[i : i + length] = True
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        rows.append(
            (doc.doc_id, len(text), list(zip(bounds[::2], bounds[1::2])), deduplicated)
        )
    return rows


def assert_matches_reference(
    spark, docs: list[Doc], length: int, **options: int
) -> None:
    actual = remove_repeated_passages(
        create_corpus_df(spark, docs), length, **options
    ).collect()
    rows = [
        (doc_id, size, list(map(tuple, spans)), text)
        for doc_id, size, spans, text in actual
    ]
    assert sorted(rows, key=repr) == sorted(
        compute_expected_rows(docs, length), key=repr
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 30, b"ab" * 20]), min_size=1
    ),
    st.integers(8, 60),
    st.integers(1, 200),
)
def test_suffix_ranks_match_sorted_prefix_order(parts, depth, group_size):
    text = b"".join(parts * 2).ljust(depth, b"b")
    starts = np.arange(len(text) - depth + 1)
    keys = [
        (start // group_size, text[start : start + depth]) for start in starts.tolist()
    ]
    sorted_entries = enumerate(sorted(keys))
    rank_by_key = {
        key: next(run)[0]
        for key, run in groupby(sorted_entries, lambda entry: entry[1])
    }

    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), starts, starts // group_size, depth
    )
    assert ranks.tolist() == [rank_by_key[key] for key in keys]


def test_job_digests_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in compute_expected_rows(
            load_sample_docs(sample_dir), 400
        )
    ]
    assert_rows(repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, docs):
    assert_matches_reference(spark, docs, 400)


def test_repeated_passage_requires_min_length_within_one_document(spark):
    exact, short, halves = (
        prose(name, 200)[:400] for name in ("exact", "short", "halves")
    )
    texts = [
        f"<{exact}>",
        f"é{exact}{exact}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
        halves[:200],
        halves[200:],
        halves,
        "x" * 400,
        "y" * 401,
        "abc" * 134,
        "def" * 135,
    ]
    assert_matches_reference(spark, [Doc(*row) for row in enumerate(texts)], 400)


def test_splits_skewed_buckets_without_missing_duplicates(spark):
    passage = prose("shared", 14)
    texts = [
        f"{prose(index, 9, 3)} {passage} {prose(-index, 9, 3)}" for index in range(150)
    ]
    texts += [edited(prose("copied", 60), index, 2) for index in range(80)]
    assert_matches_reference(
        spark, [Doc(*row) for row in enumerate(texts)], 50, max_pieces=3
    )
