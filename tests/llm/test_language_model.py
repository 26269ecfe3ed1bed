"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from highstreet.llm.language_model import score_documents
from tests.llm.corpora import Doc, create_corpus_df, prose, tokenize
from tests.support.comparing import assert_rows


def compute_expected_rows(
    docs: list[Doc], reference: list[Doc] | None, order: int
) -> list[tuple]:
    counts = Counter()
    self_count = int(reference is None)
    for doc in docs if reference is None else reference:
        words = tokenize(doc.text)
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(size))))

    def score_ngram(ngram: tuple) -> tuple[float, int]:
        if not ngram:
            return 1 / max(counts[()] - self_count, 1), 0
        if counts[ngram] > self_count:
            return (counts[ngram] - self_count) / (counts[ngram[:-1]] - self_count), 0
        lower_order_score, backoffs = score_ngram(ngram[1:])
        return 0.4 * lower_order_score, backoffs + 1

    rows = []
    for doc in docs:
        words = tuple(tokenize(doc.text))
        scores = [
            score_ngram(words[max(end - order, 0) : end])
            for end in range(1, len(words) + 1)
        ]
        total = math.fsum(math.log10(value) for value, _ in scores)
        perplexity = 10 ** (-total / len(words)) if words else None
        rows.append(
            (
                doc.doc_id,
                len(words),
                sum(steps for _, steps in scores),
                total,
                perplexity,
            )
        )
    return rows


def test_scores_match_recursive_definition(spark, docs):
    assert_rows(
        score_documents(create_corpus_df(spark, docs)),
        compute_expected_rows(docs, None, 3),
    )


@pytest.mark.parametrize(("order", "passes"), [(1, 2), (5, 1)])
def test_supports_custom_ngram_order_and_reference_corpus(spark, order, passes):
    reference = [Doc(index, prose(index, 300, 4)) for index in range(12)]
    docs = [Doc(index, prose(-index, index, 6)) for index in range(20)]

    scored_df = score_documents(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, reference),
        order,
        passes=passes,
    )
    assert_rows(scored_df, compute_expected_rows(docs, reference, order))


def test_score_matches_hand_computed_value(spark):
    reference_df = create_corpus_df(
        spark, [Doc(1, "a b c"), Doc(2, "A, b d"), Doc(3, "c a")]
    )
    row = score_documents(
        create_corpus_df(spark, [Doc(4, "a b c a d z")]), reference_df, passes=1
    ).first()

    factors = [3 / 8, 2 / 3, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 1 / 8, 0.4**3 * 1 / 8]
    assert (row.n_words, row.n_backoffs) == (6, 6)
    assert row.log10_score == pytest.approx(math.log10(math.prod(factors)))


def test_scores_are_unchanged_when_shards_exceed_hash_join_limit(spark, monkeypatch):
    monkeypatch.setattr("highstreet.llm.language_model._MAX_HASHED_NGRAMS", 1)
    docs = [Doc(index, prose(index, 100, 5)) for index in range(20)]
    assert_rows(
        score_documents(create_corpus_df(spark, docs), passes=1),
        compute_expected_rows(docs, None, 3),
    )
