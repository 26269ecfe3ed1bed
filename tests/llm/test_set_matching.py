"""Tests for the disk usage and shuffle volume of set matching."""

import pytest

from highstreet.llm import set_matching
from highstreet.operators import joins
from highstreet.session import session_settings
from tests.support.comparing import assert_rows
from tests.support.plans import LARGE_DATA_CONFIG, count_shuffled_rows


@pytest.mark.parametrize("copies", [1, 2])
def test_no_step_shuffles_all_member_set_pairs(spark, monkeypatch, copies):
    df = spark.range(40).selectExpr(
        "id AS doc_id",
        "array_append(sequence(id * 500, id * 500 + 498), 99999) AS signatures",
    )
    df = df.crossJoin(spark.range(copies)).drop("id")
    shuffle_counts = []
    original_stored = set_matching.stored

    def stored_spy(input_df, **kwargs):
        if {"member", "set_id"} <= set(input_df.columns):
            shuffle_counts.append(count_shuffled_rows(input_df))
        return original_stored(input_df, **kwargs)

    monkeypatch.setattr(set_matching, "stored", stored_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = set_matching.with_similarity_classes(df).select(
            "doc_id", "class_id"
        )
        assert_rows(result_df, [(doc_id, doc_id) for doc_id in range(40)] * copies)
    assert max(shuffle_counts) < 0.6 * 40 * 500


def test_sets_without_candidates_are_not_indexed_or_shuffled(spark, monkeypatch):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "sequence(id % 499 * 300, id % 499 * 300 + 299) AS signatures"
    )
    shuffle_counts = []
    original_stored = set_matching.stored

    def stored_spy(input_df, **kwargs):
        shuffle_counts.append(count_shuffled_rows(input_df))
        return original_stored(input_df, **kwargs)

    monkeypatch.setattr(set_matching, "stored", stored_spy)
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0)
    with session_settings(spark, LARGE_DATA_CONFIG):
        result_df = set_matching.with_similarity_classes(df).select(
            "doc_id", "class_id"
        )
        assert count_shuffled_rows(result_df) < 20
        assert_rows(result_df, [(doc_id, doc_id % 499) for doc_id in range(500)])
    assert sum(shuffle_counts) < 0.6 * 500 * 300


@pytest.mark.parametrize("sieve_words", [1, joins._SIEVE_WORDS])
def test_pruning_keeps_sets_at_threshold_and_edge_case_rows(
    spark, monkeypatch, sieve_words
):
    # Worst case: every member is sampled, and each missing member breaks two distinct pairs.
    sampled_rows = spark.range(10_000).filter("pmod(xxhash64(id), 100) < 10").collect()
    members = sorted(member for (member,) in sampled_rows)
    members_a = members[:100]
    members_b = members[100:200]
    cases = [
        (1, members_a, 1),
        (2, sorted(set(members_a) - set(members_a[1:41:2])), 1),
        (3, members_b, 3),
        (4, sorted(set(members_b) - set(members_b[1:43:2])), 4),
        (None, members_a, 1),
        (None, members[200:300], None),
        *[(None, members[300:400], None)] * 2,
        *[(5, members[400:500], 5)] * 2,
        (2, members[500:600], 2),
        (6, [], 6),
        (7, [], 6),
        (8, None, 6),
        *[(i, [*range(1000 * i, 1000 * i + 100)], i) for i in range(20, 120)],
    ]
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", sieve_words)

    df = spark.createDataFrame(
        cases, "doc_id long, signatures array<long>, number long"
    )
    result_df = set_matching.with_similarity_classes(df)
    assert result_df.columns == [*df.columns, "class_id"]
    expected = [(doc_id, class_id, class_id) for doc_id, _, class_id in cases]
    assert_rows(result_df.drop("signatures"), expected)
