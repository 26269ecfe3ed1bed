"""Tests for source mixing targets and how closely systematic sampling meets them."""

import math
from collections import Counter, defaultdict

from highstreet.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
    source_mix,
)
from tests.llm.corpora import Doc, create_corpus_df, make_edge_case_docs
from tests.support.comparing import assert_rows


def count_words(doc: Doc) -> int:
    return len((doc.text or "").encode().split())


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets, budget = {}, sum(sizes.values())
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3.0 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def test_sampled_source_sizes_are_close_to_targets(spark, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += count_words(doc)
    targets = compute_expected_targets(sizes)
    plan_df = plan_mix(create_corpus_df(spark, docs), round_robin_weights())

    assert_rows(
        plan_df.select("key.doc_id", "size", "source_size", "target"),
        [
            (doc.doc_id, count_words(doc), sizes[doc.source], targets[doc.source])
            for doc in docs
        ],
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        sample_rate = targets[source] / max(sizes[source], 1)
        assert {row.copies for row in rows} <= {
            math.floor(sample_rate),
            math.ceil(sample_rate),
        }
        assert abs(sum(row.copies for row in rows) - sample_rate * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row.size for row in rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 930, "b": 60, "c": 10, None: 0}
    docs = [Doc(1, "w " * size, source=source) for source, size in sizes.items()]
    weights = named_weights({"a": 1, "b": 1, "c": 8, None: 5})

    plan_df = plan_mix(create_corpus_df(spark, docs), weights)
    assert_rows(
        plan_df.select("source", "target"), zip(sizes, [790.0, 180.0, 30.0, 0.0])
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    docs_df = create_corpus_df(spark, make_edge_case_docs())
    expected = Counter()
    for row in plan_mix(docs_df, round_robin_weights()).collect():
        expected[row.key.doc_id, row.source, row.size] += row.copies

    mixed_df = mix_sources(docs_df.repartition(5), round_robin_weights())
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(
            (row.doc_id, row.source, count_words(row)) for row in mixed_df.collect()
        )
        == expected
    )


def test_seed_changes_sampling_offset(spark):
    docs_df = create_corpus_df(spark, [Doc(index, "same size") for index in range(100)])
    mixes = (
        mix_sources(docs_df, named_weights({"web": 1}), 0.1, seed=seed)
        for seed in (1, 2)
    )
    sampled_ids = [{row.doc_id for row in mixed_df.collect()} for mixed_df in mixes]
    assert len(sampled_ids[0]) == len(sampled_ids[1]) == 10
    assert sampled_ids[0] != sampled_ids[1]


def test_job_is_deterministic(spark, sample_dir):
    first_run = source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in first_run)
    assert_rows(source_mix(spark, sample_dir), first_run)
