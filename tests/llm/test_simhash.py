"""Tests for SimHash grouping against a brute-force, pure-Python reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from highstreet.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_edges,
    simhash_groups,
)
from tests.llm.corpora import (
    Doc,
    create_corpus_df,
    make_edge_case_docs,
    load_sample_docs,
    find_component_ids,
)
from tests.support.comparing import assert_rows


def compute_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (2 * votes.count("1") > len(hashes) for votes in zip(*hashes))
    return sum(2**63 >> i for i, is_set in enumerate(majority_bits) if is_set)


def signed(bits: int) -> int:
    return np.uint64(bits).view(np.int64).item()


def find_near_duplicate_pairs(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left ^ right).bit_count() <= distance
    ]


def compute_expected_rows(docs: list[Doc]) -> list[tuple]:
    ids = [doc.doc_id for doc in docs]
    fingerprints = [compute_simhash(doc.text) for doc in docs]
    return list(
        zip(
            ids,
            fingerprints,
            find_component_ids(ids, find_near_duplicate_pairs(fingerprints, 2)),
        )
    )


def test_simhash_groups_match_brute_force(spark, sample_dir):
    rows = compute_expected_rows(load_sample_docs(sample_dir))
    expected = [(doc_id, f"{bits:016x}", component) for doc_id, bits, component in rows]
    assert_rows(simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_groups_and_deduplicates_edge_case_rows(spark, docs):
    rows = compute_expected_rows(docs)
    expected = [(doc_id, signed(bits), component) for doc_id, bits, component in rows]
    assert_rows(group_near_duplicates(create_corpus_df(spark, docs)), expected)

    deduplicated_df = drop_near_duplicates(create_corpus_df(spark, docs))
    assert deduplicated_df.dtypes == create_corpus_df(spark, docs).dtypes
    groups = find_component_ids(
        range(len(docs)), find_near_duplicate_pairs([bits for _, bits, _ in rows], 2)
    )
    indices = [
        docs.index(tuple(row)) for row in deduplicated_df.select(*Doc._fields).collect()
    ]
    assert sorted(groups[i] for i in indices) == sorted(set(groups))
    assert all(rows[i][0] == rows[i][2] for i in indices)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_hamming_edge_once_with_skewed_buckets(spark, distance):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64) | 2**63

    def flip_random_bits(bits: range, max_flips: int) -> int:
        return base_fingerprint ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    bit_ranges = [range(32)] * 1500 + [range(32, 64)] * 1500 + [range(64)] * 400
    fingerprints = sorted(
        {flip_random_bits(bits, 5) for bits in bit_ranges}, key=signed
    )
    df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )

    edges_df = find_hamming_edges(df, distance).selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert_rows(
        edges_df, [(signed(fingerprints[a]), signed(fingerprints[b])) for a, b in pairs]
    )
