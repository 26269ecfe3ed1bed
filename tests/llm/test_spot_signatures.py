"""Tests for SpotSigs and set similarity search against a brute-force Python reference."""

import random
from itertools import combinations, groupby

import pytest

from highstreet.llm.set_matching import with_similarity_classes
from highstreet.llm.spot_signatures import (
    ANCHORS,
    MAX_PROSE_GAP,
    STOP_WORDS,
    compare_texts,
    group_by_spot_signatures,
)
from tests.llm.corpora import create_corpus_df, find_component_ids, tokenize
from tests.support.comparing import assert_rows
from tests.support.plans import get_physical_plan

COMMON_WORDS = {*ANCHORS, *STOP_WORDS}


def extract_signatures(text: str | None) -> set[tuple]:
    words, spots, content_words = tokenize(text), [], []
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content_words)))
        elif word not in COMMON_WORDS:
            content_words.append(word)
    is_unanchored = []
    for _, group in groupby(words, ANCHORS.__contains__):
        run = list(group)
        is_long = len(run) > MAX_PROSE_GAP or len(run) == len(words)
        is_unanchored += [is_long for word in run if word not in COMMON_WORDS]
    spots += [(word, i + 1) for i, word in enumerate(content_words) if is_unanchored[i]]
    spots += [(word, 0) for word in words[:1]]
    return {(anchor, *content_words[start : start + 2]) for anchor, start in spots}


def cluster_by_similarity(ids: list, sets: list[set], threshold: float) -> list:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            left == right or overlap / (len(left) + len(right) - overlap) >= threshold
        )

    pairs = combinations(range(len(sets)), 2)
    return find_component_ids(
        ids, ((a, b) for a, b in pairs if is_similar(sets[a], sets[b]))
    )


def test_document_groups_match_brute_force(spark, docs):
    ids = [doc.doc_id for doc in docs]
    sets = [extract_signatures(doc.text) for doc in docs]
    grouped_df = group_by_spot_signatures(create_corpus_df(spark, docs))
    assert_rows(
        grouped_df.selectExpr("doc_id", "size(signatures)", "class_id"),
        zip(ids, map(len, sets), cluster_by_similarity(ids, sets, 0.8)),
    )


def test_similarity_reflects_content_and_ignores_boilerplate(spark):
    article = "Home | News. The cat of Anna sat on a warm mat, and the dog is not at home today"
    pairs = [
        (article, article.upper().replace("TODAY", "today | Contact | Imprint"), 1.0),
        (article, article.replace("warm", "cold"), 4 / 6),
        ("raz dva tri", "raz dva pet", 1 / 7),
        (article, "", 0.0),
        (None, "...", 1.0),
    ]
    result_df = compare_texts(
        spark.createDataFrame(pairs, ["text", "other", "expected"]), "other"
    )
    assert [row.near_other for row in result_df.collect()] == [
        pair[2] for pair in pairs
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_long_list_is_fingerprinted_with_or_without_anchor_words(spark):
    # The lists and the footer are synthetic test data.
    parts, towns = (
        " ".join(f"{prefix}{i}" for i in range(200)) for prefix in ("part", "town")
    )
    footer = "\nThis is the end of our page\n"
    pairs = [
        (parts, parts + footer),
        (parts, footer + parts),
        (footer + parts, footer + towns),
    ]
    rows = compare_texts(
        spark.createDataFrame(pairs, ["text", "other"]), "other"
    ).collect()

    assert all(
        len(row.signatures) >= 200 and len(row.other_signatures) >= 200 for row in rows
    )
    with_footer, with_header, unrelated = (row.near_other for row in rows)
    assert with_footer > 0.9 and with_header > 0.9 and unrelated < 0.05


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_pruning_preserves_matches_among_heavily_overlapping_sets(spark, least):
    rng = random.Random(least)
    sets = [
        set(rng.sample(range(round(16 / least)), rng.randrange(10))) for _ in range(150)
    ]
    sets += [set(range(100 + offset, 109 + offset)) for offset in range(12)]
    sets += [{*range(200, 230), 300 + index, 300 + index // 2} for index in range(300)]
    ids = rng.sample(range(10_000), len(sets))

    df = spark.createDataFrame(
        zip(ids, map(sorted, sets)), "doc_id long, signatures array<long>"
    )
    result_df = with_similarity_classes(df, least).select("doc_id", "class_id")
    assert_rows(result_df, zip(ids, cluster_by_similarity(ids, sets, least)))
