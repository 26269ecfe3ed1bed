"""Tests that member pairs are counted and pruned within tasks."""

import random

import pytest

from highstreet.insights.audiences import find_similar_audiences
from highstreet.operators.overlap import SimilarityMeasure, OverlapSearch
from tests.support.building import review, table
from tests.support.comparing import assert_rows
from tests.support.plans import count_shuffled_rows
from tests.test_operators import reference_top_overlaps


def test_shuffles_far_fewer_rows_than_business_cooccurrences(spark):
    rng = random.Random(1)
    visits = [
        (user, business)
        for user in range(100)
        for business in rng.sample(range(600), 60)
    ]
    reviews_df = table(
        spark, "reviews", *(review("r", f"u{u}", f"b{b}") for u, b in visits)
    )
    assert count_shuffled_rows(find_similar_audiences(reviews_df)) < 100 * 60 * 59 / 10


@pytest.mark.parametrize("crowd_size", [12, 64])
def test_members_exceeding_block_pair_limit_keep_all_matches(spark, crowd_size):
    rng = random.Random(4)
    groups_by_member = {
        f"m{i}": set(rng.sample(range(60), rng.randint(1, 6))) for i in range(120)
    }
    for member in rng.sample(list(groups_by_member), 70):
        groups_by_member[member] |= set(rng.sample(range(60, 63), 2))
    groups_by_member["everywhere"] = set(range(63))
    rows = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    search = OverlapSearch(
        3, SimilarityMeasure.JACCARD, 2, crowd_size=crowd_size, pairs_per_block=400
    )

    result_df = search.run(spark.createDataFrame(rows, "member string, group long"))

    assert_rows(result_df, reference_top_overlaps(groups_by_member, search))
