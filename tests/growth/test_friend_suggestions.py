"""Tests that friend-of-friend candidates are counted and pruned within tasks."""

import random

from highstreet.network.circles import suggest_friends
from tests.support import graphs
from tests.support.building import table
from tests.support.plans import count_shuffled_rows


def test_shuffles_far_fewer_rows_than_two_hop_paths(spark):
    rng = random.Random(1)
    user_ids = [f"user{i}" for i in range(600)]
    graph = graphs.build_undirected_graph(
        rng.sample(user_ids, 2) for _ in range(12_000)
    )
    users = ({"user_id": user, "friends": ", ".join(graph[user])} for user in graph)
    num_paths = sum(len(friends) ** 2 for friends in graph.values())
    assert (
        count_shuffled_rows(suggest_friends(table(spark, "site_users", *users)))
        < num_paths / 10
    )
