"""Test the iterative friend graph jobs against pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from highstreet.network.cores import compute_core_numbers, friend_core_numbers
from highstreet.network.distances import friend_hops_from_elite, find_nearest_origins
from highstreet.network.groups import friend_communities, friend_components
from highstreet.network.influence import friend_influence_rank
from highstreet.session import session_settings
from tests.support import graphs
from tests.support.building import load_rows
from tests.support.comparing import assert_rows
from tests.support.plans import LARGE_DATA_CONFIG


def test_connected_components_match_reference(spark, data_dir):
    component = graphs.find_connected_components(graphs.friendships(data_dir))
    sizes = Counter(component.values())
    expected = [(user, min_id, sizes[min_id]) for user, min_id in component.items()]
    assert_rows(friend_components(spark, data_dir), expected)


def test_pagerank_matches_reference(spark, data_dir):
    graph = graphs.load_friend_graph(data_dir)
    ranks = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        dangling_mass = sum(ranks[user] for user in graph if not graph[user])
        contributions = defaultdict(float)
        for user, friends in graph.items():
            for friend in friends:
                contributions[friend] += ranks[user] / len(friends)
        base_rank = (0.15 + 0.85 * dangling_mass) / len(graph)
        ranks = {user: base_rank + 0.85 * contributions[user] for user in graph}
    in_degree = Counter(friend for friends in graph.values() for friend in friends)

    expected = [(user, ranks[user], in_degree[user]) for user in graph]
    assert_rows(friend_influence_rank(spark, data_dir), expected)


def test_hops_from_elite_users_match_reference(spark, data_dir):
    graph = graphs.friendships(data_dir)
    elite_users = {
        row["user_id"]
        for row in load_rows(data_dir, "site_users")
        if row["user_id"] is not None and set(row["elite"] or "") & set("0123456789")
    }
    nearest = graphs.nearest(graph, elite_users)
    expected = [(user, *nearest.get(user, (None, None))) for user in graph]
    assert_rows(friend_hops_from_elite(spark, data_dir), expected)


@pytest.mark.parametrize("chain, edges_per_block", [(2000, 10**6), (25, 30)])
def test_nearest_origin_search_handles_long_chains(spark, chain, edges_per_block):
    graph = graphs.generate_edge_case_graph(seed=7, chain=chain)
    leaves = [node for node in graph if len(graph[node]) == 1]
    origins = [max(graph, key=lambda node: len(graph[node])), *leaves[-2:]]

    actual = find_nearest_origins(
        graphs.create_edges_df(spark, graph),
        spark.createDataFrame([(node,) for node in origins], "node long"),
        edges_per_block,
    )

    assert_rows(
        actual,
        [(node, *match) for node, match in graphs.nearest(graph, origins).items()],
    )


def test_core_numbers_match_reference(spark, data_dir):
    graph = graphs.friendships(data_dir)
    expected = [
        (user, len(graph[user]), core) for user, core in graphs.cores(graph).items()
    ]
    assert_rows(friend_core_numbers(spark, data_dir), expected)


@pytest.mark.parametrize("chain, edges_per_block", [(1000, 10**6), (50, 120)])
def test_core_decomposition_handles_long_chains(spark, chain, edges_per_block):
    graph = graphs.generate_edge_case_graph(seed=8, chain=chain)
    expected = [
        (node, len(graph[node]), core) for node, core in graphs.cores(graph).items()
    ]
    assert_rows(
        compute_core_numbers(graphs.create_edges_df(spark, graph), edges_per_block),
        expected,
    )


def test_communities_are_labelled_by_min_user_id_and_stay_within_components(
    spark, awkward_dir
):
    component = graphs.find_connected_components(graphs.friendships(awkward_dir))
    rows = friend_communities(spark, awkward_dir).collect()
    members = defaultdict(list)
    for user, community, _ in rows:
        members[community].append(user)

    assert sorted(row["user_id"] for row in rows) == sorted(component)
    for user, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component[user] == component[community]


def test_communities_have_high_modularity_and_are_independent_of_partitioning(
    spark, sample_dir
):
    rows = friend_communities(spark, sample_dir).collect()
    community = {row["user_id"]: row["community_id"] for row in rows}
    assert graphs.compute_modularity(graphs.friendships(sample_dir), community) > 0.5
    with session_settings(
        spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_rows(friend_communities(spark, sample_dir), rows)


def test_communities_merge_while_modularity_improves(spark, large_sample_dir):
    community = {
        row[0]: row[1] for row in friend_communities(spark, large_sample_dir).collect()
    }
    assert (
        graphs.compute_modularity(graphs.friendships(large_sample_dir), community)
        >= 0.78
    )
