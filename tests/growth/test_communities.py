"""Tests that a Louvain sweep shuffles its candidate moves only once."""

import random

from highstreet.network import groups
from highstreet.operators.edges import EdgeIndex
from highstreet.session import session_settings
from tests.support import graphs
from tests.support.comparing import assert_rows
from tests.support.plans import LARGE_DATA_CONFIG, count_shuffled_rows


def test_sweep_shuffles_candidates_once_and_hub_splitting_preserves_result(
    spark, monkeypatch
):
    rng, num_nodes = random.Random(1), 200
    graph = graphs.build_undirected_graph(
        rng.sample(range(num_nodes), 2) for _ in range(5000)
    )
    settings = LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "24"}
    with session_settings(spark, settings), EdgeIndex(
        graphs.create_edges_df(spark, graph).selectExpr(
            "*", "1L AS weight", "50L AS strength"
        )
    ) as index:
        state_df = spark.range(num_nodes).selectExpr(
            "id AS node", "50L AS strength", "id AS chosen"
        )
        result_df = groups._run_sweep(index, state_df, 50 * num_nodes, seed=0)
        assert count_shuffled_rows(result_df) < index.edge_count + 10 * num_nodes

        monkeypatch.setattr(groups, "_OFFERS_PER_PART", 7)
        assert_rows(
            groups._run_sweep(index, state_df, 50 * num_nodes, seed=0),
            result_df.collect(),
        )
