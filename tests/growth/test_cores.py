"""Tests that k-core iterations do not broadcast the full node state."""

import re

from highstreet.network.cores import compute_core_numbers
from highstreet.sources.scratch import MaterializedTable
from tests.support import graphs
from tests.support.comparing import assert_rows
from tests.support.plans import get_physical_plan


def test_node_tables_are_not_broadcast(spark, monkeypatch):
    graph = graphs.build_undirected_graph([(1, 2), (2, 3), (3, 1), (3, 4)])
    plans = []
    original_write = MaterializedTable._write

    def spy_write(table, df, metrics):
        plans.append(get_physical_plan(df))
        original_write(table, df, metrics)

    monkeypatch.setattr(MaterializedTable, "_write", spy_write)
    cores_df = compute_core_numbers(graphs.create_edges_df(spark, graph))

    assert_rows(cores_df, [(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 1, 1)])
    step_plans = [plan for plan in plans if "is_shaken" in plan]
    assert step_plans and not re.search(
        r"BroadcastHashJoin \[(node|src|dst)#", "\n".join(step_plans)
    )
