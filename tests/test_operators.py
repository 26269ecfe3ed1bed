"""Test generic operators against brute force, with thresholds low enough to force every split."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from highstreet.operators import overlap
from highstreet.operators.batches import deduplicate_within_partitions
from highstreet.operators.components import connected_components
from highstreet.operators.edges import EdgeIndex
from highstreet.operators.joins import (
    chunked_join,
    group_sizes,
    compute_salt_counts,
    salted_join,
    skew_join,
)
from highstreet.operators.overlap import SimilarityMeasure, OverlapSearch
from highstreet.operators.ranking import (
    join_leading,
    number_rows,
    number_within_groups,
    numbered_top_k,
    top_k_per_group,
)
from highstreet.operators.timelines import sliding_counts, with_latest_event
from highstreet.session import session_settings
from highstreet.sources.scratch import materialize
from tests.support import graphs
from tests.support.building import at
from tests.support.comparing import assert_rows
from tests.support.plans import LARGE_DATA_CONFIG, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


def create_skewed_df(spark, num_rows):
    """Return a DataFrame of ``id`` and ``key`` in which a third of the rows have key 0."""
    return spark.range(0, num_rows, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, how):
    df = create_skewed_df(spark, 60_000)
    lookup = group_sizes(df.filter("key % 2 = 0"), "key")

    def checksum_by_key(joined):
        return joined.groupBy("key").agg(F.sum(F.hash(*joined.columns)))

    skew_config = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_config):
        actual = checksum_by_key(skew_join(df, lookup, "key", how))
        baseline = checksum_by_key(df.join(lookup, "key", how))
        assert sorted(actual.collect()) == sorted(baseline.collect())
    assert "skew=true" in get_physical_plan(actual)
    assert "skew=true" not in get_physical_plan(baseline)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_and_preserves_duplicate_rows(spark, hot_key):
    df = create_skewed_df(spark, 6000).selectExpr(f"if(key = 0, {hot_key}, key) AS key")
    lookup = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")

    joined = salted_join(df, lookup, "key", compute_salt_counts(df, "key"), "left")
    actual = joined.withColumn("task", F.spark_partition_id()).collect()

    assert_rows(df.join(lookup, "key", "left"), [row[:2] for row in actual])
    assert max(Counter(row["task"] for row in actual).values()) < len(actual) / 3


def test_chunked_join_distributes_single_key_across_partitions(spark):
    df = spark.range(200).selectExpr("0 AS key", "200 AS group_size", "id")
    pairs = chunked_join(df, df.withColumnRenamed("id", "other"), ["key"], ["other"], 5)
    actual = pairs.select("id", "other", F.spark_partition_id()).collect()

    assert sorted(row[:2] for row in actual) == [
        (a, b) for a in range(200) for b in range(200)
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_chunked_join_stays_distributed_when_probe_side_is_broadcastable(spark):
    members = (
        spark.range(2000).coalesce(1).selectExpr("0 AS key", "2000 AS group_size", "id")
    )
    probes = materialize(members.limit(3).withColumnRenamed("id", "probe"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        pairs = chunked_join(probes, materialize(members), ["key"], ["id"], 50)
        partition_sizes = Counter(pairs.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 6000 / 3


def test_top_k_breaks_ties_by_column_values_with_nulls_last(spark):
    rows = [("d", None), (None, 2), ("c", 2), ("b", 2), ("a", 1), ("e", 3)]
    df = spark.createDataFrame(rows, "name string, score int")
    ranked = numbered_top_k(df, F.col("score"), 5).select("position", "name")
    assert ranked.collect() == list(enumerate(["e", "b", "c", None, "a"], 1))


def test_top_k_per_group_limits_groups_before_shuffle(spark):
    top_rows = top_k_per_group(create_skewed_df(spark, 30), ["key"], [F.desc("id")], 2)
    assert_rows(top_rows.filter("key = 0"), [(27, 0, 1), (24, 0, 2)])
    assert "2, Partial" in get_physical_plan(top_rows).split("Exchange")[1]


def test_top_k_per_group_with_large_k(spark):
    top_rows = top_k_per_group(
        create_skewed_df(spark, 6000), ["key"], ["id"], 1500
    ).filter("key = 0")
    assert_rows(top_rows, [(3 * index, 0, index + 1) for index in range(1500)])


def test_number_rows_is_consecutive_across_range_partitions(spark):
    numbered = number_rows(spark.range(1000), [F.desc("id")])
    assert_rows(numbered, [(row_id, 1000 - row_id) for row_id in range(1000)])
    assert len(numbered.inputFiles()) > 4


def test_number_within_groups_includes_null_group(spark):
    df = spark.range(900).selectExpr("nullif(id % 3, 0) AS key", "id")
    expected = [(row_id % 3 or None, row_id, row_id // 3 + 1) for row_id in range(900)]
    assert_rows(number_within_groups(df, ["key"], ["id"]), expected)


def test_join_leading_applies_per_request_limit(spark):
    entries = spark.range(100).selectExpr("id % 2 AS key", "id")
    requests = spark.createDataFrame(
        [(0, 1), (0, 17), (1, 500), (2, 3)], "key long, depth int"
    )
    expected = [(0, 1, 0), *((0, 17, n) for n in range(0, 34, 2))]
    expected += [(1, 500, n) for n in range(1, 100, 2)]
    assert_rows(
        join_leading(requests, entries, ["key"], ["id"], F.col("depth")), expected
    )


@pytest.mark.parametrize("include_start", [False, True])
def test_sliding_counts_match_reference(spark, include_start):
    rng, span = random.Random(1), timedelta(days=2)
    hours = [*range(-120, 120, 12), 2000, 9000]
    events = {
        (
            key,
            at("1970-01-01") + timedelta(hours=hour, microseconds=micros),
        ): rng.randint(0, 2)
        for key in "ab"
        for hour in hours
        for micros in rng.sample([-1, 0, 1], 2)
    }
    expected = []
    for key, time in events:
        times = [
            t for (k, t), count in events.items() if k == key for _ in range(count)
        ]
        before = sum(
            time - span < t <= time or include_start and t == time - span for t in times
        )
        after = sum(time < t <= time + span for t in times)
        latest = max((t for t in times if t <= time), default=None)
        expected.append((key, time, before, after, latest))

    rows = [(*event_key, count) for event_key, count in events.items()]
    events_df = spark.createDataFrame(rows, "key string, at timestamp_ntz, events long")
    window_counts = sliding_counts(events_df, "key", 2, include_start, look_ahead=True)
    actual = with_latest_event(window_counts, events_df, "key", 2)
    assert_rows(actual.select("key", "at", "before", "after", "latest"), expected)


def reference_top_overlaps(groups_by_member, search):
    for member, groups in groups_by_member.items():
        scored = []
        for partner, partner_groups in groups_by_member.items():
            shared = len(groups & partner_groups)
            is_excluded = (
                partner == member or search.skip_adjacent and partner in groups
            )
            if shared >= search.min_shared and not is_excluded:
                score = (
                    shared
                    if search.measure is SimilarityMeasure.SHARED
                    else shared / len(groups | partner_groups)
                )
                scored.append((-score, partner, shared))
        for position, (score, partner, shared) in enumerate(
            sorted(scored)[: search.k], 1
        ):
            yield member, partner, shared, -score, position


@pytest.mark.parametrize(
    "crowd_size, crowds_per_member", [(1000, 4), (1, 1), (1, 3), (20, 2)]
)
@pytest.mark.parametrize(
    "rules",
    [
        {"measure": SimilarityMeasure.SHARED, "skip_adjacent": True},
        {"measure": SimilarityMeasure.JACCARD, "min_shared": 2},
    ],
    ids=["common friends", "similar audiences"],
)
def test_overlap_search_is_exact_across_thresholds(
    spark, rules, crowd_size, crowds_per_member
):
    rng = random.Random(2)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(120)]
    edges += [
        (hub, node) for hub in (3, 50, 70, 149) for node in rng.sample(range(150), 80)
    ]
    graph = graphs.build_undirected_graph(edges)
    search = OverlapSearch(
        k=3, crowd_size=crowd_size, crowds_per_member=crowds_per_member, **rules
    )

    actual = search.run(graphs.create_edges_df(spark, graph).toDF("member", "group"))

    assert_rows(actual, reference_top_overlaps(graph, search))


def test_overlap_search_avoids_all_pairs_join_on_large_groups(spark):
    """An all-pairs join would produce 40 billion rows."""
    members = spark.range(100_000)
    memberships = members.selectExpr("id AS member", "explode(sequence(1, 8)) AS group")
    actual = OverlapSearch(k=2, measure=SimilarityMeasure.JACCARD, min_shared=2).run(
        memberships
    )
    expected = [(0, 8, 99_999), (1, 8, 99_999), (2, 8, 2)]
    assert_rows(actual.groupBy("partner", "shared").count(), expected)


def test_candidate_pairs_scale_linearly_with_heavy_tailed_groups(spark, monkeypatch):
    """Each member belongs to most of eight large groups and to two of many small groups."""
    search = OverlapSearch(k=3, measure=SimilarityMeasure.JACCARD, min_shared=2)
    pair_counts = []

    def track_row_count(join):
        def wrapper(*args, **kwargs):
            joined = materialize(join(*args, **kwargs))
            pair_counts[-1] += joined.count()
            return joined

        return wrapper

    for name in ("chunked_join", "join_leading"):
        monkeypatch.setattr(overlap, name, track_row_count(getattr(overlap, name)))
    for size in (600, 1200):
        rng, groups_by_member = random.Random(size), {}
        for member in range(size):
            large_groups = {group for group in range(8) if rng.random() < 0.85}
            groups_by_member[member] = large_groups | set(
                rng.sample(range(8, size // 4), 2)
            )
        pair_counts.append(0)
        actual = search.run(
            graphs.create_edges_df(spark, groups_by_member).toDF("member", "group")
        )
        assert_rows(actual, reference_top_overlaps(groups_by_member, search))
    assert pair_counts[1] < 2.2 * pair_counts[0] < 600**2


def test_connected_components_handles_long_chains_across_partitions(spark):
    graph = graphs.generate_edge_case_graph(seed=3, chain=300)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = connected_components(
            graphs.create_edges_df(spark, graph), bytes_per_run=1
        ).collect()

    members = defaultdict(list)
    for node, component in actual:
        members[component].append(node)
    assert {
        node: min(members[component]) for node, component in actual
    } == graphs.find_connected_components(graph)
    assert len(actual) == len(graph)


def test_edge_index_distributes_hub_edges_and_shuffles_only_state(spark):
    edges = materialize(
        create_skewed_df(spark, 3000).selectExpr("key AS src", "id AS dst")
    )
    state = spark.range(3000).selectExpr("id AS node", "-id AS message")
    with EdgeIndex(edges, min_edges_per_partition=10) as index:
        index.send(state).collect()
        messages = index.send(state).withColumn("task", F.spark_partition_id())
        rows = messages.collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (s, d, -s) for s, d in edges.collect()
    )
    assert len({row["task"] for row in rows if row["src"] == 0}) > 4
    assert get_physical_plan(messages).count("ENSURE_REQUIREMENTS") == 1


def test_deduplicate_within_partitions_treats_nulls_as_equal(spark):
    df = spark.range(0, 9, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) AS key", "'x' AS text"
    )
    assert_rows(deduplicate_within_partitions(df), [(None, "x"), (1, "x"), (2, "x")])
