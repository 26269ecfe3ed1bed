"""Cluster sets by exact Jaccard similarity, using length partitioning and candidate pruning.

Sets are partitioned by length so that similar sets fall in the same or adjacent partitions. Within
a partition, each set is indexed by its rarest members only (prefix filtering): two sets that share
none of them cannot be similar. A pair is also pruned when it cannot reach the threshold given the
members remaining after the shared one (positional filtering) or the Hamming distance between small
bitmaps of the two sets (bitmap filtering).

Identical sets are deduplicated first. To avoid all-pairs comparisons in large groups of near
duplicates, each set in a posting list is first compared only with the list's leader, the set with
the fewest rarer members. Only sets that do not join the leader's class are then compared with the
rest of the list.

Sets with too much unique content to match any other set are neither indexed nor shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.llm.corpus import stored
from highstreet.llm.words import let, shingle_hashes
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import chunked_join, split_by_bloom_filter, skew_join
from highstreet.sources.scratch import MaterializedTable

MIN_SIMILARITY = 0.8

_POSTING_LIST_KEY = ["member", "length_partition"]
# Tolerance on the bounds so that rounding errors never prune a pair exactly at the threshold.
_EPSILON = 1e-9
_BITMAP_WORDS = 4
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(_BITMAP_WORDS)]
_EDGES_PER_TASK = 100_000
_PASSES = 2
# Extra fraction of each set to sample, beyond the minimum needed to rule it out.
_MARGIN = 0.1


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or 1 if both are empty."""

    def compute_similarity(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        )

    return let(F.size(F.array_intersect(left, right)), compute_similarity)


def with_similarity_classes(
    rows: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Assign a ``class_id`` to rows that have a ``doc_id`` and a sorted set of ``signatures``.

    The class ID is the smallest ``doc_id`` in the row's connected component, where edges link pairs
    with a similarity of at least ``min_similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    set_id = F.xxhash64("signatures").alias("set_id")
    row_id = F.monotonically_increasing_id()
    length = F.size("signatures")
    metadata_columns = [set_id, row_id.alias("number"), length.alias("length")]
    keyed_rows = stored(
        rows.drop("class_id").select(*metadata_columns, F.struct("*").alias("row"))
    ).rows
    candidate_ids = stored(
        _find_candidate_sets(keyed_rows, min_similarity - _EPSILON)
    ).rows
    candidate_rows, singleton_rows = split_by_bloom_filter(keyed_rows, candidate_ids)

    min_doc_id = F.min("row.doc_id")
    node = F.struct(
        F.isnull(min_doc_id).alias("lacks_id"), min_doc_id.alias("doc_id"), "set_id"
    )
    members = F.first("row.signatures").alias("members")
    distinct_sets = candidate_rows.groupBy("set_id").agg(node.alias("node"), members)
    sets = stored(
        distinct_sets.join(candidate_ids.hint("merge"), "set_id", "left_semi")
    )

    roots = _find_connected_components(
        _find_similarity_edges(sets.rows, min_similarity)
    )
    class_id = F.coalesce("root", "node")["doc_id"].alias("class_id")
    set_classes = stored(
        sets.rows.join(roots, "node", "left").select("set_id", class_id)
    ).rows
    sets.discard()
    return (
        skew_join(candidate_rows, set_classes, "set_id", "left")
        .unionByName(singleton_rows, allowMissingColumns=True)
        .select("row.*", F.coalesce("class_id", "row.doc_id").alias("class_id"))
    )


def _find_candidate_sets(keyed_rows: DataFrame, bound: float) -> DataFrame:
    """Return the distinct ``set_id`` values of rows that may be similar or equal to another row.

    The filter uses adjacent pairs of a set's sorted members. Removing a member breaks at most two
    pairs and adding one breaks at most one, so a similar set is missing at most
    ``2 * (1 - bound) * length`` pairs. A row with more unshared pairs than that has no match.
    Unlike individual members, pairs stay rare in a large corpus. The bound also holds for the
    members within a hash range, so only a range wide enough to exceed it is shuffled.
    """
    max_missing_ratio = 2 * (1 - bound)

    def is_sampled(member: Column) -> Column:
        return F.pmod(F.xxhash64(member), 100) < round(
            100 * (max_missing_ratio + _MARGIN)
        )

    pair_hashes = shingle_hashes(
        F.sort_array(F.filter("row.signatures", is_sampled)), 2
    )
    unshared_counts = (
        keyed_rows.select("number", F.explode(pair_hashes).alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("holders"), F.min("number").alias("number"))
        .filter("holders = 1")
        .groupBy("number")
        .count()
    )
    rows_with_counts = keyed_rows.join(unshared_counts, "number", "left")
    is_candidate = F.isnull("count") | (
        F.col("count") <= max_missing_ratio * F.col("length")
    )
    return rows_with_counts.filter(is_candidate).select("set_id").distinct()


def _find_similarity_edges(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough edges between set nodes to put every similar pair in the same component.

    A set's ``home`` is the leader of the longest posting list whose leader it matches, or its own
    node if it matches none.
    """
    bound = min_similarity - _EPSILON
    entries = _with_leaders(_build_prefix_index(sets, bound))
    leader_pairs = (
        entries.filter("set_id != leader").groupBy("set_id", "leader").max("group_size")
    )
    leader_edges = stored(
        _verify_pairs(leader_pairs.toDF("src", "dst", "listed"), sets, min_similarity)
        .groupBy(F.col("src_node").alias("node"))
        .agg(F.max(F.struct("listed", "dst_node"))["dst_node"].alias("home"))
    ).rows

    set_metadata = sets.join(leader_edges, "node", "left").select(
        "set_id", F.coalesce("home", "node").alias("home"), *_bitmap(F.col("members"))
    )
    leader_parents = leader_edges.selectExpr(
        "node.set_id AS leader", "home AS leaders_home"
    )
    is_unmatched = F.expr(
        "leader NOT IN (set_id, home.set_id) AND NOT home <=> leaders_home"
    )
    entry_columns = ["set_id", "home", "length", "left", "is_target", *_BITMAP_COLUMNS]
    enriched = skew_join(
        skew_join(entries, set_metadata, "set_id"), leader_parents, "leader", "left"
    )
    postings = stored(
        enriched.select(
            *_POSTING_LIST_KEY,
            "group_size",
            *entry_columns,
            is_unmatched.alias("stray"),
        )
    ).rows
    aliases = {name: f"stray_{name}" for name in entry_columns}
    unmatched_postings = (
        postings.filter("stray").drop("stray").withColumnsRenamed(aliases)
    )

    # These filters are compiled into the join's inner loop; plain columns keep that code small.
    total_length = F.col("stray_length") + F.col("length")
    min_distance = sum(
        F.bit_count(F.col(aliases[name]).bitwiseXOR(F.col(name)))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = F.least("stray_left", "left", (total_length - min_distance) * 0.5)
    pairs = (
        chunked_join(unmatched_postings, postings, _POSTING_LIST_KEY, ["set_id"])
        .filter("stray_home.set_id != home.set_id AND (stray_is_target OR is_target)")
        .filter(max_overlap >= bound / (1 + bound) * total_length)
        .selectExpr(
            "stray_set_id AS src", "set_id AS dst", "stray_home AS one", "home AS other"
        )
    )
    return leader_edges.union(
        _verify_pairs(pairs.distinct(), sets, min_similarity).select("one", "other")
    )


def _with_leaders(index: DataFrame) -> DataFrame:
    """Add ``leader`` and ``group_size``, dropping posting lists that cannot produce a pair."""
    leader_priority = F.struct(F.col("left") / F.col("length"), "length", "set_id")
    leader = F.max(F.when(F.col("is_target"), leader_priority))["set_id"]
    posting_lists = (
        index.groupBy(*_POSTING_LIST_KEY)
        .agg(leader.alias("leader"), F.count("*").alias("group_size"))
        .filter("group_size > 1 AND leader IS NOT NULL")
    )
    return stored(skew_join(index, posting_lists, _POSTING_LIST_KEY)).rows


def _build_prefix_index(sets: DataFrame, bound: float) -> DataFrame:
    """Index each set by its rarest members; ``left`` counts the members from that position onward.

    A set is indexed in its own length partition and the one below. It is a target for lookups by
    longer sets only in its own partition, and only under a shorter prefix. Members that occur in
    just one set are excluded.
    """
    shared_tables = _find_shared_members(sets)
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "member")
    own_partition = F.floor(F.log("length") / -math.log(bound))
    remaining, length = F.col("left"), F.col("length")
    is_target = (F.col("length_partition") == own_partition) & (
        remaining >= 2 * bound / (1 + bound) * length
    )
    index = stored(
        reduce(DataFrame.union, (table.rows for table in shared_tables))
        .withColumn("left", F.row_number().over(frequency_window))
        .filter(remaining >= bound * length)
        .withColumn(
            "length_partition", F.explode(F.array(own_partition, own_partition - 1))
        )
        .select(
            *_POSTING_LIST_KEY, "set_id", "length", "left", is_target.alias("is_target")
        )
    )
    for table in shared_tables:
        table.discard()
    return index.rows


def _find_shared_members(sets: DataFrame) -> list[MaterializedTable]:
    """Return each set's ``length`` and the members it shares with other sets, with their ``count``.

    This is the largest shuffle, so members are processed in several passes to limit peak disk use.
    """
    length = F.size("members").alias("length")
    members = sets.select("set_id", length, F.explode("members").alias("member"))
    counts = stored(members.groupBy("member").count().filter("count > 1"))
    pass_filters = (F.pmod(F.xxhash64("member"), _PASSES) == i for i in range(_PASSES))
    shared_tables = [
        stored(
            skew_join(members.filter(in_pass), counts.rows.filter(in_pass), "member")
        )
        for in_pass in pass_filters
    ]
    counts.discard()
    return shared_tables


def _bitmap(members: Column) -> list[Column]:
    """Build an XOR bitmap in which each member toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """

    def build_word(word_index: int) -> Column:
        def toggle_bit(acc: Column, member: Column) -> Column:
            is_in_word = F.pmod(F.shiftright(member, 6), _BITMAP_WORDS) == word_index
            bit_index = member.bitwiseAND(63).cast("int")
            return acc.bitwiseXOR(
                F.call_function("shiftleft", is_in_word.cast("bigint"), bit_index)
            )

        return F.aggregate(members, F.lit(0).cast("bigint"), toggle_bit)

    return [
        build_word(word_index).alias(name)
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    ]


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the set ID pairs that meet ``min_similarity``, adding ``src_node`` and ``dst_node``."""
    for side in ("src", "dst"):
        pairs = skew_join(pairs, sets.toDF(side, f"{side}_node", f"{side}_set"), side)
    return pairs.filter(jaccard(F.col("src_set"), F.col("dst_set")) >= min_similarity)


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum of its component. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014), reconnecting each node's
    larger and then smaller neighbours to its minimum neighbour until only stars remain. This needs
    only SQL operations. Edges never grow in number and are far fewer than documents, so the edge
    count determines the number of tasks and files.
    """
    oriented_edges = links.select(F.greatest(*links.columns), F.least(*links.columns))
    edges = stored(oriented_edges.toDF("src", "dst"), links=F.count("*"))
    num_partitions = edges.figures["links"] // _EDGES_PER_TASK + 1
    while True:
        relinked_edges = _with_min_neighbour(add_reverse_edges(edges.rows)).selectExpr(
            "dst AS src",
            "least(src, least) AS dst",
            "dst > src AS is_greater",
            "least < src AND neighbours > 1 AS is_inner",
        )
        edges.advance(
            relinked_edges.coalesce(num_partitions), inner=F.count_if("is_inner")
        )
        large_star_edges = edges.rows.filter("is_greater").select("src", "dst")
        if not edges.figures["inner"]:
            return large_star_edges.toDF("node", "root")
        new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
            F.col("dst")
        )
        small_star_edges = _with_min_neighbour(large_star_edges).select(
            new_src, "least"
        )
        edges.advance(
            small_star_edges.toDF("src", "dst").distinct().coalesce(num_partitions)
        )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = F.min("dst").alias("least"), F.count("*").alias("neighbours")
    return skew_join(edges, edges.groupBy("src").agg(*aggregates), "src")
