"""Exact top-k similarity search by shared group membership that scales to very large groups.

Generating a group's member pairs is quadratic in its size, so :mod:`highstreet.operators.pairing`
handles only the smaller groups, as many as keep the pair count proportional to the input. The
remaining *large groups* (``crowds``) are never expanded into member pairs:

* Members of exactly the same large groups share a *signature* (``kind``), and only signatures are
  compared. Each signature has a *candidate list* (``queue``) of its members in tie-break order. A
  later entry that shares only large groups with a member ranks below all earlier entries, so only
  a prefix of each list is needed.
* A large group may still contain many signatures. Each signature therefore *excludes* (``aside``)
  its few groups with the most signatures, and signatures are paired only in the other groups.
  Groups excluded by both signatures are counted by intersecting their short exclusion lists, and
  every combination of excluded groups has its own candidate list.
* The top candidates are selected once per signature and then joined back to its members.

The cost remains quadratic in the number of distinct signatures in non-excluded large groups.
"""

from dataclasses import dataclass
from enum import Enum
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.operators.joins import chunked_join, group_sizes, skew_join
from highstreet.operators.pairing import PAIRS_PER_BLOCK, find_candidate_pairs
from highstreet.operators.ranking import (
    join_leading,
    number_rows,
    number_within_groups,
    top_k_per_group,
)
from highstreet.sources.scratch import materialize

Counts = TypeVar("Counts")

_MEMBER_ATTRIBUTES = ["size", "kind", "aside"]
_KIND_COLUMNS = ["kind", "partner_kind"]
_PAIR_COLUMNS = ["member", "size", "partner", "partner_size"]
# The members of a paired group are shuffled as a single row.
_MAX_LIST_LENGTH = 2**14


class SimilarityMeasure(Enum):
    """The metric used to score the similarity of two members."""

    SHARED = "the number of groups that both are in"
    JACCARD = "that number divided by the number of groups that either is in"


@dataclass(frozen=True)
class OverlapSearch:
    """A search for each member's top ``k`` partners with at least ``min_shared`` common groups.

    ``skip_adjacent`` is for symmetric graphs, where nodes are both members and groups. It removes
    a member's own groups (its neighbours) from its partners.

    Groups of up to ``crowd_size`` members are expanded into pairs, as are larger groups while the
    total stays within ``crowd_size`` pairs per membership. Each signature excludes up to
    ``crowds_per_member`` large groups that have more than ``crowd_size`` signatures. These two
    settings and ``pairs_per_block`` only affect performance and never change the result.
    """

    k: int
    measure: SimilarityMeasure
    min_shared: int = 1
    skip_adjacent: bool = False
    crowd_size: int = 64
    crowds_per_member: int = 4
    pairs_per_block: int = PAIRS_PER_BLOCK

    def run(self, memberships_df: DataFrame) -> DataFrame:
        """Run the search on distinct, non-null rows of ``member`` and ``group``.

        Returns ``member``, ``partner``, ``shared``, ``score`` and ``position``. Ties are broken by
        ascending partner.
        """
        memberships_df = materialize(memberships_df)
        if dict(memberships_df.dtypes)["member"] == "bigint":
            return self._search(memberships_df)
        ids_df = number_rows(memberships_df.select("member").distinct(), ["member"])
        node_columns = ["member", "group"] if self.skip_adjacent else ["member"]
        result_df = self._search(
            materialize(_map_values(memberships_df, node_columns, ids_df))
        )
        return _map_values(
            result_df, ["member", "partner"], ids_df.select("position", "member")
        )

    def _search(self, memberships_df: DataFrame) -> DataFrame:
        """Implement :meth:`run` for materialized memberships with numeric member IDs."""
        shared_df = _filter_shared_groups(memberships_df)
        size_limit, has_large_groups = self._pairing_limit(shared_df)
        is_large = F.col("group_size") > size_limit
        members_df = self._describe_members(memberships_df, shared_df, is_large)
        probe_df = members_df.drop("kind").withColumn("depth", self._depth())
        pairs = find_candidate_pairs(
            shared_df.filter(~is_large),
            probe_df,
            self._likeness,
            self.min_shared,
            self.pairs_per_block,
        )
        if has_large_groups:
            large_group_members_df = members_df.filter("crowds > 0").select(
                "member", "size", "kind"
            )
            profiles_df, signature_pairs_df = self._sort_into_kinds(
                large_group_members_df, shared_df.filter(is_large)
            )
            pairs = (
                _add_large_group_overlaps(pairs, profiles_df, signature_pairs_df)
                .unionByName(self._meet_in_queues(profiles_df, signature_pairs_df))
                .filter(
                    (F.col("shared") >= self.min_shared)
                    & (F.col("member") != F.col("partner"))
                )
                .groupBy(*_PAIR_COLUMNS)
                .agg(F.max("shared").alias("shared"))
            )
        if self.skip_adjacent:
            adjacent_df = memberships_df.withColumnRenamed("group", "partner").hint(
                "merge"
            )
            pairs = pairs.join(adjacent_df, ["member", "partner"], "left_anti")
        scored_df = pairs.select(
            "member", "partner", "shared", self._score().alias("score")
        )
        return top_k_per_group(
            scored_df, ["member"], [F.desc("score"), "partner"], self.k
        )

    def _likeness(self, shared: Counts, size_sum: Counts) -> Counts:
        return (
            shared
            if self.measure is SimilarityMeasure.SHARED
            else shared / (size_sum - shared)
        )

    def _score(self) -> Column:
        return self._likeness(F.col("shared"), F.col("size") + F.col("partner_size"))

    def _depth(self) -> Column:
        """Return how many candidates a member needs so that ``k`` remain after filtering."""
        return self.k + (F.col("size") if self.skip_adjacent else F.lit(0))

    def _pairing_limit(self, shared_df: DataFrame) -> tuple[int, bool]:
        """Return the maximum group size for pair generation and whether any group exceeds it."""
        log2_size = F.ceil(F.log2("group_size"))
        size_bucket = F.when(F.col("group_size") > self.crowd_size, log2_size)
        aggs = F.max("group_size"), F.sum("group_size"), F.count("*")
        buckets = sorted(
            row[1:] for row in shared_df.groupBy(size_bucket).agg(*aggs).collect()
        )
        size_limit = self.crowd_size
        budget = self.crowd_size * sum(count for *_, count in buckets)
        for max_size, num_pairs, _ in buckets:
            budget -= num_pairs
            if budget < 0 or max_size > max(_MAX_LIST_LENGTH, size_limit):
                return size_limit, True
            size_limit = max(size_limit, max_size)
        return size_limit, False

    def _describe_members(
        self, memberships_df: DataFrame, shared_df: DataFrame, is_large: Column
    ) -> DataFrame:
        """Compute per-member statistics.

        Returns the group count (``size``), signature (``kind``), large group count (``crowds``)
        and number of pairs generated by the other groups (``load``).
        """
        hashes = (
            F.bit_xor(F.when(is_large, F.xxhash64("group", F.lit(seed)))).alias(seed)
            for seed in "ab"
        )
        attributes_df = shared_df.groupBy("member").agg(
            F.struct(*hashes).alias("kind"),
            F.count_if(is_large).alias("crowds"),
            F.sum(F.when(~is_large, F.col("group_size"))).alias("load"),
        )
        sizes_df = memberships_df.groupBy("member").agg(F.count("*").alias("size"))
        eligible_df = sizes_df.filter(F.col("size") >= self.min_shared)
        return materialize(eligible_df.join(attributes_df.hint("merge"), "member"))

    def _sort_into_kinds(
        self, members_df: DataFrame, large_groups_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return member profiles and the large group overlap (``met``) of each signature pair."""
        signatures_df = (
            skew_join(large_groups_df, members_df, "member")
            .select("kind", "group")
            .distinct()
        )
        signatures_df = materialize(
            skew_join(signatures_df, group_sizes(signatures_df, "group"), "group")
        )
        high_cardinality_df = signatures_df.filter(
            F.col("group_size") > self.crowd_size
        )
        cardinality_order = [F.desc("group_size"), "group"]
        excluded_df = (
            top_k_per_group(
                high_cardinality_df, ["kind"], cardinality_order, self.crowds_per_member
            )
            .groupBy("kind")
            .agg(F.sort_array(F.collect_list("group")).alias("aside"))
        )

        def add_excluded_groups(rows: DataFrame) -> DataFrame:
            joined_df = skew_join(rows, excluded_df, "kind", "left")
            return joined_df.withColumn("aside", F.coalesce("aside", F.array()))

        return materialize(add_excluded_groups(members_df)), _count_kind_overlaps(
            add_excluded_groups(signatures_df)
        )

    def _meet_in_queues(
        self, profiles_df: DataFrame, signature_pairs_df: DataFrame
    ) -> DataFrame:
        """Find each member's top partners by large groups only, over-fetching for later filters."""

        def build_list_key(
            signature: Column | None = None, groups: Column | None = None
        ) -> Column:
            return F.struct(
                F.lit(signature).alias("kind"), F.lit(groups).alias("crowds")
            ).alias("queue")

        def explode_excluded_subsets(rows: DataFrame) -> DataFrame:
            subsets_df = rows.withColumn("crowds", F.explode(_subsets(F.col("aside"))))
            eligible_df = subsets_df.filter(F.size("crowds") >= self.min_shared)
            return eligible_df.select(
                *rows.columns, build_list_key(groups=F.col("crowds"))
            )

        probe_df = profiles_df.select(*_MEMBER_ATTRIBUTES).distinct()
        requests_df = (
            skew_join(signature_pairs_df, probe_df, "kind")
            .select(
                *_MEMBER_ATTRIBUTES,
                "met",
                build_list_key(signature=F.col("partner_kind")),
            )
            .union(explode_excluded_subsets(probe_df.withColumn("met", F.lit(0))))
        )
        by_signature_df = profiles_df.select(
            "*", build_list_key(signature=F.col("kind"))
        )
        entries_df = by_signature_df.union(explode_excluded_subsets(profiles_df))
        depth = self._depth() + 1
        order = (
            ["partner"]
            if self.measure is SimilarityMeasure.SHARED
            else ["partner_size", "partner"]
        )
        candidates_df = (
            join_leading(
                requests_df, _rename_as_partners(entries_df), ["queue"], order, depth
            )
            .groupBy("kind", "size", "partner", "partner_size")
            .agg(F.max(F.col("met") + _count_shared_excluded_groups()).alias("shared"))
            .filter(F.col("shared") >= self.min_shared)
        )
        score_order = [self._score().desc(), "partner"]
        ranked_df = number_within_groups(
            materialize(candidates_df), ["kind", "size"], score_order
        )
        result_df = skew_join(
            profiles_df, ranked_df.filter(F.col("position") <= depth), ["kind", "size"]
        )
        return result_df.select("member", "size", "partner", "partner_size", "shared")


def _map_values(rows: DataFrame, names: list[str], lookup_df: DataFrame) -> DataFrame:
    """Map values in the named columns using a two-column (source, target) lookup table."""
    for name in names:
        joined_df = skew_join(rows, lookup_df.toDF(name, "translated"), name)
        rows = joined_df.withColumn(name, F.col("translated")).select(*rows.columns)
    return rows


def _filter_shared_groups(memberships_df: DataFrame) -> DataFrame:
    """Keep memberships in groups with more than one member, and add ``group_size``.

    Groups are replaced by numeric IDs, which are much cheaper to shuffle and compare than strings.
    """
    groups_df = group_sizes(memberships_df, "group").filter("group_size > 1")
    group_ids_df = materialize(
        groups_df.withColumn("number", F.monotonically_increasing_id())
    )
    joined_df = skew_join(memberships_df, group_ids_df, "group")
    return materialize(
        joined_df.select("member", F.col("number").alias("group"), "group_size")
    )


def _count_kind_overlaps(signatures_df: DataFrame) -> DataFrame:
    """Count the large groups each signature pair shares, ignoring those excluded by both.

    The result includes self-pairs and both directions of every other pair.
    """
    is_excluded = F.array_contains("aside", F.col("group"))
    partners_df = signatures_df.withColumn(
        "other_is_aside", is_excluded
    ).withColumnRenamed("kind", "other")
    counts_df = materialize(
        chunked_join(
            signatures_df.filter(~is_excluded).drop("aside"),
            partners_df,
            ["group"],
            salt_by=["other"],
        )
        .filter("other_is_aside OR kind <= other")
        .groupBy(
            F.least("kind", "other").alias("low"),
            F.greatest("kind", "other").alias("high"),
        )
        .count()
    )
    reversed_df = counts_df.filter("low != high").select("high", "low", "count")
    return counts_df.union(reversed_df).toDF(*_KIND_COLUMNS, "met")


def _add_large_group_overlaps(
    pairs: DataFrame, profiles_df: DataFrame, signature_pairs_df: DataFrame
) -> DataFrame:
    """Add common large groups to ``shared`` for pairs where both members are in a large group."""
    attributes_df = profiles_df.drop("size")
    enriched_df = skew_join(pairs.filter("unseen > 0"), attributes_df, "member")
    enriched_df = skew_join(enriched_df, _rename_as_partners(attributes_df), "partner")
    total_shared = (
        F.col("shared") + _count_shared_excluded_groups() + F.zeroifnull("met")
    )
    updated_df = skew_join(
        enriched_df, signature_pairs_df, _KIND_COLUMNS, "left"
    ).select(*_PAIR_COLUMNS, total_shared)
    return pairs.filter("unseen = 0").select(*_PAIR_COLUMNS, "shared").union(updated_df)


def _subsets(items: Column) -> Column:
    """Return all subsets of a short array, preserving element order within each."""
    masks = F.sequence(F.lit(0), F.pow(2, F.size(items)).cast("int") - 1)
    return F.transform(
        masks,
        lambda mask: F.filter(items, lambda _, index: F.bit_get(mask, index) == 1),
    )


def _rename_as_partners(members_df: DataFrame) -> DataFrame:
    column_mapping = {name: f"partner_{name}" for name in _MEMBER_ATTRIBUTES}
    return members_df.withColumnsRenamed({"member": "partner", **column_mapping})


def _count_shared_excluded_groups() -> Column:
    both_non_empty = (F.size("aside") > 0) & (F.size("partner_aside") > 0)
    return F.when(
        both_non_empty, F.size(F.array_intersect("aside", "partner_aside"))
    ).otherwise(0)
