"""Count the groups that members share without shuffling one row per pair.

Members are hash-partitioned into blocks, and a group's member list is sent once to each block that
contains one of its members. Each task therefore sees all pairs for its members and emits only those
that could rank in the top k. Members with too many pairs for one block use a distributed join.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.edges import find_outgoing_edge_indices
from highstreet.operators.joins import chunked_join, skew_join
from highstreet.sources.scratch import MaterializedTable, materialize

PAIRS_PER_BLOCK = 2_000_000

_BLOCKS_PER_TASK = 4
_MEMBER_COLUMNS = ["member", "size", "crowds"]
_PARTNER_COLUMNS = ["partner", "partner_size", "partner_crowds"]
_PAIR_COLUMNS = ["member", "size", "partner", "partner_size", "shared", "unseen"]


def find_candidate_pairs(
    memberships_df: DataFrame,
    members_df: DataFrame,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_shared: int,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Return pairs that co-occur in ``memberships_df`` and may rank in a member's top ``depth``.

    ``memberships_df`` has a numeric ``member``, a ``group`` and its ``group_size``. ``members_df``
    has each member's ``size``, ``depth``, ``load`` (the sum of its group sizes in
    ``memberships_df``) and ``crowds`` (its number of large groups, which ``memberships_df`` omits).

    In the result, ``shared`` counts a pair's confirmed common groups and ``unseen`` is an upper
    bound on its common large groups. ``score_fn`` takes the common group count and the sum of both
    members' sizes.
    """
    table = MaterializedTable(
        skew_join(memberships_df, members_df, "member"), pairs=F.sum("group_size")
    )
    memberships_df = table.rows
    fits_in_block = F.col("load") <= pairs_per_block // 4
    num_cores = memberships_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil((table.figures["pairs"] or 0) / pairs_per_block), num_cores
    )
    num_tasks = max(math.ceil(num_blocks / _BLOCKS_PER_TASK), num_cores)

    by_group_df = memberships_df.repartition(num_tasks, "group")
    block = F.pmod(F.xxhash64("member"), num_blocks).cast("int")
    probe_df = _collect_lists(
        by_group_df.where(fits_in_block).withColumn("block", block),
        ["group", "block"],
        [*_MEMBER_COLUMNS, "depth"],
    )
    block_pairs_df = (
        probe_df.join(
            _collect_lists(
                _rename_as_partners(by_group_df), ["group"], _PARTNER_COLUMNS
            ).hint("merge"),
            "group",
        )
        .drop("group")
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block_table: _count_block_pairs(block_table, score_fn, min_shared),
            ", ".join(f"{name} long" for name in _PAIR_COLUMNS),
        )
    )
    skewed_pairs_df = (
        chunked_join(
            memberships_df.where(~fits_in_block),
            _rename_as_partners(memberships_df),
            ["group"],
            salt_by=["partner"],
        )
        .where("member != partner")
        .groupBy(
            *_PAIR_COLUMNS[:4], F.least("crowds", "partner_crowds").alias("unseen")
        )
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") + F.col("unseen") >= min_shared)
    )
    pairs_df = materialize(block_pairs_df.unionByName(skewed_pairs_df))
    table.discard()
    return pairs_df


def _rename_as_partners(df: DataFrame) -> DataFrame:
    return df.select("group", "group_size", *_MEMBER_COLUMNS).toDF(
        "group", "group_size", *_PARTNER_COLUMNS
    )


def _collect_lists(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Collect each named column into one array per key, with the same row order in all arrays."""
    grouped_df = df.groupBy(*keys).agg(F.collect_list(F.struct(*names)).alias("rows"))
    return grouped_df.select(
        *keys, *(F.col("rows")[name].alias(name) for name in names)
    )


def _count_block_pairs(
    table: pa.Table,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_shared: int,
) -> pa.Table:
    """Count shared groups for the pairs in a block and prune those outside the top ``depth``.

    An eligible pair is pruned only if its upper-bound score ranks below the lower-bound scores of
    ``depth`` other pairs for the same member.
    """
    member_codes, member_rows, (members, size, num_large, depth) = _unpack_lists(
        table, [*_MEMBER_COLUMNS, "depth"]
    )
    partner_codes, partner_rows, (partners, partner_size, partner_num_large) = (
        _unpack_lists(table, _PARTNER_COLUMNS)
    )
    member_bits = np.repeat(member_codes << 32, np.bincount(partner_rows)[member_rows])
    pair_keys, shared = np.unique(
        member_bits
        | partner_codes[find_outgoing_edge_indices(partner_rows, member_rows)],
        return_counts=True,
    )
    member_idx, partner_idx = pair_keys >> 32, pair_keys & (2**32 - 1)
    max_extra = np.minimum(num_large[member_idx], partner_num_large[partner_idx])
    eligible_idx = np.flatnonzero(
        (shared + max_extra >= min_shared)
        & (members[member_idx] != partners[partner_idx])
    )
    member_idx, partner_idx, shared, max_extra = (
        values[eligible_idx] for values in (member_idx, partner_idx, shared, max_extra)
    )

    size_sum = size[member_idx] + partner_size[partner_idx]
    min_score = np.where(shared >= min_shared, score_fn(shared, size_sum), 0)
    max_score = score_fn(shared + max_extra, size_sum)
    sort_order = np.argsort(
        member_idx << 32 | pd.factorize(-min_score, sort=True)[0], kind="stable"
    )
    pair_counts = np.bincount(member_idx, minlength=len(members))
    cutoff_idx = sort_order[
        (pair_counts.cumsum() - pair_counts + np.minimum(pair_counts, depth) - 1)[
            member_idx
        ]
    ]
    top_idx = np.flatnonzero(
        (max_score > min_score[cutoff_idx])
        | (
            (max_score == min_score[cutoff_idx])
            & (partner_idx <= partner_idx[cutoff_idx])
        )
    )
    member_idx, partner_idx, shared, max_extra = (
        values[top_idx] for values in (member_idx, partner_idx, shared, max_extra)
    )
    columns = [
        members[member_idx],
        size[member_idx],
        partners[partner_idx],
        partner_size[partner_idx],
        shared,
        max_extra,
    ]
    return pa.table(columns, names=_PAIR_COLUMNS)


def _unpack_lists(
    table: pa.Table, names: list[str]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Flatten the named list columns and dictionary-encode the first one in sorted order.

    Returns each element's code, its source row index, and the column values indexed by code.
    """
    columns = [pc.list_flatten(table[name]).to_numpy() for name in names]
    codes, uniques = pd.factorize(columns[0], sort=True)
    index_by_code = np.empty(len(uniques), np.int64)
    index_by_code[codes] = np.arange(len(codes))
    row_idx = np.repeat(
        np.arange(len(table)), pc.list_value_length(table[names[0]]).to_numpy()
    )
    return codes, row_idx, [column[index_by_code] for column in columns]
