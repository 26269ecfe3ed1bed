"""Executor-side deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their leading bytes, which resolves most of them. Groups still
tied at that shallow depth share long prefixes that quicksort handles slowly, so each is sorted with
a blind trie instead. Both stages are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_DEPTH = 24
KEY_BYTES = 8

_BYTES_PER_COMPARISON = 2**20


def suffix_ranks(
    text: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix array rank of the suffix of ``text`` at each offset in ``starts``.

    Suffixes are ordered by ``groups``, which must be sorted ascending, then by their first
    ``depth`` bytes. Every suffix must be at least ``depth`` bytes long. Ties share the lowest rank.
    """
    ranks = np.searchsorted(groups, groups)
    shuffled = np.random.default_rng(0).permutation(len(starts))
    _multikey_quicksort(text, starts, ranks, shuffled, min(SHALLOW_DEPTH, depth))
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    ranks[tied] += _BlindTries(text, starts[tied], ranks[tied], depth).places()
    return ranks


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    pending: np.ndarray,
    depth: int,
) -> None:
    """Partition each tied group around a pivot; only the equal part advances to the next key."""
    keys_by_offset = np.ndarray(len(text) - KEY_BYTES + 1, ">u8", text, strides=(1,))
    pivots = np.zeros(len(ranks), np.uint64)
    key_offsets = np.zeros(len(pending), np.int64)

    def count_by_group(groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, minlength=len(ranks))

    while len(pending):
        groups, keys = ranks[pending], keys_by_offset[
            starts[pending] + key_offsets
        ].astype(np.uint64)
        pivots[groups] = keys
        less = keys < pivots[groups]
        greater = keys > pivots[groups]
        equal = ~(less | greater)
        groups += (
            ~less * count_by_group(groups[less])[groups]
            + greater * count_by_group(groups[equal])[groups]
        )
        ranks[pending] = groups
        key_offsets += KEY_BYTES * equal
        active = np.flatnonzero(
            (key_offsets + KEY_BYTES <= depth) & (count_by_group(groups)[groups] > 1)
        )
        pending = pending[active]
        key_offsets = key_offsets[active]


class _BlindTries:
    """One binary trie per group, where each node stores only the position of the bit it tests.

    Traversal skips the bits in between and reaches the leaf that shares the longest prefix with the
    suffix. A single comparison with that leaf gives the branching bit. Inserting suffix i creates
    node i, with child links 2i and 2i + 1. A link holds a node index, or ``~i`` for a leaf.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ):
        self._text = text
        self._starts = starts
        self._depth = depth
        suffixes = np.arange(len(starts))
        self._roots = 2 * len(starts) + groups
        self._links = np.zeros(self._roots.max(initial=0) + 1, np.int64)
        self._links[self._roots] = ~suffixes
        self._tested_bits = np.zeros(len(starts), np.int64)

        pending = suffixes[self._links[self._roots] != ~suffixes]
        while len(pending):
            pending = self._insert(pending)

    def places(self) -> np.ndarray:
        """Return each suffix's rank in its group: the number of suffixes in leaves to its left."""
        ranks = np.zeros(len(self._starts), np.int64)
        suffixes = np.arange(len(ranks))
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            sides = self._bits(suffixes, self._tested_bits[nodes])
            ranks[suffixes] += (
                sides * np.bincount(nodes[sides == 0], minlength=len(ranks))[nodes]
            )
            nodes = self._links[2 * nodes + sides]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert one suffix per link that needs splitting and return the suffixes still pending.

        A suffix equal to its leaf needs no new node, because traversal always reaches that leaf.
        """
        max_bits = np.full(len(suffixes), 8 * self._depth)
        leaves = ~self._links[self._descend(suffixes, max_bits)]
        branch_bits = self._common_bits(suffixes, leaves)
        differs = branch_bits < max_bits
        suffixes = suffixes[differs]
        branch_bits = branch_bits[differs]

        links, first_indices = np.unique(
            self._descend(suffixes, branch_bits), return_index=True
        )
        nodes = suffixes[first_indices]
        sides = self._bits(nodes, branch_bits[first_indices])
        self._tested_bits[nodes] = branch_bits[first_indices]
        self._links[2 * nodes + sides] = ~nodes
        self._links[2 * nodes + 1 - sides] = self._links[links]
        self._links[links] = nodes
        return np.delete(suffixes, first_indices)

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf or to a node testing its stop bit or later."""
        links = self._roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._tested_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bits(
                suffixes[active], self._tested_bits[nodes]
            )
        return links

    def _bits(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[suffixes] + (positions >> 3)] >> (~positions & 7)
        ) & 1

    def _common_bits(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return each pair's common prefix length in bits, comparing at most ``depth`` bytes."""
        prefixes = sliding_window_view(self._text, self._depth)
        left = self._starts[suffixes]
        right = self._starts[other_suffixes]
        batch_size = _BYTES_PER_COMPARISON // self._depth + 1
        common_bytes = np.zeros_like(left)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            common_bytes[batch] = (
                prefixes[left[batch]] != prefixes[right[batch]]
            ).argmax(axis=1)
        mismatch = self._text[left + common_bytes] ^ self._text[right + common_bytes]
        _, bit_lengths = np.frexp(mismatch)
        return np.where(
            mismatch == 0, 8 * self._depth, 8 * common_bytes + 8 - bit_lengths
        )
