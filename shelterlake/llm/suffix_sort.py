"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their leading bytes. The remaining ties have long common
prefixes and are resolved with blind tries, which need only one full comparison per suffix.
Each step processes all groups in a batch at once.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelterlake.llm.arrays import sliding_uint64, counts_to_offsets, find_run_starts

SHALLOW_BYTES = 16
# Quicksort keeps partitioning groups that exceed this size.
MAX_TRIE_LEAVES = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
_COMPARISONS_PER_BATCH = 4096


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, by bucket and its first ``length`` bytes.

    Tied suffixes share their minimum rank. ``buckets`` must be small non-negative integers,
    ``length`` must be at least 8, and every suffix must have ``length`` bytes in ``data``.
    """
    ranks, tied = _multikey_quicksort(data, starts, buckets, length)
    tied = tied[np.argsort(ranks[tied])]
    if len(tied):
        ranks[tied] += _BlindTries(
            data, starts[tied], find_run_starts(ranks[tied]), length
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shallow-phase ranks and the indices of tied suffixes for the tries to resolve.

    Each pass does a three-way partition of every group on an eight-byte key. Only the partition
    equal to the pivot advances to the next eight bytes.
    """
    keys_by_offset = sliding_uint64(data, ">")
    ranks = np.empty(len(starts), np.int64)
    tied = [np.empty(0, np.int64)]
    sizes = np.bincount(buckets)
    base_ranks = counts_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    # Each group's pivot is its last member, so shuffling randomizes pivot selection.
    active = np.random.default_rng(0).permutation(len(starts))
    groups = buckets[active]
    while len(active):
        is_unresolved = (sizes > 1) & (depths < length)
        needs_split = is_unresolved & (
            (depths < SHALLOW_BYTES) | (sizes > MAX_TRIE_LEAVES)
        )
        is_active = needs_split[groups]
        inactive = active[~is_active]
        inactive_groups = groups[~is_active]
        ranks[inactive] = base_ranks[inactive_groups]
        tied.append(inactive[is_unresolved[inactive_groups]])
        active = active[is_active]
        groups = (np.cumsum(needs_split) - 1)[groups[is_active]]
        base_ranks = base_ranks[needs_split]
        depths = depths[needs_split]

        keys = keys_by_offset[
            starts[active] + np.minimum(depths, length - 8)[groups]
        ].astype(np.uint64)
        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[groups] = keys
        pivots = pivots[groups]
        groups = 3 * groups + (keys >= pivots) + (keys > pivots)
        sizes = np.bincount(groups, minlength=3 * len(base_ranks))
        offsets = counts_to_offsets(sizes)[:-1]
        base_ranks = np.repeat(base_ranks - offsets[::3], 3) + offsets
        depths = np.repeat(depths, 3)
        depths[1::3] += 8
    return ranks, np.concatenate(tied)


class _BlindTries:
    """One binary Patricia trie per group of suffixes; group ``g`` begins at ``group_starts[g]``.

    Node ``i`` is created when suffix ``i`` is inserted. It stores no text, only the bit position
    it tests and the child links ``2 * i`` and ``2 * i + 1``. The leaf for suffix ``i`` is encoded
    as ``~i``. A group's first suffix creates no node, so its link points to the root.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        group_starts: np.ndarray,
        length: int,
    ):
        self.data = data
        self.starts = starts
        self.length = length
        sizes = np.diff(group_starts, append=len(starts))
        self.roots = np.repeat(2 * group_starts, sizes)
        self.tested = np.zeros(len(starts), np.int64)
        self.links = np.zeros(2 * len(starts), np.int64)
        self.links[2 * group_starts] = ~group_starts
        for offset in range(1, sizes.max()):
            group_starts = group_starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(group_starts + offset)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of strictly smaller suffixes."""
        ranks = np.zeros(len(self.starts), np.int64)
        suffixes = np.arange(len(ranks))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            branch = self._bit(suffixes, self.tested[nodes])
            ranks[suffixes] += (
                np.bincount(nodes[branch == 0], minlength=len(ranks))[nodes] * branch
            )
            nodes = self.links[2 * nodes + branch]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert the suffixes, at most one per trie. Duplicates share the existing leaf."""
        total_bits = 8 * self.length
        leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), total_bits))
        ]
        bits = self._first_different_bit(suffixes, leaves)
        suffixes = suffixes[bits < total_bits]
        bits = bits[bits < total_bits]
        parent_links = self._descend(suffixes, bits)
        branch = self._bit(suffixes, bits)
        self.tested[suffixes] = bits
        self.links[2 * suffixes + branch] = ~suffixes
        self.links[2 * suffixes + 1 - branch] = self.links[parent_links]
        self.links[parent_links] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link where each suffix first reaches a leaf or a tested bit >= its limit."""
        current_links = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[current_links[active]]
            can_descend = (nodes >= 0) & (self.tested[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            current_links[active] = 2 * nodes + self._bit(
                suffixes[active], self.tested[nodes]
            )
        return current_links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_different_bit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length in bits of each suffix pair's longest common prefix."""
        prefixes = sliding_window_view(self.data, self.length)
        left = self.starts[left]
        right = self.starts[right]
        byte_offsets = np.empty(len(left), np.int64)
        for batch_start in range(0, len(left), _COMPARISONS_PER_BATCH):
            batch = slice(batch_start, batch_start + _COMPARISONS_PER_BATCH)
            byte_offsets[batch] = (
                prefixes[left[batch]] != prefixes[right[batch]]
            ).argmax(axis=1)
        diff_mask = self.data[left + byte_offsets] ^ self.data[right + byte_offsets]
        return np.where(
            diff_mask, 8 * byte_offsets + _LEADING_ZEROS[diff_mask], 8 * self.length
        )
