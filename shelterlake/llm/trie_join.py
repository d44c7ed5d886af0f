"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in node pairs, and a pair is pruned once the distance between its prefixes
exceeds a threshold that grows with depth. Split the bits into ``d + 1`` blocks: if two
fingerprints differ in at most ``d`` bits, there is a cyclic rotation of the blocks in which
the first ``j`` blocks have fewer than ``j`` mismatches for every ``j`` (the pigeonring principle;
Qin and Xiao, 2018). One trie per rotation therefore finds every matching pair, even though no
mismatches are allowed near the root.

The top trie levels are expanded in Spark until each node pair is small enough for a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.arrays import counts_to_offsets, find_run_starts, rebatch_by_group
from shelterlake.llm.rows import settle

BITS_PER_SPLIT = 4

_NODE_PAIR_KEY = ["rotation", "left", "right"]
_ROWS_PER_BATCH = 8192
_PAIRS_PER_BATCH = 1 << 15


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, max_pair_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must have distinct ``fingerprint`` values. Each task emits a spanning forest
    rather than all matching pairs. ``max_pair_rows`` limits the rows per node pair handled by a
    task and does not affect the connected components.
    """
    if not 0 <= distance < 64 or max_pair_rows < 2:
        raise ValueError("distance must be 0 to 63 and max_pair_rows at least 2")
    depth = 64 // (distance + 1)
    df = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {distance * depth}, {depth})) AS rotation"
    ).selectExpr(
        "*",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS key",
    )
    df = df.withColumns(dict.fromkeys(("node", "left", "right"), _key_prefix(depth)))

    small_pair_dfs = []
    while True:
        pair_sizes = df.groupBy(*_NODE_PAIR_KEY).agg(
            F.count("*").alias("n"), _has_both_nodes().alias("open")
        )
        oversized_pairs = settle(pair_sizes.filter(F.col("n") > max_pair_rows))
        if oversized_pairs.isEmpty():
            break
        small_pair_dfs.append(df.join(oversized_pairs, _NODE_PAIR_KEY, "left_anti"))
        parents = df.join(oversized_pairs.filter("open"), _NODE_PAIR_KEY, "left_semi")
        step = min(BITS_PER_SPLIT, 64 - depth)
        depth += step
        df = settle(
            _expand_candidate_pairs(
                parents, depth, step, max_prefix_distance(depth, distance)
            )
        )

    return (
        reduce(DataFrame.unionByName, small_pair_dfs, df)
        .repartition(*_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY, "key")
        .mapInArrow(partial(_find_spanning_edges, distance=distance), "a long, b long")
        .distinct()
    )


def max_prefix_distance(depth: int, distance: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of ``depth`` bits."""
    return min(distance, (depth - 1) // (64 // (distance + 1)))


def _key_prefix(depth: int) -> Column:
    return F.col("key").bitwiseAND(F.lit(-1 << 64 - depth).cast("long"))


def _has_both_nodes() -> Column:
    return F.expr("min(node) = left AND max(node) = right")


def _expand_candidate_pairs(
    df: DataFrame, depth: int, step: int, max_distance: int
) -> DataFrame:
    """Pair each row's node at ``depth`` with its partner's children within ``max_distance``."""
    partner = F.expr(f"(left ^ right ^ node) | shiftleft(child, {64 - depth})")
    children = df.withColumn(
        "child", F.expr(f"explode(sequence(0L, {(1 << step) - 1}L))")
    )
    return (
        children.withColumns({"node": _key_prefix(depth), "partner": partner})
        .filter(f"bit_count(node ^ partner) <= {max_distance}")
        .withColumns(
            {"left": F.least("node", "partner"), "right": F.greatest("node", "partner")}
        )
        .drop("child", "partner")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _NODE_PAIR_KEY, _ROWS_PER_BATCH):
        rotation, left, right, node = (
            batch[name].to_numpy() for name in (*_NODE_PAIR_KEY, "node")
        )
        starts = find_run_starts(rotation, left, right)
        ends = np.append(starts[1:], len(batch))
        left_counts, right_counts = (
            np.add.reduceat(node == side, starts) for side in (left, right)
        )
        pairs = np.stack((starts, starts + left_counts, ends - right_counts, ends))
        roots = _traverse_node_pairs(
            batch["key"].to_numpy().view(np.uint64), pairs, distance
        )

        fingerprints = batch["fingerprint"].to_numpy()
        non_root_indices = np.flatnonzero(roots != np.arange(len(batch)))
        a = fingerprints[roots[non_root_indices]]
        b = fingerprints[non_root_indices]
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _traverse_node_pairs(
    keys: np.ndarray, pairs: np.ndarray, distance: int
) -> np.ndarray:
    """Traverse node pairs to the leaves and return the lowest row index in each row's component.

    A node is a range of the sorted ``keys``, so each column of ``pairs`` holds two (start, end)
    ranges. Traversal is depth-first and batched to bound memory use. Pairs whose rows are already
    in one component are also pruned, which avoids an all-pairs comparison in dense clusters.
    """
    roots = np.arange(len(keys))
    stack = [(64 // (distance + 1), pairs)]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end = pairs = pairs[
            :, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])
        ]
        diff_bits = keys[a] ^ keys[b]
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = is_leaf_pair & (np.bitwise_count(diff_bits) <= distance)
        roots = _union_components(roots, a[is_match], b[is_match])

        run_ids = counts_to_offsets(roots[1:] != roots[:-1])
        is_connected = (run_ids[a] == run_ids[a_end - 1]) & (
            run_ids[b] == run_ids[b_end - 1]
        )
        is_connected &= roots[a] == roots[b]
        mismatches = np.bitwise_count(diff_bits >> np.uint64(64 - depth))
        pairs = pairs[
            :,
            ~is_leaf_pair
            & ~is_connected
            & (mismatches <= max_prefix_distance(depth, distance)),
        ]
        if pairs.size:
            children = _split_node_pairs(
                pairs, keys >> np.uint64(63 - depth) & np.uint64(1)
            )
            for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
                stack.append((depth + 1, children[:, start : start + _PAIRS_PER_BATCH]))
    return roots


def _split_node_pairs(pairs: np.ndarray, next_bits: np.ndarray) -> np.ndarray:
    """Split each node pair into four child pairs, or three if a node is paired with itself."""
    cum_ones = counts_to_offsets(next_bits)
    a, a_end, b, b_end = pairs
    a_mid = a_end - (cum_ones[a_end] - cum_ones[a])
    b_mid = b_end - (cum_ones[b_end] - cum_ones[b])
    return np.hstack(
        (
            (a, a_mid, b, b_mid),
            (a, a_mid, b_mid, b_end),
            np.stack((a_mid, a_end, b, b_mid))[:, a != b],
            (a_mid, a_end, b_mid, b_end),
        )
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher-index roots to lower ones, then compress paths."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
