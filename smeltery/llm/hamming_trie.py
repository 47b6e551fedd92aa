"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of nodes at the same depth, accumulating the Hamming distance between their prefixes. A pair is
pruned as soon as its distance exceeds ``budget``. Near the root, pairs are DataFrame rows. Once both subtrees are small
enough, a single task joins them in memory, so skew is handled by splitting dense regions of the trie further.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.tasks import Batches, map_batches, lengths_to_offsets
from smeltery.operators.joins import balanced_join
from smeltery.runtime import create_literal_df, materialize

BITS = 64
# A pair of subtrees is joined in a single task when neither has more than this many fingerprints.
DEFAULT_SUBTREE_SIZE = 1 << 16

_LEVELS_PER_PASS = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_close_leaf_pairs(
    leaves: np.ndarray, left: range, right: range, depth: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs from two subtrees within Hamming distance ``budget``, as index arrays of shape (2, n).

    Each subtree is a range of the sorted, unsigned ``leaves`` that share a ``depth``-bit prefix.
    """

    @cache
    def get_zero_cumsum(level: int) -> np.ndarray:
        return lengths_to_offsets(
            leaves & np.uint64(1 << BITS - 1 - level) == 0
        ).astype(np.int32)

    prefix_distance = (
        int(leaves[left.start] ^ leaves[right.start]) >> BITS - depth
    ).bit_count()
    stack = [
        (
            depth,
            np.array(
                [
                    [left.start],
                    [left.stop],
                    [right.start],
                    [right.stop],
                    [prefix_distance],
                ],
                np.int32,
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        # Single-leaf subtrees do not branch further, so compare their remaining bits in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        yield np.stack([a, b])[
            :, (a != b) & (np.bitwise_count(leaves[a] ^ leaves[b]) <= budget)
        ]
        if not is_leaf_pair.all():
            children = _child_pairs(
                pairs.compress(~is_leaf_pair, axis=1), get_zero_cumsum(level), budget
            )
            for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
                stack.append((level + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _child_pairs(pairs: np.ndarray, zero_cumsum: np.ndarray, budget: int) -> np.ndarray:
    """Expand node pairs by one level. Each column of ``pairs`` holds two nodes' bounds and their prefix distance."""
    a_start, a_stop, b_start, b_stop, distances = pairs
    a_bounds = (a_start, a_start + zero_cumsum[a_stop] - zero_cumsum[a_start], a_stop)
    b_bounds = (b_start, b_start + zero_cumsum[b_stop] - zero_cumsum[b_start], b_stop)
    children = []
    for a_bit, b_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
        child = np.stack(
            [
                *a_bounds[a_bit : a_bit + 2],
                *b_bounds[b_bit : b_bit + 2],
                distances + (a_bit ^ b_bit),
            ]
        )
        is_valid = (
            (child[0] < child[1])
            & (child[2] < child[3])
            & (child[4] <= budget)
            & (child[0] <= child[2])
        )
        children.append(child.compress(is_valid, axis=1))
    return np.concatenate(children, axis=1)


def _union_sets(roots: np.ndarray, edges: np.ndarray) -> None:
    """Union the endpoints of each edge, updating ``roots`` in place to point to the smallest member of each set."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _join_subtree_pairs(budget: int, batches: Batches) -> Iterator[tuple]:
    """Join each pair of subtrees and yield a spanning forest of the matching fingerprint pairs."""
    for batch in batches:
        for depth, *subtrees in zip(*batch.columns, strict=True):
            left, right = (
                np.sort(subtree.values.to_numpy().view(np.uint64))
                for subtree in subtrees
            )
            leaves = left if left[0] == right[0] else np.concatenate([left, right])
            node_ranges = range(len(left)), range(len(leaves) - len(right), len(leaves))
            roots = np.arange(len(leaves))
            for edges in find_close_leaf_pairs(
                leaves, *node_ranges, depth.as_py(), budget
            ):
                _union_sets(roots, edges)
            non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
            yield leaves[non_roots].view(np.int64), leaves[roots[non_roots]].view(
                np.int64
            )


def _node_at(depth: int) -> Column:
    return F.shiftrightunsigned("fingerprint", BITS - depth).alias("node")


def _expand_node_pairs(
    pairs: DataFrame, fingerprints: DataFrame, depth: int, budget: int
) -> DataFrame:
    """Return the descendant pairs at ``depth`` within distance ``budget``, each with its larger subtree's ``size``."""
    paths = F.sequence(F.lit(0), F.lit((1 << _LEVELS_PER_PASS) - 1))
    for side in ("a", "b"):
        pairs = pairs.withColumn("path", F.explode(paths))
        pairs = pairs.withColumn(
            side, F.shiftleft(side, _LEVELS_PER_PASS).bitwiseOR(F.col("path"))
        )
    pairs = pairs.filter(
        (F.col("a") <= F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= budget)
    )
    sizes = materialize(fingerprints.groupBy(_node_at(depth)).count())
    for side in ("a", "b"):
        pairs = pairs.join(sizes.toDF(side, f"{side}_size"), side)
    return pairs.select("a", "b", F.greatest("a_size", "b_size").alias("size"))


def _filter_subtree_fingerprints(
    pairs: DataFrame, fingerprints: DataFrame, depth: int
) -> DataFrame:
    """Return the fingerprints under any node in ``pairs``, each with its ``node`` prefix."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return balanced_join(
        fingerprints.select(_node_at(depth), "fingerprint"), nodes, ["node"], "semi"
    )


def _with_subtrees(pairs: DataFrame, fingerprints: DataFrame, depth: int) -> DataFrame:
    subtrees = (
        _filter_subtree_fingerprints(pairs, fingerprints, depth)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(subtrees.toDF(side, f"{side}_leaves"), side)
    return pairs.select(F.lit(depth).alias("depth"), "a_leaves", "b_leaves")


def link_close_fingerprints(
    fingerprints: DataFrame, budget: int, max_subtree_size: int = DEFAULT_SUBTREE_SIZE
) -> DataFrame:
    """Return edges (node_a, node_b) with the same connected components as the graph of all matching fingerprints.

    Two distinct fingerprints match if their Hamming distance is at most ``budget``. Each task reduces its matches to a
    spanning forest, which avoids emitting every pair in a large cluster of near-duplicates.
    """
    pairs = create_literal_df(fingerprints.sparkSession, [(0, 0)], "a long, b long")
    subtree_pair_dfs = []
    for depth in range(_LEVELS_PER_PASS, BITS + 1, _LEVELS_PER_PASS):
        expanded = materialize(_expand_node_pairs(pairs, fingerprints, depth, budget))
        subtree_pair_dfs.append(
            _with_subtrees(
                expanded.filter(F.col("size") <= max_subtree_size), fingerprints, depth
            )
        )
        pairs = expanded.filter(F.col("size") > max_subtree_size)
        if pairs.isEmpty():
            break
        fingerprints = materialize(
            _filter_subtree_fingerprints(pairs, fingerprints, depth).drop("node")
        )
    subtree_pairs = reduce(DataFrame.unionByName, subtree_pair_dfs)
    return map_batches(
        subtree_pairs, partial(_join_subtree_pairs, budget), "node_a long, node_b long"
    )
