"""Array representation of fitted decision trees, with vectorised batch inference."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Row-tree pairs per numpy call: large enough to amortise call overhead, small enough to fit in the CPU cache.
VECTOR_LENGTH = 16_000
# For small trees and many rows, evaluating every split on all rows is faster than traversing each row's path.
MAX_NODES_TO_SWEEP = 400
ROWS_PER_NODE_TO_SWEEP = 24
# Models are broadcast to every executor, at under 32 bytes per node.
MAX_MODEL_NODES = 8_000_000


def check_broadcast_size(n_nodes: int) -> None:
    """Raise ``ValueError`` if the trees are too large to broadcast, rather than truncating them."""
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"The trees have over {MAX_MODEL_NODES} nodes; limit max_depth or raise the rows per leaf"
        )


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` on indices known to be valid. Bounds checking would nearly double its run time."""
    return values.take(places, axis, mode="wrap")


class Trees(NamedTuple):
    """Decision trees as parallel node arrays.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, else to ``left + 1``.
    A leaf has an infinite threshold and is its own left child, so rows that reach it stay there.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, value: np.ndarray) -> Trees:
        """Create a single-leaf tree for each value."""
        nodes = np.arange(len(value), dtype=np.int32)
        return cls(
            nodes,
            np.zeros_like(nodes),
            np.full(len(value), np.inf),
            nodes.copy(),
            value,
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Trees]) -> Trees:
        offsets = np.cumsum([0] + [len(part.left) for part in parts], dtype=np.int32)
        reindexed = [
            part._replace(roots=part.roots + offset, left=part.left + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*(np.concatenate(column) for column in zip(*reindexed)))

    def for_bins(self) -> Trees:
        """Cast thresholds that are already bin indices to uint8, for fast comparison with binned features."""
        return self._replace(threshold=np.minimum(self.threshold, 255).astype(np.uint8))

    def tree_numbers(self) -> np.ndarray:
        """Return the tree index of each node, or -1 if the node is unreachable from any root."""
        tree_no = np.full(len(self.left), -1)
        level = self.roots
        tree_no[level] = np.arange(len(level))
        while len(level):
            parents = level[self.left[level] != level]
            level = np.concatenate([self.left[parents], self.left[parents] + 1])
            tree_no[level] = np.tile(tree_no[parents], 2)
        return tree_no

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of each row of ``x``, one array per tree. A column-major ``x`` avoids a copy."""
        use_sweep = len(self.left) / len(self.roots) <= min(
            MAX_NODES_TO_SWEEP, len(x) / ROWS_PER_NODE_TO_SWEEP
        )
        return (self.sweep if use_sweep else self._walk)(np.ascontiguousarray(x.T))

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum the leaf values across all trees for each row of ``x``."""
        return sum((self.value[leaf] for leaf in self.leaves(x)), np.zeros(len(x)))

    def _walk(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices per tree by traversing each row's decision path, one level at a time."""
        values, n_rows = columns.ravel(), columns.shape[1]
        left = self.left.astype(np.intp)
        column_start = self.feature.astype(np.intp) * n_rows
        trees_per_batch = max(1, VECTOR_LENGTH // max(1, n_rows))
        for start in range(0, len(self.roots), trees_per_batch):
            roots = self.roots[start : start + trees_per_batch].astype(np.intp)
            leaf_ids = node = roots.repeat(n_rows)
            pair = np.arange(len(node))
            row = np.tile(np.arange(n_rows), len(roots))
            while len(node):
                for _ in range(3):
                    value = take_unchecked(
                        values, take_unchecked(column_start, node) + row
                    )
                    node = take_unchecked(left, node) + (
                        value > take_unchecked(self.threshold, node)
                    )
                leaf_ids[pair] = node
                active = np.flatnonzero(take_unchecked(left, node) != node)
                pair = pair[active]
                node = node[active]
                row = row[active]
            yield from leaf_ids.reshape(len(roots), n_rows)

    def sweep(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices per tree by evaluating every split on all rows, bottom-up."""
        is_above = lru_cache(512)(
            lambda feature, threshold: (columns[feature] > threshold).view(np.uint8)
        )
        left = self.left.tolist()
        feature = self.feature.tolist()
        threshold = self.threshold.tolist()
        for root in self.roots.tolist():
            nodes = [root]
            for node in nodes:
                nodes += (left[node], left[node] + 1) if left[node] != node else ()
            leaves = [node for node in nodes if left[node] == node]
            leaf_by_node = dict(
                zip(
                    leaves,
                    np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves))),
                )
            )
            for node in reversed(nodes):
                if node not in leaf_by_node:
                    left_leaf = leaf_by_node.pop(left[node])
                    right_leaf = leaf_by_node.pop(left[node] + 1)
                    leaf_by_node[node] = left_leaf ^ (
                        left_leaf ^ right_leaf
                    ) * is_above(feature[node], threshold[node])
            yield take_unchecked(
                np.array(leaves), np.full(columns.shape[1], leaf_by_node[root], np.intp)
            )
