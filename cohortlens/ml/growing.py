"""Level-wise, histogram-based tree training.

Training depends on the rows only through their histograms, which are additive across partitions. Bootstrap and
subsample membership is derived from each row's id, and gradients and Hessians are rounded so that their sums are
exact. The resulting trees are therefore independent of how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

from cohortlens.ml.newton import sigmoid
from cohortlens.ml.trees import Trees, take_unchecked, check_broadcast_size

FOREST_TREES_PER_BATCH = 10
NODES_AT_ONCE = 128
ROWS_PER_BATCH = 4_096
MIN_GAIN = 1e-7
MIN_LEAF_HESSIAN = 1e-3
# A packed count stores draws in its integer part and rows in this unit, so one exact sum holds both for any block.
ROW_UNIT = 2.0**-26

_TERM_UNIT = 2.0**-20
# CDF of Poisson(1), which determines how many times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# The top 16 bits of a row's hash determine its draw count, unless a CDF step falls within that prefix's range.
_AMBIGUOUS_PREFIX = 255
_DRAW_COUNTS_AT_BOUNDARY = _POISSON_CDF.searchsorted(np.arange(2**16 + 1) / 2**16)
_DRAW_COUNTS_BY_PREFIX = np.where(
    np.diff(_DRAW_COUNTS_AT_BOUNDARY), _AMBIGUOUS_PREFIX, _DRAW_COUNTS_AT_BOUNDARY[:-1]
).astype(np.uint8)


class TreeParams(NamedTuple):
    """Hyperparameters for one model. A forest has no ``learning_rate`` and samples features per split, not per tree."""

    n_trees: int
    n_features: int
    n_tried: int
    n_bins: int = 32
    max_depth: float = math.inf
    max_leaves: int | None = None
    min_rows_to_split: int = 2
    min_rows_per_leaf: int = 1
    l1: float = 0.0
    l2: float = 0.0
    learning_rate: float | None = None
    row_share: float = 1.0
    intercept: float = 0.0
    class_weights: tuple[float, float] | None = None
    seed: int = 0

    @property
    def is_forest(self) -> bool:
        return self.learning_rate is None

    @property
    def counts_classes(self) -> bool:
        """Whether all histogram sums can be derived from ``class_counts``."""
        return self.is_forest and bool(self.class_weights)

    @property
    def draws_per_split(self) -> bool:
        return self.is_forest and self.n_tried < self.n_features

    @property
    def groups(self) -> range:
        """The index of the first tree in each group of trees that are trained together."""
        return range(0, self.n_trees, FOREST_TREES_PER_BATCH if self.is_forest else 1)

    def times_drawn(self, hashes: np.ndarray) -> np.ndarray:
        """Return each row's draw count in a tree's sample. A hash is the row's ``draw`` times the tree's salt."""
        if not self.is_forest:
            return _hash_to_uniform(hashes) <= self.row_share
        draw_counts = take_unchecked(
            _DRAW_COUNTS_BY_PREFIX, (hashes >> 48).view(np.int64)
        )
        ambiguous = np.flatnonzero(draw_counts == _AMBIGUOUS_PREFIX)
        draw_counts.put(
            ambiguous,
            _POISSON_CDF.searchsorted(_hash_to_uniform(hashes.take(ambiguous))),
        )
        return draw_counts

    def terms(self, y: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Return the negative gradient and the Hessian of each row's loss."""
        prediction, hessian = score, np.ones(len(y))
        if self.class_weights and not self.is_forest:
            prediction = sigmoid(score)
            hessian = prediction * (1 - prediction)
        weight = (
            np.take(self.class_weights, y.astype(int)) if self.class_weights else 1.0
        )
        return (
            np.rint(np.array([y - prediction, hessian]) * (weight / _TERM_UNIT))
            * _TERM_UNIT
        )

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        """Convert ``class_counts`` to class-weighted gradient and Hessian sums, plus the row count."""
        weights = self.terms(np.arange(2), np.zeros(2))[1]
        positive = weights[1] * counts[1]
        return np.array([positive, weights[0] * counts[0] + positive, counts[2]])

    def best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """Return each node's best split: gain, histogram index, left-child sums and node totals.

        Histograms are indexed by node, statistic (gradient, Hessian, row count), candidate feature and bin. Most bins
        of a deep node are empty; these are skipped because they give the same split as the previous bin.
        """
        n_nodes, _, n_candidates, n_bins = histograms.shape
        is_candidate = histograms[:, 2] > 0
        is_candidate[:, :, 0] = True
        cells = np.flatnonzero(is_candidate)
        offsets = cells.searchsorted(np.arange(n_nodes * n_candidates + 1) * n_bins)
        starts = offsets[:-1:n_candidates]
        sizes = np.diff(offsets[::n_candidates])
        left = histograms.swapaxes(0, 1).reshape(3, -1).take(cells, axis=1)
        total = histograms[:, :, 0].sum(axis=2).T
        # Subtract the node totals at each feature boundary so one cumulative sum covers all features and nodes.
        left[:, offsets[1:-1]] -= total.repeat(n_candidates, axis=1)[:, :-1]
        left.cumsum(axis=1, out=left)
        right = total.repeat(sizes, axis=1) - left
        gains = self._saving(left) + self._saving(right)
        gains *= np.minimum(left[2], right[2]) >= self.min_rows_per_leaf
        maxima = np.flatnonzero(
            gains == np.maximum.reduceat(gains, starts).repeat(sizes)
        )
        best = maxima[maxima.searchsorted(starts)]
        return np.vstack(
            [
                gains[best] - self._saving(total),
                cells[best] % (n_candidates * n_bins),
                left[:, best],
                total,
            ]
        ).T

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf values that minimise the regularised loss, scaled by the learning rate."""
        return (
            (self.learning_rate or 1)
            * np.copysign(self._shrunk(sums[0]), sums[0])
            / self._damped(sums[1])
        )

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        has_enough_rows = sums[2] >= max(
            self.min_rows_to_split, 2 * self.min_rows_per_leaf
        )
        has_both_classes = (0 < sums[0]) & (sums[0] < sums[1])
        return (
            has_enough_rows & has_both_classes
            if self.counts_classes
            else has_enough_rows
        )

    def _saving(self, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums[0]) ** 2 / self._damped(sums[1])

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(gradient) - self.l1, 0) if self.l1 else gradient

    def _damped(self, hessian: np.ndarray) -> np.ndarray:
        return np.maximum(hessian + self.l2, MIN_LEAF_HESSIAN)


class Level(NamedTuple):
    """Partially grown trees, with bin indices as thresholds, and the nodes whose histograms are needed next.

    ``tried`` holds the candidate features, either per open node or shared by all. ``salts`` seed each tree's row
    sample, and ``earlier`` holds the trees from previous boosting rounds.
    """

    trees: Trees
    depth: int
    open_nodes: np.ndarray
    tried: np.ndarray
    salts: np.ndarray
    earlier: Sequence[Trees]


class FittedTrees(NamedTuple):
    """Trained trees, with the depth and row count of each internal node. Internal nodes retain their leaf values."""

    trees: Trees
    depth: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence[FittedTrees]) -> FittedTrees:
        trees, depths, row_counts = zip(*parts)
        return cls(
            Trees.concatenate(trees), np.concatenate(depths), np.concatenate(row_counts)
        )

    def grafted(
        self, tree_no: int, subtrees: Sequence[tuple[int, FittedTrees]]
    ) -> FittedTrees:
        """Return one tree with leaves replaced by subtrees, given as (leaf index, subtree) pairs."""
        merged = FittedTrees.concatenate([self, *(subtree for _, subtree in subtrees)])
        leaves = [leaf for leaf, _ in subtrees]
        for column in (*merged.trees[1:], merged.depth, merged.n_rows):
            column[leaves] = column[merged.trees.roots[len(self.trees.roots) :]]
        return merged._replace(
            trees=merged.trees._replace(roots=merged.trees.roots[tree_no : tree_no + 1])
        )

    def pruned(self, max_depth: float, min_rows_to_split: int) -> Trees:
        """Return the forest pruned to match one trained with these stricter limits."""
        trees = self.trees
        is_pruned = (self.depth >= max_depth) | (self.n_rows < min_rows_to_split)
        left = np.where(
            is_pruned, np.arange(len(is_pruned), dtype=np.int32), trees.left
        )
        return trees._replace(
            threshold=np.where(is_pruned, np.inf, trees.threshold), left=left
        )


class DeferredNode(NamedTuple):
    """An open node deferred so that its subtree can be grown separately, using only the rows that reach it."""

    node: int
    n_rows: int
    depth: int
    path: np.uint64
    tried: np.ndarray


TreeGrower = Generator[Level, np.ndarray, FittedTrees]


def grow_trees(recipe: TreeParams) -> TreeGrower:
    """Yield each level, receive the ``best_splits`` of its aggregated histograms, and return the fitted trees.

    Increasing ``n_trees`` appends trees without changing the earlier ones.
    """
    fitted_groups, previous_trees, n_nodes = [], [], 0
    for first_tree in recipe.groups:
        fitted_groups.append(
            (
                yield from grow_group(
                    recipe, first_tree, () if recipe.is_forest else previous_trees
                )
            )
        )
        previous_trees.append(fitted_groups[-1].trees)
        n_nodes += len(previous_trees[-1].left)
        check_broadcast_size(n_nodes)
    return FittedTrees.concatenate(fitted_groups)


def grow_group(
    recipe: TreeParams,
    first: int,
    earlier: Sequence[Trees] = (),
    set_aside: Callable[[DeferredNode], bool] | None = None,
) -> TreeGrower:
    """Grow one of ``recipe.groups``. The groups of a forest are independent of each other.

    ``set_aside`` is called for every open non-root node; if it returns true, the node is deferred and stays a leaf.
    """
    rng = np.random.default_rng([recipe.seed, first])
    salts = rng.integers(2**64, size=recipe.groups.step, dtype=np.uint64) | np.uint64(1)
    candidate_features = rng.random((1, recipe.n_features)).argsort()[
        :, : recipe.n_tried
    ]
    return _grow_tree_batch(recipe, salts, candidate_features, earlier, set_aside)


def grow_subtree(recipe: TreeParams, deferred: DeferredNode) -> TreeGrower:
    """Grow the subtree of a deferred forest node. The result is the same as if the node had not been deferred."""
    subtree_params = recipe._replace(max_depth=recipe.max_depth - deferred.depth)
    fitted = yield from _grow_tree_batch(
        subtree_params, np.array([deferred.path]), deferred.tried, (), None
    )
    return fitted._replace(depth=fitted.depth + deferred.depth)


def _grow_tree_batch(
    recipe: TreeParams,
    salts: np.ndarray,
    tried: np.ndarray,
    earlier: Sequence[Trees],
    set_aside: Callable[[DeferredNode], bool] | None,
) -> TreeGrower:
    """Grow one tree per salt. Per-split features come from a node's path hash, independent of other open nodes."""
    paths = salts
    n_trees = len(salts)
    level_stats = []
    trees = Trees.of_leaves(np.zeros(n_trees))
    gain = np.zeros(n_trees)
    nodes = np.arange(n_trees)
    for depth in count():
        if recipe.draws_per_split:
            hashes = _splitmix64(paths, 2 + recipe.n_features)
            paths, tried = (
                hashes[:, :2],
                hashes[:, 2:].argsort()[:, : recipe.n_tried].copy(),
            )
        splits = yield Level(trees, depth, nodes, tried, salts, earlier)
        level_stats.append((nodes, splits[:, 7]))
        gain[nodes], trees.value[nodes] = splits[:, 0] * (
            depth < recipe.max_depth
        ), recipe.leaf_values(splits.T[5:])
        if recipe.max_leaves:
            _prune_to_best_splits(trees, gain, recipe.max_leaves - 1)

        chosen = np.flatnonzero(gain[nodes] > MIN_GAIN)
        parents = nodes[chosen]
        children = len(gain) + np.arange(2 * len(chosen))
        candidate_idx, trees.threshold[parents] = np.divmod(
            splits[chosen, 1].astype(int), recipe.n_bins
        )
        trees.feature[parents], trees.left[parents] = (
            tried[chosen % len(tried), candidate_idx],
            children[::2],
        )
        sums = (
            np.hstack([splits[chosen, 2:5], splits[chosen, 5:] - splits[chosen, 2:5]])
            .reshape(-1, 3)
            .T
        )
        trees = Trees.concatenate(
            [trees, Trees.of_leaves(recipe.leaf_values(sums))]
        )._replace(roots=trees.roots)
        is_open = recipe.may_split(sums)
        gain = np.append(gain, np.zeros(len(children)))
        nodes = children[is_open]
        if depth + 1 >= recipe.max_depth or not len(nodes):
            break
        paths = (
            paths[chosen].ravel()[is_open]
            if recipe.draws_per_split
            else np.zeros(len(nodes), np.uint64)
        )
        if set_aside:
            candidates = zip(
                nodes.tolist(), sums[2, is_open].astype(int).tolist(), paths
            )
            keep_open = [
                not set_aside(DeferredNode(node, n_rows, depth + 1, path, tried[:1]))
                for node, n_rows, path in candidates
            ]
            nodes, paths = nodes[keep_open], paths[keep_open]
            if not len(nodes):
                break

    fitted = FittedTrees(trees, *np.zeros((2, len(gain))))
    for depth, (nodes, n_rows) in enumerate(level_stats):
        fitted.depth[nodes], fitted.n_rows[nodes] = depth, n_rows
    return fitted


def class_counts(packed_counts: np.ndarray) -> np.ndarray:
    """Unpack per-class counts into class 0 draws, class 1 draws and the total row count."""
    draw_counts = np.floor(packed_counts)
    return np.array([*draw_counts, np.add(*(packed_counts - draw_counts)) / ROW_UNIT])


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _splitmix64(seeds: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` outputs of the SplitMix64 generator for each seed."""
    z = seeds[:, None] + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    z = (z ^ z >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> 27) * np.uint64(0x94D049BB133111EB)
    return z ^ z >> 31


def _prune_to_best_splits(tree: Trees, gain: np.ndarray, n_splits: int) -> None:
    """Prune in place to the splits that best-first growth would make. Deeper levels can't restore a pruned split."""
    heap = [(-gain[0], 0)]
    is_pruned = np.ones(len(gain), bool)
    for _ in range(n_splits):
        if heap:
            node = heappop(heap)[1]
            is_pruned[node], left = False, tree.left.item(node)
            for child in (left, left + 1) if left != node else ():
                heappush(heap, (-gain.item(child), child))
    gain[is_pruned], tree.threshold[is_pruned], tree.left[is_pruned] = (
        0,
        np.inf,
        np.flatnonzero(is_pruned),
    )


class Sample:
    """A subset of the training rows and their current node assignments. ``codes`` holds their feature bin indices.

    Rows already sampled for a single tree come with their ``draw_counts`` and don't use ``draw``.
    """

    def __init__(
        self,
        recipe: TreeParams,
        codes: np.ndarray,
        y: np.ndarray,
        draw: np.ndarray,
        score: np.ndarray,
        draw_counts: np.ndarray | None = None,
    ) -> None:
        self._recipe = recipe
        self._codes = np.ascontiguousarray(codes)
        self._y = y
        self._draw = draw.view(np.uint64)
        self._score = recipe.intercept + score
        self._n_scored = 0
        self._salts, self._times = None, draw_counts

    def finish(self, grower: TreeGrower) -> FittedTrees:
        """Run ``grower`` to completion locally. This sample must contain every row that reaches its trees."""
        try:
            level = next(grower)
            while True:
                level = grower.send(
                    np.concatenate(
                        list(map(self._recipe.best_splits, self.histograms(level)))
                    )
                )
        except StopIteration as stop:
            return stop.value

    def histograms(self, level: Level) -> Iterator[np.ndarray]:
        """Yield this sample's histograms for the level's open nodes, in batches and in node order."""
        if level.salts is not self._salts:
            self._start(level)
        self._descend(level)
        nodes, parent_cache, self._above = level.open_nodes, self._above, None
        if self._recipe.draws_per_split or len(nodes) > NODES_AT_ONCE:
            yield from self._count(nodes, level)
        else:
            self._above = nodes, (
                self._by_subtraction(*parent_cache, level)
                if parent_cache
                else next(self._count(nodes, level))
            )
            yield self._above[1]
        active = np.flatnonzero(self._slots(nodes, level) >= 0)
        if 4 * len(active) < 3 * len(self._row):
            self._node, self._row = take_unchecked(self._node, active), take_unchecked(
                self._row, active
            )
            self._terms = take_unchecked(self._terms, active, 1)

    def _start(self, level: Level) -> None:
        """Sample rows for new trees and store either their loss ``terms`` or their packed counts and labels."""
        for tree in level.earlier[self._n_scored :]:
            self._score += tree.total(self._codes)
        self._salts, self._depth, self._n_scored, self._above = (
            level.salts,
            0,
            len(level.earlier),
            None,
        )
        draw_counts = (
            self._recipe.times_drawn(level.salts[:, None] * self._draw)
            if self._times is None
            else self._times
        )
        # The two results of ``np.nonzero`` are strided, so ``take`` would copy them in full on every call.
        sampled = np.flatnonzero(draw_counts > 0)
        self._node = sampled // len(self._y)
        self._row = sampled - self._node * len(self._y)
        draw_counts = take_unchecked(draw_counts, sampled)
        if self._recipe.counts_classes:
            self._terms = np.array(
                [
                    np.add(draw_counts, ROW_UNIT, dtype=float),
                    take_unchecked(self._y, self._row),
                ]
            )
        else:
            self._terms = (
                take_unchecked(self._recipe.terms(self._y, self._score), self._row, 1)
                * draw_counts
            )

    def _descend(self, level: Level) -> None:
        feature = level.trees.feature.astype(np.intp)
        left = level.trees.left.astype(np.intp)
        for _ in range(level.depth - self._depth):
            codes = take_unchecked(
                self._codes,
                self._row * self._recipe.n_features
                + take_unchecked(feature, self._node),
            )
            self._node = take_unchecked(left, self._node) + (
                codes > take_unchecked(level.trees.threshold, self._node)
            )
        self._depth = level.depth

    def _slots(self, nodes: np.ndarray, level: Level) -> np.ndarray:
        """Return the index in ``nodes`` of each row's current node, or -1 if it isn't listed."""
        slots = np.full(len(level.trees.left), -1)
        slots[nodes] = np.arange(len(nodes))
        return take_unchecked(slots, self._node)

    def _count(self, nodes: np.ndarray, level: Level) -> Iterator[np.ndarray]:
        recipe = self._recipe
        slots = self._slots(nodes, level)
        active = np.flatnonzero(slots >= 0)
        node_offsets = range(0, len(nodes), NODES_AT_ONCE)
        groups = [active]
        candidate_features = level.tried.T.copy()
        cells_per_node = recipe.n_tried * recipe.n_bins
        bin_offsets = np.arange(recipe.n_tried)[:, None] * recipe.n_bins
        if len(node_offsets) > 1:
            active = take_unchecked(
                active,
                (take_unchecked(slots, active) // NODES_AT_ONCE)
                .astype(np.uint16)
                .argsort(kind="stable"),
            )
            groups = np.split(
                active, take_unchecked(slots, active).searchsorted(node_offsets[1:])
            )
        for node_offset, group in zip(node_offsets, groups):
            n_cells = min(NODES_AT_ONCE, len(nodes) - node_offset) * cells_per_node
            sums = np.zeros((2 if recipe.counts_classes else 3, n_cells))
            for start in range(0, len(group), ROWS_PER_BATCH):
                batch = group[start : start + ROWS_PER_BATCH]
                rows = take_unchecked(self._row, batch)
                batch_slots = take_unchecked(slots, batch)
                terms = take_unchecked(self._terms, batch, 1)
                if len(level.tried) > 1:
                    codes = take_unchecked(
                        self._codes,
                        take_unchecked(candidate_features, batch_slots, 1)
                        + rows * recipe.n_features,
                    )
                else:
                    codes = take_unchecked(self._codes, rows, 0).T[level.tried[0]]
                cells = codes.astype(np.intp)
                cells += bin_offsets
                if recipe.counts_classes:
                    cells += (batch_slots - node_offset) * cells_per_node + terms[
                        1
                    ].astype(np.intp) * n_cells
                    sums += np.bincount(
                        cells.ravel(), np.tile(terms[0], recipe.n_tried), sums.size
                    ).reshape(2, -1)
                else:
                    cells += (batch_slots - node_offset) * cells_per_node
                    for total, weights in zip(
                        sums,
                        [*terms.repeat(recipe.n_tried, axis=0).reshape(2, -1), None],
                    ):
                        total += np.bincount(cells.ravel(), weights, n_cells)
            sums = (
                recipe.weighted(class_counts(sums)) if recipe.counts_classes else sums
            )
            yield sums.reshape(3, -1, recipe.n_tried, recipe.n_bins).swapaxes(0, 1)

    def _by_subtraction(
        self, parents: np.ndarray, parent_histograms: np.ndarray, level: Level
    ) -> np.ndarray:
        """Scan only each parent's smaller child and derive its sibling by histogram subtraction, skipping most rows."""
        left = level.trees.left[parents]
        sizes = np.bincount(self._node, minlength=len(level.trees.left))
        left, parent_histograms = (
            left[left != parents],
            parent_histograms[left != parents],
        )
        smaller = left + (sizes[left] > sizes[left + 1])
        child_histograms = next(self._count(smaller, level))
        parent_idx = left.searchsorted(level.open_nodes, "right") - 1
        return np.concatenate([child_histograms, parent_histograms - child_histograms])[
            parent_idx + len(left) * (smaller[parent_idx] != level.open_nodes)
        ]
