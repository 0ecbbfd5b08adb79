"""Bin training rows once and compute their histograms for any nodes of partially grown trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from cohortlens.ml.blocks import to_blocks
from cohortlens.ml.growing import ROW_UNIT, TreeParams
from cohortlens.ml.models import TreeModel
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training_set import RowBlock, TrainingView
from cohortlens.ml.trees import Trees, take_unchecked

# Splits in a tree's first nodes are evaluated on all rows; below those, each row traverses only its own path.
NODES_TO_SWEEP = 15
# Boosted trees are deep for their size, so evaluating all rows pays off for more nodes.
BOOSTED_NODES_TO_SWEEP = 127
# Minimum rows per bin pair at which two features are counted in one joint histogram and then marginalised.
ROWS_PER_JOINT_CELL = 2


class FitProblem(NamedTuple):
    """A fit spec with the bin edges and tree parameters derived from its training rows."""

    fit: FitSpec
    task: str
    view: TrainingView
    edges: np.ndarray
    recipe: TreeParams

    @property
    def binning(self) -> tuple:
        """A key shared by fits with the same bin edges."""
        return *self.view, self.recipe.n_bins

    def codes(self, block: RowBlock) -> np.ndarray:
        """Return the bin indices of a block's rows."""
        columns = zip(self.edges, self.view.columns)
        return np.array(
            [edges.searchsorted(block.values[:, column]) for edges, column in columns],
            np.uint8,
        ).T

    def model(self, trees: Trees) -> TreeModel:
        """Build a model from fitted trees, converting their thresholds from bin indices to feature values."""
        bins = np.minimum(trees.threshold, self.recipe.n_bins - 1).astype(int)
        trees = trees._replace(threshold=self.edges[trees.feature, bins])
        metadata = (
            self.task,
            self.fit.model_name,
            self.fit.feature_set,
            self.fit.features,
        )
        return TreeModel(*metadata, self.recipe.intercept, trees).first_trees(
            self.recipe.n_trees
        )


class Nodes(NamedTuple):
    """Selected leaves of a partially grown tree and their candidate features (``tried``), per leaf or shared."""

    tree: Trees
    salt: np.uint64
    numbers: np.ndarray
    tried: np.ndarray

    @classmethod
    def by_tree(
        cls,
        trees: Trees,
        salts: np.ndarray,
        leaves: np.ndarray,
        candidate_features: np.ndarray,
    ) -> Iterator[Nodes]:
        """Split jointly grown trees into one ``Nodes`` per tree, keeping their nodes in level order."""
        tree_ids = trees.tree_numbers()
        thresholds = trees.for_bins().threshold
        for tree_id, salt in enumerate(salts):
            node_ids = np.flatnonzero(tree_ids == tree_id)
            leaf_mask = tree_ids[leaves] == tree_id
            left = node_ids.searchsorted(trees.left[node_ids]).astype(np.int32)
            tree = Trees(
                np.zeros(1, np.int32),
                trees.feature[node_ids].astype(np.int16),
                thresholds[node_ids],
                left,
                np.zeros(0),
            )
            features = (
                candidate_features[leaf_mask]
                if len(candidate_features) > 1
                else candidate_features
            ).astype(np.int16)
            yield cls(
                tree,
                salt,
                node_ids.searchsorted(leaves[leaf_mask]).astype(np.int32),
                features,
            )


class BinnedRows(NamedTuple):
    """A block of binned rows for one fit. ``codes`` holds their bin indices in feature-major order."""

    codes: np.ndarray
    y: np.ndarray
    draw: np.ndarray

    def reaching(
        self, params: TreeParams, nodes: Nodes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, node position and sample count of each sampled row that reaches one of ``nodes``."""
        tree = nodes.tree
        position_by_node = np.full(len(nodes.tree.left), -1)
        position_by_node[nodes.numbers] = np.arange(len(nodes.numbers))
        n_top_nodes = NODES_TO_SWEEP if params.is_forest else BOOSTED_NODES_TO_SWEEP
        truncated_left = np.concatenate(
            [tree.left[:n_top_nodes], np.arange(n_top_nodes, len(position_by_node))]
        )
        node_ids = next(tree._replace(left=truncated_left).sweep(self.codes))
        is_truncated = truncated_left != tree.left
        sample_counts = (
            params.times_drawn(nodes.salt * self.draw)
            if len(self.draw)
            else np.ones(len(node_ids), bool)
        )
        rows = np.flatnonzero(
            take_unchecked(is_truncated | (position_by_node >= 0), node_ids)
            & (sample_counts > 0)
        )
        node_ids = take_unchecked(node_ids, rows)
        if is_truncated.any():
            node_ids = self._descend(
                tree,
                np.intersect1d(
                    np.flatnonzero(is_truncated), _child_indices(truncated_left)
                ),
                rows,
                node_ids,
            )
        node_positions = take_unchecked(position_by_node, node_ids)
        if node_positions.min(initial=0) < 0:
            is_selected = node_positions >= 0
            rows = rows[is_selected]
            node_positions = node_positions[is_selected]
        return rows, node_positions, take_unchecked(sample_counts, rows)

    def count(
        self,
        params: TreeParams,
        nodes: Nodes,
        rows: np.ndarray,
        node_positions: np.ndarray,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        """Return histograms of both row statistics and the row count, each by node, candidate feature and bin."""
        return self._sums(
            params,
            nodes.tried,
            rows,
            node_positions,
            len(nodes.numbers),
            [*row_stats, None],
        )

    def tally(
        self,
        params: TreeParams,
        nodes: Nodes,
        rows: np.ndarray,
        node_positions: np.ndarray,
        sample_counts: np.ndarray,
    ) -> np.ndarray:
        """Return packed counts by class, node, candidate feature and bin. One sum encodes what ``count`` returns."""
        n_nodes = len(nodes.numbers)
        candidate_features = np.tile(nodes.tried, (min(len(nodes.tried), 2), 1))
        group_ids = (
            take_unchecked(self.y, rows).astype(np.intp) * n_nodes + node_positions
        )
        packed_counts = self._sums(
            params,
            candidate_features,
            rows,
            group_ids,
            2 * n_nodes,
            [np.add(sample_counts, ROW_UNIT, dtype=float)],
        )
        return packed_counts.reshape(2, n_nodes, params.n_tried, params.n_bins)

    def _sums(
        self,
        params: TreeParams,
        candidate_features: np.ndarray,
        rows: np.ndarray,
        group_ids: np.ndarray,
        n_groups: int,
        row_stats: Sequence,
    ) -> np.ndarray:
        n_bins = params.n_bins
        feature_offsets = candidate_features.T.astype(np.intp, order="C") * len(self.y)
        histograms = np.empty((len(row_stats), n_groups, params.n_tried, n_bins))

        def get_bin_indices(candidate_idx: int) -> np.ndarray:
            if len(candidate_features) > 1:
                return take_unchecked(
                    self.codes,
                    take_unchecked(feature_offsets[candidate_idx], group_ids) + rows,
                )
            return take_unchecked(
                self.codes[candidate_features[0, candidate_idx]], rows
            )

        n_paired = 0
        if len(rows) >= ROWS_PER_JOINT_CELL * n_groups * n_bins**2:
            n_paired = params.n_tried // 2 * 2
            cell_offsets = group_ids * n_bins**2
            for i in range(0, n_paired, 2):
                cells = cell_offsets + (
                    get_bin_indices(i).astype(np.uint16) * n_bins
                    + get_bin_indices(i + 1)
                )
                for histogram, weights in zip(histograms, row_stats):
                    joint = np.bincount(cells, weights, n_groups * n_bins**2).reshape(
                        n_groups, n_bins, n_bins
                    )
                    histogram[:, i], histogram[:, i + 1] = joint.sum(axis=2), joint.sum(
                        axis=1
                    )
        cell_offsets = group_ids * n_bins
        for i in range(n_paired, params.n_tried):
            cells = cell_offsets + get_bin_indices(i)
            for histogram, weights in zip(histograms, row_stats):
                histogram[:, i] = np.bincount(
                    cells, weights, n_groups * n_bins
                ).reshape(n_groups, n_bins)
        return histograms

    def _descend(
        self, tree: Trees, parents: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        left = tree.left.astype(np.intp)
        feature_offsets = tree.feature.astype(np.intp) * len(self.y)
        while len(parents):
            node_ids = take_unchecked(left, node_ids) + (
                take_unchecked(
                    self.codes, take_unchecked(feature_offsets, node_ids) + rows
                )
                > take_unchecked(tree.threshold, node_ids)
            )
            children = np.concatenate([left[parents], left[parents] + 1])
            parents = children[left[children] != children]
        return node_ids


def build_binned_blocks(
    df: DataFrame, problems: Iterable[FitProblem], left_out: bool = False
) -> RDD:
    """Bin each block's training rows, or its held-out rows if ``left_out`` is set, once per ``binning`` key.

    The ``BinnedRows`` fields are stored as a plain tuple, since caching an instance would also serialize its class.
    """
    problems = list(problems)
    problem_by_binning = {problem.binning: problem for problem in problems}
    uses_sampling = not left_out and any(
        problem.recipe.is_forest or problem.recipe.row_share < 1 for problem in problems
    )

    def bin_block(problem: FitProblem, block: RowBlock) -> tuple:
        selected = RowBlock(
            *(
                column[(block.fold_no == problem.view.left_out) == left_out]
                for column in block
            )
        )
        y = selected.values[:, -1].astype(
            np.uint8 if problem.recipe.class_weights else float
        )
        return (
            problem.codes(selected).T,
            y,
            (selected.draw if uses_sampling else selected.draw[:0]).view(np.uint64),
        )

    def convert_batch(batch: pa.RecordBatch) -> dict[tuple, tuple]:
        return {
            binning: bin_block(problem, RowBlock.of(batch))
            for binning, problem in problem_by_binning.items()
        }

    return to_blocks(df, convert_batch)


def _child_indices(left: np.ndarray) -> np.ndarray:
    left_children = left[left != np.arange(len(left))]
    return np.concatenate([left_children, left_children + 1])
