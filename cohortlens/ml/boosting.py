"""Distributed training of boosted trees. One Spark job aggregates the next level's histograms for all fits.

Rows are binned once and cached with their scores. Histograms are computed only for the smaller of two sibling
nodes; the larger sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import operator
from collections.abc import Generator, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from cohortlens.ml.binned import BinnedRows, Nodes, FitProblem, build_binned_blocks
from cohortlens.ml.blocks import BLOCK_STORAGE
from cohortlens.ml.growing import FittedTrees, TreeParams, grow_trees
from cohortlens.ml.trees import Trees, take_unchecked
from cohortlens.session import get_shared_folder

# Boosting rounds between refreshes of the cached scores. A scan evaluates only the trees added since the last refresh.
CACHE_INTERVAL_ROUNDS = 2
# If the histograms from all tasks exceed this total size, they are reduced in a shuffle before being collected.
MAX_COLLECTED_BYTES = 64 * 2**20


class _HistogramRequest(NamedTuple):
    """A fit's request for its next histograms, with the completed trees not yet included in the cached scores."""

    binning: tuple
    recipe: TreeParams
    nodes: Nodes
    unscored: Sequence[Trees]

    @property
    def shape(self) -> tuple[int, ...]:
        return 3, len(self.nodes.numbers), self.recipe.n_tried, self.recipe.n_bins

    def score(
        self, rows_by_binning: Mapping[tuple, tuple], cached_scores: np.ndarray | float
    ) -> np.ndarray:
        """Return the scores of a block's rows after applying all completed trees."""
        rows = BinnedRows(*rows_by_binning[self.binning])
        tree_outputs = (
            take_unchecked(tree.value, next(tree.for_bins().leaves(rows.codes.T)))
            for tree in self.unscored
        )
        return sum(tree_outputs, np.broadcast_to(cached_scores, len(rows.y)))


# A block's rows keyed by binning, and their scores keyed by fit id.
_ScoredBlock = tuple[dict, dict]


def fit_boosted_trees(
    df: DataFrame, problems: Mapping[int, FitProblem], rounds_per_checkpoint: int
) -> dict[int, FittedTrees]:
    """Train all fits together, one tree level per scan. Checkpoints limit recomputation after an executor is lost."""
    intercepts = {
        fit_id: problem.recipe.intercept for fit_id, problem in problems.items()
    }
    blocks = (
        build_binned_blocks(df, problems.values())
        .map(lambda block: (block, intercepts))
        .persist(BLOCK_STORAGE)
    )
    generators = {
        fit_id: _generate_histogram_requests(problem)
        for fit_id, problem in problems.items()
    }
    requests = {fit_id: next(generator) for fit_id, generator in generators.items()}
    fitted_trees, n_scored, n_rounds, stale_rdds = {}, dict.fromkeys(problems, 0), 0, []
    try:
        while requests:
            incremental_requests = {
                fit_id: request._replace(unscored=request.unscored[n_scored[fit_id] :])
                for fit_id, request in requests.items()
            }
            if sum(
                len(request.unscored) for request in incremental_requests.values()
            ) >= CACHE_INTERVAL_ROUNDS * len(incremental_requests):
                stale_rdds.append(blocks)
                blocks = blocks.map(
                    partial(_update_scores, incremental_requests)
                ).persist(BLOCK_STORAGE)
                n_scored = {
                    fit_id: len(request.unscored)
                    for fit_id, request in requests.items()
                }
                n_rounds += CACHE_INTERVAL_ROUNDS
                if n_rounds % rounds_per_checkpoint < CACHE_INTERVAL_ROUNDS:
                    get_shared_folder(df.sparkSession)
                    blocks.checkpoint()
                continue
            for fit_id, histograms in _aggregate_histograms(
                blocks, incremental_requests
            ).items():
                try:
                    requests[fit_id] = generators[fit_id].send(
                        histograms.swapaxes(0, 1)
                    )
                except StopIteration as stop:
                    fitted_trees[fit_id] = stop.value
                    del requests[fit_id]
            while stale_rdds:
                stale_rdds.pop().unpersist()
    finally:
        for rdd in (blocks, *stale_rdds):
            rdd.unpersist()
    return fitted_trees


def _generate_histogram_requests(
    problem: FitProblem,
) -> Generator[_HistogramRequest, np.ndarray, FittedTrees]:
    """Train one model, yielding histogram requests for each root and for the smaller child of each split."""
    tree_builder = grow_trees(problem.recipe)

    def build_request(node_ids: np.ndarray) -> _HistogramRequest:
        nodes = next(Nodes.by_tree(level.trees, level.salts, node_ids, level.tried))
        return _HistogramRequest(problem.binning, problem.recipe, nodes, level.earlier)

    level = next(tree_builder)
    histograms = yield build_request(level.open_nodes)
    while True:
        parents = level.open_nodes
        splits = problem.recipe.best_splits(histograms)
        try:
            level = tree_builder.send(splits)
        except StopIteration as stop:
            return stop.value
        if not level.depth:
            histograms = yield build_request(level.open_nodes)
            continue
        is_split = level.trees.left[parents] != parents
        left, (n_left, n_rows) = (
            level.trees.left[parents[is_split]],
            splits[is_split].T[[4, 7]],
        )
        smaller_children = left + (2 * n_left > n_rows)
        pair_indices = left.searchsorted(level.open_nodes, "right") - 1
        smaller_histograms = yield build_request(smaller_children)
        child_histograms = np.concatenate(
            [smaller_histograms, histograms[is_split] - smaller_histograms]
        )
        histograms = child_histograms[
            pair_indices
            + len(left) * (smaller_children[pair_indices] != level.open_nodes)
        ]


def _aggregate_histograms(
    blocks: RDD, requests: Mapping[int, _HistogramRequest]
) -> dict[int, np.ndarray]:
    partial_histograms = blocks.flatMap(partial(_count, requests))
    totals = {fit_id: np.zeros(request.shape) for fit_id, request in requests.items()}
    if (
        blocks.getNumPartitions() * sum(total.nbytes for total in totals.values())
        > MAX_COLLECTED_BYTES
    ):
        partial_histograms = partial_histograms.reduceByKey(
            operator.add, min(len(totals), blocks.context.defaultParallelism), int
        )
    for fit_id, histogram in partial_histograms.collect():
        totals[fit_id] += histogram
    return totals


def _count(
    requests: Mapping[int, _HistogramRequest], block: _ScoredBlock
) -> Iterator[tuple[int, np.ndarray]]:
    rows_by_binning, scores = block
    for fit_id, request in requests.items():
        binned = BinnedRows(*rows_by_binning[request.binning])
        params = request.recipe
        rows, node_positions, _ = binned.reaching(params, request.nodes)
        row_stats = params.terms(
            take_unchecked(binned.y, rows),
            take_unchecked(request.score(rows_by_binning, scores[fit_id]), rows),
        )
        yield fit_id, binned.count(
            params, request.nodes, rows, node_positions, row_stats
        )


def _update_scores(
    requests: Mapping[int, _HistogramRequest], block: _ScoredBlock
) -> _ScoredBlock:
    rows_by_binning, scores = block
    active_rows = {
        request.binning: rows_by_binning[request.binning]
        for request in requests.values()
    }
    return active_rows, {
        fit_id: request.score(rows_by_binning, scores[fit_id])
        for fit_id, request in requests.items()
    }
