"""Data-parallel forest training. One job aggregates the next level's histograms for all trees of all fits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from cohortlens.ml.binned import BinnedRows, Nodes, FitProblem, build_binned_blocks
from cohortlens.ml.blocks import BLOCK_STORAGE, broadcast, get_broadcast_value
from cohortlens.ml.growing import (
    FittedTrees,
    TreeGrower,
    TreeParams,
    class_counts,
    grow_group,
)
from cohortlens.ml.trees import take_unchecked

# Target number of histogram cells aggregated per task, at 24 bytes each.
CELLS_PER_TASK = 4_000_000

# (fit index, index of the first tree in the group)
TreeGroup = tuple[int, int]


def grow_forests(
    df: DataFrame, problems: Mapping[int, FitProblem]
) -> dict[int, FittedTrees]:
    """Train forests together, using one scan per level of the deepest tree."""
    groups = [
        (fit_no, first_tree)
        for fit_no, problem in problems.items()
        for first_tree in problem.recipe.groups
    ]
    growers = {
        (fit_no, first_tree): grow_group(problems[fit_no].recipe, first_tree)
        for fit_no, first_tree in groups
    }
    blocks = build_binned_blocks(df, problems.values()).persist(BLOCK_STORAGE)
    try:
        fitted = grow_tree_groups(blocks, problems, growers)
    finally:
        blocks.unpersist()
    return {
        fit_no: FittedTrees.concatenate(
            [fitted[fit_no, first_tree] for first_tree in problem.recipe.groups]
        )
        for fit_no, problem in problems.items()
    }


def grow_tree_groups(
    blocks: RDD,
    problems: Mapping[int, FitProblem],
    growers: Mapping[TreeGroup, TreeGrower],
) -> dict[TreeGroup, FittedTrees]:
    """Grow all tree groups by one level per scan of the binned blocks, until no nodes remain to be split."""
    levels = {group: next(grower) for group, grower in growers.items()}
    fitted = {}
    while levels:
        requests = [
            (group, nodes)
            for group, level in levels.items()
            for nodes in Nodes.by_tree(
                level.trees, level.salts, level.open_nodes, level.tried
            )
            if len(nodes.numbers)
        ]
        splits = {group: [] for group in levels}
        for (group, _), tree_splits in zip(
            requests, _find_best_splits(blocks, problems, requests)
        ):
            splits[group].append(tree_splits)
        for group, group_splits in splits.items():
            try:
                levels[group] = growers[group].send(np.concatenate(group_splits))
            except StopIteration as stop:
                fitted[group] = stop.value
                del levels[group]
    return fitted


def _find_best_splits(
    blocks: RDD,
    problems: Mapping[int, FitProblem],
    requests: Sequence[tuple[TreeGroup, Nodes]],
) -> list:
    """Build sparse histograms per block, aggregate them by tree, and collect only the best splits to the driver."""
    sc = blocks.context
    requests_bc = broadcast(sc, requests)
    histogram_specs = [
        (problems[fit_no].recipe, len(nodes.numbers)) for (fit_no, _), nodes in requests
    ]

    def build_histograms(block: Mapping[tuple, tuple]) -> Iterator[tuple]:
        for request_no, ((fit_no, _), nodes) in enumerate(
            get_broadcast_value(requests_bc)
        ):
            yield request_no, _build_sparse_histogram(
                problems[fit_no].recipe,
                BinnedRows(*block[problems[fit_no].binning]),
                nodes,
            )

    def select_splits(
        partial_histograms: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        totals = {}
        for request_no, (bitmap, *sums) in partial_histograms:
            if request_no not in totals:
                totals[request_no] = np.zeros(
                    (3, _count_cells(*histogram_specs[request_no]))
                )
            cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
            for total, partial_sum in zip(totals[request_no], sums):
                np.add.at(total, cells, partial_sum.astype(float))
        for request_no, sums in totals.items():
            params, n_nodes = histogram_specs[request_no]
            if params.counts_classes:
                sums = params.weighted(sums)
            yield request_no, params.best_splits(
                sums.reshape(3, n_nodes, -1, params.n_bins).swapaxes(0, 1)
            )

    n_cells = sum(_count_cells(*spec) for spec in histogram_specs)
    n_tasks = min(
        len(requests), max(sc.defaultParallelism, math.ceil(n_cells / CELLS_PER_TASK))
    )
    splits = (
        blocks.flatMap(build_histograms)
        .partitionBy(n_tasks, int)
        .mapPartitions(select_splits)
        .collectAsMap()
    )
    requests_bc.destroy()
    return [
        splits.get(request_no, np.zeros((n_nodes, 8)))
        for request_no, (_, n_nodes) in enumerate(histogram_specs)
    ]


def _count_cells(params: TreeParams, n_nodes: int) -> int:
    return n_nodes * params.n_tried * params.n_bins


def _build_sparse_histogram(
    params: TreeParams, binned: BinnedRows, nodes: Nodes
) -> tuple[np.ndarray, ...]:
    """Return a bitmap of the non-empty cells and their three sums. Classifiers use class counts to save space."""
    rows, node_indices, sample_counts = binned.reaching(params, nodes)
    if params.counts_classes:
        class_histograms = binned.tally(
            params, nodes, rows, node_indices, sample_counts
        ).reshape(2, -1)
        is_nonempty = np.add(*class_histograms) > 0
        return np.packbits(is_nonempty), *map(
            _downcast_counts,
            class_counts(
                take_unchecked(class_histograms, np.flatnonzero(is_nonempty), 1)
            ),
        )
    terms = (
        params.terms(take_unchecked(binned.y, rows), np.zeros(len(rows)))
        * sample_counts
    )
    sums = binned.count(params, nodes, rows, node_indices, terms).reshape(3, -1)
    is_nonempty = sums[2] > 0
    first_term_sums, *counts = take_unchecked(sums, np.flatnonzero(is_nonempty), 1)
    return np.packbits(is_nonempty), first_term_sums, *map(_downcast_counts, counts)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
