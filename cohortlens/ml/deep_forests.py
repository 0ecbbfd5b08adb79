"""Distributed training of deep forests whose histograms and trees are too large for a single machine.

Spark aggregates histograms only for nodes with more rows than a block. Rows of smaller nodes are shuffled by tree and
node, tasks grow the subtrees locally, and a second shuffle assembles each tree. The trees stay on the executors.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from cohortlens.ml import training_set
from cohortlens.ml.binned import BinnedRows, Nodes, FitProblem, build_binned_blocks
from cohortlens.ml.blocks import BLOCK_STORAGE, broadcast, get_broadcast_value
from cohortlens.ml.forests import grow_tree_groups
from cohortlens.ml.growing import (
    DeferredNode,
    FittedTrees,
    Sample,
    grow_group,
    grow_subtree,
)

# Target number of shuffled rows per task. A task keeps them compressed and grows their subtrees one at a time.
ROWS_PER_TASK = 2_000_000
# Target number of nodes per tree assembly task, based on the maximum possible tree size.
NODES_PER_TASK = 2_000_000


@contextmanager
def deep_trees(data: training_set.TrainingSet, problem: FitProblem) -> Iterator[RDD]:
    """Yield a forest as a cached RDD with one list of consecutive ``(tree_no, FittedTrees)`` pairs per partition."""
    params = problem.recipe
    sc = data.spark.sparkContext
    deferred_nodes: dict[int, list[DeferredNode]] = {
        first_tree: [] for first_tree in params.groups
    }

    def defer_if_small(first_tree: int, deferred: DeferredNode) -> bool:
        if is_small := deferred.n_rows <= training_set.MAX_BLOCK_ROWS:
            deferred_nodes[first_tree].append(deferred)
        return is_small

    cached_rdds = [
        blocks := build_binned_blocks(data.rows, [problem]).persist(BLOCK_STORAGE)
    ]
    try:
        growers = {
            (0, first_tree): grow_group(
                params, first_tree, (), partial(defer_if_small, first_tree)
            )
            for first_tree in deferred_nodes
        }
        partial_trees = {
            first_tree: fitted
            for (_, first_tree), fitted in grow_tree_groups(
                blocks, {0: problem}, growers
            ).items()
        }
        n_nodes = (
            2
            * params.n_trees
            * min(data.n_rows / params.min_rows_per_leaf, 2**params.max_depth)
        )
        n_partitions = min(params.n_trees, max(1, math.ceil(n_nodes / NODES_PER_TASK)))
        partition_by_tree = (
            np.arange(params.n_trees) * n_partitions // params.n_trees
        ).tolist()
        trees_bc = broadcast(sc, partial_trees)

        def assemble_trees(
            partition_no: int, subtrees: Iterable[tuple]
        ) -> Iterator[list[tuple[int, FittedTrees]]]:
            by_tree = {
                tree_no: []
                for tree_no, partition in enumerate(partition_by_tree)
                if partition == partition_no
            }
            by_group = get_broadcast_value(trees_bc)
            trees = []
            for tree_no, subtree in subtrees:
                by_tree[tree_no].append(subtree)
            for tree_no in list(by_tree):
                offset = tree_no % params.groups.step
                sorted_subtrees = sorted(by_tree.pop(tree_no), key=itemgetter(0))
                trees.append(
                    (
                        tree_no,
                        by_group[tree_no - offset].grafted(offset, sorted_subtrees),
                    )
                )
            yield trees

        subtrees = _grow_subtrees(
            blocks, problem, partial_trees, deferred_nodes
        ).partitionBy(n_partitions, partition_by_tree.__getitem__)
        cached_rdds.append(
            subtrees.mapPartitionsWithIndex(assemble_trees).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        )
        yield cached_rdds[-1]
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def count_nodes(forest_rdd: RDD) -> int:
    """Count the nodes in a ``deep_trees`` RDD. This also materialises its cache."""
    return forest_rdd.map(
        lambda partition: sum(len(fitted.depth) for _, fitted in partition)
    ).sum()


def _grow_subtrees(
    blocks: RDD,
    problem: FitProblem,
    partial_trees: Mapping[int, FittedTrees],
    deferred_nodes: Mapping[int, list[DeferredNode]],
) -> RDD:
    """Grow a subtree for each deferred node and return an RDD of ``(tree_no, (node, subtree))``."""
    params, sc, all_deferred, requests = problem.recipe, blocks.context, [], []
    for first_tree, fitted in sorted(partial_trees.items()):
        leaves = np.array(
            [deferred.node for deferred in deferred_nodes[first_tree]], int
        )
        root_level = next(grow_group(params, first_tree))
        tree_nos = first_tree + fitted.trees.tree_numbers()[leaves]
        by_tree = Nodes.by_tree(
            fitted.trees, root_level.salts, leaves, root_level.tried[:1]
        )
        for tree_no, nodes in zip(range(first_tree, params.n_trees), by_tree):
            requests.append((len(all_deferred), nodes))
            all_deferred += [
                (tree_no, deferred_nodes[first_tree][i])
                for i in np.flatnonzero(tree_nos == tree_no)
            ]
    requests_bc = broadcast(sc, requests)
    deferred_bc = broadcast(sc, all_deferred)

    def key_rows_by_node(block: Mapping[tuple, tuple]) -> Iterator[tuple]:
        binned = BinnedRows(*block[problem.binning])
        for first_deferred_no, nodes in get_broadcast_value(requests_bc):
            rows, node_indices, sample_counts = binned.reaching(params, nodes)
            order = node_indices.astype(np.min_scalar_type(len(nodes.numbers))).argsort(
                kind="stable"
            )
            for deferred_no, indices in enumerate(
                np.split(order, np.bincount(node_indices).cumsum()[:-1]),
                first_deferred_no,
            ):
                if len(indices):
                    chunk = pickle.dumps(
                        (
                            binned.codes.take(rows[indices], axis=1),
                            binned.y[rows[indices]],
                            sample_counts[indices],
                        )
                    )
                    yield deferred_no, (
                        pa.compress(chunk, "zstd", asbytes=True),
                        len(chunk),
                    )

    def grow_partition_subtrees(keyed_chunks: Iterable[tuple]) -> Iterator[tuple]:
        chunks_by_node = defaultdict(list)
        deferred_lookup = get_broadcast_value(deferred_bc)
        for deferred_no, chunk in keyed_chunks:
            chunks_by_node[deferred_no].append(chunk)
        for deferred_no, chunks in chunks_by_node.items():
            tree_no, deferred = deferred_lookup[deferred_no]
            bin_indices, y, sample_counts = map(
                np.hstack,
                zip(*(pickle.loads(pa.decompress(*chunk, "zstd")) for chunk in chunks)),
            )
            sample = Sample(
                params,
                bin_indices.T,
                y,
                np.zeros(0, np.uint64),
                np.zeros(len(y)),
                sample_counts,
            )
            yield tree_no, (
                deferred.node,
                sample.finish(grow_subtree(params, deferred)),
            )

    sizes = np.array([deferred.n_rows for _, deferred in all_deferred], int)
    n_tasks = sc.defaultParallelism * math.ceil(
        sizes.sum() / (sc.defaultParallelism * ROWS_PER_TASK)
    )
    # Assign deferred nodes to partitions round-robin in size order to balance the load across tasks.
    size_ranks = sizes.argsort(kind="stable").argsort().tolist()
    return (
        blocks.flatMap(key_rows_by_node)
        .partitionBy(max(1, min(n_tasks, len(sizes))), size_ranks.__getitem__)
        .mapPartitions(grow_partition_subtrees)
    )
