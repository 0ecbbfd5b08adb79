"""Distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.functions.sql import named
from cohortlens.operators.skew import salted_join
from cohortlens.session import checkpoint

EDGES_PER_TASK = 1_000_000

_EDGES_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of non-null integer ids; direction, duplicates and self-loops are ignored. In each
    iteration, every task contracts its edges to stars both before and after the shuffle, so a high-degree node is
    emitted once per task. Each edge is then repointed to its root's root (pointer jumping). Iterations are
    checkpointed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.array([column.to_numpy() for column in batch.columns], np.int64)
            )
            if sum(chunk.shape[1] for chunk in buffer) > 2 * links_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    edges = checkpoint(edges)
    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        local_stars = edges.coalesce(n_tasks).mapInArrow(
            contract_partition, _EDGES_SCHEMA
        )
        stars = checkpoint(
            local_stars.repartition(n_tasks, "node").mapInArrow(
                contract_partition, _EDGES_SCHEMA
            )
        )
        leaves_and_roots = stars.select("node").union(stars.select("root").distinct())
        if leaves_and_roots.groupBy("node").count().filter("count > 1").isEmpty():
            return stars
        parents = (
            stars.groupBy("node")
            .agg(*named(above="min(root)"))
            .withColumnRenamed("node", "root")
        )
        edges = salted_join(stars, parents, "root", "node", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each non-root node directly to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
