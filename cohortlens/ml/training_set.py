"""Cached training data and summary statistics, shared by all folds and candidates of a hyperparameter search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame

from cohortlens.experiments import N_FOLDS
from cohortlens.functions.features import feature_value
from cohortlens.functions.sql import array, named
from cohortlens.ml.trees import Trees
from cohortlens.schema import FEATURE_SETS, INDICATORS

# Maximum rows that a task processes at once, and minimum rows that justify a separate task.
MAX_BLOCK_ROWS = 250_000
MIN_TASK_ROWS = 2_000
# Quantiles are approximated from a histogram with this many equal-width cells per feature.
GRID_CELLS = 4_096

NO_FOLD = -1
ALL_FOLDS = range(N_FOLDS)


class TrainingView(NamedTuple):
    """The data subset used to train one model: the selected feature columns of every fold except ``left_out``."""

    columns: tuple[int, ...]
    left_out: int


class RowBlock(NamedTuple):
    """A batch of rows in a task. ``values`` holds the features and then the target; ``draw`` is a hash of the id."""

    draw: np.ndarray
    fold_no: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> RowBlock:
        return cls(
            rows["draw"].to_numpy(),
            rows["fold_no"].to_numpy(),
            to_matrix(rows["values"]),
        )

    def part(
        self, view: TrainingView, left_out: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and targets of the training rows, or of the held-out rows if ``left_out`` is set."""
        rows = self.values[(self.fold_no == view.left_out) == left_out]
        return rows[:, view.columns], rows[:, -1]


class Moments(NamedTuple):
    """Count, mean, population variance and range of every feature, with the target last."""

    n: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        return cls(
            len(values),
            values.mean(axis=0),
            values.var(axis=0),
            values.min(axis=0),
            values.max(axis=0),
        )

    @property
    def spread(self) -> np.ndarray:
        """The population standard deviation, or 1 for a constant column."""
        return np.where(
            (self.low < self.high) & (self.variance > 0), np.sqrt(self.variance), 1.0
        )

    @property
    def target_varies(self) -> bool:
        return bool(self.low[-1] < self.high[-1])

    def class_weights(self, balanced: bool) -> tuple[float, float]:
        """Return the sample weights of class 0 and class 1. Balancing gives each class half of the total weight."""
        if not (balanced and self.target_varies):
            return 1.0, 1.0
        return 0.5 / (1 - self.mean[-1]), 0.5 / self.mean[-1]


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def array_sum(name: str) -> Column:
    """Return an aggregate expression that sums arrays of doubles element-wise."""
    return vector_to_array(Summarizer.sum(array_to_vector(name))).alias(name)


class TrainingSet:
    """Valid students with a ``target`` and a ``fold_no``, cached as feature vectors. Use as a context manager.

    Partitioning and row order are determined by the ids, so losing an executor only requires recomputing its
    partitions. Statistics are computed once for all rows, and once for each of the ``folds`` that may be held out.
    """

    def __init__(
        self,
        students: DataFrame,
        n_rows: int,
        task: str,
        feature_sets: Sequence[str],
        folds: Sequence[int] = ALL_FOLDS,
    ) -> None:
        self.spark = students.sparkSession
        self.task = task
        self.n_rows = n_rows
        self._folds = folds
        self._features = [
            *dict.fromkeys(name for key in feature_sets for name in FEATURE_SETS[key]),
            *INDICATORS,
        ]
        # Boosted trees trained on all rows during cross-validation, keyed by family.
        self.refits: dict[str, Trees] = {}
        self.n_blocks = math.ceil(n_rows / MAX_BLOCK_ROWS)
        n_partitions = max(
            1,
            self.n_blocks,
            min(self.spark.sparkContext.defaultParallelism, n_rows // MIN_TASK_ROWS),
        )
        values = array([*map(feature_value, self._features), "double(target)"])
        vectors_df = students.select(
            named(
                draw="xxhash64('draw', student_id)",
                fold_no="int(fold_no)",
                values=values,
            )
        )
        self.rows = (
            vectors_df.repartition(n_partitions, "draw")
            .sortWithinPartitions("draw")
            .persist()
        )

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def view(self, features: Sequence[str], left_out: int | None) -> TrainingView:
        if left_out in ALL_FOLDS and left_out not in self._folds:
            raise ValueError(
                f"This training set wasn't made for leaving out fold {left_out}"
            )
        return TrainingView(
            tuple(map(self._features.index, features)),
            NO_FOLD if left_out is None else left_out,
        )

    def moments(self, view: TrainingView) -> Moments:
        """Return the moments of a view's training rows, excluding the held-out fold to prevent data leakage."""
        n, *stats = self._moments.get(view.left_out) or (
            0,
            *np.zeros((4, len(self._features) + 1)),
        )
        return Moments(n, *(stat[[*view.columns, -1]] for stat in stats))

    def bin_edges(self, view: TrainingView, n_bins: int) -> np.ndarray:
        """Return the upper edges of each feature's quantile bins over the view's rows. Unused edges are infinite."""
        moments = self.moments(view)
        edges = np.full((len(view.columns), n_bins), np.inf)
        for i, column in enumerate(view.columns if moments.n else ()):
            counts = self._cell_counts[view.left_out].reshape(-1, GRID_CELLS)[column]
            cells = np.flatnonzero(counts)
            bin_ends = np.arange(len(cells) - 1)
            if len(cells) > n_bins:
                quantile_indices = (
                    counts[cells]
                    .cumsum()
                    .searchsorted(np.arange(1, n_bins) * moments.n / n_bins)
                )
                bin_ends = np.unique(np.minimum(quantile_indices, len(cells) - 2))
            midpoints = (cells[bin_ends] + 1 + cells[bin_ends + 1]) / 2 / GRID_CELLS
            edges[i, : len(bin_ends)] = moments.low[i] + midpoints * (
                moments.high[i] - moments.low[i]
            )
        return edges

    def sums(
        self, terms: Callable[[RowBlock], Iterable[tuple[int, np.ndarray]]]
    ) -> dict[int, np.ndarray]:
        """Sum by key the arrays that ``terms`` yields per block. Their size depends on the model, not the row count."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, values in terms(RowBlock.of(batch)):
                    yield pa.record_batch(
                        {
                            "key": [key],
                            "terms": to_lists(values.astype(np.float64)[None]),
                        }
                    )

        sums_df = (
            self.rows.mapInArrow(
                compute_partial_sums, "key bigint, terms array<double>"
            )
            .groupBy("key")
            .agg(array_sum("terms"))
        )
        return {
            key.as_py(): values.values.to_numpy()
            for key, values in zip(*sums_df.toArrow().columns)
        }

    @cached_property
    def _moments(self) -> dict[int, Moments]:
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            array_to_vector("values")
        )
        exploded_df = self.rows.selectExpr(
            "*", f"explode({array(map(str, [NO_FOLD, *self._folds]))}) AS left_out"
        )
        fold_stats = (
            exploded_df.filter("fold_no != left_out")
            .groupBy("left_out")
            .agg(summary)
            .collect()
        )
        return {
            left_out: Moments(
                n,
                mean.toArray(),
                variance.toArray() * (n - 1) / n,
                low.toArray(),
                high.toArray(),
            )
            for left_out, (n, mean, variance, low, high) in fold_stats
        }

    @cached_property
    def _cell_counts(self) -> dict[int, np.ndarray]:
        ranges = {
            fold: (stats.low, np.maximum(stats.high - stats.low, 1e-300))
            for fold, stats in self._moments.items()
        }

        def compute_histograms(block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
            for left_out, (low, width) in ranges.items():
                scaled = (block.values[block.fold_no != left_out] - low) / width
                cells = np.minimum(scaled * GRID_CELLS, GRID_CELLS - 1).astype(
                    int
                ) + GRID_CELLS * np.arange(len(low))
                yield left_out, np.bincount(
                    cells.ravel(), minlength=GRID_CELLS * len(low)
                )

        return self.sums(compute_histograms)
