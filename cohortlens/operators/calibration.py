"""Exact isotonic regression of outcomes on predicted probabilities, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import named


def isotonic_steps(predictions_df: DataFrame, key: str) -> DataFrame:
    """Fit a non-decreasing step function from ``y_proba`` to ``y_true`` for each key and return its steps.

    Uses pool adjacent violators (PAVA), whose result is independent of pooling order. The distinct probabilities
    are range-partitioned and pooled within each partition, and only the resulting steps are shuffled by key.
    Step rates are distinct fractions, so a partition of n rows produces at most about n ** (2 / 3) steps.
    """
    agg_exprs = named(
        high="max(y_proba)",
        total="sum(y_proba)",
        n_rows="count(*)",
        n_placed="sum(y_true)",
    )
    grouped_df = predictions_df.groupBy(key, *named(low="y_proba")).agg(*agg_exprs)

    def pool_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(key, "low").mapInArrow(
            _pool_adjacent_violators, grouped_df.schema
        )

    steps_df = pool_partitions(
        pool_partitions(grouped_df.repartitionByRange(key, "low")).repartition(key)
    )
    return steps_df.select(
        key,
        F.row_number().over(Window.partitionBy(key).orderBy("low")).alias("step_no"),
        *named(
            low_proba="low",
            high_proba="high",
            mean_proba="least(greatest(total / n_rows, low), high)",
        ),
        *named(
            n_rows="n_rows", n_placed="n_placed", calibrated_proba="n_placed / n_rows"
        ),
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run PAVA on sorted rows, buffering only the current key's steps. Rates are compared in integer arithmetic."""
    steps = []
    for batch in batches:
        for key, low, high, total, n_rows, n_placed in zip(*batch.to_pydict().values()):
            while (
                steps
                and steps[-1][0] == key
                and steps[-1][5] * n_rows >= n_placed * steps[-1][4]
            ):
                _, low, _, *prev_sums = steps.pop()
                total = total + prev_sums[0]
                n_rows = n_rows + prev_sums[1]
                n_placed = n_placed + prev_sums[2]
            steps.append((key, low, high, total, n_rows, n_placed))
        if finished := [step for step in steps if step[0] != steps[-1][0]]:
            yield pa.record_batch(list(zip(*finished)), batch.schema)
            del steps[: len(finished)]
    if steps:
        yield pa.record_batch(list(zip(*steps)), batch.schema)
