"""Pairwise Pearson correlations in one scan.

MLlib's correlation matrix doesn't support pairwise deletion of missing values, and a hundred ``corr`` aggregates are
too wide for codegen. Instead, each partition is reduced to a few moments per pair, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import array, named, struct
from cohortlens.functions.validity import finite_or_null
from cohortlens.session import create_small_df

# aa, bb and ab are sums of products of the deviations from mean_a and mean_b.
_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)
_PAIR_SCHEMA = "a string, b string"


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair of columns, over the rows where both are finite.

    The correlation is null if either column is constant among those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    schema = ", ".join([_PAIR_SCHEMA, *(f"{name} double" for name in _MOMENTS)])
    numeric_df = df.select(named(**{name: f"double({name})" for name in columns}))
    all_pairs_df = create_small_df(
        df.sparkSession, [{"a": a, "b": b} for a, b in pairs], _PAIR_SCHEMA
    )
    partition_moments_df = numeric_df.mapInArrow(
        partial(_compute_partition_moments, pairs), schema
    )

    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"off_{side}": F.col(f"mean_{side}")
        - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    aa, bb, ab = (f"sum({x}{y} + n * off_{x} * off_{y})" for x, y in ("aa", "bb", "ab"))
    agg_exprs = named(
        n_pairs="bigint(coalesce(sum(n), 0))",
        varies="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
        r=finite_or_null(f"try_divide({ab}, sqrt({aa}) * sqrt({bb}))"),
    )
    symmetric_pairs = array(
        [struct(column_a="a", column_b="b"), struct(column_a="b", column_b="a")]
    )
    return (
        partition_moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(*agg_exprs)
        .selectExpr(
            f"inline(array_distinct({symmetric_pairs}))",
            "n_pairs",
            "IF(varies, CASE WHEN a = b THEN 1D WHEN abs(r) > 1 THEN sign(r) ELSE r END, NULL) AS correlation",
        )
    )


def _compute_partition_moments(
    pairs: Sequence[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments_by_pair: dict[tuple[str, str], list[tuple]] = {}
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        is_finite = {name: np.isfinite(column) for name, column in values.items()}
        for a, b in pairs:
            if len(valid_rows := np.flatnonzero(is_finite[a] & is_finite[b])):
                moments_by_pair.setdefault((a, b), []).append(
                    _moments(values[a][valid_rows], values[b][valid_rows])
                )
    if moments_by_pair:
        rows = [
            {"a": a, "b": b, **dict(zip(_MOMENTS, _merge_moments(partials)))}
            for (a, b), partials in moments_by_pair.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _moments(a: np.ndarray, b: np.ndarray) -> tuple:
    mean_a, mean_b = a.mean(), b.mean()
    dev_a, dev_b = a - mean_a, b - mean_b
    return (
        len(a),
        mean_a,
        mean_b,
        dev_a @ dev_a,
        dev_b @ dev_b,
        dev_a @ dev_b,
        a.min(),
        b.min(),
        a.max(),
        b.max(),
    )


def _merge_moments(partials: Sequence[tuple]) -> tuple:
    n, means_a, means_b, aa, bb, ab, low_a, low_b, high_a, high_b = np.array(partials).T
    mean_a = np.average(means_a, weights=n)
    mean_b = np.average(means_b, weights=n)
    dev_a, dev_b = means_a - mean_a, means_b - mean_b
    products = (
        (aa + n * dev_a**2).sum(),
        (bb + n * dev_b**2).sum(),
        (ab + n * dev_a * dev_b).sum(),
    )
    return (
        n.sum(),
        mean_a,
        mean_b,
        *products,
        low_a.min(),
        low_b.min(),
        high_a.max(),
        high_b.max(),
    )
