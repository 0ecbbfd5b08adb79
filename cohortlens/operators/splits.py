"""Seeded holdouts, folds and samples that depend only on row keys, never on row order or file layout.

Keys are unique 64-bit integers, so their seeded hashes (``draw``) are also unique and define a random row order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortlens.experiments import N_FOLDS, SEED, TEST_FRACTION
from cohortlens.functions.sql import named, is_in

BUCKETS_PER_TASK = 8
MAX_BUCKET_BITS = 16
MAX_STRATA = 8

# (stratum, zero-based position among the stratum's rows in hash order)
_StratumPosition = tuple[int, int]


class Split(NamedTuple):
    """Rows labelled with ``split_name`` and ``fold_no``, training row counts per stratum, and the test row count."""

    rows: DataFrame
    train_sizes: Mapping[int, int]
    n_test: int


def split_and_fold(
    df: DataFrame,
    key: str,
    stratify_by: str | None = None,
    test_fraction: Fraction = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> Split:
    """Hold out exactly ``ceil(n * test_fraction)`` random rows and split the rest into evenly sized folds.

    Each stratum (a non-null integer class) is split in hash order: test rows first, then the folds.
    Two narrow scans find the hash at which each fold starts. The assignment is then a plain column
    expression, so it adds no shuffle of the table here or downstream.
    """
    n_buckets = BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bits = min(n_buckets.bit_length(), MAX_BUCKET_BITS)
    stratum_expr = f"int({stratify_by or 0})"
    hash_expr = _draw(key, seed)
    hashed_df = df.select(
        named(
            stratum=stratum_expr,
            bucket=f"shiftright({hash_expr}, {64 - bits})",
            draw=hash_expr,
        )
    )

    # At most MAX_STRATA << MAX_BUCKET_BITS rows are collected, regardless of table size.
    bucket_counts = sorted(
        hashed_df.groupBy("stratum", "bucket").count().take((MAX_STRATA << bits) + 1)
    )
    stratum_sizes = Counter()
    for stratum, _, size in bucket_counts:
        stratum_sizes[stratum] += size
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(
            f"{stratify_by} has more than {MAX_STRATA} classes to stratify by"
        )
    test_sizes = holdout_quotas(stratum_sizes, test_fraction)
    fold_starts = _compute_fold_starts(stratum_sizes, test_sizes, n_folds)

    fold_expr = "int(NULL)"
    for (stratum, position), start_hash in sorted(
        _get_hashes_at_positions(hashed_df, bucket_counts, fold_starts).items()
    ):
        fold_expr = f"IF({stratum_expr} = {stratum} AND _draw >= {start_hash}, {fold_starts[stratum, position]}, {fold_expr})"
    split_df = (
        df.select("*", *named(_draw=hash_expr))
        .select("*", *named(fold_no=fold_expr))
        .select(
            *df.columns,
            *named(split_name="IF(fold_no IS NULL, 'test', 'train')"),
            "fold_no",
        )
    )
    return Split(
        split_df, stratum_sizes - Counter(test_sizes), sum(test_sizes.values())
    )


def _compute_fold_starts(
    stratum_sizes: Mapping[int, int], test_sizes: Mapping[int, int], n_folds: int
) -> dict[_StratumPosition, int]:
    """Map each fold's start position per stratum to its fold number. Remainder rows go to the smallest folds so far."""
    starts, fold_totals = {}, [0] * n_folds
    for stratum, size in stratum_sizes.items():
        position = test_sizes[stratum]
        base_size, remainder = divmod(size - position, n_folds)
        smallest_folds = sorted(range(n_folds), key=fold_totals.__getitem__)[:remainder]
        for fold in range(n_folds):
            if fold_size := base_size + (fold in smallest_folds):
                starts[stratum, position] = fold
            position += fold_size
            fold_totals[fold] += fold_size
    return starts


def _get_hashes_at_positions(
    hashed_df: DataFrame,
    bucket_counts: Sequence[Row],
    positions: Collection[_StratumPosition],
) -> dict[_StratumPosition, int]:
    """Return the hash at each position, sorting only the buckets that contain a requested position."""
    target_rows, offsets = {}, Counter()
    for stratum, bucket, size in bucket_counts:
        for position in positions:
            if position[0] == stratum and 0 <= position[1] - offsets[stratum] < size:
                target_rows[stratum, bucket, position[1] - offsets[stratum] + 1] = (
                    position
                )
        offsets[stratum] += size
    if not target_rows:
        return {}
    matched_df = (
        hashed_df.filter(is_in("bucket", {bucket for _, bucket, _ in target_rows}))
        .withColumn(
            "row_no",
            F.row_number().over(
                Window.partitionBy("stratum", "bucket").orderBy("draw")
            ),
        )
        .filter(
            " OR ".join(
                f"(stratum = {s} AND bucket = {b} AND row_no = {r})"
                for s, b, r in target_rows
            )
        )
    )
    return {
        target_rows[row.stratum, row.bucket, row.row_no]: row.draw
        for row in matched_df.collect()
    }


def holdout_quotas(
    stratum_sizes: Mapping[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate test rows to strata in proportion to their sizes, using the largest remainder method."""
    total = sum(stratum_sizes.values())
    n_test = math.ceil(total * test_fraction)
    test_sizes = {
        stratum: n_test * size // total for stratum, size in stratum_sizes.items()
    }
    by_remainder = sorted(
        stratum_sizes,
        key=lambda stratum: (-(n_test * stratum_sizes[stratum] % total), stratum),
    )
    for stratum in by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[stratum] += 1
    return test_sizes


def split_balance(split_df: DataFrame, **mean_cols: str) -> DataFrame:
    """Compute the row count and the means of the given columns for the test set and each fold."""
    mean_exprs = {name: f"avg({column})" for name, column in mean_cols.items()}
    return split_df.groupBy("split_name", "fold_no").agg(
        *named(n_rows="count(*)", **mean_exprs)
    )


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a reproducible sample without replacement: the ``size`` rows with the lowest seeded hash of ``key``.

    Only the low end of the hash range is sorted. The cutoff has a margin of over twenty standard
    deviations so that enough rows pass the filter.
    """
    hash_expr = _draw(key, seed)
    prefilter_fraction = Fraction(2 * size + 1_000, max(df.count(), 1))
    if prefilter_fraction < 1:
        df = df.filter(f"{hash_expr} < {int(prefilter_fraction * 2**64) - 2**63}")
    return df.orderBy(F.expr(hash_expr), key).limit(size)


def _draw(key: str, seed: int) -> str:
    return f"xxhash64({seed}, {key})"
