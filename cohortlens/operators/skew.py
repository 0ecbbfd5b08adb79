"""Data skew handling: hot key detection, repartitioning and salted joins."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sql import named, is_in
from cohortlens.session import BROADCAST_BYTES, BYTES_PER_KEY

MIN_HOT_ROWS = 50_000
# Narrow rows compress so well that shuffle size understates the memory needed to group and sort them.
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_SALT = 64
SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str, n_rows: int | None = None) -> list:
    """Return keys with over half an average task's rows (at most two per task). Pass ``n_rows`` to skip a count."""
    n_rows = df.count() if n_rows is None else n_rows
    rows_per_task = min(
        n_rows // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ROWS_PER_TASK,
    )
    threshold = max(MIN_HOT_ROWS, rows_per_task // 2)
    return (
        [
            row[key]
            for row in df.groupBy(key).count().filter(f"count > {threshold}").collect()
        ]
        if n_rows > threshold
        else []
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to limit partition size."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def transform_by_group_size(
    df: DataFrame, key: str, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest. ``key`` must be non-null.

    ``ordinary`` receives its rows partitioned by the key, so it can deduplicate, aggregate and use windows
    without another shuffle. ``hot`` must distribute its groups across tasks; it is skipped if no key is hot.
    """
    n_rows = df.count()
    hot_keys = find_hot_keys(df, key, n_rows)
    if not hot_keys:
        return ordinary(repartition_by_row_count(df, n_rows, key))
    is_hot = is_in(key, hot_keys)
    return ordinary(
        repartition_by_row_count(df.filter(f"NOT {is_hot}"), n_rows, key)
    ).unionByName(hot(df.filter(is_hot)))


def add_join_salts(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join to distribute frequent join keys across tasks.

    The salt is a hash of ``spread_by``, so task retries are deterministic. ``lookup`` is replicated once per salt.
    Only the most frequent keys are salted, up to two per shuffle partition; any other key has less than half an
    average task's rows. Pass ``counts`` to skip a scan if the row ``count`` per key is already known.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = (
        (df.groupBy(key).count() if counts is None else counts)
        .filter(f"count > {MIN_ROWS_PER_SALT}")
        .orderBy(F.desc("count"))
        .limit(2 * n_partitions)
        .select(
            named(
                _hot=f"xxhash64({key})",
                _n_salts=f"least(ceil(count / {MIN_ROWS_PER_SALT}), {4 * n_partitions})",
            )
        )
    )
    salt_counts = F.broadcast(spark.createDataFrame(frequent_keys.toArrow()))

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(salt_counts, F.expr(f"xxhash64({key}) = _hot"), "left")
        return joined_df.withColumn(SALT, F.expr(salt_expr)).drop(*salt_counts.columns)

    return (
        add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_n_salts, 1))"),
        add_salt(lookup, "explode(sequence(0L, coalesce(_n_salts, 1) - 1))"),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join (inner, left, semi or anti) so that no key in ``df`` overloads a task."""
    df, lookup = add_join_salts(df, lookup, key, spread_by, counts)
    return df.join(lookup, [key, SALT], how).drop(SALT)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` if it is small, otherwise use ``salted_join``. Estimating its size costs an extra scan."""
    n_bytes = (
        lookup.selectExpr(
            f"sum(octet_length(to_json(struct(*))) + {BYTES_PER_KEY})"
        ).first()[0]
        or 0
    )
    if n_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)
