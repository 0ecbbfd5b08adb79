"""Running totals, ranks and latest records per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import named, struct
from cohortlens.session import checkpoint

_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_running`` (including the current row) and ``<col>_total`` per group for each of ``sum_cols``.

    A window over the keys would sort a skewed group in one task. Instead, rows are range-partitioned
    evenly and summed within each partition, and groups that span partitions add offsets from the other
    partitions. ``order`` must be unique within each group. The output is sorted.
    """
    # Every action resamples the range bounds, so checkpoint the partitions before reading them twice.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, F.spark_partition_id())
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()
    local_totals = window_totals([*keys, _SLICE], order, sum_cols)
    if n_partitions <= 1:
        return partitioned_df.withColumns(local_totals).drop(_SLICE)

    local_totals_df = partitioned_df.repartitionById(n_partitions, _SLICE).withColumns(
        local_totals
    )
    partition_sums = partitioned_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offset_exprs = {
        f"{c}_{suffix}": f"{c}_{suffix} - {c}"
        for c in sum_cols
        for suffix in ("running", "total")
    }
    join_key = F.struct(*keys, _SLICE)
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets = (
        partition_sums.withColumns(window_totals(keys, [_SLICE], sum_cols))
        .withColumn("_n_slices", F.count("*").over(Window.partitionBy(*keys)))
        .filter("_n_slices > 1")
        .select(join_key.alias("_place"), *named(_elsewhere=struct(**offset_exprs)))
    )
    return (
        local_totals_df.join(F.broadcast(offsets), join_key == F.col("_place"), "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_elsewhere.{name}, 0)")
                for name in offset_exprs
            }
        )
        .drop(_SLICE, *offsets.columns)
    )


def window_totals(
    keys: Sequence[str], order: Sequence[Column | str], sum_cols: Sequence[str]
) -> dict[str, Column]:
    """Build the ``with_running_totals`` columns with a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{c}_{suffix}": F.sum(c).over(frame)
        for c in sum_cols
        for suffix, frame in frames.items()
    }


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    ranked_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order, ["_row"]
    )
    return ranked_df.select(
        *df.columns, F.col("_row_running").cast("int").alias(rank_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(f"{rank_col} <= {n}")


def newest(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest record per key, comparing the ``version`` expressions in order; nulls count as oldest."""
    return _select_row_per_group(df, keys, "max_by", version)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key when sorted ascending by the ``order`` expressions."""
    return _select_row_per_group(df, keys, "min_by", order)


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], agg_func: str, order: Sequence[str]
) -> DataFrame:
    non_key_cols = ", ".join(name for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({non_key_cols}), struct({', '.join(order)})) AS picked"
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .selectExpr(*(c if c in keys else f"picked.{c}" for c in df.columns))
    )
