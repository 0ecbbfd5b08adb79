"""Descriptive statistics over whole columns: summaries, quantiles, modes and histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sql import array, literal, named, struct
from cohortlens.functions.validity import finite_or_null
from cohortlens.operators.ordering import first_by, with_running_totals

# Sketches of this size have a rank error below 0.04%, with 99% confidence.
SKETCH_SIZE = 8_192
SKETCH_LANES = 256


def summary_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several rows of aggregates in one pass, typically one row per column of ``df``.

    Without grouping keys, the rows are returned even when ``df`` is empty.
    """
    summary_exprs = named(summary=array(struct(**exprs) for exprs in row_exprs))
    return df.groupBy(*keys).agg(*summary_exprs).selectExpr(*keys, "inline(summary)")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values.

    Spark's ``percentile`` holds a group's values in one task. This instead counts each distinct value and
    ranks it with a distributed running total. Additional ``aggregates`` are evaluated over one row per
    distinct value, with its count in ``n``.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named(n="count(*)"))
    )
    cumulative_counts = with_running_totals(counts, keys, [value_col], ["n"])

    def build_quantile_expr(p: float) -> str:
        position = f"({literal(float(p))} * (n_total - 1))"
        lower = f"min(IF(n_running > floor({position}), {value_col}, NULL))"
        upper = f"min(IF(n_running > ceil({position}), {value_col}, NULL))"
        fraction = f"max({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    return cumulative_counts.groupBy(*keys).agg(
        *named(
            **aggregates,
            **{name: build_quantile_expr(p) for name, p in quantiles.items()},
        )
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and approximate quantiles of each group's non-null values in one scan, using KLL sketches.

    Sketches are merged in two stages so that no single task receives a sketch from every input partition.
    """
    quantile_exprs = {
        name: f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {literal(float(p))}), NULL)"
        for name, p in quantiles.items()
    }
    return (
        df.withColumn("lane", F.spark_partition_id() % SKETCH_LANES)
        .groupBy(*keys, "lane")
        .agg(
            *named(
                n=f"count({value_col})",
                sketch=f"kll_sketch_agg_double({value_col}, {SKETCH_SIZE})",
            )
        )
        .groupBy(*keys)
        .agg(
            *named(
                n_values="sum(n)", sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})"
            )
        )
        .select(*keys, "n_values", *named(**quantile_exprs))
    )


def summarise_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarise many numeric expressions in one pass, returning one row per ``column_name``.

    ``summarise`` aggregates unpivoted ``column_no`` and ``value`` rows; a null placeholder ensures every column
    has at least one. Without unpivoting, the aggregation would be too wide for Spark's code generation.
    """
    values = df.selectExpr(
        f"posexplode({array(f'double({sql})' for sql in columns.values())}) AS (column_no, value)"
    )
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    summaries = summarise(values.union(placeholders))
    return summaries.selectExpr(
        f"{array(map(literal, columns))}[column_no] AS column_name",
        "* EXCEPT (column_no)",
    )


def medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` of the finite values per ``column_name``, omitting columns that have none."""
    finite_exprs = {name: finite_or_null(name) for name in columns}
    return summarise_columns(
        df,
        finite_exprs,
        lambda values: exact_quantiles(values, ["column_no"], "value", {"median": 0.5}),
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent string per ``column_name`` as ``mode``, breaking ties by lowest code point."""
    values = df.unpivot([], list(columns), "column_name", "mode").filter(
        "mode IS NOT NULL"
    )
    counts = values.groupBy("column_name", "mode").agg(*named(n="count(*)"))
    return first_by(counts, ["column_name"], ["-n", "mode"]).drop("n")


def histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins. A constant column produces a single bin."""
    values = df.selectExpr(
        f"{finite_or_null(f'double({value_col})')} AS value"
    ).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, width, n_bins = 0.0, 0.0, 0
    elif low == high:
        width, n_bins = 0.0, 1
    else:
        width = (high - low) / n_bins
    low, width = literal(low), literal(width)
    binned_df = values.select(
        named(
            bin_no=f"int(least(floor(try_divide(value - {low}, {width})), {n_bins - 1}))",
            n="1",
        )
    )
    empty_bins = df.sparkSession.range(n_bins, numPartitions=1).select(
        named(bin_no="int(id)", n="0")
    )
    counts = binned_df.union(empty_bins).groupBy("bin_no").agg(*named(n="sum(n)"))
    edges = named(
        bin_low=f"{low} + bin_no * {width}", bin_high=f"{low} + (bin_no + 1) * {width}"
    )
    return counts.select("bin_no", *edges, "n")
