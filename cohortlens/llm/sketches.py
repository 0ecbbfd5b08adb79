"""A mergeable quantile sketch stored as a table of counts per logarithmic bucket (DDSketch, Masson et al.).

Sketches are merged by summing their counts, so the result is independent of partitioning and merge order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sql import named
from cohortlens.operators.ordering import window_totals

RELATIVE_ERROR = 0.005
# Smaller values are clamped to the lowest bucket. The range from here to one billion needs fewer than 3,500 buckets.
SMALLEST_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of non-null ``value`` entries per group and ``bucket``. Values must be non-negative."""
    bucket = f"int(ceil(ln(greatest(value, {SMALLEST_VALUE}D)) / ln({_GAMMA}D)))"
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, *named(bucket=bucket))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from multiple batches or finer-grained groups into one sketch per group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **shares: float
) -> DataFrame:
    """Return each group's value count ``n`` and the named quantiles, accurate to within ``RELATIVE_ERROR``."""
    quantile_exprs = {
        name: f"2 * pow({_GAMMA}D, min(if(n_running >= {probability} * n_total, bucket, NULL))) / (1 + {_GAMMA}D)"
        for name, probability in shares.items()
    }
    cumulative_counts = merge(sketches, keys).withColumns(
        window_totals(keys, ["bucket"], ["n"])
    )
    return cumulative_counts.groupBy(*keys).agg(*named(n="sum(n)", **quantile_exprs))
