"""A forward as-of join that avoids a per-key Cartesian product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sql import named, time_bucket


def join_next_event(
    df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Join each row to its key's earliest event strictly after ``row_time_col``. Unmatched rows are dropped.

    Ties on event time are broken by the remaining event columns, ascending. Rows and events are unioned into a
    timeline partitioned by key and hour, which spreads a skewed key over many tasks. Each hour is also backfilled
    with the earliest event of the later hours, from an aggregate with one row per key and hour.
    """
    payload_cols = [
        name for name in events_df.columns if name not in (join_key, event_time_col)
    ]
    left_df = df.dropna(subset=[join_key, row_time_col]).select(
        join_key, *named(at=row_time_col, asker="struct(*)")
    )
    right_df = events_df.dropna(subset=[join_key, event_time_col]).select(
        join_key,
        F.col(event_time_col).alias("at"),
        F.struct(event_time_col, *payload_cols).alias("event"),
    )
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True).select(
        "*", *named(hour=time_bucket("at", 1))
    )

    later_hours_window = (
        Window.partitionBy(join_key)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfill_df = (
        timeline_df.groupBy(join_key, "hour")
        .agg(F.min("event").alias("event"))
        .withColumn("event", F.min("event").over(later_hours_window))
        .filter("event IS NOT NULL")
    )
    # In descending time order, a row sorts before events with the same timestamp, so its frame excludes them.
    within_hour_window = (
        Window.partitionBy(join_key, "hour")
        .orderBy(F.desc_nulls_first("at"), F.col("event").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.unionByName(backfill_df, allowMissingColumns=True)
        .select("asker", F.min("event").over(within_hour_window).alias("event"))
        .dropna()
        .select("asker.*", "event.*")
    )
