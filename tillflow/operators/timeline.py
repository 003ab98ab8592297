"""As-of joins, watermarks and time bounds for timelines too large to sort in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.times import (
    MILLISECOND,
    period_index,
    period_start,
    add_duration,
)


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    tolerance: timedelta,
    bucket_size: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Forward as-of join: match each row to the first strictly later event with the same key.

    The event columns are null if there is no such event within ``tolerance``. Ties are broken by
    the event's other columns in ascending order. Keys and timestamps must not be null.

    To avoid a range join, rows and events are unioned and sorted in time buckets of
    ``bucket_size``, which spreads a hot key over many tasks. Each bucket is backfilled with the
    first event that follows it.
    """
    value_cols = [
        name for name in events.columns if name not in (*key_cols, event_time_col)
    ]
    event_structs = events.select(
        *key_cols,
        F.col(event_time_col).alias("_time"),
        F.struct(event_time_col, *value_cols).alias("_event")
    )
    timeline = (
        df.withColumn("_time", F.col(row_time_col))
        .unionByName(event_structs, allowMissingColumns=True)
        .withColumn("_slice", period_index("_time", bucket_size))
    )

    later_buckets = preceding_rows_window(key_cols, F.desc("_slice"))
    backfilled_events = (
        timeline.groupBy(*key_cols, "_slice")
        .agg(F.min("_event").alias("_event"), F.count(row_time_col).alias("_rows"))
        .withColumn("_event", F.min("_event").over(later_buckets))
        .filter((F.col("_rows") > 0) & F.col("_event").isNotNull())
        .drop("_rows")
    )
    later_rows = preceding_rows_window(
        [*key_cols, "_slice"], F.unix_micros("_time").desc_nulls_first()
    )
    matched = (
        timeline.unionByName(backfilled_events, allowMissingColumns=True)
        .withColumn("_next", F.min("_event").over(later_rows))
        .filter(F.col("_event").isNull())
    )
    within_tolerance = F.col("_next")[event_time_col] <= add_duration(
        row_time_col, tolerance
    )
    return matched.withColumn("_next", F.when(within_tolerance, F.col("_next"))).select(
        *df.columns, "_next.*"
    )


def compute_batch_watermarks(
    records: DataFrame,
    event_time_col: str,
    delay: timedelta,
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``watermark`` that a stream would apply to each ``batch_hour`` of ``records``.

    This is the maximum event time of all earlier batches, truncated to milliseconds, minus
    ``delay``. The window sorts only one row per hour rather than every record.
    """
    batch_max_times = records.groupBy(*key_cols, "batch_hour").agg(
        F.max(event_time_col).alias("_newest")
    )
    previous_max = F.max("_newest").over(
        preceding_rows_window(key_cols, F.unix_micros("batch_hour"))
    )
    return batch_max_times.withColumn(
        "watermark", compute_watermark(previous_max, delay)
    ).drop("_newest")


def compute_watermark(max_event_time: Column, delay: timedelta) -> Column:
    """Return the watermark: ``max_event_time`` truncated to milliseconds, minus ``delay``."""
    return add_duration(period_start(max_event_time, MILLISECOND), -delay)


def time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals, which scans can use for data skipping."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return min_time, max_time


def preceding_rows_window(
    partition_cols: Sequence[str], order_by: Column
) -> WindowSpec:
    """Return a window over the partition's strictly preceding rows by an integer ``order_by``."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
