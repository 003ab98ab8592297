"""Watermarks and time windows that also support records dated 1970 or earlier.

Spark's watermark starts at the epoch, so it would drop such records even in the first batch. The
watermark is therefore defined on ``WATERMARK_COLUMN``, the event time clamped to after the epoch.
Windows are computed on that column and then shifted back by the offset from the event time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import format_duration, to_microseconds, period_index

WATERMARK_COLUMN = "watermark_clock"


def after_epoch(time: str) -> Column:
    """Clamp ``time`` to at least one microsecond after the epoch, preserving nulls."""
    return F.when(F.unix_micros(time) < 1, F.timestamp_micros(F.lit(1))).otherwise(
        F.col(time)
    )


def with_watermark_column(
    df: DataFrame, event_time: Column, delay: timedelta
) -> DataFrame:
    """Add ``event_time`` as ``WATERMARK_COLUMN`` and set a watermark on it with ``delay``."""
    return df.withColumn(WATERMARK_COLUMN, event_time).withWatermark(
        WATERMARK_COLUMN, format_duration(delay)
    )


def aggregate_by_window(
    df: DataFrame,
    time: str,
    duration: timedelta,
    group_cols: Sequence[str],
    aggregations: Sequence[Column],
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate by time window and ``group_cols``, dropping rows with a null ``time``.

    The result has ``window_start``, ``window_end``, the grouping columns and the aggregations.
    """
    window_time_col = WATERMARK_COLUMN if WATERMARK_COLUMN in df.columns else time
    slide = slide or duration
    window = F.window(
        window_time_col, format_duration(duration), format_duration(slide)
    )
    offset_micros = (
        period_index(window_time_col, slide) - period_index(time, slide)
    ) * to_microseconds(slide)
    grouped = df.groupBy(window, offset_micros.alias("_behind"), *group_cols).agg(
        *aggregations
    )

    def adjust_bound(bound: str) -> Column:
        adjusted_micros = F.unix_micros(f"window.{bound}") - F.col("_behind")
        return F.timestamp_micros(adjusted_micros).alias(f"window_{bound}")

    return grouped.select(
        adjust_bound("start"), adjust_bound("end"), *grouped.columns[2:]
    )
