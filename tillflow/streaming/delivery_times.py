"""Hourly delivery times, updated incrementally from the order and delivery streams."""

from dataclasses import replace
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import (
    DAY,
    HOUR,
    period_start_from_index,
    period_index,
    add_duration,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.timeline import time_bounds, compute_watermark
from tillflow.operators.trips import TRIP_KEY, pool_means, aggregate_trip_times
from tillflow.schemas import TEXT, TIME, record
from tillflow.sources.topics import DELIVERIES, ORDERS
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.runtime import Runtime, await_queries, write_once

HOURLY_DELIVERY_TIMES_TABLE = "hourly_delivery_times"
TRIP_EVENTS_TABLE = "trip_events"

MAX_DELIVERY_HOURS = 7 * 24

_HOURLY_SCHEMA = record(
    window_start=TIME,
    delivery_speed=TEXT,
    avg_delivery_minutes=DoubleType(),
    completed_deliveries=LongType(),
)


def start_delivery_times(
    runtime: Runtime, max_hours: int = MAX_DELIVERY_HOURS, prune_every: int = 256
) -> StreamingQuery:
    """Maintain the average order-to-delivery minutes per delivery hour and requested speed.

    Join state for orders and deliveries is kept in the ``trip_events`` table, partitioned by day.
    A batch reads only the partitions within ``max_hours`` of its own events. Every ``prune_every``
    batches the table is rewritten to evict events that can no longer match an on-time event.
    """
    events_df = _read_trip_events(runtime, max_hours)
    state_table = runtime.folder_store.table(TRIP_EVENTS_TABLE).create(
        events_df.schema, split_by="time"
    )
    hourly_table = get_delivery_times_table(runtime).create(_HOURLY_SCHEMA, TRIP_KEY)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df) as new_df:
            # Write the state last, so a batch retried after a crash does not join with itself.
            if not hourly_table.holds(batch):
                pending_df = find_matching_pending_events(
                    new_df, state_table, max_hours
                )
                hourly_table.write(
                    _compute_completed_trips(pending_df, new_df, max_hours), batch
                )
            write_once(state_table, new_df, batch)
        if (batch.number + 1) % prune_every == 0:
            state_table.overwrite(
                _drop_expired_events(
                    state_table.read(), runtime.watermark_delay, max_hours
                )
            )

    return runtime.for_each_batch(
        HOURLY_DELIVERY_TIMES_TABLE, events_df, process_batch, every="30 seconds"
    )


def find_matching_pending_events(
    new_df: DataFrame, state_table: Table, max_hours: int
) -> DataFrame:
    """Return stored events sharing an order ID with ``new_df``, from days within ``max_hours``."""
    max_days = ceil(max_hours * HOUR / DAY)
    days_df = new_df.select(period_index("time", DAY).alias("day")).distinct()
    scan_days_df = days_df.select(
        F.explode(F.sequence(days_df.day - max_days, days_df.day + max_days)).alias(
            "day"
        )
    )
    candidates_df = state_table.read_around(
        scan_days_df.select(
            period_start_from_index(scan_days_df.day, DAY).alias("time")
        )
    )
    return lookup_join(
        candidates_df, new_df.select("order_id").distinct(), ["order_id"], "left_semi"
    )


def get_delivery_times_table(runtime: Runtime) -> Table:
    """Return the output table, with one row per delivery hour and speed merged across batches."""
    return runtime.folder_store.table(HOURLY_DELIVERY_TIMES_TABLE, combine=pool_means)


def stream_delivery_performance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the archived order and delivery streams and return hourly delivery times per speed."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_delivery_times(runtime))
    return get_delivery_times_table(runtime).read()


def _read_trip_events(runtime: Runtime, max_hours: int) -> DataFrame:
    """Union the order and delivery streams with a common event-time column, ``time``.

    Deliveries are published up to ``max_hours`` before their timestamp, so their watermark delay
    is extended by that much. Otherwise one slow delivery would mark all faster ones as late data.
    """
    delivery_watermark_delay = runtime.watermark_delay + max_hours * HOUR
    delivery_runtime = replace(
        runtime, watermark_delay=delivery_watermark_delay, clocks={}
    )
    orders_df = runtime.records(ORDERS, [*ORDERS.key, "delivery_speed"]).selectExpr(
        "order_id", "order_timestamp AS time", "true AS is_order", "delivery_speed"
    )
    deliveries_df = delivery_runtime.records(DELIVERIES, DELIVERIES.key).selectExpr(
        "order_id", "delivery_timestamp AS time", "false AS is_order"
    )
    events_df = orders_df.unionByName(deliveries_df, allowMissingColumns=True)
    return events_df.filter(all_not_null("order_id", "time"))


def _drop_expired_events(
    events_df: DataFrame, watermark_delay: timedelta, max_hours: int
) -> DataFrame:
    """Drop events more than ``max_hours`` older than the slower stream's watermark."""
    retention = max_hours * HOUR

    def is_before_cutoff(stream_filter: str, delay: timedelta) -> Column:
        _, max_event_time = time_bounds(events_df.filter(stream_filter), "time")
        return F.col("time") < add_duration(
            compute_watermark(max_event_time, delay), -retention
        )

    is_expired = is_before_cutoff("is_order", watermark_delay) & is_before_cutoff(
        "NOT is_order", watermark_delay + retention
    )
    return events_df.filter(~is_expired.eqNullSafe(True))


def _compute_completed_trips(
    pending_df: DataFrame, new_df: DataFrame, max_hours: int
) -> DataFrame:
    """Aggregate the trips whose order, delivery or both are in ``new_df``."""
    orders_df = pending_df.unionByName(new_df).filter("is_order")
    new_delivery_trips_df = aggregate_trip_times(
        orders_df, new_df.filter("NOT is_order"), max_hours
    )
    new_order_trips_df = aggregate_trip_times(
        new_df.filter("is_order"), pending_df.filter("NOT is_order"), max_hours
    )
    return pool_means(new_delivery_trips_df.unionByName(new_order_trips_df))
