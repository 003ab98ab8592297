"""Mean delivery times over all order-delivery pairs per id, without materializing the pairs.

A cart that is sent n times produces n orders and n deliveries with the same id. A direct join on
such a hot key would produce n * n rows in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    period_start_from_index,
    period_index,
    utc_hour,
)

TRIP_KEY = ("window_start", "delivery_speed")


def aggregate_trip_times(
    orders: DataFrame, deliveries: DataFrame, max_hours: int
) -> DataFrame:
    """Compute mean delivery minutes and pair count by delivery hour and requested speed.

    Both inputs must have non-null ``order_id`` and ``time`` columns. A delivery matches every
    order with the same id placed zero to ``max_hours`` hours earlier, inclusive.
    """
    if max_hours < 1:
        raise ValueError("deliveries must be given at least an hour")
    orders = _with_hour_and_minute(orders).select(
        "order_id", "hour", "minute", "delivery_speed"
    )
    deliveries = _with_hour_and_minute(deliveries).select("order_id", "hour", "minute")
    partial_aggs = _aggregate_full_hours(orders, deliveries, max_hours).unionByName(
        _aggregate_boundary_hours(orders, deliveries, max_hours)
    )
    return pool_means(
        partial_aggs.withColumn(
            "window_start", period_start_from_index(F.col("hour"), HOUR)
        )
    )


def pool_means(parts: DataFrame) -> DataFrame:
    """Merge partial means and counts into a weighted mean per delivery hour and speed."""
    total_count = F.sum("completed_deliveries")
    total_minutes = F.sum(F.col("avg_delivery_minutes") * F.col("completed_deliveries"))
    return parts.groupBy(*TRIP_KEY).agg(
        (total_minutes / total_count).alias("avg_delivery_minutes"),
        total_count.alias("completed_deliveries"),
    )


def _with_hour_and_minute(events: DataFrame) -> DataFrame:
    minute = elapsed(utc_hour("time"), "time", MINUTE)
    return events.withColumns({"hour": period_index("time", HOUR), "minute": minute})


def _aggregate_full_hours(
    orders: DataFrame, deliveries: DataFrame, max_hours: int
) -> DataFrame:
    """Aggregate hours fully inside the match range. All pairs match, so hourly means suffice."""
    hourly_orders = orders.groupBy(
        "order_id", "delivery_speed", F.col("hour").alias("order_hour")
    ).agg(F.count("*").alias("orders"), F.avg("minute").alias("order_minute"))
    hourly_deliveries = deliveries.groupBy("order_id", "hour").agg(
        F.count("*").alias("deliveries"), F.avg("minute").alias("minute")
    )
    return (
        hourly_orders.join(hourly_deliveries, "order_id")
        .filter((F.col("hour") - F.col("order_hour")).between(1, max_hours - 1))
        .selectExpr(
            "hour",
            "delivery_speed",
            "60 * (hour - order_hour) + minute - order_minute AS avg_delivery_minutes",
            "orders * deliveries AS completed_deliveries",
        )
    )


def _aggregate_boundary_hours(
    orders: DataFrame, deliveries: DataFrame, max_hours: int
) -> DataFrame:
    """Aggregate the partial first and last hours of each order's match range.

    Each order is sorted together with the deliveries of those hours. Individual events are sorted
    only within their second; the hour-wide sort uses per-second aggregates.
    """
    boundary_orders = orders.withColumn("hours_on", F.explode(F.lit([0, max_hours])))
    timeline = boundary_orders.withColumn(
        "hour", F.col("hour") + F.col("hours_on")
    ).unionByName(deliveries, allowMissingColumns=True)
    events = timeline.withColumns(
        {"second": F.floor(60 * F.col("minute")), "n": F.lit(1)}
    )
    per_second_aggs = events.groupBy(
        "order_id", "hour", "second", "hours_on", "delivery_speed"
    ).agg(F.count("*").alias("n"), F.avg("minute").alias("minute"))
    same_second = _aggregate_sorted_pairs(
        events, ["order_id", "hour", "second"], "minute", least_gap=0
    )
    other_seconds = _aggregate_sorted_pairs(
        per_second_aggs, ["order_id", "hour"], "second", least_gap=1
    )
    return same_second.unionByName(other_seconds)


def _aggregate_sorted_pairs(
    df: DataFrame, partition_cols: list[str], sort_col: str, least_gap: int
) -> DataFrame:
    """Match orders to later deliveries in their first hour and to earlier ones in their last.

    Each row represents ``n`` events with a mean ``minute``. A null ``hours_on`` marks deliveries.
    """

    def sum_matching_deliveries(amount: Column) -> Column:
        total = F.sum(F.when(F.col("hours_on").isNull(), amount))
        frame = Window.partitionBy(*partition_cols).rangeBetween(
            Window.unboundedPreceding, -least_gap
        )
        sum_after, sum_before = (
            total.over(frame.orderBy(sort_fn(sort_col))) for sort_fn in (F.desc, F.asc)
        )
        return F.when(F.col("hours_on") == 0, sum_after).otherwise(sum_before)

    match_count = sum_matching_deliveries(F.col("n"))
    mean_minute = sum_matching_deliveries(F.col("n") * F.col("minute")) / match_count
    metrics = {
        "avg_delivery_minutes": 60 * F.col("hours_on") + mean_minute - F.col("minute"),
        "completed_deliveries": F.col("n") * match_count,
    }
    matched = df.withColumns(metrics).filter(
        all_not_null("hours_on", "completed_deliveries")
    )
    return matched.select("hour", "delivery_speed", *metrics)
