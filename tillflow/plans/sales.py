"""Sales reports over the archived orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import (
    HOUR,
    period_start_from_index,
    period_index,
    utc_date,
)
from tillflow.operators.orders import first_orders, item_lines, prune_item_fields
from tillflow.operators.ranking import NUM_TOP_ITEMS, revenue_sort_order, top
from tillflow.sources.datasets import load, load_time_range

_DATE_LOCATION_KEY = ("order_date", "location")
# Below this standard deviation a series is flat, and any change would look like an anomaly.
_MIN_STDDEV = 0.01


def compute_daily_overcount(orders: DataFrame) -> DataFrame:
    """Compute booked totals and the overcount from duplicate order ids, per day and location.

    Rows are pre-aggregated by id, day and location, so a heavily duplicated id does not skew the
    window partitions.
    """
    bookings = (
        _with_order_date(orders.filter(all_not_null("order_id", "order_timestamp")))
        .groupBy("order_id", *_DATE_LOCATION_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.sum("cart_total").alias("revenue"),
            F.min("order_timestamp").alias("first_time"),
            F.min_by("cart_total", "order_timestamp").alias("first_total"),
        )
    )
    has_original_order = F.col("first_time") == F.min("first_time").over(
        Window.partitionBy("order_id")
    )
    return (
        bookings.withColumn("genuine", has_original_order.cast("int"))
        .groupBy(*_DATE_LOCATION_KEY)
        .agg(
            F.sum("orders").alias("booked_orders"),
            F.sum("revenue").alias("booked_revenue"),
            F.expr("sum(orders - genuine)").alias("extra_orders"),
            F.expr("sum(revenue - if(genuine = 1, first_total, 0))").alias(
                "extra_revenue"
            ),
        )
    )


def rank_daily_best_sellers(orders: DataFrame, top_n: int = NUM_TOP_ITEMS) -> DataFrame:
    """Return the ``top_n`` items by revenue per day and location, after deduplicating orders."""
    pruned_orders = prune_item_fields(orders, "item_name", "subtotal")
    dated_orders = _with_order_date(
        pruned_orders.filter(all_not_null("order_timestamp"))
    )
    item_totals = (
        item_lines(
            first_orders(dated_orders, *_DATE_LOCATION_KEY, "items"),
            *_DATE_LOCATION_KEY,
        )
        .filter(all_not_null("item_name", "subtotal"))
        .groupBy(*_DATE_LOCATION_KEY, "item_name")
        .agg(
            F.count("*").alias("total_sales"), F.sum("subtotal").alias("total_revenue")
        )
    )
    ranked = top(
        item_totals,
        top_n,
        revenue_sort_order("total_revenue", "item_name"),
        per=_DATE_LOCATION_KEY,
    )
    return ranked.select(
        *_DATE_LOCATION_KEY, "item_rank", "item_name", "total_sales", "total_revenue"
    )


def roll_up_order_lines(orders: DataFrame) -> DataFrame:
    """Roll up revenue, units and distinct orders by day, location and category.

    An order has one day and location but can span several categories. Above the category level it
    is counted only on its first line, which avoids a distinct count and lets the rollup run on
    pre-aggregated totals.
    """
    dimensions = (*_DATE_LOCATION_KEY, "category")
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("subtotal", "quantity")]
    dated_orders = prune_item_fields(
        _with_order_date(orders), "category", "subtotal", "quantity"
    )
    category_totals = (
        item_lines(
            first_orders(dated_orders, *_DATE_LOCATION_KEY, "items"),
            "order_id",
            *_DATE_LOCATION_KEY,
        )
        .groupBy("order_id", *dimensions)
        .agg(*sum_exprs, F.min("line_no").alias("first_line"))
        .groupBy(*dimensions)
        .agg(
            *sum_exprs,
            F.count("*").alias("orders_in_category"),
            F.count_if(F.col("first_line") == 1).alias("orders_begun"),
        )
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    category_order_count = F.when(depth == len(dimensions), F.sum("orders_in_category"))
    totals = category_totals.rollup(*dimensions).agg(
        depth.alias("depth"),
        F.sum("subtotal").alias("revenue"),
        F.sum("quantity").alias("units"),
        category_order_count.otherwise(F.sum("orders_begun")).alias("total_orders"),
    )
    return totals.select("depth", *dimensions, "revenue", "units", "total_orders")


def detect_hourly_anomalies(
    orders: DataFrame, lookback_hours: int = 24, threshold: float = 3.0
) -> DataFrame:
    """Return the hours whose absolute revenue z-score exceeds ``threshold``.

    The baseline is the location's previous ``lookback_hours``, and hours without orders count as
    zero. Gaps are filled only up to ``lookback_hours`` after an order, since later hours have a
    flat baseline. This keeps an outlier timestamp from inflating the size of the series.
    """
    dated_orders = orders.filter(all_not_null("order_timestamp"))
    hourly_revenue = (
        first_orders(dated_orders, "location", "order_timestamp", "cart_total")
        .filter(all_not_null("location"))
        .groupBy("location", period_index("order_timestamp", HOUR).alias("busy_hour"))
        .agg(F.sum("cart_total").alias("busy_revenue"))
    )
    location_window = Window.partitionBy("location").orderBy("busy_hour")
    active_hour = F.col("busy_hour")
    gap_end = F.coalesce(F.lead(active_hour).over(location_window) - 1, active_hour)
    revenue = F.when(F.col("hour") == active_hour, F.col("busy_revenue")).otherwise(0.0)
    filled_series = (
        hourly_revenue.withColumn(
            "first_hour", F.first(active_hour).over(location_window)
        )
        .withColumn("fill_until", F.least(gap_end, active_hour + lookback_hours))
        .withColumn("hour", F.explode(F.sequence(active_hour, "fill_until")))
        .withColumn("revenue", revenue)
    )
    # A row-based frame is safe despite gaps: unfilled hours are zeros and always follow a full
    # frame of zero-filled rows, so the preceding rows hold the same values as the preceding hours.
    baseline_window = (
        Window.partitionBy("location").orderBy("hour").rowsBetween(-lookback_hours, -1)
    )
    z_score = F.try_divide(F.col("revenue") - F.col("baseline"), "deviation")
    return (
        filled_series.withColumn("baseline", F.avg("revenue").over(baseline_window))
        .withColumn("deviation", F.stddev_samp("revenue").over(baseline_window))
        .filter(F.col("hour") - F.col("first_hour") >= lookback_hours)
        .filter((F.col("deviation") > _MIN_STDDEV) & (F.abs(z_score) > threshold))
        .select(
            "location",
            period_start_from_index(F.col("hour"), HOUR).alias("window_start"),
            "revenue",
            "baseline",
            z_score.alias("z_score"),
        )
    )


def duplicate_order_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue double-counted when a re-sent cart is ordered again, by day and location."""
    return compute_daily_overcount(load(spark, data_dir, "lake_orders"))


def top_items_by_location(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the top five items by revenue for each day and location."""
    return rank_daily_best_sellers(
        load_time_range(spark, data_dir, "lake_orders", since, until)
    )


def revenue_rollup(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Roll up line revenue, units and orders by day, location and category, with a grand total."""
    return roll_up_order_lines(
        load_time_range(spark, data_dir, "lake_orders", since, until)
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a location's revenue is an outlier against its prior 24 hours."""
    return detect_hourly_anomalies(load(spark, data_dir, "lake_orders"))


def _with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", utc_date("order_timestamp"))
