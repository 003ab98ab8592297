"""Reports on delivery times and SLA breaches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.fulfilment import promised_minutes
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import MINUTE, elapsed, add_minutes, utc_hour
from tillflow.operators.orders import first_orders
from tillflow.sources.datasets import load, load_tables

PERFORMANCE_VIEW = "live_delivery_performance"
# Mean duration in minutes and count of order-delivery pairs, per UTC delivery hour and speed.
# Duplicate ids would fan out the join, so both sides are pre-aggregated. For n orders and m
# deliveries, the total duration is n * sum(delivery times) - m * sum(order times), summed exactly.
HOURLY_PERFORMANCE_SQL = """
    WITH placed AS (
        SELECT order_id, delivery_speed, count(*) AS orders, count(order_timestamp) AS timed_orders,
            sum(CAST(unix_micros(order_timestamp) AS DECIMAL(19))) AS order_micros
        FROM {orders}
        GROUP BY ALL
    ), arrived AS (
        SELECT order_id, timestamp_micros(micros - pmod(micros, 3600000000)) AS window_start,
            count(*) AS deliveries, sum(CAST(micros AS DECIMAL(19))) AS delivery_micros
        FROM (SELECT order_id, unix_micros(delivery_timestamp) AS micros FROM {deliveries})
        GROUP BY ALL
    )
    SELECT window_start, delivery_speed,
        try_divide(
            CAST(sum(timed_orders * delivery_micros - deliveries * order_micros) AS DOUBLE),
            sum(timed_orders * deliveries)
        ) / 60000000 AS avg_delivery_minutes,
        sum(orders * deliveries) AS completed_deliveries
    FROM placed JOIN arrived USING (order_id)
    GROUP BY ALL
"""

_SERVING_TABLES = ("serving_orders", "serving_deliveries")
_LAKE_TABLES = ("lake_orders", "lake_deliveries")
_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def delivery_minutes() -> Column:
    """Return fractional minutes from order to delivery; negative if the timestamps are reversed."""
    return elapsed("order_timestamp", "delivery_timestamp", MINUTE)


def join_with_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join orders to deliveries on ``order_id`` and add the delivery time in minutes.

    Every matching pair is part of the output, so the join cannot be pre-aggregated. Adaptive query
    execution handles skewed join keys.
    """
    joined = orders.join(
        deliveries.select("order_id", "delivery_timestamp"), "order_id"
    )
    return joined.select(
        "order_id",
        "location",
        "delivery_speed",
        "order_timestamp",
        "delivery_timestamp",
        delivery_minutes().alias("delivery_minutes"),
    )


def compute_hourly_trip_times(deliveries: DataFrame) -> DataFrame:
    """Compute the mean delivery time and delivery count per delivery hour and speed.

    Archived deliveries include their order's fields, so no join is needed and duplicate ids do not
    cause fan-out.
    """
    return (
        _drop_null_timestamps(deliveries)
        .groupBy(utc_hour("delivery_timestamp").alias("window_start"), "delivery_speed")
        .agg(
            F.avg(delivery_minutes()).alias("avg_delivery_minutes"),
            F.count("*").alias("completed_deliveries"),
        )
    )


def summarize_sla_breaches(deliveries: DataFrame) -> DataFrame:
    """Compute delivery count, SLA breaches and maximum overrun per location and speed."""
    overrun_minutes = delivery_minutes() - F.col("promised_minutes")
    breach_count = F.count_if(overrun_minutes > 0)
    return (
        _drop_null_timestamps(deliveries)
        .withColumn("promised_minutes", promised_minutes(F.col("delivery_speed")))
        .groupBy("location", "delivery_speed", "promised_minutes")
        .agg(
            F.count("*").alias("deliveries"),
            breach_count.alias("breaches"),
            (breach_count / F.count("*")).alias("breach_rate"),
            F.greatest(F.max(overrun_minutes), F.lit(0.0)).alias(
                "worst_overrun_minutes"
            ),
        )
    )


def compute_duration_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times from a single sketch per location and speed."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    grouped = (
        _drop_null_timestamps(deliveries)
        .groupBy("location", "delivery_speed")
        .agg(
            F.count("*").alias("deliveries"),
            F.percentile_approx(
                delivery_minutes(), quantiles, _PERCENTILE_ACCURACY
            ).alias("minutes"),
        )
    )
    percentile_cols = {
        f"p{p}_minutes": F.col("minutes")[index] for index, p in enumerate(_PERCENTILES)
    }
    return grouped.withColumns(percentile_cols).drop("minutes")


def find_overdue_orders(
    orders: DataFrame, deliveries: DataFrame, as_of: Column
) -> DataFrame:
    """Return the orders that were due before ``as_of`` and had not been delivered by then."""
    due_at = add_minutes("order_timestamp", promised_minutes(F.col("delivery_speed")))
    unique_orders = first_orders(
        orders.withColumn("due_at", due_at), "user_id", "location", "due_at"
    )
    delivered_ids = (
        deliveries.filter(F.col("delivery_timestamp") <= as_of)
        .select("order_id")
        .distinct()
    )
    return (
        unique_orders.withColumn("minutes_overdue", elapsed("due_at", as_of, MINUTE))
        .filter(F.col("minutes_overdue") > 0)
        .join(delivered_ids, "order_id", "left_anti")
    )


def compute_hourly_backlog(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding orders per location and hour.

    The running total is computed over hourly aggregates, so the window partition size depends on
    the time range rather than on order volume.
    """
    opened = first_orders(
        orders.filter(all_not_null("order_timestamp")), "location", "order_timestamp"
    )
    closed = deliveries.groupBy("order_id").agg(
        F.min("delivery_timestamp").alias("delivered_at")
    )
    closed_at = F.when(
        all_not_null("delivered_at"), F.greatest("delivered_at", "order_timestamp")
    )
    events = opened.join(closed, "order_id", "left").select(
        "location",
        F.posexplode(F.array("order_timestamp", closed_at)).alias("closes", "time"),
    )
    cumulative_window = Window.partitionBy("location").orderBy("window_start")
    return (
        events.filter(all_not_null("time"))
        .groupBy("location", utc_hour("time").alias("window_start"))
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
        .withColumn(
            "open_orders",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``live_delivery_performance`` view over the serving tables."""
    orders, deliveries = load_tables(spark, data_dir, *_SERVING_TABLES)
    view = spark.sql(HOURLY_PERFORMANCE_SQL, orders=orders, deliveries=deliveries)
    view.createOrReplaceTempView(PERFORMANCE_VIEW)
    return spark.table(PERFORMANCE_VIEW)


def lake_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery times per speed from the lake, using each record's own order time."""
    return compute_hourly_trip_times(load(spark, data_dir, "lake_deliveries"))


def order_delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders joined to their deliveries, with each duration in minutes."""
    return join_with_deliveries(*load_tables(spark, data_dir, *_SERVING_TABLES))


def delivery_promise_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA breaches among archived deliveries, per location and speed."""
    return summarize_sla_breaches(load(spark, data_dir, "lake_deliveries"))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of delivery time, per location and speed."""
    return compute_duration_percentiles(load(spark, data_dir, "lake_deliveries"))


def overdue_orders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return undelivered orders past their SLA, by default as of the lake's latest order."""
    orders, deliveries = load_tables(spark, data_dir, *_LAKE_TABLES)
    as_of_col = F.lit(as_of) if as_of else orders.agg(F.max("order_timestamp")).scalar()
    return find_overdue_orders(orders, deliveries, as_of_col)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly backlog of undelivered orders per location."""
    return compute_hourly_backlog(*load_tables(spark, data_dir, *_LAKE_TABLES))


def _drop_null_timestamps(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(all_not_null("order_timestamp", "delivery_timestamp"))
