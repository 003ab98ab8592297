"""Late data handling: watermark filtering, loss metrics and backfill of dropped records."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import utc_hour
from tillflow.operators.cleaning import WATERMARK_DELAY, select_valid_records
from tillflow.operators.joins import null_safe_anti_join
from tillflow.operators.timeline import compute_batch_watermarks
from tillflow.schemas import SERVING_DELIVERY
from tillflow.sources.datasets import load_messages
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS, Topic
from tillflow.storage.scratch import materialize, materialize_lookup
from tillflow.storage.tables import FolderStore
from tillflow.streaming.ingest import RAW_DELIVERIES_TABLE, start_raw_deliveries
from tillflow.streaming.replay import Replay, arrival_hour
from tillflow.streaming.runtime import Runtime

ON_TIME_CARTS_TABLE = "timely_carts"
RECOVERED_CARTS_TABLE = "recovered_carts"

_CART_COLUMNS = ("cart_id", "timestamp", "user_id", "cart_total")


def start_timely_carts(runtime: Runtime) -> StreamingQuery:
    """Append valid, on-time, deduplicated carts along with their arrival hour."""
    carts = runtime.records(CARTS, [*_CART_COLUMNS, "arrived_at"])
    carts_with_hour = carts.select(*_CART_COLUMNS, arrival_hour().alias("batch_hour"))
    return runtime.serve(ON_TIME_CARTS_TABLE, carts_with_hour, every="5 minutes")


def flag_lost_records(
    messages: DataFrame,
    topic: Topic,
    columns: Sequence[str],
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Deduplicate valid records and set ``is_lost`` on those whose every occurrence was late.

    Assumes one micro-batch per hour. The watermark never decreases, so a record is lost if and only
    if its first occurrence was late. First occurrences also determine the watermark, so every step
    after decoding can work on one row per record.
    """
    records = materialize(
        select_valid_records(messages, topic, [*topic.key, *columns, "arrived_at"])
        .groupBy(*topic.key)
        .agg(
            F.min_by(F.struct(*columns), "arrived_at").alias("first"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.count("*").alias("copies"),
        )
    ).withColumn("batch_hour", utc_hour("first_arrived_at"))
    watermarks = materialize_lookup(
        compute_batch_watermarks(records, topic.time_field, delay)
    )
    is_lost = F.coalesce(F.col(topic.time_field) <= F.col("watermark"), F.lit(False))
    return records.join(watermarks, "batch_hour").select(
        *topic.key, "first.*", "first_arrived_at", "copies", is_lost.alias("is_lost")
    )


def compute_hourly_losses(orders: DataFrame) -> DataFrame:
    """Aggregate total and lost (``is_lost``) revenue and order counts by hour and location."""
    is_lost = F.col("is_lost")
    return (
        orders.filter(all_not_null("order_timestamp"))
        .groupBy(utc_hour("order_timestamp").alias("window_start"), "location")
        .agg(
            F.sum("cart_total").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
            sum_or_zero(F.when(is_lost, F.col("cart_total"))).alias("lost_revenue"),
            F.count(F.when(is_lost, F.col("order_id"))).alias("lost_orders"),
        )
    )


def stream_late_cart_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay carts in hourly batches and return those not dropped by the watermark."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    Replay(runtime, ON_TIME_CARTS_TABLE, {CARTS: _CART_COLUMNS}).run(start_timely_carts)
    return runtime.read(ON_TIME_CARTS_TABLE)


def late_cart_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill carts dropped by the watermark into ``recovered_carts``, skipping existing keys."""
    messages = load_messages(spark, data_dir, CARTS)
    carts = flag_lost_records(messages, CARTS, ["user_id", "cart_total"])
    lost_carts = carts.filter("is_lost").drop("is_lost")
    table = (
        FolderStore.in_work_dir(spark, work_dir)
        .table(RECOVERED_CARTS_TABLE)
        .create(lost_carts.schema)
    )
    table.write(null_safe_anti_join(lost_carts, table.read(), CARTS.key))
    return table.read()


def late_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that streaming windows miss due to late orders, by hour and location."""
    messages = load_messages(spark, data_dir, ORDERS)
    return compute_hourly_losses(
        flag_lost_records(messages, ORDERS, ["location", "cart_total"])
    )


def deliveries_on_order_clock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay deliveries hourly into ``raw_deliveries`` with a watermark on ``order_timestamp``.

    Delivery timestamps are up to a week ahead, so a watermark on them would drop most deliveries.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    runtime = replace(
        runtime.within("order_clock"), clocks={DELIVERIES.name: "order_timestamp"}
    )
    Replay(runtime, RAW_DELIVERIES_TABLE, {DELIVERIES: SERVING_DELIVERY.names}).run(
        start_raw_deliveries
    )
    return runtime.read(RAW_DELIVERIES_TABLE)
