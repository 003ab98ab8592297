"""Streaming fraud detection: order velocity alerts and per-purchase fraud scores."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import (
    format_duration,
    period_start_from_index,
    period_index,
)
from tillflow.models.risk import build_shopper_profiles, score_purchases
from tillflow.operators.cleaning import deduplicate_within_batches, select_valid_records
from tillflow.operators.windows import (
    WATERMARK_COLUMN,
    after_epoch,
    with_watermark_column,
)
from tillflow.sources.datasets import load
from tillflow.sources.topics import CARTS, ORDERS, Topic
from tillflow.streaming.runtime import Runtime, await_queries

VELOCITY_ALERTS_TABLE = "velocity_alerts"
FRAUD_SCORES_TABLE = "fraud_scores"

VELOCITY_WINDOW = timedelta(minutes=10)
VELOCITY_MIN_ORDERS = 5

_TRIGGER_INTERVAL = "10 seconds"


def start_velocity_alerts(
    runtime: Runtime,
    span: timedelta = VELOCITY_WINDOW,
    min_orders: int = VELOCITY_MIN_ORDERS,
) -> StreamingQuery:
    """Upsert one alert per shopper and tumbling window with ``min_orders`` or more distinct orders.

    ``span`` is the window duration. Structured Streaming has no exact distinct count, and a set
    per shopper would grow without bound. Instead, each order is exploded into separate rows for
    its id, location and total, which are deduplicated and then aggregated.
    """
    value_cols = ("order_id", "location", "cart_total")
    time_col = ORDERS.time_field
    single_value_structs = (
        F.struct(
            *(
                F.when(F.lit(name == active_col), F.col(name)).alias(name)
                for name in value_cols
            )
        )
        for active_col in value_cols
    )
    exploded = (
        select_valid_records(
            runtime.messages(ORDERS), ORDERS, [*value_cols, "user_id", time_col]
        )
        .filter(all_not_null("order_id", "user_id"))
        .withColumn("period", period_index(time_col, span))
        .select("user_id", "period", time_col, F.inline(F.array(*single_value_structs)))
    )
    deduplicated = deduplicate_within_batches(
        exploded, ["user_id", "period", *value_cols], time_col
    )
    window_stats = (
        with_watermark_column(
            deduplicated, after_epoch(time_col), runtime.watermark_delay
        )
        .select(
            "user_id",
            "period",
            F.window(WATERMARK_COLUMN, format_duration(span)),
            *value_cols,
        )
        .dropDuplicates()
        .groupBy("user_id", "period", "window")
        .agg(
            F.count("order_id").alias("distinct_orders"),
            F.count("location").alias("distinct_locations"),
            F.max("cart_total").alias("largest_total"),
        )
    )
    window_start = period_start_from_index(F.col("period"), span).alias("window_start")
    flagged_windows = window_stats.filter(F.col("distinct_orders") >= min_orders)
    alerts = flagged_windows.select("user_id", window_start, *window_stats.columns[3:])
    return runtime.serve(
        VELOCITY_ALERTS_TABLE,
        alerts,
        _TRIGGER_INTERVAL,
        key=["user_id", "window_start"],
    )


def start_fraud_scores(runtime: Runtime) -> StreamingQuery:
    """Score every valid cart and order against shopper profiles built from the data lake.

    No watermark is applied, because backdated purchases must still be scored. A score is appended
    to its date partition only if the record has none there yet, so duplicates produce one row.
    """

    def read_purchases(topic: Topic) -> DataFrame:
        # The offset distinguishes duplicates, so the join can spread them out to avoid skew.
        common_cols = ["user_id", "location", "items", "cart_total", "msg_offset"]
        return select_valid_records(
            runtime.messages(topic), topic, [*topic.key, *common_cols]
        ).select(
            F.lit(topic.name).alias("topic"),
            F.col(topic.id_field).alias("record_id"),
            F.col(topic.time_field).alias("event_time"),
            *common_cols,
        )

    profiles = build_shopper_profiles(
        load(runtime.spark, runtime.data_dir, "lake_orders")
    )
    scores = score_purchases(
        read_purchases(CARTS).unionByName(read_purchases(ORDERS)), profiles
    )
    scores = scores.drop("items", "msg_offset")
    key_cols = ["topic", "record_id", "event_time"]
    return runtime.append_unseen(
        FRAUD_SCORES_TABLE, scores, key_cols, "event_time", _TRIGGER_INTERVAL
    )


def order_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    span: timedelta = VELOCITY_WINDOW,
    min_orders: int = VELOCITY_MIN_ORDERS,
) -> DataFrame:
    """Return velocity alerts for the archived orders (default: five or more in ten minutes)."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_velocity_alerts(runtime, span, min_orders))
    return runtime.read(VELOCITY_ALERTS_TABLE)


def fraud_detection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return a fraud score from 0 to 1, with reasons, for each valid archived cart and order."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_fraud_scores(runtime))
    return runtime.read(FRAUD_SCORES_TABLE)
