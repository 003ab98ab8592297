"""Message bus latency reports: resend delays and service response times."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import SECOND, elapsed, utc_hour
from tillflow.operators.cleaning import WATERMARK_DELAY, decode, select_valid_records
from tillflow.sources.datasets import union_all_topics, load_messages
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS, TOPICS, Topic


def summarize_resends(
    messages: DataFrame, topic: Topic, dedup_window: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return one row counting the valid records resent, in total and after ``dedup_window``.

    Records with a null ID or event time are excluded because their duplicates cannot be identified.
    """
    record_stats = (
        select_valid_records(messages, topic, [*topic.key, "arrived_at"])
        .filter(all_not_null(*topic.key))
        .groupBy(*topic.key)
        .agg(
            (F.count("*") - 1).alias("extra_copies"),
            elapsed(F.min("arrived_at"), F.max("arrived_at"), SECOND).alias("seconds"),
        )
    )
    return record_stats.agg(
        F.count("*").alias("records"),
        F.count_if(F.col("extra_copies") > 0).alias("resent_records"),
        sum_or_zero("extra_copies").alias("extra_copies"),
        F.count_if(F.col("seconds") > dedup_window / SECOND).alias(
            "resent_after_memory"
        ),
        F.coalesce(F.max("seconds"), F.lit(0.0)).alias("max_resend_seconds"),
    )


def compute_response_times(arrivals: DataFrame) -> DataFrame:
    """Compute cart-to-order and order-to-delivery latency in seconds, by order arrival hour.

    ``arrivals`` has a ``topic``, ``cart_id`` and ``arrived_at`` per message. A single aggregation
    finds each cart's first arrival on all three topics, avoiding join fan-out from duplicates.
    """
    first_arrivals = (
        F.min(F.when(F.col("topic") == topic.name, F.col("arrived_at"))).alias(
            topic.name
        )
        for topic in TOPICS
    )
    order_latency = elapsed(CARTS.name, ORDERS.name, SECOND)
    delivery_latency = elapsed(ORDERS.name, DELIVERIES.name, SECOND)
    return (
        arrivals.filter(all_not_null("cart_id"))
        .groupBy("cart_id")
        .agg(*first_arrivals)
        .filter(all_not_null(ORDERS.name))
        .groupBy(utc_hour(ORDERS.name).alias("window_start"))
        .agg(
            F.count("*").alias("ordered_carts"),
            F.avg(order_latency).alias("avg_seconds_to_order"),
            F.max(order_latency).alias("max_seconds_to_order"),
            F.avg(delivery_latency).alias("avg_seconds_to_delivery"),
            F.max(delivery_latency).alias("max_seconds_to_delivery"),
            F.count_if(delivery_latency.isNull()).alias("unanswered_orders"),
        )
    )


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resend counts and delays for each topic."""
    return union_all_topics(
        lambda topic: summarize_resends(load_messages(spark, data_dir, topic), topic)
    )


def service_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly response times of the order and delivery services, measured on the bus."""

    def load_arrivals(topic: Topic) -> DataFrame:
        decoded = decode(load_messages(spark, data_dir, topic), topic, ["cart_id"])
        return decoded.select("cart_id", "arrived_at")

    return compute_response_times(union_all_topics(load_arrivals))
