"""Data profiling for topic payloads: fault labels, schema drift and event lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import SECOND, elapsed, period_index, utc_hour
from tillflow.operators.cleaning import WATERMARK_DELAY, decode, payload_text
from tillflow.operators.timeline import compute_batch_watermarks, preceding_rows_window
from tillflow.sources.datasets import union_all_topics, load_messages
from tillflow.sources.topics import DELIVERIES, TOPICS, Topic
from tillflow.storage.scratch import materialize, materialize_lookup

CANDIDATE_DELAY_MINUTES = (1, 5, 30, 60, 300, 10080)


def count_fault_labels(messages: DataFrame, topic: Topic) -> DataFrame:
    """Count messages per fault label, using CLEAN if unlabeled and UNREADABLE if unparseable."""
    label = F.when(F.col("readable"), F.coalesce("chaos_type", F.lit("CLEAN")))
    return (
        decode(messages, topic, ["chaos_type"])
        .groupBy(label.otherwise("UNREADABLE").alias("label"))
        .agg(F.count("*").alias("messages"))
    )


def profile_field_usage(messages: DataFrame, topic: Topic) -> DataFrame:
    """Profile the top-level fields of parseable payloads.

    Reports whether each field is in the schema, its message count, and when it was first and last
    seen. Producers use few distinct key lists, so messages are aggregated by key list before the
    list is exploded.
    """
    key_list_stats = (
        decode(messages, topic, ["cart_total"])
        .filter("readable")
        .groupBy(F.json_object_keys(payload_text()).alias("names"))
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return (
        key_list_stats.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy("field_name")
        .agg(
            F.col("field_name").isin(topic.schema.names).alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Add ``lag_seconds``, each event's lag behind the max event time of earlier arrivals.

    Only strictly earlier arrivals on the same topic count. To avoid sorting a whole topic, events
    are bucketed by arrival second. Each bucket is sorted separately, preceded by a seed row that
    holds the max event time of all earlier buckets.
    """
    bucketed = events.withColumn("second", period_index("arrived_at", SECOND))
    max_event_time = F.max("event_time")
    seed_rows = (
        bucketed.groupBy("topic", "second")
        .agg(max_event_time.alias("event_time"))
        .withColumn(
            "event_time",
            max_event_time.over(preceding_rows_window(["topic"], F.asc("second"))),
        )
    )
    window = preceding_rows_window(
        ["topic", "second"], F.unix_micros("arrived_at").asc_nulls_first()
    )
    lag = F.greatest(
        elapsed("event_time", max_event_time.over(window), SECOND), F.lit(0.0)
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("lag_seconds", lag)
        .filter(all_not_null("arrived_at"))
        .drop("second")
    )


def profile_lateness(
    events: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the events per topic whose lag exceeds each threshold in ``delay_minutes``."""
    all_topics = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([topic.name for topic in TOPICS])).alias("topic")
    )
    late_counts = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count_if(F.col("lag_seconds") > minutes * 60).alias("beyond_delay"),
        )
        for minutes in delay_minutes
    )
    topic_stats = (
        compute_arrival_lags(events)
        .unionByName(all_topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            F.count("lag_seconds").alias("messages"),
            F.coalesce(F.max("lag_seconds"), F.lit(0.0)).alias("max_lag_seconds"),
            F.array(*late_counts).alias("delays"),
        )
    )
    return topic_stats.select("*", F.inline("delays")).select(
        "topic", "delay_minutes", "messages", "beyond_delay", "max_lag_seconds"
    )


def compute_watermark_loss(
    messages: DataFrame,
    topic: Topic,
    time_fields: list[str],
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count messages per arrival hour that a watermark on each of ``time_fields`` would drop."""
    batch_hour = utc_hour("arrived_at").alias("batch_hour")
    decoded = materialize(
        decode(messages, topic, time_fields).select(batch_hour, *time_fields)
    )
    event_times = decoded.unpivot("batch_hour", time_fields, "time_field", "event_time")
    watermarks = materialize_lookup(
        compute_batch_watermarks(event_times, "event_time", delay, ["time_field"])
    )
    return (
        event_times.join(watermarks, ["time_field", "batch_hour"])
        .groupBy("time_field", "batch_hour", "watermark")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("event_time") <= F.col("watermark")).alias(
                "late_messages"
            ),
        )
    )


def quality_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by topic and fault label to show how bad records propagate downstream."""
    return union_all_topics(
        lambda topic: count_fault_labels(load_messages(spark, data_dir, topic), topic)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields producers send on each topic, including those missing from the schema."""
    return union_all_topics(
        lambda topic: profile_field_usage(load_messages(spark, data_dir, topic), topic)
    )


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order events on each topic to help choose its watermark delay."""

    def load_events(topic: Topic) -> DataFrame:
        decoded = decode(
            load_messages(spark, data_dir, topic), topic, [topic.time_field]
        )
        return decoded.select("arrived_at", F.col(topic.time_field).alias("event_time"))

    return profile_lateness(
        materialize(union_all_topics(load_events).filter(all_not_null("event_time")))
    )


def delivery_watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deliveries dropped by a watermark on delivery time versus order time."""
    messages = load_messages(spark, data_dir, DELIVERIES)
    return compute_watermark_loss(
        messages, DELIVERIES, ["delivery_timestamp", "order_timestamp"]
    )
