"""Message bus traffic reports: offset gaps, partition load, hot keys and backlog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import SECOND, period_index, utc_hour
from tillflow.sources.bus import MAX_MESSAGES_PER_BATCH
from tillflow.sources.datasets import union_all_topics, load
from tillflow.sources.topics import CARTS

# The trigger intervals of the core streams.
TRIGGER_SECONDS = (5, 30, 120, 300)

_PARTITION_KEY = ("topic", "partition_id")
# The sketch's count error is at most 3.5 per this many messages, regardless of key cardinality.
_MAX_TRACKED_KEYS = 4096
_SKETCH_GROUPS = 1024


def find_offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find the ranges of missing offsets between each partition's first and last message.

    To avoid sorting a whole partition, gaps are found within blocks of ``2 ** block_bits``
    offsets, and then between blocks using each block's min and max offset.
    """
    offset_ranges = messages.select(
        *_PARTITION_KEY,
        F.shiftright("msg_offset", block_bits).alias("block"),
        F.col("msg_offset").alias("first"),
        F.col("msg_offset").alias("last"),
        F.col("arrived_at").alias("resumed_at"),
    )
    block_ranges = offset_ranges.groupBy(*_PARTITION_KEY, "block").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min_by("resumed_at", "first").alias("resumed_at"),
    )
    return _find_gaps_between_ranges(offset_ranges, "block").unionByName(
        _find_gaps_between_ranges(block_ranges)
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute hourly message count, bytes, top-key count and topic share for each partition."""
    key_stats = messages.groupBy(
        *_PARTITION_KEY, utc_hour("arrived_at").alias("window_start"), "msg_key"
    ).agg(
        F.count("*").alias("messages"),
        F.count("msg_key").alias("keyed_messages"),
        F.sum(F.octet_length("msg_value")).alias("payload_bytes"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic", "window_start"))
    return (
        key_stats.groupBy(*_PARTITION_KEY, "window_start")
        .agg(
            F.sum("messages").alias("messages"),
            sum_or_zero("payload_bytes").alias("payload_bytes"),
            F.max("keyed_messages").alias("top_key_messages"),
        )
        .withColumn("topic_share", F.col("messages") / topic_total)
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of the keyed messages, using a frequent-items sketch.

    Keys below half that share are never reported. The input is scanned once and only sketches are
    shuffled. They are merged in two stages so that no task receives one from every input split.
    """
    max_tracked_keys = max(_MAX_TRACKED_KEYS, round(40 / min_share))
    sketches = (
        messages.filter(all_not_null("msg_key"))
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(hex(msg_key), {max_tracked_keys})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # The merge fails on empty input; grouping by a constant skips it when there are no sketches.
    merged = sketches.groupBy(F.lit(True).alias("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked_keys})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})")
    return (
        merged.select("total", F.inline(candidates))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(
            F.make_valid_utf8(F.unhex("item").cast("string")).alias("msg_key"),
            F.col("count").alias("messages"),
        )
    )


def simulate_rate_limit_backlog(
    messages: DataFrame, limit: int, intervals: Sequence[int]
) -> DataFrame:
    """Simulate the backlog per topic and trigger interval at ``limit`` messages per micro-batch.

    The backlog after a batch is the cumulative surplus (arrivals minus capacity) less its running
    minimum. Messages are pre-aggregated per second, so the window size scales with the time range
    rather than the message volume.
    """
    stream_key = ("topic", "interval_seconds")
    batches = (
        messages.groupBy("topic", period_index("arrived_at", SECOND).alias("second"))
        .agg(F.count("*").alias("arrivals"))
        .withColumn("interval_seconds", F.explode(F.lit(list(intervals))))
        .groupBy(
            *stream_key,
            F.floor(F.col("second") / F.col("interval_seconds")).alias("batch"),
        )
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    running_window = Window.partitionBy(*stream_key).orderBy("batch")
    surplus = F.sum("arrivals").over(running_window) - limit * F.col("batch")
    min_prior_surplus = F.min(F.col("surplus") - F.col("arrivals") + limit).over(
        running_window
    )
    peak_backlog = F.greatest(F.max("left_waiting"), F.lit(0))
    return (
        batches.withColumn("surplus", surplus)
        .withColumn("left_waiting", F.col("surplus") - min_prior_surplus)
        .groupBy(*stream_key)
        .agg(
            F.max("arrivals").alias("peak_arrivals"),
            peak_backlog.alias("peak_backlog"),
            (F.ceil(peak_backlog / limit) * F.col("interval_seconds")).alias(
                "extra_wait_seconds"
            ),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps per partition, which reveal lost messages that streams silently skip."""
    return find_offset_gaps(_load_all_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message counts and bytes per topic partition to expose key skew."""
    return compute_partition_load(_load_all_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys with at least 1% of the cart topic's messages, using bounded memory."""
    return find_hot_keys(load(spark, data_dir, CARTS.archive))


def batch_limit_backlog(
    spark: SparkSession,
    data_dir: str,
    limit: int = MAX_MESSAGES_PER_BATCH,
    intervals: Sequence[int] = TRIGGER_SECONDS,
) -> DataFrame:
    """Report whether each trigger interval keeps up with each topic under the batch size limit."""
    return simulate_rate_limit_backlog(
        _load_all_messages(spark, data_dir), limit, intervals
    )


def _load_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all_topics(lambda topic: load(spark, data_dir, topic.archive))


def _find_gaps_between_ranges(
    offset_ranges: DataFrame, *extra_partition_cols: str
) -> DataFrame:
    offset_window = Window.partitionBy(*_PARTITION_KEY, *extra_partition_cols).orderBy(
        "first"
    )
    first_missing = F.lag("last").over(offset_window) + 1
    return offset_ranges.select(
        *_PARTITION_KEY,
        first_missing.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - first_missing).alias("missing_messages"),
        "resumed_at",
    ).filter(F.col("missing_messages") > 0)
