"""Republish archived orders to the message bus to replay history for the topic's consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.payloads import to_payload
from tillflow.operators.cleaning import decode, payload_text
from tillflow.sources.bus import FileBus
from tillflow.sources.datasets import load, load_messages, load_time_range
from tillflow.sources.topics import ORDERS, UNKNOWN_KEY
from tillflow.storage.files import generate_unique_name, resolve_work_dir
from tillflow.storage.tables import BatchId


def to_order_messages(orders: DataFrame, first_partition: int = -1) -> DataFrame:
    """Serialize each order losslessly as a keyed message.

    The partition, offset and arrival time are for the file bus; Kafka assigns its own. Partition
    ids count down from ``first_partition`` to avoid colliding with those of live producers.
    """
    return orders.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        (first_partition - F.spark_partition_id()).cast("long").alias("partition_id"),
        F.current_timestamp().alias("arrived_at"),
        F.coalesce("order_id", "cart_id", F.lit(UNKNOWN_KEY))
        .cast("binary")
        .alias("msg_key"),
        to_payload(F.struct(*ORDERS.schema.names)).cast("binary").alias("msg_value"),
    )


def republish_lake_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Publish the lake's orders as messages, and read them back as a consumer would.

    Each run publishes the orders again, to partitions the topic has not used yet.
    """
    output_bus = FileBus(f"{resolve_work_dir(spark, work_dir)}/published")
    output_bus.location(spark, ORDERS).make_folder()
    min_partition = (
        load(spark, output_bus.data_dir, ORDERS.archive)
        .agg(F.min("partition_id"))
        .first()[0]
    )
    first_partition = min(min_partition or 0, 0) - 1
    orders = load_time_range(spark, data_dir, "lake_orders", since, until)
    output_bus.publish(
        to_order_messages(orders, first_partition),
        ORDERS,
        BatchId(generate_unique_name(), 0),
    )

    published_df = load_messages(spark, output_bus.data_dir, ORDERS)
    current_run_df = published_df.filter(F.col("partition_id") <= first_partition)
    fields = [*ORDERS.key, "timestamp", "location", "items", "cart_total"]
    return decode(current_run_df, ORDERS, fields).select(
        F.col("msg_key").cast("string"), payload_text().alias("payload"), *fields
    )
