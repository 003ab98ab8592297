"""Order and delivery services: stateless queries that consume one topic and publish to the next.

They do not validate or deduplicate, so data quality issues in a cart propagate to its order and
delivery. Each published message keeps the partition, offset and arrival time of its source message.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.fulfilment import (
    CONVERSION_PERCENT,
    is_converted,
    sample_delivery_minutes,
    sample_speed,
)
from tillflow.functions.payloads import with_updated_json_fields
from tillflow.functions.times import add_minutes
from tillflow.operators.cleaning import decode, payload_text
from tillflow.operators.joins import flag_matches, lookup_join
from tillflow.operators.orders import get_ordered_cart_ids
from tillflow.schemas import POSITION_COLUMNS
from tillflow.sources.bus import LATEST, FileBus
from tillflow.sources.datasets import load_messages
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS, UNKNOWN_KEY, Topic
from tillflow.storage.tables import BatchId
from tillflow.streaming import ingest
from tillflow.streaming.runtime import Runtime, await_queries

LOCATED_CARTS = "located_carts"
ORDER_SERVICE = "order_service"
DELIVERY_SERVICE = "delivery_service"

# On a live bus, messages that predate a service's first start are already processed or stale.
LIVE_START_POSITIONS = {ORDER_SERVICE: LATEST, DELIVERY_SERVICE: LATEST}

# Called with each batch of input messages after the service has published its responses.
AuditCallback = Callable[[DataFrame, BatchId], None]

_TRIGGER_INTERVAL = "1 second"


def place_orders(
    cart_messages: DataFrame, percent: int = CONVERSION_PERCENT
) -> DataFrame:
    """Build order messages for a deterministic sample of carts, timestamped at cart arrival."""
    carts = decode(cart_messages, CARTS, ["cart_id"]).filter(
        is_converted("cart_id", percent)
    )
    order_id = F.concat(F.lit("ord_"), "cart_id")
    return _build_response_messages(
        carts,
        order_id,
        order_id=order_id,
        order_timestamp=F.col("arrived_at"),
        delivery_speed=sample_speed(*POSITION_COLUMNS),
        status=F.lit("Pending"),
    )


def schedule_deliveries(order_messages: DataFrame) -> DataFrame:
    """Build a delivery message for each parseable order, timed according to its delivery speed."""
    orders = decode(
        order_messages, ORDERS, ["order_id", "order_timestamp", "delivery_speed"]
    )
    delivery_minutes = sample_delivery_minutes(
        F.col("delivery_speed"), *POSITION_COLUMNS
    )
    return _build_response_messages(
        orders.filter("readable"),
        F.coalesce("order_id", F.lit(UNKNOWN_KEY)),
        status=F.lit("Delivered"),
        delivery_timestamp=add_minutes(_event_time(), delivery_minutes),
    )


def start_order_service(
    runtime: Runtime, audit: AuditCallback | None = None
) -> StreamingQuery:
    """Publish a message to the order topic for 30% of the streamed carts."""
    return _start_service(runtime, ORDER_SERVICE, CARTS, place_orders, ORDERS, audit)


def start_delivery_service(
    runtime: Runtime, audit: AuditCallback | None = None
) -> StreamingQuery:
    """Publish a message to the delivery topic for each streamed order."""
    return _start_service(
        runtime, DELIVERY_SERVICE, ORDERS, schedule_deliveries, DELIVERIES, audit
    )


def _start_service(
    runtime: Runtime,
    name: str,
    source_topic: Topic,
    transform: Callable[[DataFrame], DataFrame],
    target_topic: Topic,
    audit: AuditCallback | None,
) -> StreamingQuery:
    def publish_batch(messages: DataFrame, batch: BatchId) -> None:
        runtime.outbox.publish(transform(messages), target_topic, batch)
        if audit:
            audit(messages, batch)

    if isinstance(runtime.outbox, FileBus):
        runtime.outbox.location(runtime.spark, target_topic).make_folder()
    return runtime.for_each_batch(
        name,
        runtime.as_consumer(name).messages(source_topic),
        publish_batch,
        _TRIGGER_INTERVAL,
    )


def outcome_by_location(
    carts: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate carts, abandoned carts, orders, revenue and delivered orders per location."""
    carts = flag_matches(
        carts.select("cart_id", "location"), get_ordered_cart_ids(orders), "ordered"
    )
    delivered_orders = lookup_join(
        orders.select("order_id", "location").distinct(),
        deliveries.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
    facts = carts.select("location", "ordered")
    for df in (orders.select("location", "cart_total"), delivered_orders):
        facts = facts.unionByName(df, allowMissingColumns=True)
    return facts.groupBy("location").agg(
        F.count("ordered").alias("carts"),
        F.count_if(~F.col("ordered")).alias("abandoned"),
        F.count("cart_total").alias("total_orders"),
        sum_or_zero("cart_total").alias("revenue"),
        F.count("order_id").alias("delivered"),
    )


def carts_to_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the order service on the archived carts and return the published messages."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_order_service(runtime))
    fields = [
        "user_id",
        "cart_total",
        "order_id",
        "order_timestamp",
        "delivery_speed",
        "status",
    ]
    return _read_published_messages(runtime, ORDERS, fields).select(
        *POSITION_COLUMNS, "msg_key", "payload", *fields
    )


def orders_to_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the delivery service on the archived orders and return the published messages."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_delivery_service(runtime))
    fields = [
        "order_id",
        "cart_total",
        "delivery_speed",
        "status",
        "delivery_timestamp",
    ]
    return _read_published_messages(
        runtime, DELIVERIES, [*fields, "order_timestamp"]
    ).select(
        *POSITION_COLUMNS,
        "msg_key",
        "payload",
        _event_time().alias("start_time"),
        *fields
    )


def cart_to_delivery_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the archived carts through both services into tables and return per-location metrics."""
    upstream = Runtime.over_archive(spark, data_dir, work_dir).within("end_to_end")
    downstream = replace(upstream, bus=upstream.outbox)
    carts = upstream.records(CARTS, ["cart_id", "timestamp", "location"])
    # Each topic's two consumers run concurrently, once the topic has been fully published.
    await_queries(
        start_order_service(upstream), upstream.serve(LOCATED_CARTS, carts, "5 minutes")
    )
    await_queries(
        start_delivery_service(downstream), ingest.start_live_orders(downstream)
    )
    await_queries(ingest.start_raw_deliveries(downstream))
    table_dfs = map(
        upstream.read,
        (LOCATED_CARTS, ingest.LIVE_ORDERS_TABLE, ingest.RAW_DELIVERIES_TABLE),
    )
    return outcome_by_location(*table_dfs)


def _event_time() -> Column:
    return F.coalesce("order_timestamp", "arrived_at")


def _build_response_messages(
    messages: DataFrame, key: Column, **fields: Column
) -> DataFrame:
    return with_updated_json_fields(
        messages, "answer", payload_text(), **fields
    ).select(
        "msg_offset",
        "partition_id",
        "arrived_at",
        key.cast("binary").alias("msg_key"),
        F.col("answer").cast("binary").alias("msg_value"),
    )


def _read_published_messages(
    runtime: Runtime, topic: Topic, fields: list[str]
) -> DataFrame:
    messages = load_messages(runtime.spark, runtime.outbox.data_dir, topic)
    string_columns = {
        "msg_key": F.col("msg_key").cast("string"),
        "payload": payload_text(),
    }
    return decode(messages, topic, fields).withColumns(string_columns)
