"""Streaming ingestion of cleaned records into the serving tables and the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import utc_date
from tillflow.operators.cleaning import serialize_items, select_valid_records
from tillflow.sources.datasets import load, table_path
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS, Topic
from tillflow.streaming.runtime import Runtime, await_queries

LIVE_ORDERS_TABLE = "live_orders"
RAW_CARTS_TABLE = "raw_carts"
RAW_DELIVERIES_TABLE = "raw_deliveries"
UNIQUE_ORDERS_TABLE = "unique_orders"

SERVING_TABLES = {
    CARTS: (RAW_CARTS_TABLE, schemas.SERVING_CART),
    ORDERS: (LIVE_ORDERS_TABLE, schemas.SERVING_ORDER),
    DELIVERIES: (RAW_DELIVERIES_TABLE, schemas.SERVING_DELIVERY),
}

_UNIQUE_ORDER_COLUMNS = (
    "order_id",
    "cart_id",
    "user_id",
    "location",
    "cart_total",
    "order_timestamp",
    "delivery_speed",
)


def start_live_orders(runtime: Runtime) -> StreamingQuery:
    """Append valid, deduplicated orders to ``live_orders``, with items serialized as JSON."""
    return runtime.serve(
        LIVE_ORDERS_TABLE, serialize_items(runtime.records(ORDERS)), every="5 seconds"
    )


def start_raw_carts(runtime: Runtime) -> StreamingQuery:
    """Append valid, deduplicated carts (id, shopper, timestamp and items) to ``raw_carts``."""
    carts = runtime.records(CARTS, schemas.SERVING_CART.names)
    return runtime.serve(RAW_CARTS_TABLE, serialize_items(carts), every="5 minutes")


def start_raw_deliveries(runtime: Runtime) -> StreamingQuery:
    """Append deduplicated deliveries to ``raw_deliveries`` without validating their totals."""
    deliveries = runtime.records(DELIVERIES, schemas.SERVING_DELIVERY.names)
    return runtime.serve(RAW_DELIVERIES_TABLE, deliveries, every="2 minutes")


def start_orders_lake(runtime: Runtime) -> StreamingQuery:
    """Append valid, deduplicated orders to the data lake, keeping their items nested."""
    return _start_archiving(runtime, ORDERS)


def start_deliveries_lake(runtime: Runtime) -> StreamingQuery:
    """Append deduplicated deliveries, including their cart and order fields, to the data lake."""
    return _start_archiving(runtime, DELIVERIES)


def _start_archiving(runtime: Runtime, topic: Topic) -> StreamingQuery:
    # Deliveries are also partitioned by order date, as one batch spans a week of delivery dates.
    partition_cols = (
        {"order_date": utc_date("order_timestamp")} if runtime.lake_by_date else {}
    )
    # The file sink records committed files in its metadata log, and readers see only those files.
    writer = (
        runtime.records(topic)
        .withColumns(partition_cols)
        .writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", table_path(runtime.lake_dir, f"lake_{topic.name}"))
    )
    return runtime.start(f"{topic.name}_lake", writer, every="5 minutes")


def start_unique_orders(runtime: Runtime) -> StreamingQuery:
    """Append orders to ``unique_orders``, deduplicated by id even if their timestamps differ.

    Ids are checked against the target table, so late orders and null timestamps are accepted.
    """
    orders = select_valid_records(
        runtime.messages(ORDERS), ORDERS, _UNIQUE_ORDER_COLUMNS
    )
    orders_with_id = orders.filter(all_not_null("order_id"))
    return runtime.append_unseen(
        UNIQUE_ORDERS_TABLE, orders_with_id, ["order_id"], "order_id", "5 seconds"
    )


def orders_to_serving_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and flatten the archived orders into ``live_orders``."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_live_orders(runtime))
    return runtime.read(LIVE_ORDERS_TABLE)


def carts_to_serving_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and flatten the archived carts into ``raw_carts``."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_raw_carts(runtime))
    return runtime.read(RAW_CARTS_TABLE)


def deliveries_to_serving_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archived deliveries and stream them into ``raw_deliveries``."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_raw_deliveries(runtime))
    return runtime.read(RAW_DELIVERIES_TABLE)


def orders_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders into a Parquet table in the data lake and return it."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_orders_lake(runtime))
    return load(spark, runtime.lake_dir, "lake_orders")


def deliveries_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived deliveries into a Parquet table in the data lake and return it."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_deliveries_lake(runtime))
    return load(spark, runtime.lake_dir, "lake_deliveries")


def stream_dedup_orders_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders into ``unique_orders``, deduplicated by order id."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_unique_orders(runtime))
    return runtime.read(UNIQUE_ORDERS_TABLE)
