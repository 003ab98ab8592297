"""Current state of each order, upserted from the data lake and the order and delivery streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.nulls import all_not_null
from tillflow.operators.cleaning import select_valid_records
from tillflow.operators.orders import earliest
from tillflow.sources.datasets import load
from tillflow.sources.topics import DELIVERIES, ORDERS
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.runtime import Runtime, await_queries

ORDER_STATE_TABLE = "order_state"

_ORDER_FIELDS = ("order_timestamp", "user_id", "cart_total", "delivery_speed")
_INITIAL_LOAD = BatchId("lake", 0)


def start_order_state(runtime: Runtime) -> StreamingQuery:
    """Bootstrap the state table from the lake once, then upsert streamed orders and deliveries.

    The merge keeps the earliest order and the earliest delivery per id. It is idempotent and
    independent of arrival order, so the query needs neither state nor a watermark. Each batch
    rewrites the hash buckets containing its ids (copy-on-write), so reads are plain scans.
    """
    initial_state = _merge_state_updates(
        _build_state_updates(
            load(runtime.spark, runtime.data_dir, "lake_orders"),
            load(runtime.spark, runtime.data_dir, "lake_deliveries"),
        )
    )
    table = _get_state_table(runtime).create(initial_state.schema, key=["order_id"])
    table.write(initial_state, _INITIAL_LOAD)
    updates = _build_state_updates(
        select_valid_records(
            runtime.messages(ORDERS), ORDERS, ["order_id", *_ORDER_FIELDS]
        ),
        select_valid_records(runtime.messages(DELIVERIES), DELIVERIES, DELIVERIES.key),
    )
    return runtime.write(
        ORDER_STATE_TABLE,
        updates,
        table,
        every="30 seconds",
        prepare=lambda facts, _: _merge_state_updates(facts),
    )


def get_current_orders(runtime: Runtime) -> DataFrame:
    """Return each order with its status, excluding deliveries whose order has not arrived yet."""
    state = _get_state_table(runtime).read().filter(all_not_null("placed"))
    status = F.when(F.col("delivered"), "Delivered").otherwise("Pending")
    return state.select(
        "order_id", "placed.*", status.alias("status"), "delivery_timestamp"
    )


def order_state_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the archived topics with the lake's history and return one current row per order."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_order_state(runtime))
    return get_current_orders(runtime)


def _get_state_table(runtime: Runtime) -> Table:
    return runtime.folder_store.table(ORDER_STATE_TABLE, combine=_merge_state_updates)


def _build_state_updates(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    order_updates = orders.select("order_id", F.struct(*_ORDER_FIELDS).alias("placed"))
    delivery_updates = deliveries.select(
        *DELIVERIES.key, F.lit(True).alias("delivered")
    )
    return order_updates.unionByName(delivery_updates, allowMissingColumns=True).filter(
        all_not_null("order_id")
    )


def _merge_state_updates(facts: DataFrame) -> DataFrame:
    order_struct = F.col("placed")
    return facts.groupBy("order_id").agg(
        earliest(order_struct, order_struct["order_timestamp"]).alias("placed"),
        F.bool_or("delivered").alias("delivered"),
        F.min("delivery_timestamp").alias("delivery_timestamp"),
    )
