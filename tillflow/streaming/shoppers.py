"""Streaming shopper metrics: sessions, lifetime totals and approximate distinct counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.nulls import all_not_null
from tillflow.functions.sketches import distinct_sketch
from tillflow.functions.times import HOUR, format_duration, add_duration
from tillflow.operators.cleaning import select_valid_records
from tillflow.operators.orders import first_orders
from tillflow.operators.windows import (
    WATERMARK_COLUMN,
    after_epoch,
    aggregate_by_window,
    with_watermark_column,
)
from tillflow.sources.datasets import load
from tillflow.sources.topics import CARTS, ORDERS
from tillflow.storage.scratch import cached, materialize
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.runtime import Runtime, await_queries

CART_SESSIONS = "cart_sessions"
CUSTOMER_TOTALS = "customer_totals"
COUNTED_ORDERS = "counted_orders"
ACTIVE_SHOPPERS = "active_shoppers"

SESSION_GAP = timedelta(minutes=30)

_TRIGGER_INTERVAL = "1 minute"
_INITIAL_TOTALS_BATCH = BatchId("lake", 0)
# Session gaps must stay accurate before 1970, so event time is shifted forward by this offset
# instead of being clamped to the epoch.
_TWO_MILLENNIA = timedelta(days=730_485)


def start_cart_sessions(
    runtime: Runtime, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append each shopper's session once it closes, after more than ``gap`` without a cart."""
    columns = ["user_id", "timestamp", "cart_total", WATERMARK_COLUMN]
    sessions = (
        runtime.records(
            CARTS,
            columns,
            lambda time_column: add_duration(time_column, _TWO_MILLENNIA),
        )
        .filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", F.session_window(WATERMARK_COLUMN, format_duration(gap)))
        .agg(
            F.min("timestamp").alias("first_cart"),
            F.max("timestamp").alias("last_cart"),
            F.count("*").alias("carts"),
            F.sum("cart_total").alias("cart_value"),
        )
        .drop("session_window")
    )
    return runtime.serve(
        CART_SESSIONS, sessions, _TRIGGER_INTERVAL, waits_for_watermark=True
    )


def read_open_sessions(runtime: Runtime) -> DataFrame:
    """Read in-progress sessions from the stopped query's state store without closing them."""
    closed_sessions = runtime.read(CART_SESSIONS)
    state = runtime.state(CART_SESSIONS, "sessionWindowStateStoreSaveExec")
    if state is None:
        return closed_sessions.limit(0)
    return materialize(
        state.select("value.*").drop("session_window").toDF(*closed_sessions.columns)
    )


def start_active_shoppers(runtime: Runtime) -> StreamingQuery:
    """Upsert the approximate distinct shopper count per hour and location.

    Each window's state is one HyperLogLog sketch of bounded size. Duplicates do not affect a
    sketch, so no deduplication state is needed.
    """
    carts = select_valid_records(
        runtime.messages(CARTS), CARTS, ["user_id", "timestamp", "location"]
    )
    carts_with_user = carts.filter(all_not_null("user_id"))
    watermarked_carts = with_watermark_column(
        carts_with_user, after_epoch("timestamp"), runtime.watermark_delay
    )
    estimate = F.hll_sketch_estimate(distinct_sketch("user_id")).alias("shoppers")
    shoppers = aggregate_by_window(
        watermarked_carts, "timestamp", HOUR, ["location"], [estimate]
    ).drop("window_end")
    return runtime.serve(
        ACTIVE_SHOPPERS, shoppers, _TRIGGER_INTERVAL, key=["window_start", "location"]
    )


def start_customer_totals(runtime: Runtime) -> StreamingQuery:
    """Maintain each shopper's lifetime order count and spend, deduplicating by order ID.

    Totals are bootstrapped once from the lake. A duplicate can arrive at any time, so counted IDs
    are stored in a hash-partitioned table and the query itself is stateless.
    """
    lake_orders = load(runtime.spark, runtime.data_dir, "lake_orders")
    counted_ids_table = runtime.folder_store.table(COUNTED_ORDERS)
    counted_ids_table.create(lake_orders.select("order_id").schema, split_by="order_id")
    totals_table = customer_totals_table(runtime).create(
        _aggregate_customer_totals(lake_orders, False).schema, ["user_id"]
    )

    def update_totals(orders: DataFrame, batch: BatchId) -> None:
        if counted_ids_table.holds(batch):
            return
        with cached(first_orders(orders, "user_id", "cart_total")) as deduplicated_df:
            new_orders = deduplicated_df.join(
                counted_ids_table.read_around(deduplicated_df), "order_id", "left_anti"
            )
            # Write totals before IDs, so a batch retried after a crash finds the same new orders.
            totals_table.write(
                _aggregate_customer_totals(
                    new_orders, are_streamed=batch != _INITIAL_TOTALS_BATCH
                ),
                batch,
            )
            counted_ids_table.write(new_orders.select("order_id"), batch)

    update_totals(lake_orders, _INITIAL_TOTALS_BATCH)
    fields = [*ORDERS.key, "user_id", "cart_total"]
    order_stream = select_valid_records(runtime.messages(ORDERS), ORDERS, fields)
    return runtime.for_each_batch(
        CUSTOMER_TOTALS, order_stream, update_totals, _TRIGGER_INTERVAL
    )


def customer_totals_table(runtime: Runtime) -> Table:
    """Return the per-shopper totals table, in which each batch increments the affected rows."""
    return runtime.folder_store.table(CUSTOMER_TOTALS, combine=_sum_customer_totals)


def stream_cart_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the archived carts using a 30-minute inactivity gap.

    In-progress sessions are returned with their partial totals and stay open for a later run.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_cart_sessions(runtime))
    return runtime.read(CART_SESSIONS).unionByName(read_open_sessions(runtime))


def approx_active_shoppers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived carts and return approximate distinct shoppers per hour and location."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_active_shoppers(runtime))
    return runtime.read(ACTIVE_SHOPPERS)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each shopper's lifetime order count and spend from the lake and archived orders."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_customer_totals(runtime))
    return customer_totals_table(runtime).read()


def _aggregate_customer_totals(orders: DataFrame, are_streamed: bool) -> DataFrame:
    by_shopper = orders.filter(all_not_null("user_id")).groupBy("user_id")
    return by_shopper.agg(
        F.count("*").alias("total_orders"),
        F.sum("cart_total").alias("total_spent"),
        F.count_if(F.lit(are_streamed)).alias("new_orders"),
    )


def _sum_customer_totals(additions: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("total_orders", "total_spent", "new_orders")
    )
    return additions.groupBy("user_id").agg(*sum_exprs)
