"""Streaming jobs that precompute dashboard metrics from the order stream."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from tillflow.functions.amounts import ratio_or_zero, sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import MINUTE, add_minutes
from tillflow.operators.orders import item_lines
from tillflow.operators.ranking import NUM_TOP_ITEMS, revenue_sort_order, top
from tillflow.operators.windows import WATERMARK_COLUMN, aggregate_by_window
from tillflow.plans.dashboard import (
    RECENT_SALES_WINDOW,
    build_live_sales_payload,
    filter_recent_sales,
)
from tillflow.schemas import MONEY, TEXT, TIME, record
from tillflow.sources.topics import ORDERS
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId
from tillflow.streaming.runtime import Runtime, await_queries, write_once

CONVERSIONS_TABLE = "live_conversions"
LIVE_SALES_TABLE = "live_sales"
SLIDING_KPIS_TABLE = "sliding_sales_kpis"
SLIDING_TOP_ITEMS_TABLE = "sliding_top_items"
ITEM_MINUTE_SALES_TABLE = "item_minute_sales"

_PAGE_SCHEMA = record(page=TEXT, as_of=TIME, payload=TEXT)
_RANKING_SCHEMA = record(
    window_end=TIME,
    item_rank=IntegerType(),
    item=TEXT,
    total_sales=LongType(),
    total_revenue=MONEY,
)
_TRIGGER_INTERVAL = "5 seconds"


def start_conversions(runtime: Runtime) -> StreamingQuery:
    """Append one row per order line to ``live_conversions``, using the line subtotal as price."""
    conversions_df = _read_order_lines(runtime, "item_name", "subtotal").select(
        "order_id",
        F.col("order_timestamp").alias("order_time"),
        "line_no",
        F.col("item_name").alias("item"),
        F.col("subtotal").alias("price"),
    )
    return runtime.serve(CONVERSIONS_TABLE, conversions_df, _TRIGGER_INTERVAL)


def start_live_sales(runtime: Runtime) -> StreamingQuery:
    """Periodically rebuild the dashboard's JSON payload in ``live_sales`` from ``live_conversions``.

    A rate source drives the refresh, so old sales expire from the chart even when no orders arrive.
    """
    live_sales_table = runtime.serving.table(LIVE_SALES_TABLE).create(
        _PAGE_SCHEMA, key=["page"]
    )

    def refresh_payload(_: DataFrame, batch: BatchId) -> None:
        now = datetime.now(UTC)
        payload_df = build_live_sales_payload(
            filter_recent_sales(runtime.read(CONVERSIONS_TABLE), now)
        )
        page_df = payload_df.withColumns(
            {"page": F.lit(LIVE_SALES_TABLE), "as_of": F.lit(now)}
        )
        live_sales_table.write(page_df.select(*_PAGE_SCHEMA.names), batch)

    rate_df = (
        runtime.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return runtime.for_each_batch(
        LIVE_SALES_TABLE, rate_df, refresh_payload, every="3 seconds"
    )


def start_sliding_kpis(
    runtime: Runtime, window_duration: timedelta = RECENT_SALES_WINDOW
) -> StreamingQuery:
    """Maintain sales count, revenue and average price over windows that slide every minute."""
    aggregations = [
        F.count("*").alias("total_sales"),
        sum_or_zero("subtotal").alias("total_revenue"),
        ratio_or_zero(F.sum("subtotal"), F.count("subtotal")).alias("avg_price"),
    ]
    kpis_df = aggregate_by_window(
        _read_order_lines(runtime, "subtotal"),
        "order_timestamp",
        window_duration,
        [],
        aggregations,
        MINUTE,
    )
    return runtime.serve(
        SLIDING_KPIS_TABLE,
        kpis_df.drop("window_start"),
        _TRIGGER_INTERVAL,
        key=["window_end"],
    )


def start_sliding_top_items(
    runtime: Runtime,
    window_duration: timedelta = RECENT_SALES_WINDOW,
    top_n: int = NUM_TOP_ITEMS,
) -> StreamingQuery:
    """Maintain the top items by revenue over windows that slide every minute.

    Streaming DataFrames do not support ranking, so totals per minute and item are stored in a
    table, and each batch re-ranks the windows that contain an updated minute. Items are never
    removed from a window, so upserting by rank replaces its entire ranking.
    """
    lines_df = _read_order_lines(runtime, "item_name", "subtotal").filter(
        all_not_null("item_name", "subtotal")
    )
    aggregations = [F.count("*").alias("sales"), F.sum("subtotal").alias("revenue")]
    totals_df = aggregate_by_window(
        lines_df, "order_timestamp", MINUTE, ["item_name"], aggregations
    )
    totals_df = totals_df.drop("window_end").withColumnRenamed("window_start", "minute")
    minute_sales_table = runtime.folder_store.table(ITEM_MINUTE_SALES_TABLE)
    minute_sales_table.create(totals_df.schema, key=["minute", "item_name"])
    rankings_table = runtime.serving.table(SLIDING_TOP_ITEMS_TABLE)
    rankings_table.create(_RANKING_SCHEMA, key=["window_end", "item_rank"])

    def update_rankings(updates_df: DataFrame, batch: BatchId) -> None:
        with cached(updates_df):
            write_once(minute_sales_table, updates_df, batch)
            affected_windows_df = _expand_minute_offsets(
                updates_df,
                "minute",
                range(1, window_duration // MINUTE + 1),
                "window_end",
            )
            window_minutes_df = _expand_minute_offsets(
                affected_windows_df,
                "window_end",
                range(-window_duration // MINUTE, 0),
                "minute",
            )
            minute_sales_df = minute_sales_table.read_around(window_minutes_df).join(
                window_minutes_df, "minute", "left_semi"
            )
            ranked_df = _rank_items_per_window(minute_sales_df, window_duration, top_n)
            rankings_table.write(
                ranked_df.join(affected_windows_df, "window_end", "left_semi"), batch
            )

    return runtime.for_each_batch(
        SLIDING_TOP_ITEMS_TABLE, totals_df, update_rankings, _TRIGGER_INTERVAL, "update"
    )


def conversions_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate the dashboard's source table from the archived orders, one row per order line."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_conversions(runtime))
    return runtime.read(CONVERSIONS_TABLE)


def stream_sliding_sales_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders and return the sales KPIs for each 15-minute window."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_sliding_kpis(runtime))
    return runtime.read(SLIDING_KPIS_TABLE)


def stream_sliding_top_items(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders and return the top five items for each 15-minute window."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_sliding_top_items(runtime))
    return runtime.read(SLIDING_TOP_ITEMS_TABLE)


def _read_order_lines(runtime: Runtime, *item_fields: str) -> DataFrame:
    order_cols = [*ORDERS.key, WATERMARK_COLUMN]
    orders_df = runtime.records(
        ORDERS, [*order_cols, *(f"items.{name}" for name in item_fields)]
    )
    return item_lines(orders_df, *order_cols)


def _expand_minute_offsets(
    df: DataFrame, ts_col: str, offsets: range, output_col: str
) -> DataFrame:
    """Return the distinct timestamps from shifting ``ts_col`` by each offset, in minutes."""
    exploded_df = (
        df.select(ts_col).distinct().withColumn("step", F.explode(F.lit(list(offsets))))
    )
    return exploded_df.select(
        add_minutes(ts_col, F.col("step")).alias(output_col)
    ).distinct()


def _rank_items_per_window(
    minute_sales_df: DataFrame, window_duration: timedelta, top_n: int
) -> DataFrame:
    aggregations = [
        F.sum("sales").alias("total_sales"),
        F.sum("revenue").alias("total_revenue"),
    ]
    items_df = minute_sales_df.withColumnRenamed("item_name", "item")
    totals_df = aggregate_by_window(
        items_df, "minute", window_duration, ["item"], aggregations, MINUTE
    )
    ranked_df = top(
        totals_df,
        top_n,
        revenue_sort_order("total_revenue", "item"),
        per=["window_end"],
    )
    return ranked_df.select(
        "window_end", "item_rank", "item", "total_sales", "total_revenue"
    )
