"""Batch layer for windowed revenue: exact totals recomputed from all stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import utc_hour
from tillflow.operators.cleaning import clean_records
from tillflow.operators.orders import prune_item_fields, filter_new_records
from tillflow.operators.revenue import (
    LOCATION_FIELDS,
    LOCATION_KEY,
    aggregate_revenue_by_category,
    aggregate_revenue_by_location,
)
from tillflow.sources.datasets import load, load_messages
from tillflow.sources.topics import ORDERS
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore


def compute_hourly_revenue_with_live(
    lake_orders: DataFrame, live_orders: DataFrame
) -> DataFrame:
    """Compute hourly revenue per location from lake orders plus live orders not in the lake."""
    new_orders = filter_new_records(live_orders, lake_orders, ORDERS).withColumn(
        "is_live", F.lit(True)
    )
    return (
        lake_orders.select(*LOCATION_FIELDS)
        .unionByName(new_orders, allowMissingColumns=True)
        .filter(all_not_null("order_timestamp"))
        .groupBy(utc_hour("order_timestamp").alias("window_start"), "location")
        .agg(
            F.sum("cart_total").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
            F.count("is_live").alias("live_rows"),
        )
    )


def get_final_window_totals(revenue_log: DataFrame) -> DataFrame:
    """Return each window's final totals from a log of cumulative updates.

    Totals never decrease, so the maximum is the latest version.
    """
    windows = revenue_log.groupBy(*LOCATION_KEY).agg(
        F.max(F.struct("total_orders", "total_revenue")).alias("final"),
        F.count("*").alias("versions"),
    )
    return windows.select(
        *LOCATION_KEY, "final.total_revenue", "final.total_orders", "versions"
    )


def lake_revenue_by_location(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute and publish revenue per minute and location from the lake, including late data."""
    windows = aggregate_revenue_by_location(load(spark, data_dir, "lake_orders"))
    return FolderStore.in_work_dir(spark, work_dir).publish(
        "lake_location_windows", windows
    )


def lake_revenue_by_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute and publish revenue and units per minute and item category from the lake."""
    orders = load(spark, data_dir, "lake_orders")
    windows = aggregate_revenue_by_category(
        prune_item_fields(orders, "category", "quantity", "subtotal")
    )
    return FolderStore.in_work_dir(spark, work_dir).publish(
        "lake_category_windows", windows
    )


def lake_and_live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly revenue from the lake and the orders topic, deduplicating their overlap."""
    live_orders = clean_records(
        load_messages(spark, data_dir, ORDERS), ORDERS, LOCATION_FIELDS
    )
    dated_orders = materialize(live_orders.filter(all_not_null("order_timestamp")))
    return compute_hourly_revenue_with_live(
        load(spark, data_dir, "lake_orders"), dated_orders
    )


def revenue_log_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a compacted copy of the append-only revenue log, with one row per window."""
    windows = get_final_window_totals(load(spark, data_dir, "revenue_window_log"))
    return FolderStore.in_work_dir(spark, work_dir).publish(
        "compacted_revenue_windows", windows
    )
