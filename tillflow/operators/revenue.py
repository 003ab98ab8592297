"""Per-minute revenue aggregations, shared by streaming and batch jobs so their results match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE
from tillflow.operators.orders import item_lines
from tillflow.operators.windows import aggregate_by_window

LOCATION_FIELDS = ("order_id", "order_timestamp", "location", "cart_total")
LOCATION_KEY = ("window_start", "location")
CATEGORY_FIELDS = (
    "order_timestamp",
    "items.category",
    "items.quantity",
    "items.subtotal",
)
CATEGORY_KEY = ("window_start", "category")


def aggregate_revenue_by_location(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate revenue and order count by minute and location. Null ids add to revenue only."""
    return _aggregate_per_minute(
        orders,
        "location",
        F.sum("cart_total").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        *extra_aggs,
    )


def aggregate_revenue_by_category(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate line item revenue and units sold by minute and item category."""
    return _aggregate_per_minute(
        item_lines(orders, *(name for name in orders.columns if name != "items")),
        "category",
        F.sum("subtotal").alias("category_revenue"),
        F.sum("quantity").alias("items_sold"),
        *extra_aggs,
    )


def _aggregate_per_minute(df: DataFrame, dimension: str, *aggs: Column) -> DataFrame:
    return aggregate_by_window(df, "order_timestamp", MINUTE, [dimension], aggs).drop(
        "window_end"
    )
