"""Reports on cart conversion, abandonment and lost revenue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.payloads import with_parsed_json
from tillflow.functions.times import DAY, utc_date
from tillflow.operators.cleaning import clean_records, select_valid_records
from tillflow.operators.joins import flag_matches, lookup_join
from tillflow.operators.orders import item_lines, get_ordered_cart_ids
from tillflow.operators.timeline import join_next_event
from tillflow.schemas import ITEM, pick
from tillflow.sources.datasets import load_tables, load_messages
from tillflow.sources.topics import CARTS, ORDERS

ABANDONED_CARTS_VIEW = "abandoned_carts"
# Returns a cart once if it has no order, and once for each of its orders with a null id. Orders
# with an id can only exclude a cart, so they are deduplicated by cart_id before the join.
ABANDONED_CARTS_SQL = """
    SELECT cart_id, user_id, timestamp AS cart_time, items AS cart_items
    FROM {carts} LEFT JOIN (
        SELECT DISTINCT cart_id, true AS numbered FROM {orders} WHERE order_id IS NOT NULL
        UNION ALL
        SELECT cart_id, NULL FROM {orders} WHERE order_id IS NULL
    ) USING (cart_id)
    WHERE numbered IS NULL
"""

_CART_AND_ORDER_TABLES = ("serving_carts", "serving_orders")


def find_abandoned_carts(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows of ``carts`` that have no order with a non-null ``order_id``."""
    return lookup_join(carts, get_ordered_cart_ids(orders), ["cart_id"], "left_anti")


def join_next_orders(
    carts: DataFrame, orders: DataFrame, max_gap: timedelta = DAY
) -> DataFrame:
    """Join each distinct abandoned cart to its user's next order within ``max_gap``, if any."""
    columns = ("cart_id", "user_id", "timestamp")
    abandoned = find_abandoned_carts(
        carts.filter(all_not_null(*columns)).select(*columns).distinct(), orders
    )
    candidate_orders = orders.filter(all_not_null("user_id", *ORDERS.key)).select(
        "user_id",
        F.col("order_id").alias("next_order_id"),
        F.col("order_timestamp").alias("next_order_time"),
    )
    cart_events = abandoned.withColumnRenamed("timestamp", "cart_time")
    joined = join_next_event(
        cart_events,
        candidate_orders,
        ["user_id"],
        "cart_time",
        "next_order_time",
        max_gap,
    )
    return joined.select(*cart_events.columns, "next_order_id", "next_order_time")


def compute_abandonment_by_item(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each item's distinct cart count and its abandoned carts, units and value."""
    raw_carts = carts.distinct().select("cart_id", F.col("items").alias("text"))
    line_schema = pick(ITEM, "item_name", "quantity", "subtotal")
    parsed = with_parsed_json(
        raw_carts, "items", F.col("text"), ArrayType(line_schema)
    ).drop("text")
    flagged = flag_matches(parsed, get_ordered_cart_ids(orders), "ordered")
    lines = item_lines(
        flagged.withColumn("names", F.col("items.item_name")), "ordered", "names"
    )
    is_first_occurrence = F.array_position("names", F.col("item_name")) == F.col(
        "line_no"
    )
    is_abandoned = ~F.col("ordered")
    return (
        lines.filter(all_not_null("item_name"))
        .groupBy("item_name")
        .agg(
            F.count_if(is_first_occurrence).alias("carts"),
            F.count_if(is_first_occurrence & is_abandoned).alias("abandoned_carts"),
            sum_or_zero(F.when(is_abandoned, F.col("quantity"))).alias(
                "abandoned_units"
            ),
            sum_or_zero(F.when(is_abandoned, F.col("subtotal"))).alias(
                "abandoned_value"
            ),
        )
    )


def compute_daily_funnel(
    carts: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count total, ordered and delivered carts by the date each cart was first seen."""
    first_seen = (
        carts.filter(all_not_null("cart_id"))
        .groupBy("cart_id")
        .agg(utc_date(F.min("timestamp")).alias("cart_date"))
    )
    valid_orders = orders.filter(all_not_null("cart_id", "order_id")).select(
        "cart_id", "order_id"
    )
    delivery_status = (
        flag_matches(valid_orders, deliveries.select("order_id").distinct(), "arrived")
        .groupBy("cart_id")
        .agg(F.bool_or("arrived").alias("arrived"))
    )
    return (
        first_seen.join(delivery_status, "cart_id", "left")
        .groupBy("cart_date")
        .agg(
            F.count("*").alias("carts"),
            F.count("arrived").alias("ordered"),
            F.count_if("arrived").alias("delivered"),
        )
        .withColumn("conversion_rate", F.col("ordered") / F.col("carts"))
    )


def compute_conversion_by_code(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cart counts, conversion rate and ordered value per discount code and app version."""
    ordered_count = F.count_if("was_ordered")
    return (
        flag_matches(carts, get_ordered_cart_ids(orders), "was_ordered")
        .groupBy("discount_code", "app_version")
        .agg(
            F.count("*").alias("carts"),
            ordered_count.alias("ordered"),
            (ordered_count / F.count("*")).alias("conversion_rate"),
            sum_or_zero(F.when(F.col("was_ordered"), F.col("cart_total"))).alias(
                "ordered_value"
            ),
        )
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``abandoned_carts`` view of stored carts without an order id."""
    carts, orders = load_tables(spark, data_dir, *_CART_AND_ORDER_TABLES)
    view = spark.sql(ABANDONED_CARTS_SQL, carts=carts, orders=orders)
    view.createOrReplaceTempView(ABANDONED_CARTS_VIEW)
    return spark.table(ABANDONED_CARTS_VIEW)


def abandoned_carts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored carts that have no order, ignoring orders with a null id."""
    return _select_abandoned_cart_columns(
        find_abandoned_carts(*load_tables(spark, data_dir, *_CART_AND_ORDER_TABLES))
    )


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abandoned cart with the same user's next order within a day, if any."""
    return join_next_orders(*load_tables(spark, data_dir, *_CART_AND_ORDER_TABLES))


def abandoned_value_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each item is abandoned and the resulting lost revenue."""
    return compute_abandonment_by_item(
        *load_tables(spark, data_dir, *_CART_AND_ORDER_TABLES)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily cart-to-order-to-delivery funnel and conversion rate for stored carts."""
    return compute_daily_funnel(
        *load_tables(spark, data_dir, *_CART_AND_ORDER_TABLES, "serving_deliveries")
    )


def discount_code_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and ordered value of archived carts by discount code and app version."""
    columns = ["cart_id", "cart_total", "discount_code", "app_version"]
    carts = clean_records(load_messages(spark, data_dir, CARTS), CARTS, columns)
    orders = select_valid_records(
        load_messages(spark, data_dir, ORDERS), ORDERS, ["cart_id", "order_id"]
    )
    return compute_conversion_by_code(carts, orders)


def _select_abandoned_cart_columns(carts: DataFrame) -> DataFrame:
    renamed = carts.withColumnsRenamed(
        {"timestamp": "cart_time", "items": "cart_items"}
    )
    return renamed.select("cart_id", "user_id", "cart_time", "cart_items")
