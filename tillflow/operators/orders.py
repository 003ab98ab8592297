"""Order deduplication and line item transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.operators.joins import null_safe_anti_join
from tillflow.operators.timeline import time_bounds
from tillflow.sources.topics import Topic


def earliest(value: Column, timestamp: Column) -> Column:
    """Aggregate to the non-null ``value`` with the earliest ``timestamp``, null timestamps last."""
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(timestamp.isNull(), timestamp))
    )


def first_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``order_id``, returning the id and ``columns`` of each order's earliest row.

    A re-sent cart produces another order with the same id, so order reports count only the first.
    Partial aggregation leaves one row per id in each task before the shuffle, even for hot ids.
    """
    first_row = earliest(F.struct(*columns), F.col("order_timestamp"))
    return (
        orders.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(first_row.alias("_first"))
        .select("order_id", "_first.*")
    )


def prune_item_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Keep only ``fields`` in ``items``, so the other fields are neither read nor shuffled."""
    return records.withColumn(
        "items", F.arrays_zip(*(f"items.{name}" for name in fields))
    )


def item_lines(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``items`` into rows of ``columns``, a 1-based ``line_no`` and the item's fields.

    Null and empty arrays produce no rows; a null element produces a row with null item fields.
    """
    lines = records.select(*columns, F.posexplode("items").alias("_position", "_item"))
    line_no = (F.col("_position") + 1).alias("line_no")
    return lines.select(*lines.columns[:-2], line_no, "_item.*")


def get_ordered_cart_ids(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null ``cart_id`` values of orders with a non-null ``order_id``."""
    return (
        orders.filter(all_not_null("cart_id", "order_id")).select("cart_id").distinct()
    )


def filter_new_records(
    records: DataFrame, existing_df: DataFrame, topic: Topic
) -> DataFrame:
    """Drop ``records`` whose id and time are in ``existing_df``, scanning only their time range."""
    event_time = F.col(topic.time_field)
    in_range = (
        event_time.between(*time_bounds(records, topic.time_field))
        | event_time.isNull()
    )
    return null_safe_anti_join(records, existing_df.filter(in_range), topic.key)
