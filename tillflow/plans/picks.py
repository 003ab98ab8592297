"""Build priced carts from individual item pick events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import round_to_cents
from tillflow.functions.nulls import all_not_null
from tillflow.schemas import ITEM
from tillflow.sources.datasets import load, load_catalog


def assemble_carts(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one cart per ``cart_id`` from picks of catalog items with a quantity of at least 1.

    Picks are deduplicated by item, so a cart has at most as many lines as the catalog. Lines are
    ordered by their first pick and take the quantity of their last. The cart's user, location and
    timestamp come from its last pick.
    """
    context = F.struct("user_id", "location", F.col("picked_at").alias("timestamp"))
    line_amount = F.col("unit_price") * F.col("quantity")
    lines = (
        picks.filter(all_not_null("cart_id") & (F.col("quantity") >= 1))
        .groupBy("cart_id", "item_name")
        .agg(
            F.min("pick_id").alias("first_pick"),
            F.max("pick_id").alias("pick_id"),
            _last_pick_value("quantity").alias("quantity"),
            _last_pick_value(context).alias("context"),
        )
        .join(catalog.withColumnRenamed("price", "unit_price"), "item_name")
        .withColumn("subtotal", round_to_cents(line_amount))
    )
    sortable_line = F.struct("first_pick", F.struct(*ITEM.names).alias("item"))
    carts = lines.groupBy("cart_id").agg(
        _last_pick_value("context").alias("context"),
        F.sort_array(F.collect_list(sortable_line))["item"].alias("items"),
        round_to_cents(F.sum(line_amount)).alias("cart_total"),
    )
    return carts.select("cart_id", "context.*", "items", "cart_total")


def carts_from_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open carts, assembled from their picks and priced from the catalog."""
    return assemble_carts(
        load(spark, data_dir, "cart_picks"), load_catalog(spark, data_dir)
    )


def _last_pick_value(column: Column | str) -> Column:
    return F.max_by(column, "pick_id")
