"""Customer reports. Orders are pre-aggregated because one very large account skews ``user_id``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.functions.sketches import distinct_sketch
from tillflow.functions.times import utc_date
from tillflow.operators.orders import first_orders
from tillflow.sources.datasets import load
from tillflow.storage.tables import FolderStore

_WEEK_DAYS = 7


def summarize_order_history(orders: DataFrame) -> DataFrame:
    """Compute each user's order count, spend, first and last order, and top category by lines."""
    categorized = orders.withColumn("categories", F.col("items.category"))
    lines = (
        first_orders(
            categorized, "user_id", "order_timestamp", "cart_total", "categories"
        )
        .filter(all_not_null("user_id"))
        .select("*", F.posexplode_outer("categories").alias("position", "category"))
    )
    # Count order-level metrics on the first line only, so one pass gives order and line totals.
    is_first_line = F.coalesce(F.col("position") == 0, F.lit(True))
    by_category = lines.groupBy("user_id", "category").agg(
        F.count("*").alias("lines"),
        F.count_if(is_first_line).alias("orders"),
        F.sum(F.when(is_first_line, F.col("cart_total"))).alias("spent"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )
    category_sort_key = F.when(
        all_not_null("category"), F.struct(-F.col("lines"), "category")
    )
    return by_category.groupBy("user_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("spent").alias("total_spent"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.min_by("category", category_sort_key).alias("favourite_category"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active users, revenue and retention by first-order week and weeks since then."""
    dated_orders = orders.filter(all_not_null("order_timestamp")).withColumn(
        "week", F.trunc(utc_date("order_timestamp"), "week")
    )
    weekly_user_spend = (
        first_orders(dated_orders, "user_id", "week", "cart_total")
        .filter(all_not_null("user_id"))
        .groupBy("user_id", "week")
        .agg(F.sum("cart_total").alias("spent"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / _WEEK_DAYS).cast("int")
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        weekly_user_spend.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"), F.sum("spent").alias("revenue"))
        .withColumn("retention", F.col("active_users") / cohort_size)
    )


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct buyers per day and location."""
    return (
        orders.filter(all_not_null("user_id", "order_timestamp"))
        .groupBy(utc_date("order_timestamp").alias("order_date"), "location")
        .agg(distinct_sketch("user_id").alias("buyers"))
    )


def count_rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct buyers using only the daily sketches."""
    same_day_estimate = F.when(
        F.col("days_later") == 0, F.hll_sketch_estimate("buyers")
    )
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(_WEEK_DAYS)))))
        .groupBy(F.date_add("order_date", "days_later").alias("order_date"), "location")
        .agg(
            F.max(same_day_estimate).alias("daily_buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("weekly_buyers"),
        )
        .filter(all_not_null("daily_buyers"))
        .withColumn("weekly_buyers", F.greatest("weekly_buyers", "daily_buyers"))
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's order history: recency, frequency, spend and favourite category."""
    return summarize_order_history(load(spark, data_dir, "lake_orders"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for user cohorts defined by the week of their first order."""
    return compute_cohort_retention(load(spark, data_dir, "lake_orders"))


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily buyer sketches per location, and estimate daily and weekly buyers from them."""
    sketches = daily_buyer_sketches(load(spark, data_dir, "lake_orders"))
    store = FolderStore.in_work_dir(spark, work_dir)
    return count_rolling_buyers(store.publish("daily_buyer_sketches", sketches))
