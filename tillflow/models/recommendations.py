"""Recommend catalog items that a shopper is likely to buy for the first time.

An item's score is the probability that the shopper's next item is from its category, times the
item's share of that category's buyers. The category probability is smoothed with a global prior
and approaches the shopper's own distribution as they buy more.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import ratio_or_zero, sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.models.evaluation import HOLDOUT_START, record_model_metrics
from tillflow.operators.ranking import NUM_TOP_ITEMS, top
from tillflow.sources.datasets import load_tables, load_catalog
from tillflow.storage.scratch import materialize, materialize_lookup
from tillflow.storage.tables import FolderStore

# Weight of the global prior, as a pseudo-count of the shopper's own items.
PRIOR_ITEMS = 4


def get_first_purchases(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each shopper's first purchase of each catalog item, at most one row per pair."""
    lines = orders.filter(all_not_null("user_id", "order_timestamp")).select(
        "user_id", "order_timestamp", F.explode("items.item_name").alias("item_name")
    )
    first_purchases = lines.groupBy("user_id", "item_name").agg(
        F.min("order_timestamp").alias("bought_at")
    )
    return first_purchases.join(catalog.select("item_name", "category"), "item_name")


def recommend_items(
    purchases: DataFrame, catalog: DataFrame, k: int = NUM_TOP_ITEMS
) -> DataFrame:
    """Return each shopper's ``k`` highest-scoring items that they have not purchased.

    Equivalent to scoring the whole catalog for every shopper, but prunes the candidates first.
    Within a category, scores follow popularity, so only its top ``k`` unpurchased items qualify.
    Across categories that a shopper never bought from, only the top ``k`` overall qualify.
    """
    user_window = Window.partitionBy("user_id")
    category_counts = (
        purchases.groupBy("user_id", "category")
        .agg(F.count("*").alias("bought_there"))
        .withColumn("bought", F.sum("bought_there").over(user_window))
    )
    shoppers = category_counts.select("user_id", "bought").distinct()
    total_purchases, max_purchases = shoppers.agg(
        sum_or_zero("bought"), F.max("bought")
    ).first()
    items = _compute_item_popularity(purchases, catalog)
    popularity_order = [F.desc("buyers"), F.asc("item_name")]
    max_rank = k + (max_purchases or 0)

    def explode_candidate_ranks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int") + k))

    prior_affinity = F.lit(PRIOR_ITEMS / max(total_purchases, 1))
    shopper_affinity = ratio_or_zero("bought_there", "category_buyers")
    category_candidates = (
        category_counts.withColumn("item_rank", explode_candidate_ranks("bought_there"))
        .join(
            top(items, max_rank, popularity_order, per=["category"]),
            ["category", "item_rank"],
        )
        .select(*_build_score_columns(shopper_affinity + prior_affinity))
    )
    global_candidates = (
        shoppers.withColumn("item_rank", explode_candidate_ranks("bought"))
        .join(top(items, max_rank, popularity_order), "item_rank")
        .select(*_build_score_columns(prior_affinity))
    )
    # A shopper has at most three rows per catalog item, so skew is bounded and a single shuffle
    # on user_id serves both the aggregation and the ranking.
    unpurchased = (
        category_candidates.unionByName(global_candidates)
        .unionByName(purchases.select("user_id", "item_name"), allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", "item_name")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    top_items = top(
        unpurchased, k, [F.desc("score"), F.asc("item_name")], per=["user_id"]
    )
    return top_items.select("user_id", "item_rank", "item_name", "score")


def hit_rate(recommendations: DataFrame, holdout_purchases: DataFrame) -> DataFrame:
    """Return one row with the count and hit rate of shoppers who appear in both inputs."""
    item_lists = recommendations.groupBy("user_id").agg(
        F.collect_list("item_name").alias("advised")
    )
    hits = (
        holdout_purchases.join(item_lists, "user_id")
        .groupBy("user_id")
        .agg(F.bool_or(F.array_contains("advised", F.col("item_name"))).alias("hit"))
    )
    return hits.selectExpr("count(*) AS testable_shoppers", "avg(int(hit)) AS hit_rate")


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Publish five recommended items for each shopper with a purchase before ``cut``."""
    store = FolderStore.in_work_dir(spark, work_dir)
    orders, catalog = load_tables(spark, data_dir, "lake_orders", "product_catalog")
    purchases = materialize(get_first_purchases(orders, load_catalog(spark, data_dir)))
    is_train = F.col("bought_at") < cut
    recommendations = store.publish(
        "item_recommendations", recommend_items(purchases.filter(is_train), catalog)
    )
    record_model_metrics(
        store,
        "item_recommendations",
        hit_rate(recommendations, purchases.filter(~is_train)),
    )
    return recommendations


def _compute_item_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    catalog_items = catalog.select("item_name", "category")
    return materialize_lookup(
        purchases.unionByName(catalog_items, allowMissingColumns=True)
        .groupBy("item_name", "category")
        .agg(F.count("user_id").alias("buyers"))
        .withColumn(
            "category_buyers", F.sum("buyers").over(Window.partitionBy("category"))
        )
    )


def _build_score_columns(affinity: Column) -> list[Column | str]:
    score = F.col("buyers") * affinity / (F.col("bought") + PRIOR_ITEMS)
    return ["user_id", "item_name", score.alias("score")]
