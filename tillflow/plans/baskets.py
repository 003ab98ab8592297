"""Market basket analysis. An order's basket is its set of distinct item names."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.graph import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.operators.orders import first_orders
from tillflow.sources.datasets import load
from tillflow.storage.scratch import materialize, materialize_lookup

# Pair counting for baskets with more items than this is spread across tasks to avoid skew.
_LARGE_BASKET_SIZE = 100


def build_order_baskets(orders: DataFrame) -> DataFrame:
    """Return each order's non-empty, sorted ``basket``, materialized because it is reused."""
    item_names = F.sort_array(F.array_distinct(F.array_compact("items.item_name")))
    baskets = first_orders(orders.withColumn("basket", item_names), "basket")
    return materialize(baskets.filter(F.size("basket") > 0))


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each ``item``."""
    items = baskets.select(F.explode("basket").alias("item"))
    return materialize_lookup(items.groupBy("item").agg(F.count("*").alias("baskets")))


def count_item_pairs(
    baskets: DataFrame, item_counts: DataFrame, min_pair_count: int
) -> DataFrame:
    """Return item pairs found in at least ``min_pair_count`` baskets, with pair and item counts.

    To avoid a self-join, each item is paired only with the subsequent items in its basket, and
    counts are partially aggregated before the shuffle. Large baskets are first pruned of items too
    infrequent to reach the threshold, then rebalanced across tasks.
    """
    frequent_items = item_counts.filter(F.col("baskets") >= min_pair_count)
    basket_size = F.size("basket")

    def explode_with_subsequent_items(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "basket", F.posexplode("basket").alias("position", "item_a")
        )
        subsequent_items = F.slice("basket", F.col("position") + 2, basket_size)
        return exploded.select("item_a", subsequent_items.alias("later"))

    pruned_baskets = (
        baskets.filter(basket_size > _LARGE_BASKET_SIZE)
        .select("order_id", F.explode("basket").alias("item"))
        .join(frequent_items, "item", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("item")).alias("basket"))
    )
    return (
        explode_with_subsequent_items(
            baskets.filter(basket_size.between(2, _LARGE_BASKET_SIZE))
        )
        .unionByName(
            explode_with_subsequent_items(pruned_baskets).hint("rebalance", "item_a")
        )
        .select("item_a", F.explode("later").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= min_pair_count)
        .join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
    )


def compute_pair_lift(baskets: DataFrame, min_pair_count: int = 2) -> DataFrame:
    """Compute each item pair's ``lift``: the ratio of observed to expected co-occurrence."""
    total_baskets = baskets.agg(F.count("*").cast("double")).scalar()
    item_count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    pairs = count_item_pairs(baskets, count_items(baskets), min_pair_count)
    return pairs.withColumn(
        "lift", F.col("together") * total_baskets / item_count_product
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Mine the itemsets that meet both thresholds with FP-growth (no candidate generation)."""
    total_baskets = max(baskets.count(), min_baskets)
    min_count = max(min_baskets, ceil(total_baskets * min_support))
    # FPGrowth rounds minSupport * total up; subtracting 0.5 guards against floating-point error.
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=(min_count - 0.5) / total_baskets,
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("item_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / total_baskets).alias("support"),
    )


def cluster_items(
    baskets: DataFrame, min_pair_count: int = 3, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each item to a cluster, named after its lexicographically smallest member.

    Clusters are the connected components of a graph in which two items share an edge if they occur
    together in at least ``min_pair_count`` baskets with Jaccard similarity >= ``min_jaccard``.
    """
    item_counts = count_items(baskets)
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    edges = count_item_pairs(baskets, item_counts, min_pair_count).filter(
        F.col("together") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    members = connected_components(
        item_counts.select(F.col("item").alias("node")),
        edges.select(F.col("item_a").alias("node"), F.col("item_b").alias("other")),
    )
    members = materialize(members)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        F.col("node").alias("item_name"), "group_name", "group_size"
    )


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs that are ordered together, with their lift."""
    return compute_pair_lift(build_order_baskets(load(spark, data_dir, "lake_orders")))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for bundles."""
    return mine_frequent_itemsets(
        build_order_baskets(load(spark, data_dir, "lake_orders"))
    )


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by co-purchase similarity, for shelving and bundling."""
    return cluster_items(build_order_baskets(load(spark, data_dir, "lake_orders")))
