"""Rule-based fraud scoring: how far a purchase deviates from the shopper's profile.

There are no labelled fraud cases to train on, so the score combines signals that an analyst can
verify. It ranks purchases for review; it is not a calibrated probability.
"""

from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import HALF_CENT, array_sum
from tillflow.functions.nulls import all_not_null
from tillflow.operators.joins import salted_lookup_join
from tillflow.operators.orders import first_orders
from tillflow.storage.scratch import materialize, materialize_lookup

# Each weight is the score a purchase gets when only that signal fires.
SIGNAL_WEIGHTS = {
    "underpaid": 0.6,
    "unusual_spend": 0.4,
    "bulk_purchase": 0.35,
    "underpriced_line": 0.3,
    "unusual_location": 0.25,
    "unusual_categories": 0.1,
    "no_history": 0.1,
}
REVIEW_THRESHOLD = 0.5

_SPEND_ZSCORE_THRESHOLD = 2.0
_BULK_UNITS_THRESHOLD = 20
_MIN_PROFILE_ORDERS = 3
# Minimum share of a shopper's orders or line items for a location or category to count as usual.
# This also caps each list at twenty values per shopper.
_MIN_USUAL_SHARE = 0.05
# Order count at which a shopper's own spend statistics and the global prior have equal weight.
_PRIOR_ORDERS = 5


class ShopperProfiles(NamedTuple):
    """Per-shopper profiles, plus the global mean and variance of log spend per order."""

    shoppers: DataFrame
    spend_mean: float
    spend_variance: float


def build_shopper_profiles(orders: DataFrame) -> ShopperProfiles:
    """Compute each shopper's spend statistics and usual locations and categories."""
    history = materialize(
        first_orders(
            orders.withColumn("categories", F.col("items.category")),
            *("user_id", "location", "categories", "cart_total"),
        ).filter(all_not_null("user_id") & (F.col("cart_total") >= 0))
    )
    log_spend = F.log1p("cart_total")
    mean, variance = history.agg(F.avg(log_spend), F.var_pop(log_spend)).first()
    spend_stats = history.groupBy("user_id").agg(
        F.count("*").alias("past_orders"),
        F.avg(log_spend).alias("spend_mean"),
        F.var_pop(log_spend).alias("spend_variance"),
    )
    shoppers = materialize_lookup(
        spend_stats.join(_collect_usual_values(history), "user_id", "left")
    )
    return ShopperProfiles(shoppers, mean or 0.0, variance or 0.0)


def score_purchases(purchases: DataFrame, profiles: ShopperProfiles) -> DataFrame:
    """Add ``fraud_score``, ``reasons`` and ``needs_review`` to streaming or batch ``purchases``."""
    signals = {
        name: F.coalesce(signal, F.lit(False))
        for name, signal in _build_risk_signals(profiles).items()
    }
    joined = salted_lookup_join(purchases, profiles.shoppers, "user_id", "past_orders")
    non_fraud_score = prod(
        F.when(F.col(name), 1 - weight).otherwise(1.0)
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    reasons = F.concat_ws(",", *(F.when(F.col(name), name) for name in SIGNAL_WEIGHTS))
    return (
        joined.withColumns(signals)
        .select(
            *purchases.columns,
            F.coalesce("past_orders", F.lit(0)).alias("past_orders"),
            F.round(1 - non_fraud_score, 4).alias("fraud_score"),
            reasons.alias("reasons"),
        )
        .withColumn("needs_review", F.col("fraud_score") >= REVIEW_THRESHOLD)
    )


def _collect_usual_values(history: DataFrame) -> DataFrame:
    location_and_categories = F.array_prepend(
        F.coalesce("categories", F.array()), F.col("location")
    )
    value_counts = (
        history.select(
            "user_id", F.posexplode(location_and_categories).alias("position", "value")
        )
        .filter(all_not_null("value"))
        .groupBy("user_id", (F.col("position") == 0).alias("is_location"), "value")
        .agg(F.count("*").alias("uses"))
    )

    def value_if_usual(condition: Column) -> Column:
        total_count = F.sum(F.when(condition, F.col("uses"))).over(
            Window.partitionBy("user_id")
        )
        return F.when(
            condition & (F.col("uses") >= _MIN_USUAL_SHARE * total_count),
            F.col("value"),
        )

    usual_values = value_counts.select(
        "user_id",
        value_if_usual(F.col("is_location")).alias("location"),
        value_if_usual(~F.col("is_location")).alias("category"),
    )
    return usual_values.groupBy("user_id").agg(
        F.collect_list("location").alias("usual_locations"),
        F.collect_list("category").alias("usual_categories"),
    )


def _build_risk_signals(profiles: ShopperProfiles) -> dict[str, Column]:
    def shrink_to_prior(stat_col: str, prior: float) -> Column:
        weight = F.col("past_orders") / (F.col("past_orders") + _PRIOR_ORDERS)
        return F.coalesce(weight * F.col(stat_col) + (1 - weight) * prior, F.lit(prior))

    spend_zscore = F.try_divide(
        F.log1p("cart_total") - shrink_to_prior("spend_mean", profiles.spend_mean),
        F.sqrt(shrink_to_prior("spend_variance", profiles.spend_variance)),
    )
    has_min_history = F.col("past_orders") >= _MIN_PROFILE_ORDERS
    categories = F.array_compact("items.category")
    line_total = array_sum(F.array_compact("items.subtotal"))
    return {
        "underpaid": F.col("cart_total") < line_total - HALF_CENT,
        "unusual_spend": spend_zscore > _SPEND_ZSCORE_THRESHOLD,
        "bulk_purchase": array_sum(F.array_compact("items.quantity"))
        >= _BULK_UNITS_THRESHOLD,
        "underpriced_line": F.exists(
            "items",
            lambda line: line.subtotal < line.unit_price * line.quantity - HALF_CENT,
        ),
        "unusual_location": has_min_history
        & ~F.array_contains("usual_locations", F.col("location")),
        "unusual_categories": (
            has_min_history
            & (F.size(categories) > 0)
            & ~F.arrays_overlap("usual_categories", categories)
        ),
        "no_history": F.col("past_orders").isNull(),
    }
