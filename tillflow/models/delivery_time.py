"""Delivery time model: baseline minutes per delivery speed, multiplied by a location factor.

Both are medians, which minimize absolute error and are robust to invalid delivery times.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.fulfilment import (
    SPEED_MINUTES,
    lookup_by_speed,
    normalize_speed,
)
from tillflow.functions.nulls import all_not_null
from tillflow.models.evaluation import HOLDOUT_START, record_model_metrics
from tillflow.operators.joins import lookup_join
from tillflow.plans.deliveries import delivery_minutes
from tillflow.sources.datasets import load
from tillflow.storage.scratch import broadcast_if_small
from tillflow.storage.tables import FolderStore

MODEL_TABLE = "delivery_time_model"

# Shrinkage prior: with this many deliveries, a location's factor is halfway from 1 to its median.
_PRIOR_DELIVERIES = 2


def fit_delivery_times(deliveries: DataFrame) -> DataFrame:
    """Fit expected ``minutes`` per ``speed`` and ``location``. Null keys mark the fallback rows."""
    speed = F.col("delivery_speed")
    medians = deliveries.groupBy(normalize_speed(speed)).agg(
        F.percentile_approx("actual_minutes", 0.5)
    )
    baselines = {name: (low + high) / 2 for name, (low, high) in SPEED_MINUTES.items()}
    baselines |= {
        name: max(minutes, 0.0) for name, minutes in medians.take(len(SPEED_MINUTES))
    }

    ratio = F.try_divide("actual_minutes", lookup_by_speed(speed, baselines))
    weight = F.count(ratio) / (F.count(ratio) + _PRIOR_DELIVERIES)
    factors = (
        deliveries.filter(all_not_null("location"))
        .groupBy("location")
        .agg((1 + weight * (F.percentile_approx(ratio, 0.5) - 1)).alias("factor"))
    )
    default_factor = deliveries.sparkSession.range(1, numPartitions=1).select(
        F.lit(1.0).alias("factor")
    )
    minutes = lookup_by_speed(F.col("speed"), baselines) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        factors.unionByName(default_factor, allowMissingColumns=True)
        .withColumn("speed", F.explode(F.lit(list(baselines))))
        .select("speed", "location", F.greatest(minutes, F.lit(0.0)).alias("minutes"))
    )


def predict_delivery_times(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to ``orders``, with fallbacks for null or unseen feature values."""
    speed = F.col("delivery_speed")
    baselines = model.filter(F.col("location").isNull()).select("speed", "minutes")
    fallback = lookup_by_speed(speed, dict(baselines.take(len(SPEED_MINUTES))))
    joined = lookup_join(
        orders.withColumn("speed", normalize_speed(speed)), model, ["speed", "location"]
    )
    return joined.select(
        *orders.columns, F.coalesce("minutes", fallback).alias("predicted_minutes")
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train on orders placed before ``cut`` and predict delivery times for the holdout set."""
    store = FolderStore.in_work_dir(spark, work_dir)
    deliveries = (
        load(spark, data_dir, "lake_deliveries")
        .filter(all_not_null("order_id", "order_timestamp", "delivery_timestamp"))
        .withColumn("actual_minutes", delivery_minutes())
    )
    is_train = F.col("order_timestamp") < cut
    saved_model = store.publish(
        MODEL_TABLE, fit_delivery_times(deliveries.filter(is_train))
    )
    model = broadcast_if_small(saved_model, store.table(MODEL_TABLE).size_bytes())
    predictions = predict_delivery_times(deliveries.filter(~is_train), model)
    metrics = predictions.selectExpr(
        "avg(abs(predicted_minutes - actual_minutes)) AS mean_absolute_error",
        "count(*) AS held_out_rows",
    )
    record_model_metrics(store, "delivery_time", metrics)
    return predictions.select(
        "order_id", "delivery_timestamp", "actual_minutes", "predicted_minutes"
    )
