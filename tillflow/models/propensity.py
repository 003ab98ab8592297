"""Conversion propensity: the probability that a cart becomes an order.

A logistic regression scores the cart's features. A per-shopper offset then adjusts the log odds
for how much more or less often that shopper converts than the regression predicts.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow.functions.amounts import array_sum
from tillflow.functions.nulls import all_not_null
from tillflow.functions.payloads import with_parsed_json
from tillflow.models.evaluation import HOLDOUT_START, record_model_metrics
from tillflow.operators.joins import salted_lookup_join
from tillflow.operators.orders import get_ordered_cart_ids
from tillflow.schemas import ITEM, pick
from tillflow.sources.datasets import load_tables
from tillflow.storage.files import generate_timestamped_name, resolve_work_dir
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore

# Prior variance of the log-odds offsets. Shrinks them toward zero for shoppers with little history.
_OFFSET_VARIANCE = 0.25
_SCORE_BINS = 10_000
# Cart values are bucketed on a log scale, in steps of about 1%.
_VALUE_STEPS = 100
_LINE_ITEMS_TYPE = ArrayType(pick(ITEM, "subtotal"))


class PropensityModel(NamedTuple):
    carts: LogisticRegressionModel
    shopper_offsets: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "PropensityModel":
        """Fit on examples pre-aggregated by label and features, which keeps iterations cheap."""
        grouped = examples.groupBy("converted", "features").agg(
            F.count("*").alias("carts")
        )
        # One empty cart per class acts as a prior, so empty or single-class input can still be fit.
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            (F.col("id") == 1).alias("converted"),
            _build_features(F.lit(None).cast(_LINE_ITEMS_TYPE)).alias("features"),
            F.lit(1).alias("carts"),
        )
        regression = LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="carts").fit(
            grouped.unionByName(prior).select(
                F.col("converted").cast("double").alias("label"),
                array_to_vector("features").alias("features"),
                "carts",
            )
        )
        probability = _sigmoid(_compute_log_odds(regression))
        residual_sum = F.sum(F.col("converted").cast("double") - probability)
        offset = residual_sum / (
            F.sum(probability * (1 - probability)) + 1 / _OFFSET_VARIANCE
        )
        offsets = (
            examples.filter(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(offset.alias("offset"), F.count("*").alias("past_carts"))
        )
        return cls(regression, offsets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        reader = spark.read.schema("user_id string, offset double, past_carts long")
        offsets = reader.parquet(f"{path}/shoppers")
        return cls(LogisticRegressionModel.load(f"{path}/carts"), offsets)

    def save(self, path: str) -> None:
        self.carts.save(f"{path}/carts")
        self.shopper_offsets.write.parquet(f"{path}/shoppers")

    def score(self, carts: DataFrame) -> DataFrame:
        """Add the conversion ``probability`` to ``carts``. Requires ``user_id`` and ``features``."""
        log_odds = _compute_log_odds(self.carts) + F.coalesce("offset", F.lit(0.0))
        joined = salted_lookup_join(
            carts, self.shopper_offsets, "user_id", "past_carts"
        )
        return joined.select(*carts.columns, _sigmoid(log_odds).alias("probability"))


def build_cart_examples(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the earliest record per cart id, with its ``features`` and ``converted`` label."""
    raw_carts = carts.filter(all_not_null("cart_id", "timestamp")).withColumnRenamed(
        "items", "items_text"
    )
    record = F.struct(
        "timestamp", "user_id", _build_features(F.col("items")).alias("features")
    )
    return (
        with_parsed_json(raw_carts, "items", F.col("items_text"), _LINE_ITEMS_TYPE)
        .groupBy("cart_id")
        .agg(F.min(record).alias("first"))
        .join(
            get_ordered_cart_ids(orders).withColumn("ordered", F.lit(True)),
            "cart_id",
            "left",
        )
        .select("cart_id", "first.*", all_not_null("ordered").alias("converted"))
    )


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and conversion rate.

    The AUC is computed over a fixed number of score bins to avoid sorting the carts.
    """
    bins = scored.groupBy(F.floor(F.col("probability") * _SCORE_BINS).alias("bin")).agg(
        F.count_if("converted").cast("double").alias("hits"),
        F.count_if(~F.col("converted")).cast("double").alias("misses"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - F.col("misses") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
        "try_divide(sum(expected), sum(hits + misses)) AS mean_probability",
        "try_divide(sum(hits), sum(hits + misses)) AS converted_share",
    )


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train the propensity model on carts before ``cut`` and score the carts at or after it."""
    work_dir = resolve_work_dir(spark, work_dir)
    store = FolderStore.in_work_dir(spark, work_dir)
    model_path = (
        f"{work_dir}/models/conversion_propensity/{generate_timestamped_name()}"
    )
    tables = load_tables(spark, data_dir, "serving_carts", "serving_orders")
    examples = materialize(build_cart_examples(*tables))
    is_train = F.col("timestamp") < cut
    PropensityModel.fit(examples.filter(is_train)).save(model_path)
    scored = PropensityModel.load(spark, model_path).score(examples.filter(~is_train))
    scored = materialize(scored.select("cart_id", "converted", "probability"))
    record_model_metrics(
        store, "conversion_propensity", compute_ranking_metrics(scored)
    )
    return scored


def _build_features(items: Column) -> Column:
    cart_value = array_sum(F.array_compact(items["subtotal"]))
    is_priced = F.coalesce((cart_value > 0) & (cart_value < float("inf")), F.lit(False))
    return F.array(
        is_priced.cast("double"),
        F.when(
            is_priced, F.rint(F.log1p(cart_value) * _VALUE_STEPS) / _VALUE_STEPS
        ).otherwise(0.0),
        F.log1p(F.coalesce(F.array_size(items), F.lit(0))),
    )


def _compute_log_odds(regression: LogisticRegressionModel) -> Column:
    terms = (
        F.col("features")[i] * float(w) for i, w in enumerate(regression.coefficients)
    )
    return sum(terms, F.lit(regression.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
