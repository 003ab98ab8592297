"""Customer segmentation by k-means on recency, frequency and monetary (RFM) features."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import DAY, elapsed
from tillflow.operators.orders import first_orders
from tillflow.operators.timeline import time_bounds
from tillflow.sources.datasets import load
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")

_SEED = 1
# A feature with a smaller standard deviation is constant up to floating-point error.
_MIN_STDDEV = 1e-9


class Segmentation(NamedTuple):
    """Mean and standard deviation of each log1p feature, and the standardized centroids."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, shoppers: DataFrame, num_segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        """Fit a k-means model. Segments are numbered in ascending order of spend."""
        log_features = [F.log1p(name) for name in RFM_COLUMNS]
        count, means, stddevs = shoppers.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        if not count:
            zeros = [0.0] * len(RFM_COLUMNS)
            return cls(zeros, zeros, [zeros])
        scaler = cls(means, stddevs, [])
        features = shoppers.select(
            array_to_vector(F.array(*scaler._point())).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=0.01).fit(
            features
        )
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
        return scaler._replace(
            centres=sorted(centroids, key=lambda centroid: centroid[::-1])
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "Segmentation":
        return cls(**model_df.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame."""
        columns = (F.lit(values).alias(name) for name, values in self._asdict().items())
        return spark.range(1, numPartitions=1).select(*columns)

    def assign(self, shoppers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each shopper's nearest centroid."""

        def squared_distance(centroid: Column) -> Column:
            squared_diffs = F.zip_with("_point", centroid, lambda x, y: (x - y) ** 2)
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        distances = F.transform(F.lit(self.centres), squared_distance)
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        scaled = shoppers.withColumn("_point", F.array(*self._point()))
        return scaled.select(
            *shoppers.columns, nearest_index.cast("int").alias("segment")
        )

    def _point(self) -> list[Column]:
        return [
            (F.log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, mean, stddev in zip(RFM_COLUMNS, self.means, self.deviations)
        ]


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each shopper's recency (days before the latest order overall), orders and spend."""
    dated_orders = orders.filter(all_not_null("order_timestamp"))
    shoppers = materialize(
        first_orders(dated_orders, "user_id", "order_timestamp", "cart_total")
        .filter(all_not_null("user_id") & (F.col("cart_total") >= 0))
        .groupBy("user_id")
        .agg(
            F.max("order_timestamp").alias("last_order"),
            F.count("*").alias("total_orders"),
            F.sum("cart_total").alias("total_spent"),
        )
    )
    _, latest_order_time = time_bounds(shoppers, "last_order")
    recency = elapsed("last_order", latest_order_time, DAY)
    return shoppers.withColumn("recency_days", recency).select("user_id", *RFM_COLUMNS)


def customer_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each shopper to one of five segments and publish the fitted model as a table."""
    shoppers = compute_rfm_features(load(spark, data_dir, "lake_orders"))
    model = Segmentation.fit(shoppers)
    FolderStore.in_work_dir(spark, work_dir).publish(
        "segmentation", model.to_table(spark)
    )
    return model.assign(shoppers)
