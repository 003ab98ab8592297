"""Readers for stored tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillflow import schemas
from tillflow.functions.times import utc_date
from tillflow.sources.topics import TOPICS, Topic
from tillflow.storage.files import Location, DiskUsage
from tillflow.storage.scratch import broadcast_if_small

SCHEMAS = {
    **{topic.archive: schemas.MESSAGE for topic in TOPICS},
    "serving_carts": schemas.SERVING_CART,
    "serving_orders": schemas.SERVING_ORDER,
    "serving_deliveries": schemas.SERVING_DELIVERY,
    "lake_orders": schemas.ORDER,
    "lake_deliveries": schemas.DELIVERY,
    "revenue_window_log": schemas.LOCATION_WINDOW,
    "live_conversions": schemas.CONVERSION,
    "cart_picks": schemas.CART_PICK,
    "product_catalog": schemas.PRODUCT,
}

# Minimum compressed bytes that justify a separate task, and Spark's minimum file split size.
_MIN_TASK_BYTES = 160 << 10
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_table_usage(spark: SparkSession, data_dir: str, name: str) -> DiskUsage:
    return Location(spark, table_path(data_dir, name)).usage()


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema. Columns missing from older files are null."""
    schema = SCHEMAS[name]
    # Each producer of a topic writes to its own subdirectories.
    reader = spark.read.schema(schema).option(
        "recursiveFileLookup", schema is schemas.MESSAGE
    )
    return reader.parquet(table_path(data_dir, name)).selectExpr(*schema.names)


def load_time_range(
    spark: SparkSession,
    data_dir: str,
    name: str,
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    """Load lake table rows with an order time in ``[since, until)``. Either bound may be None.

    If the table is partitioned by order date, partitions outside the range are pruned.
    """
    schema = SCHEMAS[name]
    partitioned_schema = schemas.record(schema, order_date=DateType())
    df = spark.read.schema(partitioned_schema).parquet(table_path(data_dir, name))
    order_time = F.col("order_timestamp")
    order_date = F.col("order_date")
    if since:
        df = df.filter(
            (order_time >= since)
            & (order_date.isNull() | (order_date >= utc_date(F.lit(since))))
        )
    if until:
        last_date = utc_date(F.lit(until - timedelta.resolution))
        df = df.filter(
            (order_time < until) & (order_date.isNull() | (order_date <= last_date))
        )
    return df.select(*schema.names)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables, in the order given."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read a table as a file stream that includes both existing and new files."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalog, with a broadcast hint if it is small enough."""
    size_bytes = get_table_usage(spark, data_dir, "product_catalog").bytes
    return broadcast_if_small(load(spark, data_dir, "product_catalog"), size_bytes)


def load_messages(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    """Load a topic's archived messages, repartitioned for decoding if needed."""
    return repartition_for_decoding(
        load(spark, data_dir, topic.archive), data_dir, topic
    )


def repartition_for_decoding(
    messages: DataFrame, data_dir: str, topic: Topic
) -> DataFrame:
    """Repartition the messages if scanning their archive would leave most cores idle.

    Decoding costs far more than reading. Large archives already have enough input splits and are
    not shuffled.
    """
    spark = messages.sparkSession
    usage = get_table_usage(spark, data_dir, topic.archive)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, usage.bytes // _MIN_TASK_BYTES
    )
    num_splits = usage.files
    if (
        target_partitions > 2 * num_splits
        and usage.bytes > num_splits * _MIN_SPLIT_BYTES
    ):
        # Files split only at row group boundaries. Counting non-empty splits reads no columns.
        split_ids = load(spark, data_dir, topic.archive).select(F.spark_partition_id())
        num_splits = split_ids.distinct().count()
    if target_partitions <= 2 * num_splits:
        return messages
    return messages.repartition(target_partitions, "partition_id", "msg_offset")


def union_all_topics(build_df: Callable[[Topic], DataFrame]) -> DataFrame:
    """Call ``build_df`` for each topic and union the results, adding a ``topic`` column."""
    topic_dfs = (
        build_df(topic).select(F.lit(topic.name).alias("topic"), "*")
        for topic in TOPICS
    )
    return reduce(DataFrame.unionByName, topic_dfs)
