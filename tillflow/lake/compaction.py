"""Compact small streaming output files into large files partitioned by delivery date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.times import utc_date
from tillflow.session import session_settings
from tillflow.sources.datasets import load
from tillflow.storage.tables import FolderStore, Table

TARGET_FILE_BYTES = 512 << 20


class RowCountMismatch(RuntimeError):
    """Raised when the rewritten row count differs from the source. Nothing is published."""


def make_row_count_check(expected_count: int) -> Callable[[DataFrame], None]:
    """Return a validator that raises unless a DataFrame has exactly ``expected_count`` rows."""

    def check_row_count(df: DataFrame) -> None:
        if (actual_count := df.count()) != expected_count:
            raise RowCountMismatch(f"rewrote {actual_count} rows of {expected_count}")

    return check_row_count


def compact_by_date(
    deliveries: DataFrame, target: Table, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Overwrite ``target`` with ``deliveries``, partitioned by UTC delivery date.

    Each partition gets one or more files, targeting ``file_bytes`` each before Parquet encoding.
    The source is read-only and the target is replaced atomically after its row count is
    validated, so an interrupted run is safe to retry.
    """
    dated_df = deliveries.withColumn("delivery_date", utc_date("delivery_timestamp"))
    rebalanced_df = dated_df.hint("rebalance", "delivery_date").sortWithinPartitions(
        "delivery_date", "delivery_timestamp"
    )
    aqe_settings = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
    }
    target.create(dated_df.schema, split_by="delivery_date")
    with session_settings(deliveries.sparkSession, aqe_settings):
        target.overwrite(rebalanced_df, make_row_count_check(deliveries.count()))


def summarize_by_date(deliveries: DataFrame) -> DataFrame:
    """Return summary statistics for each ``delivery_date`` of the compacted deliveries."""
    return deliveries.groupBy("delivery_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        sum_or_zero(F.array_size("items")).alias("item_lines"),
        F.min("delivery_timestamp").alias("first_delivery"),
        F.max("delivery_timestamp").alias("last_delivery"),
    )


def compact_deliveries_lake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the deliveries lake into a date-partitioned table and summarize each partition."""
    target = FolderStore.in_work_dir(spark, work_dir).table("compacted_deliveries")
    compact_by_date(load(spark, data_dir, "lake_deliveries"), target, file_bytes)
    return summarize_by_date(target.read())
