"""Archive old carts, orders and deliveries together to keep the serving store small."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_date
from tillflow.lake.compaction import make_row_count_check
from tillflow.operators.joins import flag_matches
from tillflow.sources.datasets import load_tables
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore

CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)

_EVENT_TIME_COLUMNS = {
    "serving_carts": "timestamp",
    "serving_orders": "order_timestamp",
    "serving_deliveries": "delivery_timestamp",
}


def flag_retained_rows(
    carts: DataFrame, orders: DataFrame, deliveries: DataFrame, cutoff: datetime
) -> list[DataFrame]:
    """Add a ``stays`` flag to each table, true for rows that are recent or in a recent purchase.

    A cart and its orders are retained or archived together, so no converted cart looks abandoned.
    """

    def is_recent(time_column: str) -> Column:
        return (F.col(time_column) >= cutoff).eqNullSafe(True)

    def with_retention_flag(
        df: DataFrame, condition: Column, retained_keys: DataFrame
    ) -> DataFrame:
        flagged_df = flag_matches(df, retained_keys.distinct(), "linked")
        return flagged_df.withColumn("stays", condition | F.col("linked")).drop(
            "linked"
        )

    recent_delivery_order_ids = deliveries.filter(
        is_recent("delivery_timestamp")
    ).select("order_id")
    orders = with_retention_flag(
        orders, is_recent("order_timestamp"), recent_delivery_order_ids
    )
    recent_cart_ids = carts.filter(is_recent("timestamp")).select("cart_id")
    retained_cart_ids = materialize(
        recent_cart_ids.union(orders.filter("stays").select("cart_id"))
    )
    carts = materialize(
        with_retention_flag(carts, is_recent("timestamp"), retained_cart_ids)
    )
    orders = materialize(with_retention_flag(orders, F.col("stays"), retained_cart_ids))
    retained_order_ids = orders.filter("stays").select("order_id")
    deliveries = materialize(
        with_retention_flag(
            deliveries, is_recent("delivery_timestamp"), retained_order_ids
        )
    )
    return [carts, orders, deliveries]


def archive_old_serving_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Split each serving table into retained and archived rows, and count both by date.

    Inputs are read-only. Each output's row count is validated before it is published, and the
    archive is published first, so an interrupted run loses no data and reruns are idempotent.
    """
    store = FolderStore.in_work_dir(spark, work_dir)
    source_dfs = load_tables(spark, data_dir, *_EVENT_TIME_COLUMNS)
    labelled_dfs = []
    for name, source_df, flagged_df in zip(
        _EVENT_TIME_COLUMNS, source_dfs, flag_retained_rows(*source_dfs, cutoff)
    ):
        archived_count = flagged_df.filter("NOT stays").count()
        targets = {
            False: (f"archived_{name}", archived_count),
            True: (name, source_df.count() - archived_count),
        }
        event_date = utc_date(_EVENT_TIME_COLUMNS[name])
        for is_retained, (target_name, expected_count) in targets.items():
            table = store.table(target_name).create(source_df.schema)
            output_df = flagged_df.filter(F.col("stays") == is_retained).drop("stays")
            table.overwrite(output_df, make_row_count_check(expected_count))
            labelled_df = table.read().select(
                F.lit(name), event_date, F.lit(is_retained)
            )
            labelled_dfs.append(labelled_df.toDF("table_name", "event_date", "stays"))
    by_date = reduce(DataFrame.union, labelled_dfs).groupBy("table_name", "event_date")
    return by_date.agg(
        F.count_if("stays").alias("kept_rows"),
        F.count_if(~F.col("stays")).alias("archived_rows"),
    )
