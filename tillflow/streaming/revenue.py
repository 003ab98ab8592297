"""Per-minute revenue from the order stream: upserted totals, a changelog, or finalized windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.revenue import (
    CATEGORY_FIELDS,
    CATEGORY_KEY,
    LOCATION_FIELDS,
    LOCATION_KEY,
    aggregate_revenue_by_category,
    aggregate_revenue_by_location,
)
from tillflow.operators.windows import WATERMARK_COLUMN
from tillflow.schemas import LOCATION_WINDOW
from tillflow.sources.datasets import load_stream
from tillflow.sources.topics import ORDERS
from tillflow.storage.tables import BatchId
from tillflow.streaming.replay import Replay, arrival_hour
from tillflow.streaming.runtime import Runtime, await_queries

LOCATION_WINDOWS_TABLE = "revenue_minute_windows"
CATEGORY_WINDOWS_TABLE = "revenue_category_windows"
LOCATION_CHANGELOG_TABLE = "revenue_changelog"
FINAL_LOCATION_WINDOWS_TABLE = "revenue_final_windows"
DATED_CATEGORY_WINDOWS_TABLE = "revenue_category_dated_windows"
LAKE_FED_WINDOWS_TABLE = "revenue_lake_fed_windows"

_TRIGGER_INTERVAL = "30 seconds"


def start_location_revenue(runtime: Runtime) -> StreamingQuery:
    """Upsert revenue totals per minute and location into ``revenue_minute_windows``."""
    totals = aggregate_revenue_by_location(
        runtime.records(ORDERS, [*LOCATION_FIELDS, WATERMARK_COLUMN])
    )
    return runtime.serve(
        LOCATION_WINDOWS_TABLE, totals, _TRIGGER_INTERVAL, key=LOCATION_KEY
    )


def start_category_revenue(runtime: Runtime) -> StreamingQuery:
    """Upsert revenue totals per minute and item category into ``revenue_category_windows``."""
    totals = aggregate_revenue_by_category(
        runtime.records(ORDERS, [*CATEGORY_FIELDS, WATERMARK_COLUMN])
    )
    return runtime.serve(
        CATEGORY_WINDOWS_TABLE, totals, _TRIGGER_INTERVAL, key=CATEGORY_KEY
    )


def start_dated_category_revenue(runtime: Runtime) -> StreamingQuery:
    """Upsert per-minute category totals, each with the arrival hour of its latest update."""
    orders = runtime.records(ORDERS, [*CATEGORY_FIELDS, WATERMARK_COLUMN, "arrived_at"])
    totals = aggregate_revenue_by_category(
        orders, F.max(arrival_hour()).alias("last_batch_hour")
    )
    return runtime.serve(
        DATED_CATEGORY_WINDOWS_TABLE, totals, _TRIGGER_INTERVAL, key=CATEGORY_KEY
    )


def start_revenue_changelog(runtime: Runtime) -> StreamingQuery:
    """Append a location window's running totals whenever a micro-batch updates them.

    Each version includes ``batch_id`` and ``batch_hour``, the arrival hour of its latest order.
    """
    orders = runtime.records(ORDERS, [*LOCATION_FIELDS, WATERMARK_COLUMN, "arrived_at"])
    totals = aggregate_revenue_by_location(
        orders, F.max(arrival_hour()).alias("batch_hour")
    )

    def with_batch_id(batch_df: DataFrame, batch: BatchId) -> DataFrame:
        return batch_df.withColumn("batch_id", F.lit(batch.number).cast("long"))

    changelog_table = runtime.serving.table(LOCATION_CHANGELOG_TABLE).create(
        with_batch_id(totals, BatchId("", 0)).schema
    )
    return runtime.write(
        LOCATION_CHANGELOG_TABLE,
        totals,
        changelog_table,
        _TRIGGER_INTERVAL,
        "update",
        prepare=with_batch_id,
    )


def get_latest_versions(changelog: DataFrame) -> DataFrame:
    """Return the latest totals and the version count for each window in the changelog."""
    windows = changelog.groupBy(*LOCATION_KEY).agg(
        F.max_by(F.struct("total_revenue", "total_orders"), "batch_id").alias("latest"),
        F.count("*").alias("versions"),
    )
    return windows.select(*LOCATION_KEY, "latest.*", "versions")


def start_lake_revenue(runtime: Runtime) -> StreamingQuery:
    """Incrementally update the location windows from new lake files instead of the topic.

    Lake orders are already clean and columnar, so this needs no decoding or deduplication state
    and reads only four columns. Each batch is added to the stored totals, so backfilled orders
    are counted regardless of age.
    """

    def sum_window_totals(windows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("total_revenue", "total_orders")
        )
        return windows.groupBy(*LOCATION_KEY).agg(*sum_exprs)

    orders = load_stream(runtime.spark, runtime.data_dir, "lake_orders").select(
        *LOCATION_FIELDS
    )
    table = runtime.folder_store.table(
        LAKE_FED_WINDOWS_TABLE, combine=sum_window_totals
    )
    table.create(LOCATION_WINDOW, LOCATION_KEY)
    return runtime.write(
        LAKE_FED_WINDOWS_TABLE,
        orders,
        table,
        _TRIGGER_INTERVAL,
        prepare=lambda batch_df, _: aggregate_revenue_by_location(batch_df),
    )


def start_final_revenue(runtime: Runtime) -> StreamingQuery:
    """Append each location window once, after the watermark has finalized it."""
    totals = aggregate_revenue_by_location(
        runtime.records(ORDERS, [*LOCATION_FIELDS, WATERMARK_COLUMN])
    )
    return runtime.serve(
        FINAL_LOCATION_WINDOWS_TABLE,
        totals,
        _TRIGGER_INTERVAL,
        waits_for_watermark=True,
    )


def stream_revenue_by_location(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders and return revenue and order count per minute and location."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_location_revenue(runtime))
    return runtime.read(LOCATION_WINDOWS_TABLE)


def stream_revenue_by_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived orders and return revenue and units per minute and item category."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_category_revenue(runtime))
    return runtime.read(CATEGORY_WINDOWS_TABLE)


def category_windows_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the category windows after an hourly replay that upserts each batch's changes."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    replay = Replay(runtime, DATED_CATEGORY_WINDOWS_TABLE, {ORDERS: CATEGORY_FIELDS})
    replay.run(start_dated_category_revenue)
    return runtime.read(DATED_CATEGORY_WINDOWS_TABLE)


def revenue_window_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every version of each location window emitted during an hourly replay."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    Replay(runtime, LOCATION_CHANGELOG_TABLE, {ORDERS: LOCATION_FIELDS}).run(
        start_revenue_changelog
    )
    changelog = runtime.read(LOCATION_CHANGELOG_TABLE)
    return changelog.select(
        "batch_hour", *LOCATION_KEY, "total_revenue", "total_orders"
    )


def revenue_windows_finalized(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the location windows finalized during an hourly replay; the latest stay open."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    Replay(runtime, FINAL_LOCATION_WINDOWS_TABLE, {ORDERS: LOCATION_FIELDS}).run(
        start_final_revenue
    )
    return runtime.read(FINAL_LOCATION_WINDOWS_TABLE)


def revenue_changelog_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest totals per window from the changelog of an hourly replay."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    Replay(runtime, LOCATION_CHANGELOG_TABLE, {ORDERS: LOCATION_FIELDS}).run(
        start_revenue_changelog
    )
    return get_latest_versions(runtime.read(LOCATION_CHANGELOG_TABLE))


def stream_revenue_from_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process lake files added since the last run and return revenue per minute and location."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_lake_revenue(runtime))
    return runtime.read(LAKE_FED_WINDOWS_TABLE)
