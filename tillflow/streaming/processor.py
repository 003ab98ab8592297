"""Stream processor that loads three topics into five serving tables, two views and two lake tables.

Run it live with ``python -m tillflow stream processor --settings FILE``. The settings file
configures the message bus, the batch size limit, the serving store and the data lake.
"""

from dataclasses import replace
from datetime import timedelta
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.amounts import sum_or_zero
from tillflow.functions.times import HOUR, period_start_from_index
from tillflow.plans.carts import ABANDONED_CARTS_VIEW, ABANDONED_CARTS_SQL
from tillflow.plans.deliveries import HOURLY_PERFORMANCE_SQL, PERFORMANCE_VIEW
from tillflow.sources.bus import FileBus
from tillflow.sources.datasets import load, table_path
from tillflow.sources.topics import TOPICS
from tillflow.storage.jdbc import JdbcStore
from tillflow.storage.tables import BatchId
from tillflow.streaming import ingest, revenue
from tillflow.streaming.replay import Replay, slice_by_count
from tillflow.streaming.runtime import (
    Runtime,
    await_queries,
    start_queries,
    stop_queries,
)

PROCESSOR_NAME = "processor"
VIEW_HISTORY_TABLE = "view_history"

STREAMS = (
    ingest.start_raw_carts,
    ingest.start_live_orders,
    ingest.start_raw_deliveries,
    revenue.start_location_revenue,
    revenue.start_category_revenue,
    ingest.start_orders_lake,
    ingest.start_deliveries_lake,
)
TABLES = (
    ingest.RAW_CARTS_TABLE,
    ingest.LIVE_ORDERS_TABLE,
    ingest.RAW_DELIVERIES_TABLE,
    revenue.LOCATION_WINDOWS_TABLE,
    revenue.CATEGORY_WINDOWS_TABLE,
)
VIEWS = {
    ABANDONED_CARTS_VIEW: ABANDONED_CARTS_SQL,
    PERFORMANCE_VIEW: HOURLY_PERFORMANCE_SQL,
}

_EXPORT_TABLE_NAMES = {
    ingest.RAW_CARTS_TABLE: "serving_carts",
    ingest.LIVE_ORDERS_TABLE: "serving_orders",
    ingest.RAW_DELIVERIES_TABLE: "serving_deliveries",
}


def start_processor(runtime: Runtime) -> list[StreamingQuery]:
    """Set up the serving store and start the seven core queries, each with its own checkpoint."""
    register_views(runtime)
    queries = start_queries(runtime.as_consumer(PROCESSOR_NAME), STREAMS)
    store = runtime.serving
    if isinstance(store, JdbcStore) and store.url.startswith("jdbc:postgresql:"):
        try:
            store.execute(*postgres_setup())
        except BaseException:
            stop_queries(queries)
            raise
    return queries


def start_serving_views(runtime: Runtime) -> list[StreamingQuery]:
    """Start only the three queries that the two views depend on."""
    register_views(runtime)
    return start_queries(runtime, STREAMS[: len(ingest.SERVING_TABLES)])


def register_views(runtime: Runtime) -> None:
    """Create the three base tables if missing, and register them and the two views in the session.

    The views are stored as SQL text and resolved on each read. They reflect every committed batch,
    including those written by other processes, and add no overhead to the streaming queries.
    """
    for name, schema in ingest.SERVING_TABLES.values():
        runtime.serving.table(name).create(schema).define_view(name)
    table_names = {
        topic.name: name for topic, (name, _) in ingest.SERVING_TABLES.items()
    }
    for name, statement in VIEWS.items():
        runtime.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS {statement.format(**table_names)}"
        )


def postgres_setup() -> list[str]:
    """Return idempotent DDL that creates the two views and the indexes for PostgreSQL clients."""
    script = resources.files(__package__).joinpath("postgres_setup.sql").read_text()
    return [statement for statement in script.split(";") if statement.strip()]


def export_serving_tables(runtime: Runtime, data_dir: str) -> None:
    """Export the cart, order and delivery serving tables to a new data directory for reporting."""
    for table_name, export_name in _EXPORT_TABLE_NAMES.items():
        runtime.read(table_name).write.parquet(table_path(data_dir, export_name))


def count_output_rows(runtime: Runtime) -> DataFrame:
    """Return the row count of each of the processor's serving tables, views and lake tables."""
    outputs = {
        **{name: runtime.read(name) for name in TABLES},
        **{name: runtime.spark.table(name) for name in VIEWS},
        "orders_lake": load(runtime.spark, runtime.lake_dir, "lake_orders"),
        "deliveries_lake": load(runtime.spark, runtime.lake_dir, "lake_deliveries"),
    }
    row_counts = (
        df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def run_stream_processor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Run all seven core queries over the archived topics and return each output's row count.

    By default, each topic is processed as one batch. ``max_files_per_batch`` adds no overhead,
    while ``max_messages_per_batch`` first copies the archive in slices and runs in the ``sliced``
    subdirectory. With multiple batches, the watermark advances and drops late records as it would
    in a live run, unless ``watermark_delay`` covers the backlog.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    runtime = replace(
        runtime, watermark_delay=watermark_delay or runtime.watermark_delay
    )
    if max_files_per_batch:
        runtime = replace(runtime, bus=FileBus(data_dir, max_files_per_batch))
    if max_messages_per_batch is None:
        await_queries(*start_processor(runtime))
    else:
        runtime = replace(runtime.within("sliced"), bus=FileBus(data_dir))
        fields_by_topic = {topic: topic.schema.names for topic in TOPICS}
        slicer = slice_by_count(dict.fromkeys(TOPICS, max_messages_per_batch))
        Replay(runtime, PROCESSOR_NAME, fields_by_topic, slicer).run(start_processor)
    return count_output_rows(runtime)


def keep_serving_views_current(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all topics hourly, recording metrics for both views at setup and after each batch."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir).within("hourly_views")

    def record_view_metrics(batch_no: int, hour_index: int | None) -> None:
        abandoned_carts = spark.table(ABANDONED_CARTS_VIEW).select(
            F.lit(True).alias("abandoned")
        )
        view_metrics = abandoned_carts.unionByName(
            spark.table(PERFORMANCE_VIEW), allowMissingColumns=True
        ).agg(
            F.lit(batch_no).cast("long").alias("batch_no"),
            period_start_from_index(F.lit(hour_index), HOUR).alias("batch_hour"),
            F.count("abandoned").alias("abandoned_rows"),
            sum_or_zero("completed_deliveries").alias("completed_deliveries"),
            F.count("completed_deliveries").alias("delivery_windows"),
        )
        history_table = runtime.folder_store.table(VIEW_HISTORY_TABLE).create(
            view_metrics.schema
        )
        history_table.write(view_metrics, BatchId("views", batch_no))

    fields_by_topic = {
        topic: schema.names for topic, (_, schema) in ingest.SERVING_TABLES.items()
    }
    Replay(runtime, VIEW_HISTORY_TABLE, fields_by_topic).run(
        start_serving_views, record_view_metrics
    )
    return runtime.folder_store.table(VIEW_HISTORY_TABLE).read()
