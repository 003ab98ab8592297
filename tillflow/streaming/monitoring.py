"""Per-batch message metrics and streaming query progress monitoring."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import LongType

from tillflow.functions.amounts import sum_or_zero
from tillflow.operators.cleaning import decode, is_valid
from tillflow.operators.timeline import time_bounds, compute_watermark
from tillflow.schemas import TEXT, TIME, pick, record, get_top_level_columns
from tillflow.sources.topics import TOPICS, Topic
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.replay import Replay, arrival_hour
from tillflow.streaming.runtime import Runtime, start_queries

BATCH_METRICS_TABLE = "batch_metrics"
STREAM_PROGRESS_TABLE = "stream_progress"

_COUNT_COLUMNS = (
    "input_rows",
    "invalid_rows",
    "late_rows",
    "repeated_rows",
    "output_rows",
)
_METRICS_SCHEMA = record(
    topic=TEXT,
    batch_hour=TIME,
    watermark=TIME,
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)
_PROGRESS_SCHEMA = record(
    stream=TEXT,
    started_at=TIME,
    watermark=TIME,
    **dict.fromkeys(
        ("batch_id", "millis", "input_rows", "late_rows", "state_rows"), LongType()
    ),
)


def start_batch_metrics(runtime: Runtime) -> list[StreamingQuery]:
    """Append input, invalid, late, duplicate and output row counts for each topic and batch.

    Counts are computed from the data because Spark's own metrics overcount when tasks are rerun.
    Keys that could still receive an on-time duplicate are stored in a table, and the watermark is
    derived from the latest of them, so the cost per batch does not grow with history.
    """
    return start_queries(
        runtime, (partial(_start_topic_metrics, topic=topic) for topic in TOPICS)
    )


def _start_topic_metrics(runtime: Runtime, topic: Topic) -> StreamingQuery:
    time_col = runtime.clock(topic)
    key_cols = get_top_level_columns([*topic.key, time_col])
    event_time = F.col(time_col)
    decoded = decode(runtime.messages(topic), topic, [*key_cols, "cart_total"])
    messages = decoded.select(
        *key_cols, "arrived_at", is_valid(topic).eqNullSafe(True).alias("valid")
    )
    metrics_table = runtime.folder_store.table(BATCH_METRICS_TABLE).create(
        _METRICS_SCHEMA
    )
    recent_keys_table = runtime.folder_store.table(f"recent_{topic.name}").create(
        pick(topic.schema, *key_cols)
    )

    def write_batch_metrics(batch_df: DataFrame, batch_id: BatchId) -> None:
        seen_keys = recent_keys_table.read()
        watermark = compute_watermark(
            time_bounds(seen_keys, time_col)[1], runtime.watermark_delay
        )
        is_late = (event_time <= watermark).eqNullSafe(True)
        unexpired_keys = seen_keys.filter(~is_late).withColumns(
            {"valid": F.lit(True), "seen": F.lit(True)}
        )
        key_stats = (
            batch_df.unionByName(unexpired_keys, allowMissingColumns=True)
            .groupBy(*key_cols, "valid")
            .agg(
                F.count("arrived_at").alias("copies"),
                F.max(arrival_hour()).alias("hour"),
                (F.count("seen") == 0).cast("long").alias("new"),
            )
        )
        is_accepted = F.col("valid") & ~is_late
        count_exprs = {
            "input_rows": F.col("copies"),
            "invalid_rows": F.when(~F.col("valid"), F.col("copies")),
            "late_rows": F.when(F.col("valid") & is_late, F.col("copies")),
            "repeated_rows": F.when(is_accepted, F.col("copies") - F.col("new")),
            "output_rows": F.when(is_accepted, F.col("new")),
        }
        with cached(key_stats):
            batch_metrics = key_stats.agg(
                F.lit(topic.name).alias("topic"),
                F.max("hour").alias("batch_hour"),
                watermark.alias("watermark"),
                *(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()),
            )
            metrics_table.write(batch_metrics, batch_id)
            recent_keys_table.overwrite(
                key_stats.filter(is_accepted).select(*key_cols), batch=batch_id
            )

    return runtime.for_each_batch(
        f"{topic.name}_metrics", messages, write_batch_metrics, "30 seconds"
    )


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all topics in hourly batches and return each batch's message counts by outcome."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    Replay(runtime, BATCH_METRICS_TABLE, dict.fromkeys(TOPICS, ())).run(
        start_batch_metrics
    )
    return runtime.folder_store.table(BATCH_METRICS_TABLE).read()


@contextmanager
def recording_progress(table: Table) -> Iterator[None]:
    """Append the progress events of all queries to ``table`` while the context is active."""
    listener = _ProgressRecorder(table.create(_PROGRESS_SCHEMA))
    table.spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_reports()
        table.spark.streams.removeListener(listener)


class _ProgressRecorder(StreamingQueryListener):
    def __init__(self, table: Table):
        self.table = table
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def await_last_reports(self, timeout_seconds: float = 60) -> None:
        """Wait for each query's termination event, which follows all of its progress events."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, timeout_seconds)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        operators = event.progress.stateOperators
        values = {
            "stream": (progress.name or "").partition("@")[0],
            "started_at": progress.timestamp,
            "watermark": progress.eventTime.get("watermark"),
            "batch_id": progress.batchId,
            "millis": progress.batchDuration,
            "input_rows": progress.numInputRows,
            "late_rows": sum(
                operator.numRowsDroppedByWatermark for operator in operators
            ),
            "state_rows": sum(operator.numRowsTotal for operator in operators),
        }
        columns = (
            F.lit(values[c.name]).cast(c.dataType).alias(c.name)
            for c in _PROGRESS_SCHEMA
        )
        self.table.write(self.table.spark.range(1, numPartitions=1).select(*columns))

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()
