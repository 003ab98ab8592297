"""Runtime context for streaming jobs: message bus, table stores, checkpoints and triggers."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from enum import Enum
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.cleaning import WATERMARK_DELAY, clean_records
from tillflow.operators.joins import null_safe_anti_join
from tillflow.operators.windows import after_epoch
from tillflow.session import ConfigValue, session_settings
from tillflow.sources.bus import (
    EARLIEST,
    MessageBus,
    FileBus,
    MessageSource,
    StartPosition,
)
from tillflow.sources.topics import Topic
from tillflow.storage.files import Location, require_atomic_renames, resolve_work_dir
from tillflow.storage.jdbc import JdbcStore, JdbcTable
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId, FolderStore, Table
from tillflow.streaming.sizing import StateStoreConfig

BatchTransform = Callable[[DataFrame, BatchId], DataFrame]


class TriggerConfig(Enum):
    LIVE = "live"
    """Run until stopped, with one micro-batch per trigger interval."""
    BACKLOG = "backlog"
    """Process all currently available messages, then stop."""
    EAGER = "eager"
    """Run until stopped, starting a micro-batch as soon as input is available."""


@dataclass(frozen=True)
class Runtime:
    spark: SparkSession
    bus: MessageSource
    outbox: MessageBus
    """Message bus that the order and delivery services publish to."""
    serving: FolderStore | JdbcStore
    work_dir: str
    """Shared directory for checkpoints and for tables that are too large for a database."""
    lake_dir: str
    """Output directory for ``lake_orders`` and ``lake_deliveries``."""
    data_dir: str
    """Input directory for the stored tables that queries read: the catalog and the lake."""
    pace: TriggerConfig = TriggerConfig.LIVE
    sizing: StateStoreConfig = StateStoreConfig()
    watermark_delay: timedelta = WATERMARK_DELAY
    clocks: Mapping[str, str] = field(default_factory=dict)
    """Watermark field overrides by topic name. The default is the topic's event-time field."""
    lake_by_date: bool = False
    """Whether the lake is partitioned by UTC order date, which enables partition pruning."""
    intervals: Mapping[str, str] = field(default_factory=dict)
    """Trigger interval overrides by checkpoint name."""
    start_positions: Mapping[str, str] = field(default_factory=dict)
    """Initial start positions by consumer name. The default is the earliest message."""

    def __post_init__(self) -> None:
        require_atomic_renames(self.spark, self.work_dir)

    @classmethod
    def over_archive(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> "Runtime":
        """Create a runtime that processes each archived topic in ``data_dir`` as one backlog.

        Outputs are written to ``work_dir``. Reusing it resumes a job from its checkpoints.
        """
        work_dir = resolve_work_dir(spark, work_dir)
        outputs = _default_outputs(spark, work_dir)
        return cls(
            spark,
            FileBus(data_dir),
            data_dir=data_dir,
            pace=TriggerConfig.BACKLOG,
            **outputs,
        )

    def within(self, name: str) -> "Runtime":
        """Return a copy with its own work subdirectory, to run queries on different input."""
        return replace(self, **_default_outputs(self.spark, f"{self.work_dir}/{name}"))

    @property
    def folder_store(self) -> FolderStore:
        return FolderStore.in_work_dir(self.spark, self.work_dir)

    def messages(self, topic: Topic) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return self.bus.subscribe(self.spark, topic)

    def as_consumer(self, name: str) -> "Runtime":
        """Return a copy that reads topics from the persisted start position of consumer ``name``."""
        consumer_dir = Location(self.spark, f"{self.work_dir}/consumers/{name}")
        if not consumer_dir.exists():
            with consumer_dir.drafting() as staging_dir:
                (staging_dir / "start").create_text(
                    self.start_positions.get(name, EARLIEST)
                )
        return replace(
            self,
            bus=_BusConsumer(
                self.bus, (consumer_dir / "start").read_text(), consumer_dir
            ),
        )

    def records(
        self,
        topic: Topic,
        columns: Sequence[str] | None = None,
        to_watermark_time: Callable[[str], Column] = after_epoch,
    ) -> DataFrame:
        """Return a watermarked stream of the topic's valid, on-time, deduplicated records."""
        delay = self.watermark_delay
        watermark_field = self.clock(topic)
        return clean_records(
            self.messages(topic),
            topic,
            columns,
            delay,
            watermark_field,
            to_watermark_time,
        )

    def clock(self, topic: Topic) -> str:
        """Return the name of the field that the topic's watermark is based on."""
        return self.clocks.get(topic.name, topic.time_field)

    def state(self, name: str, operator_name: str, **options: str) -> DataFrame | None:
        """Read an operator's state in a stopped query as ``key`` and ``value`` rows.

        Returns None if the query has never committed a batch.
        """
        checkpoint = self._checkpoint(name)
        if not (checkpoint / "commits").names():
            return None
        metadata_df = self.spark.read.format("state-metadata").load(checkpoint.uri)
        operator_id = metadata_df.filter(
            F.col("operatorName") == operator_name
        ).first()["operatorId"]
        reader = self.spark.read.format("statestore").options(
            operatorId=operator_id, **options
        )
        return reader.load(checkpoint.uri)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a serving table."""
        return self.serving.table(name).read()

    def serve(
        self,
        name: str,
        rows: DataFrame,
        every: str,
        key: Sequence[str] = (),
        waits_for_watermark: bool = False,
    ) -> StreamingQuery:
        """Stream ``rows`` into a serving table, creating it if it does not exist.

        Rows are upserted on ``key`` if one is given, and appended otherwise.
        """
        table = self.serving.table(name).create(rows.schema, key)
        output_mode = "update" if key else "append"
        return self.write(
            name,
            rows,
            table,
            every,
            output_mode,
            waits_for_watermark=waits_for_watermark,
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        table: Table | JdbcTable,
        every: str,
        output_mode: str = "append",
        prepare: BatchTransform | None = None,
        waits_for_watermark: bool = False,
    ) -> StreamingQuery:
        """Stream ``rows`` into ``table`` exactly once, applying ``prepare`` to each micro-batch."""
        write_batch = partial(write_once, table, prepare=prepare)
        return self.for_each_batch(
            name, rows, write_batch, every, output_mode, waits_for_watermark
        )

    def append_unseen(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_column: str,
        every: str,
    ) -> StreamingQuery:
        """Append one row per ``key`` not yet in the table, without streaming state or a watermark.

        The table is partitioned on a key column, so each batch reads only the affected partitions.
        """
        table = self.folder_store.table(name).create(
            rows.schema, split_by=partition_column
        )

        def append_new_keys(batch_df: DataFrame, batch: BatchId) -> None:
            with cached(batch_df.dropDuplicates(list(key))) as deduplicated_df:
                table.write(
                    null_safe_anti_join(
                        deduplicated_df, table.read_around(deduplicated_df), key
                    ),
                    batch,
                )

        return self.for_each_batch(name, rows, append_new_keys, every)

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[DataFrame, BatchId], None],
        every: str,
        output_mode: str = "append",
        waits_for_watermark: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch of ``rows``. The last one is retried after a crash."""

        @cache
        def get_writer_id() -> str:
            # Batch numbers reset with a new checkpoint, so its query ID identifies the writer.
            return json.loads((self._checkpoint(name) / "metadata").read_text())["id"]

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            handler(batch_df, BatchId(get_writer_id(), batch_number))

        writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        return self.start(name, writer, every, waits_for_watermark)

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        every: str,
        waits_for_watermark: bool = False,
    ) -> StreamingQuery:
        """Start a streaming query with its own checkpoint location.

        Set ``waits_for_watermark`` for queries that emit rows only after the watermark passes them.
        """
        checkpoint = self._checkpoint(name)
        trigger = {
            TriggerConfig.LIVE: {"processingTime": self.intervals.get(name, every)},
            TriggerConfig.BACKLOG: {"availableNow": True},
            TriggerConfig.EAGER: {"processingTime": "0 seconds"},
        }[self.pace]
        writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint.uri)
        # A query copies the session config on start, so it is safe to restore it immediately.
        with session_settings(self.spark, self._settings(waits_for_watermark)):
            return writer.queryName(
                f"{name}@{zlib.crc32(self.work_dir.encode()):08x}"
            ).start()

    def _settings(self, waits_for_watermark: bool) -> dict[str, ConfigValue]:
        return {
            **self.sizing.settings(),
            # By default, late rows are filtered using the watermark from two batches ago, unless
            # a no-data batch ran in between. Only chained stateful operators that wait for the
            # watermark need this. With it disabled, lateness depends only on the data and not on
            # whether the query was idle.
            "spark.sql.streaming.statefulOperator.allowMultiple": waits_for_watermark,
            "spark.sql.streaming.noDataMicroBatches.enabled": waits_for_watermark,
            # Pre-aggregate a high-volume shopper's carts into sessions before the shuffle.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
            # Share generated code across queries instead of compiling it once per query.
            "spark.sql.artifact.isolation.enabled": False,
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        }

    def _checkpoint(self, name: str) -> Location:
        return Location(self.spark, f"{self.work_dir}/checkpoints/{name}")


@dataclass(frozen=True)
class _BusConsumer:
    """A message source that subscribes from one consumer's start position by default."""

    bus: MessageSource
    position: str
    notes: Location

    def subscribe(
        self, spark: SparkSession, topic: Topic, start: StartPosition | None = None
    ) -> DataFrame:
        return self.bus.subscribe(
            spark, topic, start or StartPosition(self.position, self.notes / topic.name)
        )


def _default_outputs(spark: SparkSession, work_dir: str) -> dict:
    return {
        "work_dir": work_dir,
        "outbox": FileBus(f"{work_dir}/published"),
        "serving": FolderStore.in_work_dir(spark, work_dir),
        "lake_dir": f"{work_dir}/lake",
    }


QueryStarter = Callable[[Runtime], StreamingQuery | list[StreamingQuery]]


def write_once(
    table: Table | JdbcTable,
    rows: DataFrame,
    batch: BatchId,
    prepare: BatchTransform | None = None,
) -> None:
    """Apply ``prepare`` and write a micro-batch, unless it was already written before a crash."""
    if table.holds(batch):
        # The replayed batch must still be executed so that the state store is updated.
        rows.write.format("noop").mode("append").save()
    else:
        table.write(prepare(rows, batch) if prepare else rows, batch)


def start_queries(
    runtime: Runtime, starters: Iterable[QueryStarter]
) -> list[StreamingQuery]:
    """Start multiple queries. If one fails to start, stop those already running."""
    queries: list[StreamingQuery] = []
    try:
        for start in starters:
            started = start(runtime)
            queries += started if isinstance(started, list) else [started]
    except BaseException:
        stop_queries(queries)
        raise
    return queries


def stop_queries(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.2)
            ]
    finally:
        stop_queries(active_queries)
