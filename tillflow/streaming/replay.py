"""Replay archived topics in controlled micro-batches, split by arrival hour or message count."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import HOUR, MINUTE, period_index, utc_hour
from tillflow.operators.cleaning import decode
from tillflow.operators.running_totals import with_exclusive_running_totals
from tillflow.sources.bus import MESSAGE_FILE_OPTIONS, StartPosition
from tillflow.sources.topics import Topic
from tillflow.storage.files import Location
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import BatchId
from tillflow.streaming.runtime import (
    TriggerConfig,
    Runtime,
    QueryStarter,
    await_queries,
    start_queries,
    stop_queries,
)

Slicer = Callable[[DataFrame, Topic], DataFrame]
# A slice number and the (topic, directory) pairs that hold its data.
Slice = tuple[int, list[tuple[Topic, Location]]]

# Messages are ordered in runs of consecutive offsets, with roughly this many runs per batch.
_RUNS_PER_BATCH = 256
_MAX_RUN_LENGTH = 4096


def arrival_hour() -> Column:
    """Return a message's UTC arrival hour, which identifies its batch in a replay."""
    return utc_hour("arrived_at")


def by_hour(messages: DataFrame, topic: Topic) -> DataFrame:
    """Assign one ``slice`` per UTC arrival hour. Requires no shuffle."""
    return messages.withColumn("slice", period_index("arrived_at", HOUR))


def slice_by_count(limits: Mapping[Topic, int]) -> Slicer:
    """Return a slicer that caps each slice at the topic's message limit.

    Slices follow arrival order approximately, and offset order strictly within each partition.
    """
    if min(limits.values()) < 1:
        raise ValueError("a batch must be allowed at least one message")

    def assign_slices(messages: DataFrame, topic: Topic) -> DataFrame:
        run_key = ["partition_id", "_run"]
        run_length = min(limits[topic] // _RUNS_PER_BATCH + 1, _MAX_RUN_LENGTH)
        messages = messages.withColumn("_run", F.expr(f"msg_offset div {run_length}"))
        runs = messages.groupBy(*run_key).agg(
            F.count("*").alias("n"), F.max("arrived_at").alias("last")
        )
        running_max_arrival = F.max("last").over(
            Window.partitionBy("partition_id").orderBy("_run")
        )
        runs = materialize(runs.withColumn("last", running_max_arrival))
        minute = period_index("last", MINUTE)
        sort_key = F.struct("last", *run_key)
        run_starts = with_exclusive_running_totals(
            runs, minute, sort_key, {"_before": F.col("n")}
        )
        run_window = Window.partitionBy(*run_key).orderBy("msg_offset")
        global_row_number = F.col("_before") + F.row_number().over(run_window)
        slice_number = F.call_function(
            "div", global_row_number - 1, F.lit(limits[topic])
        )
        joined_df = messages.join(run_starts.select(*run_key, "_before"), run_key)
        return joined_df.withColumn("slice", slice_number).drop("_run", "_before")

    return assign_slices


@dataclass(frozen=True)
class Replay:
    """Feeds archived messages to a job's queries through an inbox directory, one slice at a time.

    The next slice is moved in once all queries have processed the previous one. Each run also
    splits new archive files into slices. An interrupted run resumes where it stopped, and
    replays with different names are isolated from each other.
    """

    runtime: Runtime
    name: str
    fields: Mapping[Topic, Sequence[str]]
    """Record fields that the queries require, per topic. Only these fields are copied."""
    slicer: Slicer = by_hour

    def run(
        self,
        start: QueryStarter,
        after: Callable[[int, int | None], None] | None = None,
    ) -> None:
        """Run the queries created by ``start`` with one micro-batch per slice, oldest first.

        ``after`` is called once at startup and then after each slice, with the count of completed
        slices and the latest slice number.
        """
        inbox_entries = (
            name.split("_")
            for topic in self.fields
            for name in self._inbox(topic).names()
        )
        last_step, last_slice = max(
            ((int(step), int(slice_number)) for step, slice_number, _ in inbox_entries),
            default=(0, None),
        )
        queries = start_queries(
            replace(self.runtime, bus=self, pace=TriggerConfig.EAGER), [start]
        )
        try:
            # The first step moves no files: it finishes any slice left by an interrupted run.
            for step, (slice_number, slice_dirs) in enumerate(
                chain([(last_slice, [])], self._slices()), last_step
            ):
                for index, (topic, slice_dir) in enumerate(slice_dirs):
                    slice_dir.move_to(
                        self._inbox(topic) / f"{step}_{slice_number}_{index}"
                    )
                for query in queries:
                    query.processAllAvailable()
                if after:
                    after(step, slice_number)
        finally:
            stop_queries(queries)

    def cut_new_files(self) -> None:
        """Split the files added to the archive since the last call into slices."""
        await_queries(
            *start_queries(
                self.runtime, (partial(self._cut, topic) for topic in self.fields)
            )
        )

    def pending(self) -> list[Slice]:
        """Return the slices not yet moved to the inbox, oldest first."""
        slices = defaultdict(list)
        for topic in self.fields:
            pending_dir = self._folder("pending", topic)
            for batch_dir in (pending_dir / name for name in pending_dir.names()):
                for name in batch_dir.names():
                    slices[int(name.removeprefix("slice="))].append(
                        (topic, batch_dir / name)
                    )
        return sorted(slices.items())

    def subscribe(
        self, spark: SparkSession, topic: Topic, start: StartPosition | None = None
    ) -> DataFrame:
        """Read a topic's inbox as a stream of already decoded messages."""
        schema = self._decoded(self.runtime.messages(topic), topic).schema
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(self._inbox(topic).uri)

    def _slices(self) -> Iterator[Slice]:
        yield from self.pending()
        self.cut_new_files()
        yield from self.pending()

    def _cut(self, topic: Topic, runtime: Runtime) -> StreamingQuery:
        def write_slices(messages: DataFrame, batch: BatchId) -> None:
            batch_dir = self._folder("pending", topic) / str(batch.number)
            if not batch_dir.exists():
                sliced_df = self._decoded(self.slicer(messages, topic), topic)
                with batch_dir.drafting() as staging_dir:
                    writer = sliced_df.write.options(**MESSAGE_FILE_OPTIONS)
                    writer.partitionBy("slice").parquet(staging_dir.uri)

        query_name = f"replay_{self.name}_{topic.name}"
        backlog_runtime = replace(runtime, pace=TriggerConfig.BACKLOG)
        return backlog_runtime.for_each_batch(
            query_name, runtime.messages(topic), write_slices, "0 seconds"
        )

    def _decoded(self, messages: DataFrame, topic: Topic) -> DataFrame:
        required_fields = [
            *topic.key,
            self.runtime.clock(topic),
            "cart_total",
            *self.fields[topic],
        ]
        return decode(messages, topic, required_fields).drop("msg_key", "msg_value")

    def _inbox(self, topic: Topic) -> Location:
        inbox = self._folder("inbox", topic)
        inbox.make_folder()
        return inbox

    def _folder(self, subdir: str, topic: Topic) -> Location:
        path = f"{self.runtime.work_dir}/replay/{self.name}/{subdir}/{topic.name}"
        return Location(self.runtime.spark, path)
