"""Kafka and Parquet-backed message buses that expose the same five-column message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.datasets import (
    load,
    load_stream,
    repartition_for_decoding,
    table_path,
)
from tillflow.sources.topics import Topic
from tillflow.storage.files import Location, require_atomic_renames
from tillflow.storage.scratch import broadcast_if_small
from tillflow.storage.tables import BatchId

MAX_MESSAGES_PER_BATCH = 15_000
# Payloads are mostly unique, so dictionary encoding would only add overhead.
MESSAGE_FILE_OPTIONS = {"parquet.enable.dictionary": "false"}
EARLIEST, LATEST = "earliest", "latest"


class StartPosition(NamedTuple):
    """A new consumer's starting position, and a directory where the bus may persist the offsets."""

    position: str
    notes: Location


class MessageSource(Protocol):
    def subscribe(
        self, spark: SparkSession, topic: Topic, start: StartPosition | None = None
    ) -> DataFrame:
        """Read the topic as a message stream, from the earliest offset by default."""


class MessageBus(MessageSource, Protocol):
    def publish(self, messages: DataFrame, topic: Topic, batch_id: BatchId) -> None:
        """Publish a producer's batch of ``messages`` to the topic with at-least-once semantics."""


@dataclass(frozen=True)
class KafkaBus:
    """Kafka-backed message bus. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    servers: str
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH
    min_partitions: int | None = None
    """Split skewed partitions across tasks; a single shopper's hot key can overload a partition."""
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(
        self, topic: Topic, starting_offsets: str = EARLIEST
    ) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": topic.name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            # Don't fail the stream on messages that expired unread; the offset gap report finds them.
            "failOnDataLoss": "false",
        }
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options

    def write_options(self, topic: Topic) -> dict[str, str]:
        return {**self._connection(), "topic": topic.name}

    def subscribe(
        self, spark: SparkSession, topic: Topic, start: StartPosition | None = None
    ) -> DataFrame:
        options = self.read_options(topic, start.position if start else EARLIEST)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame, topic: Topic, batch_id: BatchId) -> None:
        to_kafka(messages).write.format("kafka").options(
            **self.write_options(topic)
        ).save()

    def _connection(self) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in client_config.items()}


@dataclass(frozen=True)
class FileBus:
    """File-backed message bus that stores each topic as a Parquet table in a data directory."""

    data_dir: str
    max_files_per_batch: int | None = None

    def location(self, spark: SparkSession, topic: Topic) -> Location:
        return Location(spark, table_path(self.data_dir, topic.archive))

    def subscribe(
        self, spark: SparkSession, topic: Topic, start: StartPosition | None = None
    ) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        messages = load_stream(spark, self.data_dir, topic.archive, **options)
        if start and (start.position == LATEST or start.notes.exists()):
            messages = self._after_retained(messages, topic, start.notes)
        return repartition_for_decoding(messages, self.data_dir, topic)

    def publish(self, messages: DataFrame, topic: Topic, batch_id: BatchId) -> None:
        """Write the batch atomically and idempotently to its producer's subdirectory."""
        spark = messages.sparkSession
        topic_dir = self.location(spark, topic)
        if (topic_dir / "_spark_metadata").exists():
            raise ValueError(
                f"{topic_dir.uri} belongs to a file sink; its readers would miss new files"
            )
        require_atomic_renames(spark, topic_dir.uri)
        batch_dir = topic_dir / f"{batch_id.writer}/{batch_id.number}"
        if not batch_dir.exists():
            with batch_dir.drafting() as staging_dir:
                messages.write.options(**MESSAGE_FILE_OPTIONS).parquet(staging_dir.uri)

    def _after_retained(
        self, messages: DataFrame, topic: Topic, offsets_dir: Location
    ) -> DataFrame:
        """Keep only messages after each partition's end offset, as persisted on the first call."""
        spark = messages.sparkSession
        by_partition = load(spark, self.data_dir, topic.archive).groupBy("partition_id")
        end_offsets = by_partition.agg(F.max("msg_offset").alias("_end"))
        if not offsets_dir.exists():
            with offsets_dir.drafting() as staging_dir:
                end_offsets.write.parquet(staging_dir.uri)
        saved_offsets = spark.read.schema(end_offsets.schema).parquet(offsets_dir.uri)
        joined = messages.join(
            broadcast_if_small(saved_offsets, offsets_dir.usage().bytes),
            "partition_id",
            "left",
        )
        return joined.filter("_end IS NULL OR msg_offset > _end").select(
            *messages.columns
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. Kafka assigns the partition, offset and timestamp."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
