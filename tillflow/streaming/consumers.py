"""Run the three bus consumers, each from its own starting offsets, and report their progress."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillflow.functions.amounts import sum_or_zero
from tillflow.schemas import TEXT, record
from tillflow.sources.datasets import load
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS, TOPICS, Topic
from tillflow.storage.tables import BatchId
from tillflow.streaming import services
from tillflow.streaming.catch_up import MESSAGE_AUDIT_TABLE, start_accounted_ingest
from tillflow.streaming.processor import PROCESSOR_NAME
from tillflow.streaming.runtime import Runtime, start_queries

SERVICE_READS_TABLE = "service_reads"

# Service name -> (start function, input topic, output topic).
_SERVICES = {
    services.ORDER_SERVICE: (services.start_order_service, CARTS, ORDERS),
    services.DELIVERY_SERVICE: (services.start_delivery_service, ORDERS, DELIVERIES),
}
_READS_SCHEMA = record(
    consumer=TEXT,
    topic=TEXT,
    **dict.fromkeys(("partition_id", "consumed", "first_offset"), LongType()),
)
_CONSUMER_PARTITION_KEY = ("consumer", "topic", "partition_id")


def start_consumers(runtime: Runtime) -> list[StreamingQuery]:
    """Ingest all three topics and start both services, recording what each consumer reads."""
    reads_table = runtime.folder_store.table(SERVICE_READS_TABLE).create(_READS_SCHEMA)

    def record_reads(
        consumer: str, topic: Topic, batch_df: DataFrame, batch: BatchId
    ) -> None:
        reads_table.write(
            _summarize_consumption(_explode_by_consumer(batch_df, [consumer], topic)),
            batch,
        )

    start_fns = [
        lambda runtime: start_accounted_ingest(runtime.as_consumer(PROCESSOR_NAME))
    ]
    for name, (start_fn, topic, _) in _SERVICES.items():
        start_fns.append(partial(start_fn, audit=partial(record_reads, name, topic)))
    return start_queries(runtime, start_fns)


def build_consumer_report(runtime: Runtime) -> DataFrame:
    """Count skipped, consumed and published messages per consumer and file-based topic partition."""

    def load_counts(
        data_dir: str,
        archived_topic: Topic,
        consumers: list[str],
        topic: Topic,
        count_col: str,
    ) -> DataFrame:
        messages_df = _explode_by_consumer(
            load(runtime.spark, data_dir, archived_topic.archive), consumers, topic
        )
        return messages_df.select(*_CONSUMER_PARTITION_KEY, F.lit(1).alias(count_col))

    audit_df = runtime.folder_store.table(MESSAGE_AUDIT_TABLE).read()
    metric_dfs = [
        runtime.folder_store.table(SERVICE_READS_TABLE).read(),
        _summarize_consumption(audit_df.withColumn("consumer", F.lit(PROCESSOR_NAME))),
        *(
            load_counts(
                runtime.bus.data_dir, topic, _get_consumer_names(topic), topic, "held"
            )
            for topic in TOPICS
        ),
    ]
    for name, (_, topic, output_topic) in _SERVICES.items():
        metric_dfs.append(
            load_counts(
                runtime.outbox.data_dir, output_topic, [name], topic, "published"
            )
        )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return union_df.groupBy(*_CONSUMER_PARTITION_KEY).agg(
        (F.count("held") - sum_or_zero("consumed")).alias("skipped"),
        sum_or_zero("consumed").alias("consumed"),
        F.min("first_offset").alias("first_offset"),
        F.count("published").alias("published"),
    )


def _get_consumer_names(topic: Topic) -> list[str]:
    return [
        PROCESSOR_NAME,
        *(
            name
            for name, (_, input_topic, _) in _SERVICES.items()
            if input_topic is topic
        ),
    ]


def _explode_by_consumer(
    messages_df: DataFrame, consumers: list[str], topic: Topic
) -> DataFrame:
    """Emit one row per message and consumer, so a single scan covers all ``consumers``."""
    with_topic_df = messages_df.withColumn("topic", F.lit(topic.name))
    return with_topic_df.withColumn("consumer", F.explode(F.lit(consumers)))


def _summarize_consumption(messages_df: DataFrame) -> DataFrame:
    first_offset = F.min("msg_offset").alias("first_offset")
    return messages_df.groupBy(*_CONSUMER_PARTITION_KEY).agg(
        F.count("*").alias("consumed"), first_offset
    )
