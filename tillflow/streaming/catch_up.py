"""Backfill the serving tables from a message backlog, with an audit record for every message.

Backlog data is inherently late, so no watermark is applied. Records are deduplicated against the
target tables instead, which makes the result independent of batch boundaries.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType

from tillflow.operators.cleaning import decode, serialize_items, is_valid
from tillflow.operators.joins import flag_matches
from tillflow.operators.orders import filter_new_records
from tillflow.schemas import POSITION_COLUMNS, TEXT, TIME, record
from tillflow.sources.datasets import load
from tillflow.sources.topics import TOPICS, Topic
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId
from tillflow.streaming.ingest import SERVING_TABLES
from tillflow.streaming.replay import Replay, slice_by_count
from tillflow.streaming.runtime import Runtime, start_queries

MESSAGE_AUDIT_TABLE = "message_account"
DEFAULT_NUM_BATCHES = 4

_AUDIT_SCHEMA = record(
    topic=TEXT,
    **dict.fromkeys((*POSITION_COLUMNS, "batch_no"), LongType()),
    record_id=TEXT,
    event_time=TIME,
    valid=BooleanType(),
    stored=BooleanType(),
)


def start_accounted_ingest(runtime: Runtime) -> list[StreamingQuery]:
    """Ingest valid records missing from the serving tables and audit each message's outcome."""
    return start_queries(
        runtime, (partial(_start_topic_audit, topic=topic) for topic in TOPICS)
    )


def _start_topic_audit(runtime: Runtime, topic: Topic) -> StreamingQuery:
    table_name, schema = SERVING_TABLES[topic]
    serving_table = runtime.serving.table(table_name).create(schema)
    audit_table = runtime.folder_store.table(MESSAGE_AUDIT_TABLE).create(_AUDIT_SCHEMA)
    decoded_df = decode(runtime.messages(topic), topic, [*schema.names, "cart_total"])
    messages_df = decoded_df.select(
        *POSITION_COLUMNS,
        *schema.names,
        is_valid(topic).eqNullSafe(True).alias("valid"),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            deduplicated_df = _deduplicate_by_position(
                batch_df.filter("valid").drop("valid"), topic
            )
            with cached(
                filter_new_records(deduplicated_df, serving_table.read(), topic)
            ) as new_df:
                audit_df = flag_matches(
                    batch_df, new_df.select(*POSITION_COLUMNS), "stored"
                ).withColumns(
                    {
                        "topic": F.lit(topic.name),
                        "batch_no": F.lit(batch.number + 1).cast("long"),
                        "record_id": F.col(topic.id_field),
                        "event_time": F.col(topic.time_field),
                    }
                )
                # Write the audit first, so a batch retried after a crash finds the same new records.
                audit_table.write(audit_df.select(*_AUDIT_SCHEMA.names), batch)
                serving_table.write(
                    serialize_items(new_df.select(*schema.names)), batch
                )

    return runtime.for_each_batch(
        f"accounted_{table_name}", messages_df, write_batch, "5 seconds"
    )


def _deduplicate_by_position(df: DataFrame, topic: Topic) -> DataFrame:
    """Keep the record with the lowest message position for each key.

    Key columns come from the grouping rather than the selected record. This lets Spark compute the
    records' time range from their timestamps alone, without repeating the aggregation.
    """
    value_cols = [name for name in df.columns if name not in topic.key]
    first_record = F.min_by(F.struct(*value_cols), F.struct(*POSITION_COLUMNS)).alias(
        "first"
    )
    return df.groupBy(*topic.key).agg(first_record).select(*topic.key, "first.*")


def catch_up_in_limited_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_messages_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the archived topics in size-limited batches, by default a quarter of each topic.

    Returns one audit row per message: its batch, its record, and whether it was valid and stored.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir).within("catch_up")

    def get_batch_size(topic: Topic) -> int:
        if max_messages_per_batch is not None:
            return max_messages_per_batch
        return max(
            1, ceil(load(spark, data_dir, topic.archive).count() / DEFAULT_NUM_BATCHES)
        )

    fields_by_topic = {
        topic: schema.names for topic, (_, schema) in SERVING_TABLES.items()
    }
    slicer = slice_by_count({topic: get_batch_size(topic) for topic in TOPICS})
    Replay(runtime, MESSAGE_AUDIT_TABLE, fields_by_topic, slicer).run(
        start_accounted_ingest
    )
    return runtime.folder_store.table(MESSAGE_AUDIT_TABLE).read()
