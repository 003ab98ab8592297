"""Streaming data quality checks: message quarantine and catalog validation of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.amounts import amounts_differ
from tillflow.functions.nulls import all_not_null
from tillflow.operators.cleaning import decode, payload_text, rejection_reason
from tillflow.operators.orders import item_lines
from tillflow.schemas import MESSAGE, TEXT, record
from tillflow.sources.bus import MESSAGE_FILE_OPTIONS
from tillflow.sources.datasets import union_all_topics, load_catalog
from tillflow.sources.topics import ORDERS, Topic
from tillflow.streaming.runtime import Runtime, await_queries

CATALOG_FINDINGS_TABLE = "catalog_findings"
VALIDATED_MESSAGES_TABLE = "screened_messages"

_VALIDATED_SCHEMA = record(MESSAGE, reason=TEXT, outcome=TEXT, topic=TEXT)


def start_quarantine(runtime: Runtime) -> StreamingQuery:
    """Route every message, with its raw payload, to the quarantined or the accepted output.

    Both are partitions of one file sink, so each batch is decoded once and committed atomically.
    """

    def validate_messages(topic: Topic) -> DataFrame:
        decoded = decode(runtime.messages(topic), topic, ["cart_total"])
        return decoded.select(*MESSAGE.names, rejection_reason(topic).alias("reason"))

    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    writer = (
        union_all_topics(validate_messages)
        .withColumn("outcome", outcome)
        .writeStream.format("parquet")
        .partitionBy("outcome", "topic")
        .options(path=_validated_messages_path(runtime), **MESSAGE_FILE_OPTIONS)
    )
    return runtime.start(VALIDATED_MESSAGES_TABLE, writer, every="1 minute")


def read_quarantined_messages(runtime: Runtime) -> DataFrame:
    """Return the rejected messages with their ``topic`` and ``reason``."""
    return _read_messages_by_outcome(runtime, "quarantined")


def read_accepted_messages(runtime: Runtime) -> DataFrame:
    """Return the messages that passed validation, with their ``topic``."""
    return _read_messages_by_outcome(runtime, "accepted").drop("reason")


def catalog_findings(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return order lines with an unknown item, wrong category or wrong price, in that priority."""
    catalog_lookup = catalog.select(
        "item_name",
        F.col("category").alias("list_category"),
        F.col("price").alias("list_price"),
    )
    unit_price = F.col("unit_price")
    problem = (
        F.when(F.col("list_price").isNull(), "unknown_item")
        .when(~F.col("category").eqNullSafe(F.col("list_category")), "wrong_category")
        .when(
            unit_price.isNull() | amounts_differ(unit_price, F.col("list_price")),
            "wrong_price",
        )
    )
    order_lines = item_lines(orders, *ORDERS.key).join(
        catalog_lookup, "item_name", "left"
    )
    return order_lines.select(
        *ORDERS.key,
        "line_no",
        "item_name",
        "unit_price",
        "list_price",
        problem.alias("problem"),
    ).filter(all_not_null("problem"))


def start_catalog_check(runtime: Runtime) -> StreamingQuery:
    """Append streamed order lines that fail catalog validation to ``catalog_findings``."""
    item_fields = ["items.item_name", "items.category", "items.unit_price"]
    orders = runtime.records(ORDERS, [*ORDERS.key, *item_fields])
    findings = catalog_findings(orders, load_catalog(runtime.spark, runtime.data_dir))
    return runtime.serve(CATALOG_FINDINGS_TABLE, findings, every="1 minute")


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the archived topics and return each rejected message with its reason and offset."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_quarantine(runtime))
    payload = F.make_valid_utf8(payload_text()).alias("payload")
    return read_quarantined_messages(runtime).select(
        "topic", "partition_id", "msg_offset", "arrived_at", "reason", payload
    )


def stream_catalog_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the archived order lines with unknown items, wrong categories or wrong prices."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    await_queries(start_catalog_check(runtime))
    return runtime.read(CATALOG_FINDINGS_TABLE)


def _validated_messages_path(runtime: Runtime) -> str:
    return f"{runtime.work_dir}/{VALIDATED_MESSAGES_TABLE}"


def _read_messages_by_outcome(runtime: Runtime, outcome: str) -> DataFrame:
    messages = runtime.spark.read.schema(_VALIDATED_SCHEMA).parquet(
        _validated_messages_path(runtime)
    )
    return messages.filter(F.col("outcome") == outcome).drop("outcome")
