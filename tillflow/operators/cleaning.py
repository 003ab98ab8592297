"""Decode, validate and deduplicate messages. Supports streaming and batch DataFrames."""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payloads import parse_timestamp, with_parsed_json
from tillflow.operators.windows import (
    WATERMARK_COLUMN,
    after_epoch,
    with_watermark_column,
)
from tillflow.schemas import TIME, pick, get_top_level_columns
from tillflow.sources.topics import Topic

WATERMARK_DELAY = timedelta(minutes=5)


def payload_text() -> Column:
    """Return the message payload cast to a string."""
    return F.col("msg_value").cast("string")


def decode(
    messages: DataFrame, topic: Topic, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each payload, adding the requested ``fields`` (default: all) and a ``readable`` flag.

    A payload is readable if it is a single complete JSON object; otherwise all fields are null.
    Missing fields and type mismatches also give null. Only the requested fields are converted.
    Input that is already decoded is returned unchanged.
    """
    if "readable" in messages.columns:
        return messages
    schema = pick(topic.schema, *fields) if fields else topic.schema
    timestamp_cols = [field.name for field in schema if field.dataType == TIME]
    return (
        with_parsed_json(messages, "_record", payload_text(), schema)
        .selectExpr(*messages.columns, "_record IS NOT NULL AS readable", "_record.*")
        .withColumns({name: parse_timestamp(F.col(name)) for name in timestamp_cols})
    )


def is_valid(topic: Topic) -> Column:
    """Return the topic's validation predicate for decoded records. A null result means invalid."""
    return F.col("cart_total") >= 0 if topic.checks_total else F.lit(True)


def rejection_reason(topic: Topic) -> Column:
    """Return the reason a decoded message is rejected, or null if it is valid."""
    reason = F.when(~F.col("readable"), "unreadable")
    if topic.checks_total:
        total = F.col("cart_total")
        reason = reason.when(total.isNull(), "no_total").when(
            total < 0, "negative_total"
        )
    return reason


def select_valid_records(
    messages: DataFrame, topic: Topic, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` (record fields, item fields or message columns) from the valid records."""
    fields = [path for path in columns if path not in messages.columns]
    decoded = decode(
        messages, topic, [*fields, "cart_total"] if topic.checks_total else fields
    )
    return decoded.filter(is_valid(topic)).select(*get_top_level_columns(columns))


def clean_records(
    messages: DataFrame,
    topic: Topic,
    columns: Sequence[str] | None = None,
    delay: timedelta = WATERMARK_DELAY,
    time_col: str | None = None,
    watermark_fn: Callable[[str], Column] = after_epoch,
) -> DataFrame:
    """Return ``columns`` of the valid records, deduplicated by id and event time (null-safe).

    Validation runs first, so a corrupt duplicate cannot displace a valid record. Streams also drop
    records that are ``delay`` or more behind the latest one, and evict state for keys that old.
    The watermark uses event time unless ``time_col`` names another timestamp that duplicates share.
    For downstream windows and joins, include ``WATERMARK_COLUMN`` in ``columns``, since it carries
    the watermark.
    """
    columns, time_col = columns or topic.schema.names, time_col or topic.time_field
    key_cols = get_top_level_columns([*topic.key, time_col])
    records = select_valid_records(
        messages,
        topic,
        [*key_cols, *(name for name in columns if name != WATERMARK_COLUMN)],
    )
    if records.isStreaming:
        records = deduplicate_within_batches(records, key_cols, time_col)
    deduplicated = with_watermark_column(
        records, watermark_fn(time_col), delay
    ).dropDuplicates([*key_cols, WATERMARK_COLUMN])
    return deduplicated.select(*get_top_level_columns(columns))


def deduplicate_within_batches(
    records: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Deduplicate on ``key_cols`` within each Arrow batch, without a shuffle or state.

    Streaming deduplication shuffles all rows of a key to one task before dropping any. This step
    reduces a hot key to one row per batch of 10,000 before that shuffle. It keeps the row with the
    latest ``time_col``, so neither the watermark nor the set of on-time keys changes.
    """

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.array_sort_indices(batch[time_col], order="descending")
            keys = (
                pa.table(batch.select(key_cols))
                .take(sort_indices)
                .append_column("row", sort_indices)
            )
            latest_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "first")]
            )
            yield batch.take(latest_rows["row_first"].combine_chunks())

    return records.mapInArrow(keep_latest_per_key, records.schema)


def serialize_items(records: DataFrame) -> DataFrame:
    """Serialize the ``items`` column, if present, to the JSON string stored in serving tables."""
    if "items" not in records.columns:
        return records
    return records.withColumn("items", F.to_json("items"))
