"""Tests for jobs that publish messages, using Python's json and hashlib as the reference."""

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from hashlib import md5

import pytest

from tests.comparing import assert_same_rows, rows_of, query_duckdb, values
from tests.shop import at, make_cart, item, order
from tillflow.definitions import load_sql_definition
from tillflow.functions.fulfilment import SPEED_MINUTES, SPEED_PERCENT
from tillflow.functions.times import MINUTE
from tillflow.lake.republish import to_order_messages, republish_lake_orders
from tillflow.operators.cleaning import decode
from tillflow.sources.datasets import load
from tillflow.sources.topics import CARTS, ORDERS
from tillflow.streaming.consumers import build_consumer_report, start_consumers
from tillflow.streaming.ingest import stream_dedup_orders_by_id
from tillflow.streaming.runtime import await_queries
from tillflow.streaming.services import (
    LIVE_START_POSITIONS,
    carts_to_orders,
    orders_to_deliveries,
)


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


def read_parsable_messages(data_dir, topic) -> dict:
    """Return readable messages keyed by (partition, offset), with the parsed payload in ``sent``."""
    sql = f"FROM ({load_sql_definition('decoded_messages')}) WHERE readable AND topic = '{topic.name}'"
    rows = query_duckdb(data_dir, sql)
    return {position(row): row | {"sent": json.loads(row["payload"])} for row in rows}


def position(row):
    return row["partition_id"], row["msg_offset"]


def format_payload_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%f}"


def is_ordered(cart_id) -> bool:
    return (
        cart_id is not None
        and int(md5(cart_id.encode()).hexdigest()[:8], 16) % 100 < 30
    )


def test_order_service_converts_carts_by_id_hash_and_preserves_fields(spark, data_dir):
    carts = read_parsable_messages(data_dir, CARTS)
    orders = rows_of(carts_to_orders(spark, data_dir))
    assert sorted(map(position, orders)) == sorted(
        cart_position
        for cart_position, source in carts.items()
        if is_ordered(source["cart_id"])
    )
    for row in orders:
        source = carts[position(row)]
        assert row["msg_key"] == row["order_id"] == f"ord_{source['cart_id']}"
        assert (row["user_id"], row["cart_total"]) == (
            source["user_id"],
            source["cart_total"],
        )
        assert (row["order_timestamp"], row["status"]) == (
            source["arrived_at"],
            "Pending",
        )
        assert json.loads(row["payload"]) == source["sent"] | {
            "order_id": row["order_id"],
            "order_timestamp": format_payload_timestamp(source["arrived_at"]),
            "delivery_speed": row["delivery_speed"],
            "status": "Pending",
        }
    speed_counts = Counter(row["delivery_speed"] for row in orders)
    for speed, percent in SPEED_PERCENT.items():
        assert (
            abs(speed_counts[speed] / len(orders) - percent / 100)
            <= 2 / len(orders) ** 0.5
        )


def test_delivery_service_emits_one_delivery_per_readable_order(spark, data_dir):
    orders = read_parsable_messages(data_dir, ORDERS)
    deliveries = rows_of(orders_to_deliveries(spark, data_dir))
    assert sorted(map(position, deliveries)) == sorted(orders)
    for row in deliveries:
        source = orders[position(row)]
        assert row["msg_key"] == (
            "unknown" if source["order_id"] is None else source["order_id"]
        )
        assert row["start_time"] == (source["order_timestamp"] or source["arrived_at"])
        min_minutes, max_minutes = SPEED_MINUTES.get(
            source["delivery_speed"], SPEED_MINUTES["Standard"]
        )
        assert (row["delivery_timestamp"] - row["start_time"]) / MINUTE in range(
            min_minutes, max_minutes + 1
        )
        assert json.loads(row["payload"]) == source["sent"] | {
            "status": "Delivered",
            "delivery_timestamp": format_payload_timestamp(row["delivery_timestamp"]),
        }


def test_delivery_durations_are_uniformly_distributed(shop):
    shop.send(ORDERS, *[order(delivery_speed="Urgent")] * 9100)
    deliveries = shop.run(orders_to_deliveries)
    duration_counts = Counter(
        (row["delivery_timestamp"] - at()) / MINUTE for row in deliveries
    )
    assert sorted(duration_counts) == list(range(30, 121))
    assert 60 < min(duration_counts.values()) and max(duration_counts.values()) < 140


def test_order_service_resumes_and_emits_another_order_for_resent_cart(shop):
    cart_id = next(filter(is_ordered, (f"é{i}" for i in range(100))))
    for minute in (0, 5):
        shop.send(
            CARTS,
            make_cart(cart_id, total=-50.0, status="Draft"),
            b"{",
            arrived=at(minute),
        )
        orders = shop.run(carts_to_orders)
    expected = [(at(minute), -50.0, "Pending") for minute in (0, 5)]
    assert values(orders, "order_timestamp", "cart_total", "status") == expected
    assert all("Draft" not in row["payload"] for row in orders)


def test_republished_orders_round_trip_to_archived_rows(spark, data_dir):
    archived_df = load(spark, data_dir, "lake_orders")
    decoded_df = decode(to_order_messages(archived_df), ORDERS).select(
        *archived_df.columns
    )
    assert_same_rows(rows_of(decoded_df), rows_of(archived_df))


def test_republish_preserves_edge_case_values_and_uses_fallback_keys(shop):
    orders = [
        order(
            "o1",
            at(microseconds=1),
            0.1 + 0.2,
            location='"É"\n🎁',
            items=[None, item("7")],
        ),
        order(None, at(), 0.0, cart_id="c2", location="true", items=[]),
        order(None, None, 1e21, cart_id=None, location="", items=None, timestamp=None),
    ]
    shop.store("lake_orders", *orders)
    published = {row.pop("msg_key"): row for row in shop.run(republish_lake_orders)}
    for key, source in zip(["o1", "c2", "unknown"], orders):
        del published[key]["payload"]
        assert published[key] == {name: source[name] for name in published[key]}


def test_republished_orders_are_appended_to_service_topic_at_unique_positions(shop):
    shop.store("lake_orders", order("archived"))
    shop.send(CARTS, make_cart(next(filter(is_ordered, map(str, range(100))))))
    shop.run(carts_to_orders)
    for _ in range(2):
        assert values(shop.run(republish_lake_orders), "order_id") == ["archived"]
    messages = rows_of(load(shop.spark, shop.runtime().outbox.data_dir, ORDERS.archive))
    assert len(set(map(position, messages))) == len(messages) == 3


def test_services_skip_retained_messages_and_persist_starting_offsets(shop):
    def run_and_report(**start_positions):
        runtime = replace(shop.runtime(), start_positions=start_positions)
        await_queries(*start_consumers(runtime))
        return values(
            rows_of(build_consumer_report(runtime)),
            "consumer",
            "skipped",
            "consumed",
            "published",
        )

    shop.send(ORDERS, order("retained"))
    assert run_and_report(**LIVE_START_POSITIONS) == [
        ("delivery_service", 1, 0, 0),
        ("processor", 0, 1, 0),
    ]
    shop.send(ORDERS, order("new"), None)
    assert run_and_report(processor="latest") == [
        ("delivery_service", 1, 2, 1),
        ("processor", 0, 3, 0),
    ]


def test_consumer_report_counts_unreadable_and_duplicate_messages(shop):
    runtime = replace(shop.runtime(), start_positions=LIVE_START_POSITIONS)
    ordered_cart = make_cart(next(filter(is_ordered, map(str, range(100)))))
    shop.send(CARTS, ordered_cart, None)
    await_queries(*start_consumers(runtime))
    shop.send(CARTS, ordered_cart, ordered_cart, make_cart(None))
    shop.store(CARTS.archive, *[{"partition_id": None, "msg_offset": 7}] * 2)
    await_queries(*start_consumers(runtime))
    report = rows_of(build_consumer_report(runtime))
    assert values(
        report, "consumer", "partition_id", "skipped", "consumed", "published"
    ) == [
        ("order_service", None, 0, 2, 0),
        ("order_service", 0, 2, 3, 2),
        ("processor", None, 0, 2, 0),
        ("processor", 0, 0, 5, 0),
    ]


def test_deduplication_keeps_one_source_record_per_order_id(spark, data_dir):
    deduplicated = rows_of(stream_dedup_orders_by_id(spark, data_dir))
    messages = read_parsable_messages(data_dir, ORDERS).values()
    valid_rows = [
        row for row in messages if row["valid"] and row["order_id"] is not None
    ]
    assert values(deduplicated, "order_id") == sorted(
        {row["order_id"] for row in valid_rows}
    )
    assert set(values(deduplicated, *deduplicated[0])) <= set(
        values(valid_rows, *deduplicated[0])
    )
