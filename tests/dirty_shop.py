"""Generate a small synthetic shop dataset with many data quality issues.

Values come from low-cardinality pools, so IDs collide, timestamps tie or fall exactly on a
boundary, and every field is often null. Records that share a key are exact duplicates, as in
real topics.
"""

import json
import random

from tests.shop import Shop, serialize_payload, at
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS

NAMES = ["Lamp", "lamp", "Lamp ", "Café", "Cafe\u0301", 'Saw 3/8"', "", "\uff5e", "🎁"]
UNREADABLE = [
    None,
    b"",
    b'{"cart_id": "c1", "cart_total": 5',
    b"timed out",
    b"[]",
    b"{} {}",
]


class DirtyRecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.known = {}

    def pick(self, *choices, nulls=0.1):
        return None if self.random.random() < nulls else self.random.choice(choices)

    def name(self, prefix: str, cardinality: int):
        """Sample a nullable ID from ``cardinality`` values, heavily skewed toward the first."""
        return self.pick(
            *(f"{prefix}{i}" for i in [*range(cardinality), *[0] * (cardinality // 3)])
        )

    def time(self, minutes: list[int]):
        jitter_us = self.pick(0, 0, 0, 1, -1, 1500, nulls=0)
        return self.pick(*(at(minute, microseconds=jitter_us) for minute in minutes))

    def items(self):
        line_items = [
            {
                "category": self.pick("Tools", "tools", "Bath"),
                "item_name": self.pick(*NAMES),
                "unit_price": self.pick(2.5, 2.504, 9.0),
                "quantity": self.pick(0, 1, 3),
                "subtotal": self.pick(0.0, 2.5, 7.5, 10.0),
            }
            for _ in range(self.pick(0, 1, 2, 3, 7, nulls=0))
        ]
        return self.pick([self.pick(item) for item in line_items])

    def record(self, topic, minutes: list[int]) -> dict:
        fields = {
            "cart_id": self.name("c", 90),
            "user_id": self.name("u", 4),
            "location": self.pick("Town", "Town", "town", ""),
            "timestamp": self.time(minutes),
            "items": self.items(),
            "cart_total": self.pick(-50.0, 0.0, 2.5, 10.0, 10.004, 17.5, 900.0),
            "chaos_type": self.pick("LATE_DATA", "CLEAN", nulls=0.6),
            "discount_code": self.pick("SAVE", "", nulls=0.6),
            "app_version": self.pick("v1", nulls=0.6),
            "order_id": self.name("o", 150),
            "order_timestamp": self.time(minutes),
            "delivery_speed": self.pick("Urgent", "Prime", "Standard", "urgent"),
            "status": self.pick("Pending"),
            "delivery_timestamp": self.time(
                [m + d for m in minutes for d in (-60, 0, 120, 10080)]
            ),
        }
        record = {name: fields[name] for name in topic.schema.names}
        return self.known.setdefault(
            (topic.name, *(record[name] for name in topic.key)), record
        )

    def messages(self, topic) -> list[dict]:
        messages = []
        for offset in self.random.sample(range(2**20 - 200, 2**20 + 200), 350):
            arrival_minute = self.pick(*range(0, 120, 5), *range(180, 240, 5), nulls=0)
            record = self.record(
                topic, [arrival_minute - lag for lag in (0, 0, 0, 5, 10, 30, 65)]
            )
            payload = self.pick(*[record] * 9, self.pick(*UNREADABLE), nulls=0)
            messages.append(
                {
                    "msg_offset": offset,
                    "partition_id": self.pick(0, 0, 0, 1, nulls=0),
                    "arrived_at": at(
                        arrival_minute, microseconds=self.pick(0, 0, 7, nulls=0)
                    ),
                    "msg_key": self.pick(b"a", b"A", b""),
                    "msg_value": serialize_payload(payload),
                }
            )
        return messages

    def history(self, topic) -> list[dict]:
        minutes = [
            -60 * hour for hour in (*range(-2, 30), 48, 49, 73, 98, 170, 171, 400)
        ]
        return [self.record(topic, minutes) for _ in range(200)]


def flat(record: dict) -> dict:
    """Convert a record to the serving table format by serializing ``items`` as JSON."""
    if record["items"] is None:
        return record
    items = [
        item and {k: v for k, v in item.items() if v is not None}
        for item in record["items"]
    ]
    return record | {
        "items": json.dumps(items, separators=(",", ":"), ensure_ascii=False)
    }


def deduplicate_by_identity(records: list[dict]) -> list[dict]:
    return list({id(record): record for record in records}.values())


def populate_shop(shop: Shop, seed: int, files_per_topic: int = 1) -> Shop:
    generator = DirtyRecordGenerator(seed)
    for topic in (CARTS, ORDERS, DELIVERIES):
        messages = generator.messages(topic)
        for file_index in range(files_per_topic):
            shop.store(topic.archive, *messages[file_index::files_per_topic])
    orders = [
        order for order in generator.history(ORDERS) if order["cart_total"] is not None
    ]
    deliveries = generator.history(DELIVERIES)
    conflicting_orders = [order | {"cart_total": 1.0} for order in orders[40:45]]
    shop.store("lake_orders", *deduplicate_by_identity(orders[20:]))
    shop.store("lake_deliveries", *deduplicate_by_identity(deliveries))
    shop.store(
        "serving_orders", *map(flat, orders[:-20] + orders[:30] + conflicting_orders)
    )
    shop.store("serving_deliveries", *deliveries, *deliveries[:20])
    carts = [flat(cart) for cart in generator.history(CARTS)]
    malformed_carts = [
        carts[0] | {"items": text} for text in ('{"item_name":"Lamp"}', "[{", "", "7")
    ]
    shop.store("serving_carts", *carts, *carts[:20], *malformed_carts)
    catalog = [
        {"item_name": n, "category": "Tools", "price": 2.5, "weight": 1}
        for n in NAMES[::2]
    ]
    shop.store("product_catalog", *catalog)
    shared_rows = [
        {
            "pick_id": i,
            "cart_id": generator.name("c", 20),
            "user_id": generator.name("u", 4),
            "location": generator.pick("Town", "town"),
            "picked_at": generator.time([0, 1]),
            "item_name": generator.pick(*NAMES),
            "quantity": generator.pick(0, 1, 2),
            "item": generator.pick(*NAMES),
            "price": generator.pick(0.0, 5.0, nulls=0.5),
            "order_time": generator.time([0, 0, 15, -15]),
            "window_start": at(i % 7),
            "total_revenue": generator.pick(1.0, 2.0, 3.0, nulls=0),
            "total_orders": generator.pick(1, 2, 3, nulls=0),
        }
        for i in range(100)
    ]
    for table in ("cart_picks", "live_conversions", "revenue_window_log"):
        shop.store(table, *shared_rows, *shared_rows[:10])
    return shop
