"""Helpers for building small test datasets. All records that tests write here are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparing import rows_of
from tillflow.sources.datasets import SCHEMAS, load
from tillflow.streaming.runtime import Runtime

START = datetime(2025, 3, 3, 10, 0, tzinfo=UTC)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from ``START`` (a Monday at 10:00 UTC)."""
    return START + timedelta(minutes=minutes, **more)


def item(name="Lamp", category="Lighting", price=10.0, quantity=1, **other) -> dict:
    line_item = {
        "category": category,
        "item_name": name,
        "unit_price": price,
        "quantity": quantity,
    }
    return line_item | {"subtotal": price * quantity} | other


def make_cart(cart_id="c1", time=START, total=10.0, **other) -> dict:
    fields = {
        "cart_id": cart_id,
        "user_id": "u1",
        "location": "Town",
        "timestamp": time,
    }
    return fields | {"items": [item()], "cart_total": total} | other


def order(order_id="o1", time=START, total=10.0, **other) -> dict:
    fields = {
        "order_id": order_id,
        "order_timestamp": time,
        "delivery_speed": "Standard",
    }
    return make_cart(total=total) | fields | {"status": "Pending"} | other


def make_delivery(order_id="o1", time=START, **other) -> dict:
    return order(order_id) | {"status": "Delivered", "delivery_timestamp": time} | other


def serialize_payload(record) -> bytes | None:
    """Serialize a record to JSON as its producer would; bytes and None pass through unchanged."""
    if record is None or isinstance(record, bytes):
        return record
    return json.dumps(
        record, default=lambda ts: ts.replace(tzinfo=None).isoformat()
    ).encode()


class Shop:
    """A test data directory initialized with an empty table for every schema."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.data_dir = str(folder / "data")
        self.work_dir = str(folder / "work")
        self._numbers = count()
        for table in SCHEMAS:
            self.store(table)

    def store(self, table: str, *rows: dict) -> None:
        """Append rows to a table as a single Parquet file."""
        table_dir = Path(self.data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
        temp_path = table_dir / f".{next(self._numbers)}.parquet"
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(table_dir / temp_path.name[1:])

    def send(
        self, topic, *records, arrived: datetime = START, key: bytes | None = None
    ) -> None:
        """Append messages to a topic's archive as a single file."""
        metadata = {"partition_id": 0, "arrived_at": arrived, "msg_key": key}
        messages = [
            metadata
            | {
                "msg_offset": next(self._numbers),
                "msg_value": serialize_payload(record),
            }
            for record in records
        ]
        self.store(topic.archive, *messages)

    def table(self, name: str):
        return load(self.spark, self.data_dir, name)

    def runtime(self) -> Runtime:
        return Runtime.over_archive(self.spark, self.data_dir, self.work_dir)

    def report(self, job, **options) -> list[dict]:
        """Run a job that persists no state between runs and collect its rows."""
        return rows_of(job(self.spark, self.data_dir, **options))

    def run(self, job, **options) -> list[dict]:
        """Run a job that persists state in ``work_dir`` and collect its rows."""
        return self.report(job, work_dir=self.work_dir, **options)
