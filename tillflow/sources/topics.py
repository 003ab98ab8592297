"""Definitions of the three topics, including their schemas, ID fields and event-time fields."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tillflow import schemas

# Fallback message key for records without an ID.
UNKNOWN_KEY = "unknown"


@dataclass(frozen=True, eq=False)
class Topic:
    name: str
    archive: str
    """Name of the table that holds the topic's messages in file storage."""
    schema: StructType
    id_field: str
    time_field: str
    checks_total: bool
    """Whether records with a null or negative total are invalid."""

    @property
    def key(self) -> tuple[str, str]:
        """The deduplication key: records that match on these fields are duplicates."""
        return self.id_field, self.time_field


CARTS = Topic(
    "carts", "cart_messages", schemas.CART, "cart_id", "timestamp", checks_total=True
)
ORDERS = Topic(
    "orders",
    "order_messages",
    schemas.ORDER,
    "order_id",
    "order_timestamp",
    checks_total=True,
)
DELIVERIES = Topic(
    "deliveries",
    "delivery_messages",
    schemas.DELIVERY,
    "order_id",
    "delivery_timestamp",
    checks_total=False,
)
TOPICS = (CARTS, ORDERS, DELIVERIES)
