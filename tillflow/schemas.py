"""Schemas for the shop's records and stored tables. All fields are nullable."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
MONEY = DoubleType()


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from ``base``, adding ``fields`` or overriding their types."""
    field_types = {field.name: field.dataType for field in base or ()} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def pick(schema: StructType, *paths: str) -> StructType:
    """Project ``schema`` onto the given field paths, deduplicated and in the order given.

    Nested paths such as ``items.quantity`` prune an array's element struct to those fields.
    """
    fields = {}
    for name in get_top_level_columns(paths):
        fields[name] = schema[name].dataType
        if name not in paths:
            nested_paths = (
                path.partition(".")[2] for path in paths if path.startswith(f"{name}.")
            )
            fields[name] = ArrayType(pick(fields[name].elementType, *nested_paths))
    return record(**fields)


def get_top_level_columns(paths: Iterable[str]) -> list[str]:
    """Return the distinct top-level column names in ``paths``, preserving order."""
    return list(dict.fromkeys(path.partition(".")[0] for path in paths))


# JSON payloads sent by producers. ORDER extends CART, and DELIVERY extends ORDER.
ITEM = record(
    category=TEXT,
    item_name=TEXT,
    unit_price=MONEY,
    quantity=IntegerType(),
    subtotal=MONEY,
)
ITEMS = ArrayType(ITEM)
CART = record(
    cart_id=TEXT,
    user_id=TEXT,
    location=TEXT,
    timestamp=TIME,
    items=ITEMS,
    cart_total=MONEY,
    chaos_type=TEXT,
    discount_code=TEXT,
    app_version=TEXT,
)
ORDER = record(
    CART, order_id=TEXT, order_timestamp=TIME, delivery_speed=TEXT, status=TEXT
)
DELIVERY = record(ORDER, delivery_timestamp=TIME)

# The raw message that consumers read from the bus.
MESSAGE = record(
    msg_offset=LongType(),
    partition_id=LongType(),
    arrived_at=TIME,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
POSITION_COLUMNS = ("partition_id", "msg_offset")

# Serving tables are flat, so item arrays are stored as JSON strings.
SERVING_CART = record(pick(CART, "cart_id", "user_id", "timestamp"), items=TEXT)
SERVING_ORDER = record(ORDER, items=TEXT)
SERVING_DELIVERY = pick(
    DELIVERY, "order_id", "delivery_timestamp", "delivery_speed", "status"
)

LOCATION_WINDOW = record(
    window_start=TIME, location=TEXT, total_revenue=MONEY, total_orders=LongType()
)
CONVERSION = record(item=TEXT, price=MONEY, order_time=TIME)
CART_PICK = record(
    pick_id=LongType(),
    cart_id=TEXT,
    user_id=TEXT,
    location=TEXT,
    picked_at=TIME,
    item_name=TEXT,
    quantity=IntegerType(),
)
PRODUCT = record(item_name=TEXT, category=TEXT, price=MONEY, weight=IntegerType())
