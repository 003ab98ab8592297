"""Business rules for cart conversion and delivery times."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CONVERSION_PERCENT = 30

# Share of orders and (min, max) minutes from order to delivery for each delivery speed.
# The maximum is the promised delivery time. Unknown or null speeds default to Standard.
SPEED_PERCENT = {"Standard": 60, "Prime": 30, "Urgent": 10}
SPEED_MINUTES = {"Standard": (4320, 10080), "Prime": (720, 2880), "Urgent": (30, 120)}
DEFAULT_SPEED = "Standard"


def is_converted(cart_id: Column | str, percent: int = CONVERSION_PERCENT) -> Column:
    """Return whether a cart converts to an order. Depends only on its id, so duplicates agree."""
    return (
        F.conv(F.substring(F.md5(cart_id), 1, 8), 16, 10).cast("long") % 100 < percent
    )


def normalize_speed(speed: Column) -> Column:
    """Replace an unknown or null delivery speed with the default."""
    return F.when(speed.isin(*SPEED_MINUTES), speed).otherwise(DEFAULT_SPEED)


def promised_minutes(speed: Column) -> Column:
    """Return the maximum allowed delivery time for ``speed``, in minutes."""
    return lookup_by_speed(
        speed, {name: upper for name, (_, upper) in SPEED_MINUTES.items()}
    )


def min_delivery_minutes(speed: Column) -> Column:
    """Return the minimum planned delivery time for ``speed``, in minutes."""
    return lookup_by_speed(
        speed, {name: lower for name, (lower, _) in SPEED_MINUTES.items()}
    )


def sample_speed(*seed: Column | str) -> Column:
    """Sample a speed weighted by order share. Hashing ``seed`` keeps task retries deterministic."""
    bucket = F.pmod(F.xxhash64(F.lit("speed"), *seed), F.lit(100))
    cases, cumulative_percent = [], 0
    for speed, percent in SPEED_PERCENT.items():
        cumulative_percent += percent
        cases.append(F.when(bucket < cumulative_percent, speed))
    return F.coalesce(*cases)


def sample_delivery_minutes(speed: Column, *seed: Column | str) -> Column:
    """Sample whole minutes uniformly from the speed's inclusive range by hashing ``seed``."""
    lower = min_delivery_minutes(speed)
    return lower + F.pmod(
        F.xxhash64(F.lit("delay"), *seed), promised_minutes(speed) - lower + 1
    )


def lookup_by_speed(speed: Column, values: Mapping[str, float]) -> Column:
    """Look up ``speed`` in ``values``, falling back to the default speed's value."""
    cases = [F.when(speed == name, value) for name, value in values.items()]
    return F.coalesce(*cases, F.lit(values[DEFAULT_SPEED]))
