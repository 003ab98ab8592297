"""Column expressions for aggregating and comparing monetary amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio_or_zero(amount: Column | str, count: Column | str) -> Column:
    """Divide ``amount`` by ``count``, returning 0 if ``count`` is 0 or either is null."""
    return F.coalesce(F.try_divide(amount, count), F.lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Round ``amount`` to cents. Used in rankings so that summation order cannot affect ties."""
    return F.round(amount, 2)


def amounts_differ(amount: Column, other: Column) -> Column:
    """Check whether two amounts differ by more than the half-cent rounding tolerance."""
    return F.abs(amount - other) > HALF_CENT


def array_sum(amounts: Column | str) -> Column:
    """Sum an array, returning 0 if it is empty and null if it or any element is null."""
    return F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x)
