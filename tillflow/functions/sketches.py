"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers: at most 32 KiB, and a standard error of about 0.6%.
_REGISTER_BITS = 15


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first so empty strings count."""
    return F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)
