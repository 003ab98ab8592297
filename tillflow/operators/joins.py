"""Joins that handle data skew from hot keys."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key outside the top 100 cannot account for more than 1% of the rows.
_MAX_HOT_KEYS = 100
# Salt buckets are hash-partitioned across tasks. Several buckets per task even out collisions.
_SALTS_PER_CORE = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per join key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup table just grouped by the key does not, because Spark reuses
    its partitioning. Adding the key's hash to the join keys forces another shuffle, which is cheap.
    """
    key_hash = F.hash(*on).alias("_key_hash")
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*on, "_key_hash"], how
    )
    lookup_cols = [
        name for name in joined.columns if name not in (*df.columns, "_key_hash")
    ]
    return joined.select(*df.columns, *lookup_cols)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, weight_col: str
) -> DataFrame:
    """Salted left :func:`lookup_join` that finds hot keys by the lookup's positive ``weight_col``.

    Rows with hot or null keys are spread over salt buckets, and the lookup row is replicated to
    each bucket. This does not rely on AQE, so it also works on streams. Buckets are allocated to
    keys in proportion to their weight, so the lookup table grows by only a few rows per core.
    """
    total_salts = _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    hot_keys = dict(
        lookup_df.orderBy(F.desc(weight_col), key)
        .select(key, weight_col)
        .take(_MAX_HOT_KEYS)
    )
    num_salts = F.when(F.col(key).isNull(), total_salts)
    for key_value, weight in hot_keys.items():
        if (key_salts := ceil(total_salts * weight / sum(hot_keys.values()))) > 1:
            num_salts = num_salts.when(F.col(key) == key_value, key_salts)
    num_salts = num_salts.otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys_df``, which must be distinct."""
    return lookup_join(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns
    ).fillna({flag_col: False})


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``, treating nulls as equal."""
    existing_keys = existing_df.select(
        *(F.col(name).alias(f"_stored_{name}") for name in key_cols)
    )
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key_cols)
    )
    return df.join(existing_keys, condition, "left_anti")
