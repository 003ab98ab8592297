"""Ranking helpers for top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import round_to_cents

NUM_TOP_ITEMS = 5


def revenue_sort_order(revenue_col: str, name_col: str) -> list[Column]:
    """Return sort expressions for descending revenue, with ties broken by name and nulls last."""
    return [
        round_to_cents(revenue_col).desc_nulls_last(),
        F.col(name_col).asc_nulls_last(),
    ]


def top(
    df: DataFrame, k: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or ``per`` group, with a 1-based ``item_rank``.

    Each task keeps only its local top rows before the shuffle, so large groups do not cause skew.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("item_rank", rank).filter(F.col("item_rank") <= k)
