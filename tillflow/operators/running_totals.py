"""Running totals over a whole table, without a single-partition sort of its rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_totals(
    df: DataFrame, block: Column, order_by: Column, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add one column per entry in ``amounts``, holding its sum over all preceding rows.

    Rows are ordered by ``block``, which must not be null, then by ``order_by``. Blocks are summed
    independently, so only one row per block goes to a single partition. ``df`` is scanned twice.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.orderBy("_block").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy("_block").orderBy(order_by).rowsBetween(*preceding_frame)
    )

    df = df.withColumn("_block", block)
    block_totals = df.groupBy("_block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = (
        F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(name) for name in amounts
    )
    running_totals = {
        name: F.col("_carried")[name] + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    joined = df.join(
        block_totals.select("_block", F.struct(*offsets).alias("_carried")), "_block"
    )
    return joined.withColumns(running_totals).drop("_block", "_carried")
