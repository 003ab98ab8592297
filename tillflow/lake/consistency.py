"""Detect and repair inconsistencies between stores and within individual records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import array_sum, amounts_differ
from tillflow.functions.nulls import all_not_null
from tillflow.schemas import ORDER
from tillflow.sources.datasets import load, load_tables
from tillflow.sources.topics import DELIVERIES, ORDERS
from tillflow.storage.tables import FolderStore

_ORDER_TABLES = ("serving_orders", "lake_orders")


def reconcile_orders(serving_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return order keys missing from a store, mismatched on total, or duplicated in serving."""
    serving_total = F.col("serving_total")
    lake_total = F.col("lake_total")
    combined_df = serving_df.selectExpr(
        *ORDERS.key, "cart_total AS serving_total"
    ).unionByName(
        lake_df.selectExpr(*ORDERS.key, "cart_total AS lake_total", "true AS in_lake"),
        allowMissingColumns=True,
    )
    lake_count = F.count("in_lake")
    serving_count = F.count("*") - lake_count
    totals_differ = amounts_differ(
        F.min(serving_total), F.max(lake_total)
    ) | amounts_differ(F.max(serving_total), F.min(lake_total))
    finding = (
        F.when(lake_count == 0, "missing_in_lake")
        .when(serving_count == 0, "missing_in_serving")
        .when(totals_differ, "total_differs")
        .when(serving_count > 1, "doubled_in_serving")
    )
    comparison_df = combined_df.groupBy(*ORDERS.key).agg(
        serving_count.alias("serving_rows"),
        lake_count.alias("lake_rows"),
        finding.alias("finding"),
    )
    return comparison_df.filter(all_not_null("finding"))


def repair_serving_orders(serving_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return one serving row per order id and timestamp, backfilling missing ones from the lake.

    ``origin`` records the source store. Items are serialized to JSON only for selected lake rows.
    """
    candidates = serving_df.withColumn("origin", F.lit("serving")).unionByName(
        lake_df.withColumnRenamed("items", "nested_items").withColumn(
            "origin", F.lit("lake")
        ),
        allowMissingColumns=True,
    )
    # Break ties on the non-key columns so that deduplication is deterministic.
    non_key_columns = (name for name in candidates.columns if name not in ORDERS.key)
    preferred_row = F.max(
        F.struct((F.col("origin") == "serving").alias("is_own"), *non_key_columns)
    )
    return (
        candidates.groupBy(*ORDERS.key)
        .agg(preferred_row.alias("chosen"))
        .select(*ORDERS.key, "chosen.*")
        .withColumn("items", F.coalesce("items", F.to_json("nested_items")))
        .select(*ORDER.names, "origin")
    )


def audit_totals(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose total is null, negative, unverifiable or not the line item sum."""
    total = F.col("cart_total")
    line_total = F.col("line_total")
    problem = (
        F.when(total.isNull(), "no_total")
        .when(total < 0, "negative_total")
        .when(line_total.isNull(), "unverifiable")
        .when(amounts_differ(total, line_total), "mismatch")
    )
    return (
        deliveries.select(
            *DELIVERIES.key, total, array_sum("items.subtotal").alias("line_total")
        )
        .withColumn("problem", problem)
        .filter(all_not_null("problem"))
    )


def serving_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order discrepancies between the serving store and the lake."""
    return reconcile_orders(*load_tables(spark, data_dir, *_ORDER_TABLES))


def serving_backfill_from_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the serving orders table, deduplicated and backfilled from the lake."""
    repaired_df = repair_serving_orders(*load_tables(spark, data_dir, *_ORDER_TABLES))
    return FolderStore.in_work_dir(spark, work_dir).publish(
        "repaired_orders", repaired_df
    )


def cart_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived deliveries with an invalid total, along with the sum of their line items."""
    return audit_totals(load(spark, data_dir, "lake_deliveries"))
