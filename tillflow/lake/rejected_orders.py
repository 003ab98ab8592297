"""Recover orders rejected for an invalid total by recomputing it from their line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import array_sum, round_to_cents
from tillflow.functions.nulls import all_not_null
from tillflow.operators.cleaning import decode, is_valid
from tillflow.operators.joins import flag_matches, lookup_join, null_safe_anti_join
from tillflow.schemas import (
    MESSAGE,
    MONEY,
    ORDER,
    POSITION_COLUMNS,
    TEXT,
    TIME,
    pick,
    record,
)
from tillflow.sources.datasets import load, load_messages
from tillflow.sources.topics import ORDERS
from tillflow.storage.scratch import materialize
from tillflow.storage.tables import FolderStore, Table

REPAIRED_LAKE = "repaired_lake_orders"
UNREPAIRABLE_ORDERS = "unrepairable_orders"
REPAIR_AUDIT = "order_repair_audit"

_AUDIT_SCHEMA = record(
    pick(MESSAGE, *POSITION_COLUMNS),
    order_id=TEXT,
    order_timestamp=TIME,
    old_total=MONEY,
    outcome=TEXT,
    new_total=MONEY,
)


def classify_rejected_orders(
    messages: DataFrame, lake_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Return decoded rejected order messages with an ``outcome`` and, if repaired, ``new_total``.

    For each order not already accepted or in the lake, the earliest repairable message is repaired.
    Messages whose partition and offset are in ``audit_df`` take priority, so no order is repaired
    twice.
    """
    is_rejected = ~is_valid(ORDERS).eqNullSafe(True)
    rejected_struct = F.when(is_rejected, F.struct(*MESSAGE.names, *ORDER.names)).alias(
        "rejected"
    )
    decoded_df = materialize(
        decode(messages, ORDERS).select(*ORDERS.key, rejected_struct)
    )
    accepted_keys = decoded_df.filter("rejected IS NULL").select(*ORDERS.key)
    existing_keys = accepted_keys.union(lake_df.select(*ORDERS.key)).distinct()

    has_valid_items = (F.size("items") > 0) & F.forall(
        "items", lambda item: item.subtotal >= 0
    )
    is_repairable = (all_not_null(*ORDERS.key) & has_valid_items).eqNullSafe(True)
    rejected_df = decoded_df.filter("rejected IS NOT NULL").select("rejected.*")
    repairable_df = flag_matches(
        rejected_df.filter(is_repairable), audit_df.select(*POSITION_COLUMNS), "judged"
    )
    first_position = F.min_by(
        F.struct(*POSITION_COLUMNS),
        F.struct(~F.col("judged"), "arrived_at", *POSITION_COLUMNS),
    )
    first_positions_df = repairable_df.groupBy(*ORDERS.key).agg(
        first_position.alias("first")
    )
    new_orders_df = first_positions_df.join(
        existing_keys, list(ORDERS.key), "left_anti"
    )

    is_first = F.struct(*POSITION_COLUMNS) == F.col("first")
    outcome = (
        F.when(~is_repairable, "unrepairable")
        .when(F.col("first").isNull(), "known")
        .when(is_first, "repaired")
        .otherwise("repeat")
    )
    new_total = F.when(
        is_repairable & is_first, round_to_cents(array_sum("items.subtotal"))
    )
    joined_df = lookup_join(rejected_df, new_orders_df, ORDERS.key)
    return joined_df.withColumns({"outcome": outcome, "new_total": new_total}).drop(
        "first"
    )


def repair_rejected_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair and archive rejected orders, and return the audit log of each message's outcome.

    Unrepairable messages are stored unchanged. Reruns write only new rows.
    """
    store = FolderStore.in_work_dir(spark, work_dir)
    audit_table = store.table(REPAIR_AUDIT).create(_AUDIT_SCHEMA)
    messages = load_messages(spark, data_dir, ORDERS)
    lake_df = load(spark, data_dir, "lake_orders")
    classified_df = materialize(
        classify_rejected_orders(messages, lake_df, audit_table.read())
    )

    repaired_df = classified_df.filter("outcome = 'repaired'").withColumn(
        "cart_total", F.col("new_total")
    )
    _insert_missing_rows(
        store.table(REPAIRED_LAKE).create(ORDER), repaired_df, ORDERS.key
    )
    unrepairable_df = classified_df.filter("outcome = 'unrepairable'")
    _insert_missing_rows(
        store.table(UNREPAIRABLE_ORDERS).create(MESSAGE),
        unrepairable_df,
        POSITION_COLUMNS,
    )
    _insert_missing_rows(
        audit_table,
        classified_df.withColumnRenamed("cart_total", "old_total"),
        POSITION_COLUMNS,
    )
    return audit_table.read()


def _insert_missing_rows(
    table: Table, df: DataFrame, key_columns: tuple[str, ...]
) -> None:
    existing_df = table.read()
    table.write(
        null_safe_anti_join(df.select(*existing_df.columns), existing_df, key_columns)
    )
