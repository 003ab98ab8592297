"""An orders lake that supports concurrent streaming writes, compaction and reads.

Writers never share files. The stream appends micro-batches to a landing table. Compaction moves
committed batches into a date-partitioned compacted table, which tracks a high-water mark. Readers
union the compacted table with the batches past that mark, so they see every order exactly once.
"""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.cleaning import select_valid_records
from tillflow.operators.orders import filter_new_records
from tillflow.schemas import ORDER
from tillflow.sources.datasets import load
from tillflow.sources.topics import ORDERS
from tillflow.storage.scratch import cached
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.runtime import Runtime, await_queries

LANDED_ORDERS = "landed_orders"
SETTLED_ORDERS = "settled_orders"

_BACKFILL_BATCH = BatchId("history", 0)


def start_transactional_lake(runtime: Runtime) -> StreamingQuery:
    """Backfill once from the plain Parquet lake, then append each new valid order.

    Orders are deduplicated against the lake itself rather than within a watermark, so late orders
    are never dropped and replayed history is not archived twice.
    """
    landing_table, _ = _get_or_create_tables(runtime)
    landing_table.write(
        load(runtime.spark, runtime.data_dir, "lake_orders"), _BACKFILL_BATCH
    )

    def append_new_orders(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df.dropDuplicates(list(ORDERS.key))) as deduplicated_df:
            landing_table.write(
                filter_new_records(
                    deduplicated_df, read_orders_snapshot(runtime), ORDERS
                ),
                batch_id,
            )

    orders = select_valid_records(runtime.messages(ORDERS), ORDERS, ORDER.names)
    return runtime.for_each_batch(LANDED_ORDERS, orders, append_new_orders, "5 minutes")


def read_orders_snapshot(runtime: Runtime) -> DataFrame:
    """Return a snapshot of the lake that is isolated from later appends and compactions."""
    landing_table, compacted_table = _get_or_create_tables(runtime)
    layout = compacted_table.layout()
    pending_batches = [
        batch for batch in landing_table.batches() if not layout.has_taken(batch)
    ]
    return compacted_table.read(layout).unionByName(
        landing_table.read_batches(pending_batches)
    )


def compact_orders(runtime: Runtime) -> None:
    """Compact batches landed since the last run, rewriting only the affected date partitions."""
    landing_table, compacted_table = _get_or_create_tables(runtime)
    pending_batches = [
        batch
        for batch in landing_table.batches()
        if not compacted_table.layout().has_taken(batch)
    ]
    for _, writer_batches in groupby(pending_batches, lambda batch: batch.writer):
        batches = list(writer_batches)
        compacted_table.write(
            landing_table.read_batches(batches).dropDuplicates(list(ORDERS.key)),
            batches[-1],
        )


def transactional_lake_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream archived orders into the lake during compaction, and return the final snapshot."""
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    query = start_transactional_lake(runtime)
    try:
        compact_orders(runtime)
    finally:
        await_queries(query)
    return read_orders_snapshot(runtime)


def _get_or_create_tables(runtime: Runtime) -> tuple[Table, Table]:
    store = runtime.folder_store
    landing_table = store.table(LANDED_ORDERS).create(ORDER)
    return landing_table, store.table(SETTLED_ORDERS).create(ORDER, ORDERS.key)
