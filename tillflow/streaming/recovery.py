"""Recovery drill: verify on real data that a crash between write and commit is safe."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.topics import ORDERS
from tillflow.storage.tables import BatchId, Table
from tillflow.streaming.replay import Replay, arrival_hour
from tillflow.streaming.runtime import Runtime

DRILL_ORDERS_TABLE = "drill_orders"

_ORDER_COLUMNS = ("order_id", "order_timestamp", "location", "cart_total")


class InjectedFailure(RuntimeError):
    """Raised to fail a query after a batch is written but before its checkpoint commit."""


class _FaultInjectingTable(Table):
    """A table that raises ``InjectedFailure`` right after writing the specified batch."""

    def __init__(self, spark: SparkSession, path: str, crash_after: int):
        super().__init__(spark, path)
        self.crash_after = crash_after
        self.crashed = False

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        super().write(rows, batch)
        if batch.number == self.crash_after:
            self.crashed = True
            raise InjectedFailure(f"stopping after batch {batch.number}, as planned")


def _start_recovery_drill(runtime: Runtime, table: Table) -> StreamingQuery:
    orders = runtime.records(ORDERS, [*_ORDER_COLUMNS, "arrived_at"])
    output_df = orders.select(*_ORDER_COLUMNS, arrival_hour().alias("batch_hour"))
    return runtime.write(
        DRILL_ORDERS_TABLE, output_df, table.create(output_df.schema), every="5 seconds"
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_after_batches: int = 2,
) -> DataFrame:
    """Replay orders by hour, crash between a write and its commit, then restart and finish.

    The restarted query reprocesses the uncommitted batch to rebuild its state. Table writes are
    idempotent per batch, so the result matches that of an uninterrupted run.
    """
    runtime = Runtime.over_archive(spark, data_dir, work_dir)
    table = runtime.folder_store.table(DRILL_ORDERS_TABLE)
    replay = Replay(runtime, DRILL_ORDERS_TABLE, {ORDERS: _ORDER_COLUMNS})
    replay.cut_new_files()
    last_batch = min(stop_after_batches, len(replay.pending())) - 1
    failing_table = _FaultInjectingTable(spark, table.root.uri, last_batch)
    try:
        replay.run(partial(_start_recovery_drill, table=failing_table))
    except StreamingQueryException:
        if not failing_table.crashed:
            raise
    replay.run(partial(_start_recovery_drill, table=table))
    return table.read()
