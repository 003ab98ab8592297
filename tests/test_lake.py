"""Tests for data lake compaction, schema evolution, repair and recomputation."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of, values
from tests.shop import at, make_cart, make_delivery, item, order
from tillflow.lake.cold_storage import archive_old_serving_rows
from tillflow.lake.compaction import (
    RowCountMismatch,
    compact_by_date,
    compact_deliveries_lake,
)
from tillflow.lake.consistency import reconcile_orders, repair_serving_orders
from tillflow.lake.evolution import (
    append_with_schema_evolution,
    read_with_merged_schema,
)
from tillflow.lake.rejected_orders import (
    REPAIRED_LAKE,
    UNREPAIRABLE_ORDERS,
    repair_rejected_orders,
)
from tillflow.lake.transactional import (
    read_orders_snapshot,
    compact_orders,
    start_transactional_lake,
)
from tillflow.operators.cleaning import serialize_items
from tillflow.plans.revenue_windows import lake_revenue_by_location
from tillflow.schemas import ORDER
from tillflow.sources.bus import FileBus
from tillflow.sources.topics import ORDERS
from tillflow.storage.tables import Table
from tillflow.streaming.runtime import await_queries


def test_compaction_writes_one_file_per_partition_and_preserves_rows(shop, tmp_path):
    for i in range(12):
        timestamp = [at(hours=14, microseconds=-1), at(hours=14), None][i % 3]
        shop.store(
            "lake_deliveries", make_delivery(f"o{i}", timestamp, items=[None, item()])
        )
    target = Table(shop.spark, str(tmp_path / "compacted"))
    compact_by_date(shop.table("lake_deliveries"), target)
    partition_dirs = sorted(
        Path(file).parent.name for file in target.read().inputFiles()
    )
    assert [name.removeprefix("delivery_date=") for name in partition_dirs] == [
        "2025-03-03",
        "2025-03-04",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    compacted_rows = rows_of(target.read().drop("delivery_date"))
    assert_same_rows(compacted_rows, rows_of(shop.table("lake_deliveries")))


def test_compaction_is_idempotent(shop):
    shop.store(
        "lake_deliveries",
        make_delivery("a", None, items=None),
        make_delivery(None),
        make_delivery("a"),
    )
    first_run = shop.run(compact_deliveries_lake)
    assert values(first_run, "row_count", "distinct_orders", "item_lines") == [
        (1, 1, 0),
        (2, 1, 2),
    ]
    assert_same_rows(shop.run(compact_deliveries_lake), first_run)


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    deliveries_df = spark.range(40_000, numPartitions=16).select(
        F.sha1(F.col("id").cast("string")).alias("order_id"),
        F.lit(at()).alias("delivery_timestamp"),
    )
    target = Table(spark, str(tmp_path))
    compact_by_date(deliveries_df, target, file_bytes=500_000)
    assert 3 <= len(target.read().inputFiles()) <= 8


def test_compaction_is_not_committed_on_row_count_mismatch(shop, tmp_path):
    class LossyTable(Table):
        def overwrite(self, df, check):
            super().overwrite(df.limit(1), check)

    shop.store("lake_deliveries", make_delivery("a"), make_delivery("b"))
    target = LossyTable(shop.spark, str(tmp_path / "compacted"))
    with pytest.raises(RowCountMismatch):
        compact_by_date(shop.table("lake_deliveries"), target)
    assert (target.read().count(), shop.table("lake_deliveries").count()) == (0, 2)


@pytest.mark.parametrize("newer_first", [False, True])
def test_read_merges_all_schema_versions(shop, tmp_path, newer_first):
    shop.store("lake_orders", order("old"), order("new", discount_code=""))
    orders_df = shop.table("lake_orders").drop("app_version")
    path = str(tmp_path / "lake")
    old_schema_df = orders_df.filter("order_id = 'old'").drop("discount_code")
    new_schema_df = orders_df.filter("order_id = 'new'").withColumn(
        "gift_wrap", F.lit(True)
    )
    for df in (
        (new_schema_df, old_schema_df)
        if newer_first
        else (old_schema_df, new_schema_df)
    ):
        append_with_schema_evolution(df, path)
    merged_df = read_with_merged_schema(shop.spark, path, ORDER)
    assert merged_df.columns == [*ORDER.names, "gift_wrap"]
    actual = values(
        rows_of(merged_df), "order_id", "discount_code", "app_version", "gift_wrap"
    )
    assert actual == [("new", "", None, True), ("old", None, None, None)]


def test_serving_orders_repair_is_idempotent(shop):
    shop.store("serving_orders", *[order(None, None, items="[]")] * 2)
    shop.store("lake_orders", order(None, None), order("only archived"))
    lake_df = shop.table("lake_orders")
    first_run_df = repair_serving_orders(shop.table("serving_orders"), lake_df)
    origins = values(rows_of(first_run_df), "order_id", "origin")
    assert origins == [(None, "serving"), ("only archived", "lake")]
    repaired_df = first_run_df.drop("origin")
    assert_same_rows(
        rows_of(repair_serving_orders(repaired_df, lake_df).drop("origin")),
        rows_of(repaired_df),
    )
    assert (
        reconcile_orders(repaired_df, lake_df).isEmpty()
        and reconcile_orders(serialize_items(lake_df), lake_df).isEmpty()
    )


def test_rerun_overwrites_recomputed_windows(shop):
    for i in range(2):
        shop.store("lake_orders", order(f"o{i}"))
        windows = shop.run(lake_revenue_by_location)
    assert values(windows, "total_orders") == [2]


def test_snapshot_reads_see_complete_batches_during_concurrent_append_and_compaction(
    shop,
):
    shop.store("lake_orders", *(order(f"history {i}") for i in range(10)))
    for batch in range(6):
        new_orders = [order(f"{batch}/{i}", at(-60 * batch)) for i in range(10)]
        shop.send(ORDERS, *new_orders, *new_orders, order("history 0"))
    runtime = replace(shop.runtime(), bus=FileBus(shop.data_dir, max_files_per_batch=1))
    append_query = start_transactional_lake(runtime)

    def repeat_while_active(action):
        results = []
        while append_query.isActive:
            results.append(action())
        return results

    with ThreadPoolExecutor() as pool:
        compactions = pool.submit(repeat_while_active, lambda: compact_orders(runtime))
        counts = pool.submit(
            repeat_while_active, lambda: read_orders_snapshot(runtime).count()
        )
        await_queries(append_query)
    assert compactions.result() and all(count % 10 == 0 for count in counts.result())
    assert counts.result() == sorted(counts.result())
    assert read_orders_snapshot(runtime).count() == 70


def test_rejected_order_is_repaired_once_despite_out_of_order_duplicate(shop):
    corrupt_order = order(
        "mended", total=-5.0, items=[item(price=0.1), item(price=0.2)]
    )
    shop.store("lake_orders", order("archived"))
    shop.send(
        ORDERS,
        corrupt_order,
        corrupt_order,
        order("archived", total=None),
        order("sound", total=-1.0),
    )
    shop.send(
        ORDERS, order("sound"), order("hollow", total=-1.0, items=[item(), None]), b"{"
    )
    first_run = shop.run(repair_rejected_orders)
    assert values(first_run, "order_id", "outcome", "new_total") == [
        (None, "unrepairable", None),
        ("archived", "known", None),
        ("hollow", "unrepairable", None),
        ("mended", "repaired", 0.3),
        ("mended", "repeat", None),
        ("sound", "known", None),
    ]
    assert_same_rows(shop.run(repair_rejected_orders), first_run)
    shop.send(ORDERS, corrupt_order, arrived=at(-60))
    assert values(shop.run(repair_rejected_orders), "outcome").count("repaired") == 1
    assert values(rows_of(shop.runtime().read(REPAIRED_LAKE)), "cart_total") == [0.3]
    assert b"{" in values(
        rows_of(shop.runtime().read(UNREPAIRABLE_ORDERS)), "msg_value"
    )


def test_cold_storage_archives_related_cart_order_and_delivery_rows_together(shop):
    old_ts = at(days=-9)
    for purchase_id, delivered_at in (("done", old_ts), ("on its way", at())):
        shop.store("serving_carts", make_cart(purchase_id, old_ts, items=None))
        shop.store(
            "serving_orders",
            order(purchase_id, old_ts, cart_id=purchase_id, items=None),
        )
        shop.store(
            "serving_deliveries",
            make_delivery(purchase_id, delivered_at),
            make_delivery(purchase_id, None),
        )
    first_run = shop.run(archive_old_serving_rows, cutoff=at())
    assert values(
        first_run, "table_name", "event_date", "kept_rows", "archived_rows"
    ) == [
        ("serving_carts", old_ts.date(), 1, 1),
        ("serving_deliveries", None, 1, 1),
        ("serving_deliveries", old_ts.date(), 0, 1),
        ("serving_deliveries", at().date(), 1, 0),
        ("serving_orders", old_ts.date(), 1, 1),
    ]
    assert values(
        rows_of(shop.runtime().read("archived_serving_carts")), "cart_id"
    ) == ["done"]
    assert_same_rows(shop.run(archive_old_serving_rows, cutoff=at()), first_run)
