"""Scalability and fault tolerance tests: query plans, data skew, state size and task retries."""

import re
from dataclasses import replace
from math import prod
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of, values
from tests.shop import at, make_cart, make_delivery, order
from tillflow.operators.cleaning import deduplicate_within_batches, select_valid_records
from tillflow.operators.joins import lookup_join, salted_lookup_join
from tillflow.operators.revenue import (
    LOCATION_FIELDS,
    LOCATION_KEY,
    aggregate_revenue_by_location,
)
from tillflow.operators.timeline import time_bounds
from tillflow.operators.trips import aggregate_trip_times
from tillflow.plans import carts, customers, dashboard, deliveries, sales, topic_traffic
from tillflow.session import session_settings
from tillflow.sources.datasets import load_messages, load_time_range
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS
from tillflow.storage.files import get_shared_root
from tillflow.storage.scratch import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    materialize,
)
from tillflow.streaming import (
    delivery_times,
    ingest,
    matching,
    monitoring,
    order_state,
    shoppers,
)
from tillflow.streaming.catch_up import catch_up_in_limited_batches
from tillflow.streaming.consumers import build_consumer_report, start_consumers
from tillflow.streaming.fraud import fraud_detection
from tillflow.streaming.runtime import TriggerConfig, await_queries
from tillflow.streaming.sizing import StateStoreConfig


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so plans match those for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 8,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 5000) END AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(
        key_expr, "sha1(string(id)) AS body"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (carts.abandoned_carts, 3),
        (carts.abandoned_carts_strict, 3),
        (customers.customer_order_summary, 3),
        (deliveries.delivery_performance, 5),
        (deliveries.delivery_promise_breaches, 1),
        (deliveries.order_delivery_durations, 2),
        (deliveries.open_order_backlog, 4),
        (sales.revenue_rollup, 3),
        (sales.top_items_by_location, 3),
        (topic_traffic.approx_hot_keys, 2),
    ],
)
def test_report_plans_avoid_python_udfs_and_limit_shuffles(
    shop, without_broadcasts, plan_of, job, most_shuffles
):
    plan = plan_of(job(shop.spark, shop.data_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
    assert (
        1 <= len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= most_shuffles
    )


def test_dashboard_uses_predicate_pushdown_and_top_k_sort(shop, plan_of):
    plan = plan_of(dashboard.dashboard_top_items(shop.spark, shop.data_dir, as_of=at()))
    assert "GreaterThan(order_time" in plan and "TakeOrderedAndProject" in plan


def test_top_items_prunes_unused_nested_fields(shop, plan_of):
    plan = plan_of(sales.top_items_by_location(shop.spark, shop.data_dir))
    assert "items:array<struct<item_name:string,subtotal:double>>" in plan
    assert "WindowGroupLimit" in plan


def test_filters_do_not_reparse_payloads(shop, plan_of):
    valid_df = select_valid_records(
        shop.table(CARTS.archive), CARTS, ["user_id", "timestamp"]
    )
    plan = plan_of(valid_df.filter("user_id <> '' AND timestamp IS NOT NULL"))
    assert plan.count('{"body":[') == 1


def test_small_archive_is_partitioned_for_parallel_decoding(spark, sample_root):
    messages_df = load_messages(spark, str(sample_root / "sf0.1"), CARTS)
    assert (
        max_partition_fraction(messages_df) < 0.5
        or spark.sparkContext.defaultParallelism <= 2
    )


def test_lookup_join_allows_aqe_skew_handling(
    spark, without_broadcasts, plan_of, skewed
):
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    lookup_df = skewed.groupBy("key").count()
    with session_settings(spark, skew_join_settings):
        joined_df = lookup_join(skewed, lookup_df, ["key"])
        assert_same_rows(
            rows_of(joined_df), rows_of(skewed.join(lookup_df, "key", "left"))
        )
    assert "skew=true" in plan_of(joined_df)


def test_salted_lookup_join_distributes_hot_and_null_keys(
    spark, without_broadcasts, skewed
):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("rows"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_lookup_join(skewed, lookup_df, "key", "rows")
        assert_same_rows(
            rows_of(joined_df), rows_of(skewed.join(lookup_df, "key", "left"))
        )
        assert max_partition_fraction(joined_df) < 0.16


@pytest.mark.parametrize("excess", [0, 1])
def test_broadcast_if_small_respects_size_limit(
    without_broadcasts, plan_of, skewed, excess
):
    lookup_df = broadcast_if_small(
        skewed.select("key").distinct(), BROADCAST_LIMIT_BYTES + excess
    )
    assert ("Broadcast" in plan_of(skewed.join(lookup_df, "key"))) == (excess == 0)


def test_deduplicate_within_batches_keeps_latest_row_per_key(spark):
    rows = [
        ("a", at(1)),
        ("a", None),
        ("a", at(2)),
        (None, at(0)),
        (None, at(3)),
        ("b", None),
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp").coalesce(1)
    deduplicated = rows_of(deduplicate_within_batches(df, ["key"], "time"))
    assert values(deduplicated, "key", "time") == [
        (None, at(3)),
        ("a", at(2)),
        ("b", None),
    ]


def test_trip_aggregation_avoids_join_explosion_on_hot_order_id(spark):
    row_count, step_minutes = 100_000, 0.001
    orders_df = spark.range(row_count).selectExpr(
        "'flood' AS order_id",
        "timestamp_millis(60 * id) AS time",
        "'Urgent' AS delivery_speed",
    )
    hourly_stats = rows_of(
        aggregate_trip_times(orders_df, orders_df.drop("delivery_speed"), max_hours=1)
    )
    pair_counts_by_gap = {
        steps * step_minutes: row_count - steps for steps in range(60_001)
    }
    actual = values(hourly_stats, "avg_delivery_minutes", "completed_deliveries")
    assert sum(pair_count for _, pair_count in actual) == sum(
        pair_counts_by_gap.values()
    )
    assert sum(map(prod, actual)) == pytest.approx(
        sum(map(prod, pair_counts_by_gap.items())), rel=1e-9
    )


def test_stream_started_on_one_row_distributes_later_spike_across_partitions(
    shop, without_broadcasts
):
    shop.send(CARTS, make_cart("first"))
    shop.run(ingest.carts_to_serving_table)
    shop.send(
        CARTS, *(make_cart("hot" if i % 3 == 0 else f"c{i}") for i in range(6000))
    )
    query = ingest.start_raw_carts(shop.runtime())
    await_queries(query)
    [state_op] = query.lastProgress.stateOperators
    assert (
        state_op.numRowsTotal,
        state_op.customMetrics["numDroppedDuplicateRows"],
    ) == (4002, 0)
    assert "rocksdbPutCount" in state_op.customMetrics
    partition_counts = rows_of(
        shop.runtime()
        .state(ingest.RAW_CARTS_TABLE, "dedupe")
        .groupBy("partition_id")
        .count()
    )
    assert len(partition_counts) == 8 and max(values(partition_counts, "count")) < 600


def test_orders_for_hot_cart_are_stored_once_across_salted_keys(
    shop, without_broadcasts
):
    shop.send(CARTS, make_cart("c1"))
    shop.send(ORDERS, *(order("o1", at(seconds=second)) for second in range(400)))
    assert len(shop.run(matching.stream_cart_order_matches)) == 400
    order_state_df = shop.runtime().state(
        matching.CART_ORDER_MATCHES_TABLE, "symmetricHashJoin", joinSide="right"
    )
    rows_per_key = values(rows_of(order_state_df.groupBy("key").count()), "count")
    assert sum(rows_per_key) == 400 and max(rows_per_key) < 130


def test_cart_is_buffered_once_and_replicated_only_for_its_orders(shop):
    shop.send(CARTS, *(make_cart(f"c{i}", at(-1)) for i in range(100)))
    shop.send(ORDERS, *[order(cart_id="c1")] * 500)
    query = matching.start_cart_order_matches(shop.runtime())
    await_queries(query)
    state_ops = query.lastProgress.stateOperators
    join_ops = [op for op in state_ops if op.operatorName == "symmetricHashJoin"]
    assert sum(op.numRowsUpdated for op in join_ops) <= 105
    assert all(op.numStateStoreInstances == op.numShufflePartitions for op in join_ops)
    assert not any(op.customMetrics.get("numDroppedDuplicateRows") for op in state_ops)


def test_matching_evicts_state_older_than_watermark(shop):
    state_row_counts = []
    for hour in range(3):
        cart_ids = [f"{hour}/{i}" for i in range(1 if hour else 50)]
        shop.send(CARTS, *(make_cart(cart_id, at(hours=hour)) for cart_id in cart_ids))
        shop.send(
            ORDERS,
            *(order(cart_id, at(hours=hour), cart_id=cart_id) for cart_id in cart_ids),
        )
        query = matching.start_cart_order_matches(shop.runtime())
        await_queries(query)
        state_row_counts.append(
            [op.numRowsTotal for op in query.lastProgress.stateOperators]
        )
    assert min(state_row_counts[0]) >= 50 and max(state_row_counts[-1]) < 20


def test_matching_does_not_preallocate_disk_for_small_state_stores(shop):
    spark_utils = getattr(shop.spark._jvm, "org.apache.spark.util.Utils")
    local_dir = Path(spark_utils.getLocalDir(shop.spark._jsc.sc().conf()))
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    shop.send(CARTS, make_cart())
    query = matching.start_cart_order_matches(
        replace(shop.runtime(), pace=TriggerConfig.EAGER)
    )
    try:
        query.processAllAvailable()
        new_manifests = set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        assert max(512 * file.stat().st_blocks for file in new_manifests) < 1 << 20
    finally:
        query.stop()


def test_catch_up_computes_batch_time_bounds_without_hash_shuffle(
    shop, plan_of, monkeypatch
):
    bounds_dfs = []

    def spy_time_bounds(df, time_col):
        bounds_dfs.append(df.agg(F.min(time_col), F.max(time_col)))
        return time_bounds(df, time_col)

    monkeypatch.setattr("tillflow.operators.orders.time_bounds", spy_time_bounds)
    shop.send(ORDERS, order(), order())
    assert values(shop.run(catch_up_in_limited_batches), "stored") == [False, True]
    assert bounds_dfs and not any(
        "hashpartitioning" in plan_of(bounds_df) for bounds_df in bounds_dfs
    )


def test_consumer_report_scans_each_topic_once(shop, plan_of):
    await_queries(*start_consumers(shop.runtime()))
    plan = plan_of(build_consumer_report(shop.runtime()))
    for topic in (CARTS, ORDERS, DELIVERIES):
        assert plan.count(f"{shop.data_dir}/{topic.archive}.parquet") == 1


@pytest.mark.parametrize(
    "job",
    [order_state.order_state_upsert, fraud_detection, shoppers.stream_customer_totals],
)
def test_full_history_tables_use_no_state_store_and_read_without_shuffle(
    shop, plan_of, job
):
    for day in range(3):
        shop.send(ORDERS, order("again"), order(f"o{day}", at(days=day)))
        result_df = job(shop.spark, shop.data_dir, shop.work_dir)
    assert "Exchange" not in plan_of(result_df)
    assert not list(Path(shop.work_dir).glob("checkpoints/*/state"))


def test_trip_batch_matches_only_pending_events_within_join_window(shop):
    shop.send(
        ORDERS,
        *(order("o1", at(days=day)) for day in (0, 20, 23, 30)),
        order("o2", at(days=30)),
    )
    shop.send(DELIVERIES, make_delivery("o1", at(days=30)))
    shop.run(delivery_times.stream_delivery_performance)
    pending_table = shop.runtime().folder_store.table(delivery_times.TRIP_EVENTS_TABLE)
    matched_df = delivery_times.find_matching_pending_events(
        pending_table.read().filter("NOT is_order"), pending_table, 7 * 24
    )
    assert values(rows_of(matched_df.filter("is_order")), "time") == [
        at(days=23),
        at(days=30),
    ]


def test_expired_trip_events_are_pruned(shop):
    for day in (0, 10, 20, 30):
        shop.send(ORDERS, order(f"o{day}", at(days=day)))
        shop.send(DELIVERIES, make_delivery(f"o{day}", at(days=day)))
        await_queries(
            delivery_times.start_delivery_times(shop.runtime(), prune_every=2)
        )
    pending_events = rows_of(shop.runtime().read(delivery_times.TRIP_EVENTS_TABLE))
    assert values(pending_events, "order_id") == ["o20", "o20", "o30", "o30"]
    hourly_stats = rows_of(
        shop.runtime().read(delivery_times.HOURLY_DELIVERY_TIMES_TABLE)
    )
    assert values(hourly_stats, "completed_deliveries") == [1] * 4


def test_progress_metrics_retain_only_keys_within_deduplication_window(shop):
    for hour in range(4):
        shop.send(
            CARTS,
            *(make_cart(f"c{i}", at(hours=hour)) for i in range(10)),
            arrived=at(hours=hour),
        )
    shop.run(monitoring.stream_progress_metrics)
    assert shop.runtime().read("recent_carts").count() == 20


@pytest.mark.parametrize("by_date", [False, True])
def test_load_time_range_filters_rows_and_prunes_date_partitions(
    shop, plan_of, by_date
):
    runtime = replace(shop.runtime(), lake_by_date=by_date)
    shop.send(
        ORDERS,
        *(order(f"o{day}", at(days=day)) for day in range(4)),
        order("undated", None),
    )
    await_queries(ingest.start_orders_lake(runtime))
    orders_df = load_time_range(
        shop.spark, runtime.lake_dir, "lake_orders", at(days=1), at(days=3)
    )
    assert values(rows_of(orders_df), "order_id") == ["o1", "o2"]
    assert (
        bool(re.search(r"PartitionFilters: \[.*order_date", plan_of(orders_df)))
        == by_date
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("on_disk", [False, True])
def test_task_retries_after_state_commit_do_not_change_totals(shop, on_disk):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_task_failure(batch_df, _):
        return batch_df.mapInArrow(fail_after_first_attempt, batch_df.schema)

    runtime = replace(
        shop.runtime(), sizing=StateStoreConfig(partitions=2, on_disk=on_disk)
    )
    totals_df = aggregate_revenue_by_location(runtime.records(ORDERS, LOCATION_FIELDS))
    table = runtime.folder_store.table("totals").create(totals_df.schema, LOCATION_KEY)
    for order_ids in ("abc", "cde"):
        shop.send(ORDERS, *map(order, order_ids))
        await_queries(
            runtime.write(
                "totals", totals_df, table, "1 second", "update", inject_task_failure
            )
        )
    assert values(rows_of(table.read()), "total_revenue", "total_orders") == [(50.0, 5)]
