"""Multi-batch and restart tests. Each job run processes one batch from the same checkpoint."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import rows_of, values
from tests.shop import at, make_cart, make_delivery, item, order
from tillflow.session import session_settings
from tillflow.sources.datasets import load
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS
from tillflow.storage.tables import Table
from tillflow.streaming import (
    dashboard,
    delivery_times,
    fraud,
    ingest,
    lateness,
    matching,
    order_state,
    quality,
    recovery,
    revenue,
    shoppers,
)
from tillflow.streaming.runtime import await_queries
from tillflow.streaming.sizing import StateStoreConfig

SMALL_STATE_SIZING = StateStoreConfig(partitions=1, on_disk=False)
LARGE_STATE_SIZING = StateStoreConfig(partitions=3, on_disk=True)


def step(runtime, start_query, table) -> list[dict]:
    """Run a streaming query over the available data and return the rows of its output table."""
    await_queries(start_query(runtime))
    return rows_of(runtime.read(table))


@pytest.mark.parametrize("job", [ingest.orders_to_serving_table, ingest.orders_to_lake])
def test_restart_restores_watermark_and_dedup_state(shop, job):
    shop.send(
        ORDERS, order("first", at(10)), order("old", at(-600)), order("undated", None)
    )
    assert values(shop.run(job), "order_id") == ["first", "old", "undated"]
    shop.send(
        ORDERS,
        order("first", at(10)),
        order("undated", None),
        order("at watermark", at(5)),
        order("just after", at(5, microseconds=1)),
    )
    expected = ["first", "just after", "old", "undated"]
    assert values(shop.run(job), "order_id") == expected
    assert values(shop.run(job), "order_id") == expected


def test_invalid_carts_do_not_affect_dedup_state_or_watermark(shop):
    shop.send(
        CARTS, make_cart("c1", total=-50.0), make_cart("ahead", at(600), total=-50.0)
    )
    assert shop.run(ingest.carts_to_serving_table) == []
    shop.send(CARTS, make_cart("c1", total=0.0))
    assert values(shop.run(ingest.carts_to_serving_table), "cart_id") == ["c1"]


def test_cart_state_is_evicted_after_watermark_passes(shop):
    state_row_counts = []
    for minute in (0, 60, 120):
        shop.send(CARTS, *(make_cart(f"c{i}", at(minute)) for i in range(10)))
        query = lateness.start_timely_carts(shop.runtime())
        await_queries(query)
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts == [10, 20, 20]


@pytest.mark.parametrize(
    ("clock", "kept"), [("delivery_timestamp", 1), ("order_timestamp", 2)]
)
def test_fast_delivery_after_slow_one_is_dropped_unless_watermark_uses_order_time(
    shop, clock, kept
):
    runtime = replace(shop.runtime(), clocks={"deliveries": clock})
    for record in (
        make_delivery("slow", at(days=7)),
        make_delivery("quick", at(hours=2)),
    ):
        shop.send(DELIVERIES, record, record)
        stored_rows = step(
            runtime, ingest.start_raw_deliveries, ingest.RAW_DELIVERIES_TABLE
        )
    assert len(stored_rows) == kept


def test_lake_readers_ignore_uncommitted_files(shop):
    shop.send(DELIVERIES, make_delivery())
    shop.run(ingest.deliveries_to_lake)
    for path in list(
        Path(shop.work_dir).glob("lake/lake_deliveries.parquet/*.parquet")
    ):
        path.with_name(f"unfinished-{path.name}").write_bytes(path.read_bytes())
    assert len(shop.run(ingest.deliveries_to_lake)) == 1


def test_date_partitioned_lake_supports_batch_and_streaming_reads(shop):
    runtime = replace(shop.runtime(), lake_by_date=True)
    for day in range(2):
        shop.send(ORDERS, order(f"o{day}", at(days=day)), order("undated", None))
        await_queries(ingest.start_orders_lake(runtime))
        windows_df = revenue.stream_revenue_from_lake(
            shop.spark, runtime.lake_dir, shop.work_dir
        )
    assert values(rows_of(windows_df), "window_start") == [at(), at(days=1)]
    assert (
        len(list(Path(runtime.lake_dir).glob("lake_orders.parquet/order_date=*"))) == 3
    )
    lake_df = load(shop.spark, runtime.lake_dir, "lake_orders")
    assert (lake_df.columns, lake_df.count()) == (ORDERS.schema.names, 3)


def test_deduplicates_by_order_id_across_restarts(shop):
    shop.send(
        ORDERS,
        order("a", at(0)),
        order("a", at(-2)),
        order("b", None),
        order(None),
        arrived=at(60),
    )
    assert values(shop.run(ingest.stream_dedup_orders_by_id), "order_id") == ["a", "b"]
    shop.send(
        ORDERS, order("a", at(2)), order("b", at(1)), order("c", at(1)), arrived=at(60)
    )
    assert values(shop.run(ingest.stream_dedup_orders_by_id), "order_id") == [
        "a",
        "b",
        "c",
    ]


def test_window_aggregates_resume_after_restart(shop):
    shop.send(ORDERS, order("a", at(0), 1.0, location=None))
    shop.run(revenue.stream_revenue_by_location)
    shop.send(
        ORDERS,
        *(order(order_id, at(0), 4.0, location=None) for order_id in ("a", "b", None)),
    )
    windows = shop.run(revenue.stream_revenue_by_location)
    assert values(windows, "location", "total_revenue", "total_orders") == [
        (None, 9.0, 2)
    ]


def test_window_is_emitted_once_when_it_closes(shop):
    def get_final_windows():
        rows = step(
            shop.runtime(),
            revenue.start_final_revenue,
            revenue.FINAL_LOCATION_WINDOWS_TABLE,
        )
        return values(rows, "window_start", "total_orders")

    shop.send(ORDERS, order("a", at(0)), order("b", at(6, microseconds=-1)))
    assert get_final_windows() == []
    shop.send(ORDERS, order("c", at(1, microseconds=-1)), order("d", at(6)))
    assert get_final_windows() == [(at(0), 2)]
    shop.send(ORDERS, order("too late", at(0.5)))
    assert get_final_windows() == [(at(0), 2)]


def test_lake_revenue_stream_processes_new_files(shop):
    for i in range(2):
        shop.store("lake_orders", order(f"o{i}"))
        windows = shop.run(revenue.stream_revenue_from_lake)
    assert values(windows, "total_revenue", "total_orders") == [(20.0, 2)]
    shop.store("lake_orders", order("backfilled", at(-60)))
    windows = shop.run(revenue.stream_revenue_from_lake)
    assert values(windows, "window_start", "total_orders") == [(at(-60), 1), (at(), 2)]


def test_replays_sharing_work_dir_are_isolated_and_process_new_files(shop):
    shop.send(ORDERS, order("a", at(50)))
    shop.send(ORDERS, order("late", at(0)), order("b", at(50)), arrived=at(60))
    assert values(shop.run(revenue.revenue_window_changelog), "total_orders") == [1, 2]
    assert values(shop.run(revenue.category_windows_upsert), "items_sold") == [2]
    shop.send(ORDERS, order("c", at(50)), arrived=at(61))
    shop.send(ORDERS, order("d", at(50)), arrived=at(120))
    assert values(shop.run(revenue.revenue_window_changelog), "total_orders") == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("hours", [1, 3])
def test_crash_between_write_and_commit_creates_no_duplicates(shop, hours):
    for hour in range(hours):
        duplicate_order = order(f"o{max(hour - 1, 0)}", at(0))
        shop.send(
            ORDERS, order(f"o{hour}", at(0)), duplicate_order, arrived=at(hours=hour)
        )
    stored_rows = shop.run(recovery.resume_after_stop)
    expected = [(f"o{hour}", at(hours=hour)) for hour in range(hours)]
    assert values(stored_rows, "order_id", "batch_hour") == expected
    table = shop.runtime().folder_store.table(recovery.DRILL_ORDERS_TABLE)
    assert len(table.batches()) == hours


def test_late_cart_backfill_is_idempotent(shop):
    shop.send(CARTS, make_cart("on time", at(0)), make_cart("newest", at(50)))
    late_carts = [
        make_cart("on time", at(0)),
        make_cart("lost", at(1)),
        make_cart("lost", at(1)),
        make_cart(None, at(1)),
    ]
    shop.send(CARTS, *late_carts, arrived=at(60))
    for _ in range(2):
        recovered = shop.run(lateness.late_cart_backfill)
        assert values(recovered, "cart_id", "copies") == [(None, 1), ("lost", 2)]


def test_late_revenue_loss_reconciles_with_streamed_revenue(shop):
    shop.send(ORDERS, order("on time", at(0), 1.0), order("newest", at(50), 2.0))
    shop.send(
        ORDERS, order("on time", at(0), 1.0), order("lost", at(45), 4.0), arrived=at(60)
    )
    streamed_revenue = sum(
        values(shop.run(revenue.revenue_changelog_latest), "total_revenue")
    )
    [loss_row] = shop.report(lateness.late_revenue_loss)
    assert (streamed_revenue, loss_row["lost_revenue"], loss_row["total_revenue"]) == (
        3.0,
        4.0,
        7.0,
    )


def test_cart_order_join_matches_regardless_of_arrival_order(shop):
    shop.send(CARTS, make_cart("waits", at(0)))
    shop.send(ORDERS, order("early", at(2), cart_id="follows"))
    assert shop.run(matching.stream_cart_order_matches) == []
    shop.send(CARTS, make_cart("follows", at(1)), make_cart("waits", at(0)))
    shop.send(
        ORDERS,
        order("last moment", at(30), cart_id="waits"),
        order("too slow", at(30, microseconds=1), cart_id="waits"),
    )
    matches = shop.run(matching.stream_cart_order_matches)
    assert values(matches, "order_id", "seconds_to_order") == [
        ("early", 60),
        ("last moment", 1800),
    ]


@pytest.mark.parametrize("sizing", [SMALL_STATE_SIZING, LARGE_STATE_SIZING])
def test_cart_behind_watermark_joins_each_on_time_order_once(shop, sizing):
    runtime = replace(shop.runtime(), sizing=sizing)

    def get_matched_order_ids():
        rows = step(
            runtime,
            matching.start_cart_order_matches,
            matching.CART_ORDER_MATCHES_TABLE,
        )
        return values(rows, "order_id")

    shop.send(CARTS, make_cart("c1", at(0.5)), make_cart("newest", at(60)))
    shop.send(ORDERS, order("first", at(30)), order(None, at(35.25), cart_id=None))
    assert get_matched_order_ids() == ["first"]
    # The watermark is now 15 seconds into the minute that contains these orders.
    shop.send(
        ORDERS,
        order("late", at(30.25)),
        *(order(order_id, at(30.3)) for order_id in "ABCDEF"),
    )
    assert get_matched_order_ids() == [*"ABCDEF", "first"]
    shop.send(
        ORDERS,
        order("A", at(30.3)),
        *(order(order_id, at(30.5)) for order_id in "GHIJKL"),
    )
    assert get_matched_order_ids() == [*"ABCDEFGHIJKL", "first"]


def test_cart_order_join_excludes_nulls_and_duplicates(shop):
    shop.send(
        CARTS,
        make_cart("c1"),
        make_cart("c1"),
        make_cart("c1", at(0.5)),
        make_cart("c1", None),
        make_cart(None),
    )
    shop.send(
        CARTS,
        make_cart("either"),
        make_cart("or"),
        make_cart("corrupt", total=-1.0),
        None,
    )
    shop.send(
        ORDERS,
        order("o1", at(0.25)),
        order("o1", at(0.25)),
        order("o1", at(0.75)),
        None,
    )
    shop.send(
        ORDERS, order(None), order("undated", None), order("no cart", cart_id=None)
    )
    shop.send(ORDERS, order("o2", cart_id="either"), order("o3", cart_id="corrupt"))
    shop.send(ORDERS, order("o2", cart_id="or"))
    matches = values(
        shop.run(matching.stream_cart_order_matches), "order_id", "seconds_to_order"
    )
    assert matches == [("o1", 15), ("o1", 15), ("o1", 45), ("o2", 0)]


def test_hot_join_key_spanning_hours_emits_each_pair_once(shop):
    cart_seconds = range(-9000, 9000, 225)
    order_seconds = range(-9000, 9000, 150)
    shop.send(CARTS, *(make_cart("c1", at(seconds=second)) for second in cart_seconds))
    shop.send(ORDERS, *(order("o1", at(seconds=second)) for second in order_seconds))
    expected = [
        (at(seconds=a), at(seconds=b))
        for a in cart_seconds
        for b in order_seconds
        if 0 <= b - a <= 1800
    ]
    matches = shop.run(matching.stream_cart_order_matches)
    assert values(matches, "cart_time", "order_timestamp") == expected


@pytest.mark.parametrize("sizing", [SMALL_STATE_SIZING, LARGE_STATE_SIZING])
def test_cart_is_abandoned_only_after_both_watermarks_pass_its_expiry(shop, sizing):
    runtime = replace(shop.runtime(), sizing=sizing)

    def get_abandoned_cart_ids():
        rows = step(runtime, matching.start_expired_carts, matching.EXPIRED_CARTS_TABLE)
        return values(rows, "cart_id")

    shop.send(
        CARTS,
        make_cart("left", at(0)),
        make_cart("bought", at(0)),
        make_cart("newest", at(100)),
    )
    shop.send(ORDERS, order("other", at(34), cart_id="unknown"))
    assert get_abandoned_cart_ids() == []
    # Only the global watermark is checkpointed, so both streams need new data after a restart.
    shop.send(CARTS, make_cart("newest", at(100)))
    shop.send(
        ORDERS, order("a", at(30), cart_id="bought"), order("b", at(40), cart_id="left")
    )
    assert get_abandoned_cart_ids() == ["left"]
    assert values(rows_of(matching.get_pending_carts(runtime)), "cart_id") == ["newest"]


def test_provisionally_abandoned_carts_can_still_convert(shop):
    def get_abandoned_cart_ids():
        return values(shop.run(matching.stream_abandoned_carts), "cart_id")

    shop.send(
        CARTS,
        make_cart("hesitant", at(0)),
        make_cart("left", at(0)),
        make_cart("quick", at(0)),
    )
    shop.send(ORDERS, order("a", at(1), cart_id="quick"))
    assert get_abandoned_cart_ids() == ["hesitant", "left"]
    shop.send(CARTS, make_cart("tomorrow", at(days=1)))
    shop.send(ORDERS, order("b", at(25), cart_id="hesitant"))
    assert get_abandoned_cart_ids() == get_abandoned_cart_ids() == ["left", "tomorrow"]


def test_delivery_times_aggregate_across_batches_and_retain_fast_deliveries(shop):
    shop.send(
        ORDERS,
        order("slow"),
        order("a", at(0)),
        order("b", at(0)),
        order("over", at(0)),
    )
    shop.send(DELIVERIES, make_delivery("slow", at(days=7)))
    shop.send(DELIVERIES, make_delivery("a", at(60)), make_delivery("c", at(90)))
    shop.run(delivery_times.stream_delivery_performance)
    shop.send(ORDERS, order("c", at(0)))
    shop.send(
        DELIVERIES,
        make_delivery("b", at(90)),
        make_delivery("over", at(days=7, microseconds=1)),
    )
    hourly_stats = shop.run(delivery_times.stream_delivery_performance)
    assert values(hourly_stats, "avg_delivery_minutes", "completed_deliveries") == [
        (80, 3),
        (10080, 1),
    ]


@pytest.mark.parametrize(
    "name",
    [delivery_times.HOURLY_DELIVERY_TIMES_TABLE, delivery_times.TRIP_EVENTS_TABLE],
)
def test_crash_after_either_write_does_not_double_count_deliveries(
    shop, monkeypatch, name
):
    original_write = Table.write

    def write_and_crash(table, df, batch_id):
        original_write(table, df, batch_id)
        if table.root.uri.endswith(name):
            raise OSError("crashed")

    shop.send(ORDERS, order("a", at(0)))
    shop.send(DELIVERIES, make_delivery("a", at(60)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Table, "write", write_and_crash)
        shop.run(delivery_times.stream_delivery_performance)
    shop.send(ORDERS, order("a", at(0)), order("a", at(20)))
    hourly_stats = shop.run(delivery_times.stream_delivery_performance)
    assert values(hourly_stats, "avg_delivery_minutes", "completed_deliveries") == [
        (50, 2)
    ]


def test_session_stays_open_across_restarts_until_inactivity_gap(shop):
    def get_reported_and_closed_sessions():
        reported = shop.run(shoppers.stream_cart_sessions)
        closed = rows_of(shop.runtime().read(shoppers.CART_SESSIONS))
        return values(reported, "first_cart", "carts"), values(closed, "first_cart")

    second_start = at(60, microseconds=1)
    shop.send(CARTS, make_cart("a", at(0)))
    assert get_reported_and_closed_sessions() == ([(at(0), 1)], [])
    shop.send(
        CARTS,
        make_cart("b", at(30)),
        make_cart("c", second_start),
        make_cart("d", at(70)),
    )
    assert get_reported_and_closed_sessions() == (
        [(at(0), 2), (second_start, 2)],
        [at(0)],
    )
    shop.send(CARTS, make_cart("e", at(days=1)))
    assert get_reported_and_closed_sessions() == (
        [(at(0), 2), (second_start, 2), (at(days=1), 1)],
        [at(0), second_start],
    )


def test_lifetime_totals_deduplicate_orders_and_rewrite_only_changed_customers(shop):
    shop.store("lake_orders", order("old", at(-9), 1.0), order("old", at(-8), 7.0))
    shop.store("lake_orders", order("idle", user_id="u2"))
    shop.send(ORDERS, order("old", at(-20), 9.0), order("new", at(0), 2.0))
    with session_settings(shop.spark, {"spark.sql.shuffle.partitions": 16}):
        shop.run(shoppers.stream_customer_totals)
    shop.send(
        ORDERS,
        order("new", at(days=30), 2.0),
        order("old"),
        order("newer", at(-99), 4.0),
    )
    totals = shop.run(shoppers.stream_customer_totals)
    assert values(totals, *totals[0]) == [("u1", 3, 7.0, 2), ("u2", 1, 10.0, 0)]
    table = shoppers.customer_totals_table(shop.runtime())
    latest_version_path = f"{table.root.uri}/edition={table.layout().edition}"
    assert values(rows_of(shop.spark.read.parquet(latest_version_path)), "user_id") == [
        "u1"
    ]


def test_delivery_is_buffered_until_its_order_arrives(shop):
    def get_order_state():
        rows = shop.run(order_state.order_state_upsert)
        return values(
            rows, "order_id", "order_timestamp", "status", "delivery_timestamp"
        )

    shop.store("lake_orders", order("a", at(5)))
    shop.send(DELIVERIES, make_delivery("b", at(90)))
    assert get_order_state() == [("a", at(5), "Pending", None)]
    shop.send(ORDERS, order("a", at(1)), order("a", None), order("b", None))
    shop.send(DELIVERIES, make_delivery("a", None), make_delivery("b", at(80)))
    assert get_order_state() == [
        ("a", at(1), "Delivered", None),
        ("b", None, "Delivered", at(80)),
    ]


def test_later_batch_reranks_items_in_affected_windows(shop):
    shop.send(
        ORDERS,
        order("a", at(0), items=[item("Lamp", price=5.0), item("Saw", price=4.0)]),
    )
    shop.run(dashboard.stream_sliding_top_items)
    shop.send(ORDERS, order("b", at(10), items=[item("Saw", price=2.0)]))
    rankings = shop.run(dashboard.stream_sliding_top_items)
    top_ranked = values(
        [row for row in rankings if row["item_rank"] == 1],
        "window_end",
        "total_revenue",
    )
    assert top_ranked == list(
        zip(map(at, range(1, 26)), [5.0] * 10 + [6.0] * 5 + [2.0] * 10)
    )
    assert len(rankings) == 15 * 2 + 10


def test_sliding_kpis_resume_after_restart(shop):
    for order_id, line_items in (
        ("a", [item(price=4.0), None]),
        ("b", [item(price=2.0)]),
    ):
        shop.send(ORDERS, order(order_id, items=line_items))
        kpis = shop.run(dashboard.stream_sliding_sales_kpis)
    assert (
        values(kpis, "total_sales", "total_revenue", "avg_price")
        == [(3, 6.0, 3.0)] * 15
    )


def test_live_sales_payload_uses_wall_clock_window(shop):
    runtime = shop.runtime()

    def get_chart_data():
        await_queries(dashboard.start_conversions(runtime))
        [row] = step(runtime, dashboard.start_live_sales, dashboard.LIVE_SALES_TABLE)
        return json.loads(row["payload"])["chart"]

    shop.send(ORDERS, order("stale", datetime.now(UTC) - timedelta(minutes=16)))
    assert get_chart_data() == []
    shop.send(ORDERS, order("fresh", datetime.now(UTC)))
    assert get_chart_data() == [{"item": "Lamp", "sales": 1, "revenue": 10.0}]


@pytest.mark.parametrize("sizing", [SMALL_STATE_SIZING, LARGE_STATE_SIZING])
def test_order_burst_across_batches_produces_one_alert(shop, sizing):
    runtime = replace(shop.runtime(), sizing=sizing)
    alerts_by_batch = []
    for order_ids, location, total in (
        ("aabc", "Town", 1.0),
        ("cde", None, 9.0),
        ("ef", "City", 2.0),
    ):
        shop.send(
            ORDERS,
            *(
                order(order_id, at(1), total, location=location)
                for order_id in order_ids
            ),
        )
        alerts = step(runtime, fraud.start_velocity_alerts, fraud.VELOCITY_ALERTS_TABLE)
        alerts_by_batch.append(
            values(alerts, "distinct_orders", "distinct_locations", "largest_total")
        )
    assert alerts_by_batch == [[], [(5, 1, 9.0)], [(6, 2, 9.0)]]


def test_every_message_is_quarantined_or_accepted_once(shop):
    # Synthetic corrupt payloads.
    shop.send(
        CARTS, b"\xffbroken", make_cart(total=None), make_cart(total=0.0), key=b"k"
    )
    shop.run(quality.quarantine_bad_messages)
    shop.send(ORDERS, order(total=-1.0), order(total=-1.0))
    shop.send(DELIVERIES, make_delivery(cart_total=-1.0), None)
    rejected = shop.run(quality.quarantine_bad_messages)
    assert values(rejected, "topic", "reason") == [
        ("carts", "no_total"),
        ("carts", "unreadable"),
        ("deliveries", "unreadable"),
        *[("orders", "negative_total")] * 2,
    ]
    assert "�broken" in values(rejected, "payload")
    quarantined = rows_of(quality.read_quarantined_messages(shop.runtime()))
    assert (b"k", b"\xffbroken") in values(quarantined, "msg_key", "msg_value")
    accepted = rows_of(quality.read_accepted_messages(shop.runtime()))
    assert values(accepted, "topic") == ["carts", "deliveries"]


def test_hot_key_duplicates_are_reduced_before_stateful_dedup(shop):
    runtime = shop.runtime()
    for other_id in ("b", "c"):
        shop.send(ORDERS, *[order("a")] * 200, order(other_id))
        query = ingest.start_live_orders(runtime)
        await_queries(query)
    assert values(rows_of(runtime.read(ingest.LIVE_ORDERS_TABLE)), "order_id") == [
        "a",
        "b",
        "c",
    ]
    [state_operator] = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 1)
