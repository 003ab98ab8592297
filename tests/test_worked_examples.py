"""Test jobs against hand-computed results, covering nulls, ties, boundaries and duplicates."""

from datetime import date

import pytest

from tests.comparing import values
from tests.shop import at, make_cart, make_delivery, item, order
from tillflow.jobs import discover_jobs
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
MIDNIGHT = at(hours=14)
ONE_MICROSECOND = {"microseconds": 1}


@pytest.fixture
def result(shop):
    def run_job(job_name: str) -> list[tuple]:
        rows = shop.report(discover_jobs()[job_name])
        return values(rows, *rows[0])

    return run_job


def stored(record: dict, items: str | None = None) -> dict:
    """Return the record in serving table format, with ``items`` as a JSON string or null."""
    return record | {"items": items}


def test_cart_is_abandoned_unless_matched_by_order_with_non_null_id(shop, result):
    cart_ids = ["bought", "unnumbered", "Bought", "Bought", None]
    shop.store("serving_carts", *(stored(make_cart(cart_id)) for cart_id in cart_ids))
    orders = [("o1", "bought"), (None, "bought"), (None, "unnumbered"), ("o2", None)]
    shop.store(
        "serving_orders",
        *(stored(order(order_id, cart_id=cart_id)) for order_id, cart_id in orders * 2),
    )
    abandoned_ids = [None, "Bought", "Bought", "unnumbered"]
    assert result("abandoned_carts_strict") == [
        (cart_id, "u1", at(), None) for cart_id in abandoned_ids
    ]


def test_abandoned_value_counts_item_once_per_cart_and_sums_all_lines(shop, result):
    repeated_json = '[{"item_name":"Saw","quantity":2,"subtotal":8},{"item_name":"Saw","quantity":1},null]'
    distinct_json = (
        '[{"item_name":"Saw","quantity":5},{"item_name":"Lamp","quantity":1}]'
    )
    carts = [
        ("left", repeated_json),
        ("left", repeated_json),
        ("c1", distinct_json),
        ("cut off", repeated_json[:-1]),
        ("none", None),
    ]
    shop.store(
        "serving_carts",
        *(stored(make_cart(cart_id), items) for cart_id, items in carts),
    )
    shop.store("serving_orders", stored(order()))
    assert result("abandoned_value_by_item") == [
        ("Lamp", 1, 0, 0, 0.0),
        ("Saw", 2, 1, 3, 8.0),
    ]


def test_duplicate_cart_counts_as_one_cart_two_orders_and_one_delivered_id(
    shop, result
):
    # The MD5 of "a" starts with 0cc175b9, which is 77 modulo 100; that of "g" gives 19.
    shop.send(
        CARTS,
        make_cart("a"),
        make_cart("g", total=7.0),
        make_cart(None, location=None),
        b"{",
    )
    shop.send(CARTS, make_cart("g", total=7.0), arrived=at(1))
    shop.send(CARTS, make_cart("g", total=-7.0), arrived=at(2))
    assert result("cart_to_delivery_end_to_end") == [
        (None, 1, 1, 0, 0.0, 0),
        ("Town", 2, 1, 2, 14.0, 1),
    ]


def test_cart_total_audit_reports_first_failed_check(shop, result):
    cases = {
        "a": (None, None),
        "b": (-1.0, None),
        "c": (1.0, [None]),
        "d": (1.0, []),
        "e": (0.0, []),
    }
    cases |= {"f": (10.004, [item()]), "g": (10.006, [item()])}
    shop.store(
        "lake_deliveries",
        *(
            make_delivery(order_id, cart_total=total, items=items)
            for order_id, (total, items) in cases.items()
        ),
    )
    assert result("cart_total_audit") == [
        ("a", at(), None, None, "no_total"),
        ("b", at(), -1.0, None, "negative_total"),
        ("c", at(), 1.0, None, "unverifiable"),
        ("d", at(), 1.0, 0.0, "mismatch"),
        ("g", at(), 10.006, 10.0, "mismatch"),
    ]


def test_repeated_pick_keeps_first_position_and_last_quantity(shop, result):
    products = (
        {"item_name": name, "category": "Tools", "price": price}
        for name, price in (("Saw", 0.1), ("Awl", 2.0))
    )
    shop.store("product_catalog", *products)
    picks = [
        (1, "Saw", 9),
        (2, "Awl", 1),
        (2, "Awl", 1),
        (3, "Saw", 3),
        (4, "Awl", 0),
        (5, "saw", 1),
    ]
    for pick_id, name, quantity in picks:
        base_fields = {
            "cart_id": "c1",
            "user_id": None if pick_id == 3 else "u1",
            "picked_at": at(-pick_id),
        }
        shop.store(
            "cart_picks",
            base_fields | {"pick_id": pick_id, "item_name": name, "quantity": quantity},
        )
    line_items = [item("Saw", "Tools", 0.1, 3, subtotal=0.3), item("Awl", "Tools", 2.0)]
    assert result("carts_from_picks") == [("c1", None, None, at(-3), line_items, 2.3)]


def test_category_windows_include_null_line_items_and_drop_late_orders(shop, result):
    shop.send(ORDERS, order("a", at(50), items=[item(), None]))
    second_batch = [
        order("a", at(50)),
        order("b", at(50.5)),
        order("late", at(45)),
        order("c", at(45, **ONE_MICROSECOND)),
    ]
    shop.send(ORDERS, *second_batch, arrived=at(60))
    assert result("category_windows_upsert") == [
        (at(45), "Lighting", 10.0, 1, at(60)),
        (at(50), None, None, None, at(0)),
        (at(50), "Lighting", 20.0, 2, at(60)),
    ]


def test_funnel_assigns_cart_to_date_of_earliest_timestamp(shop, result):
    carts = [
        ("c1", MIDNIGHT),
        ("c1", at()),
        ("c1", None),
        ("c2", at()),
        ("c3", None),
        (None, at()),
    ]
    shop.store("serving_carts", *(stored(make_cart(*args)) for args in carts))
    orders = [("o1", "c1"), ("o2", "c1"), (None, "c2"), ("o3", "c3")]
    shop.store(
        "serving_orders",
        *(stored(order(order_id, cart_id=cart_id)) for order_id, cart_id in orders),
    )
    shop.store(
        "serving_deliveries",
        make_delivery("o2"),
        make_delivery("o2"),
        make_delivery(None),
    )
    assert result("conversion_funnel") == [(None, 1, 1, 0, 1.0), (MONDAY, 2, 1, 1, 0.5)]


def test_category_ties_are_broken_by_code_point_order(shop, result):
    line_items = [
        item(category=category) for category in ("apples", "Zinc", None, None)
    ]
    shop.store(
        "lake_orders", order("a", at(1), 1.0, items=line_items), order("a", at(9), 50.0)
    )
    shop.store(
        "lake_orders",
        order("b", None, 2.0, items=[]),
        order("c", None, user_id="u2", items=None),
    )
    assert result("customer_order_summary") == [
        ("u1", 2, 3.0, at(1), at(1), "Zinc"),
        ("u2", 1, 10.0, None, None, None),
    ]


def test_delivery_exactly_at_sla_limit_is_not_a_breach(shop, result):
    deliveries = [
        ("Urgent", at(120)),
        ("Urgent", at(120.5)),
        ("Urgent", None),
        ("urgent", at(121)),
    ]
    shop.store(
        "lake_deliveries",
        *(
            make_delivery(None, time, delivery_speed=speed)
            for speed, time in deliveries
        ),
    )
    assert result("delivery_promise_breaches") == [
        ("Town", "Urgent", 120, 2, 1, 0.5, 0.5),
        ("Town", "urgent", 10080, 1, 0, 0.0, 0.0),
    ]


def test_watermark_is_truncated_to_milliseconds_and_boundary_is_late(shop, result):
    shop.send(DELIVERIES, make_delivery("a", at(100, microseconds=999)))
    shop.send(
        DELIVERIES,
        make_delivery("b", at(95)),
        make_delivery("c", at(95, **ONE_MICROSECOND)),
        None,
        arrived=at(60),
    )
    assert result("delivery_watermark_loss") == [
        ("delivery_timestamp", at(0), None, 1, 0),
        ("delivery_timestamp", at(60), at(95), 3, 1),
        ("order_timestamp", at(0), None, 1, 0),
        ("order_timestamp", at(60), at(-5), 3, 0),
    ]


def test_empty_discount_code_is_distinct_from_null(shop, result):
    shop.send(
        CARTS,
        *[make_cart("c1", total=4.0, discount_code="")] * 2,
        make_cart("c2", discount_code=""),
        make_cart("c3"),
    )
    shop.send(
        ORDERS,
        order("a"),
        order("b"),
        order("c", total=-1.0, cart_id="c2"),
        order(None, cart_id="c3"),
    )
    assert result("discount_code_conversion") == [
        (None, None, 1, 0, 0.0, 0.0),
        ("", None, 2, 1, 0.5, 4.0),
    ]


def test_duplicate_order_is_counted_on_its_own_date(shop, result):
    shop.store(
        "lake_orders",
        order("a", at(), 1.0),
        order("a", at(1), 2.0),
        order("a", MIDNIGHT, 4.0),
    )
    shop.store("lake_orders", order("a", None), order(None))
    assert result("duplicate_order_overcount") == [
        (MONDAY, "Town", 2, 3.0, 1, 2.0),
        (TUESDAY, "Town", 1, 4.0, 1, 4.0),
    ]


def test_lag_is_measured_only_against_strictly_earlier_arrivals(shop, result):
    shop.send(CARTS, make_cart(time=at(0)), make_cart(time=at(-600)))
    shop.send(
        CARTS,
        make_cart(time=at(-5), total=-1.0),
        make_cart(time=None),
        arrived=at(**ONE_MICROSECOND),
    )
    cart_rows = [
        row[1:] for row in result("event_lateness_profile") if row[0] == "carts"
    ]
    assert cart_rows == [
        (delay, 3, int(delay < 5), 300.0) for delay in (1, 5, 30, 60, 300, 10080)
    ]


def test_lake_takes_precedence_over_topic_for_overlapping_orders(shop, result):
    shop.store("lake_orders", order("a", total=1.0), order(None, total=2.0))
    shop.send(
        ORDERS,
        order("a", total=50.0),
        order(None, total=50.0),
        *[order("a", at(59), 4.0)] * 2,
    )
    assert result("lake_and_live_revenue") == [(at(), "Town", 7.0, 2, 1)]


def test_lake_delivery_performance_requires_both_timestamps(shop, result):
    timestamps = [(at(0), at(60)), (at(100), at(90)), (None, at(90)), (at(0), None)]
    shop.store(
        "lake_deliveries",
        *(make_delivery(None, end, order_timestamp=start) for start, end in timestamps),
    )
    assert result("lake_delivery_performance") == [(at(60), "Standard", 25.0, 2)]


@pytest.mark.parametrize(
    "name", ["lake_revenue_by_category", "stream_revenue_by_category"]
)
def test_window_start_is_inclusive_and_sums_ignore_nulls(shop, result, name):
    orders = [
        order(
            "a",
            at(1, microseconds=-1),
            items=[item(quantity=2), item(subtotal=None), None],
        ),
        order(None, at(1)),
        order("b", None),
        order("c", items=[]),
    ]
    shop.store("lake_orders", *orders)
    shop.send(ORDERS, *orders, *orders)
    expected = [
        (at(0), None, None, None),
        (at(0), "Lighting", 20.0, 3),
        (at(1), "Lighting", 10.0, 1),
    ]
    assert result(name) == expected


def test_backlog_clamps_close_time_to_order_time(shop, result):
    shop.store(
        "lake_orders",
        order("early"),
        order("normal"),
        order("normal", at(500)),
        order("open"),
    )
    deliveries = [
        ("early", at(-600)),
        ("normal", at(120)),
        ("normal", at(300)),
        ("open", None),
    ]
    shop.store("lake_deliveries", *(make_delivery(*args) for args in deliveries))
    assert result("open_order_backlog") == [
        ("Town", at(0), 3, 1, 2),
        ("Town", at(120), 0, 1, 1),
    ]


def test_duplicate_join_keys_fan_out_and_durations_may_be_negative(shop, result):
    shop.store("serving_orders", *[stored(order("a"))] * 2, stored(order(None)))
    shop.store(
        "serving_deliveries",
        make_delivery("a", at(-0.5)),
        make_delivery("a", None),
        make_delivery(None),
    )
    pairs = [
        ("a", "Town", "Standard", at(), *delivery_fields)
        for delivery_fields in ((None, None), (at(-0.5), -0.5))
    ]
    assert result("order_delivery_durations") == [
        pairs[0],
        pairs[0],
        pairs[1],
        pairs[1],
    ]


def test_every_message_gets_one_quality_label(shop, result):
    shop.send(
        CARTS,
        *[make_cart(chaos_type="LATE_DATA")] * 2,
        make_cart(chaos_type=7),
        {},
        None,
        b"[]",
    )
    shop.send(ORDERS, order(total=-1.0, chaos_type=""))
    cart_label_counts = [
        ("carts", "CLEAN", 2),
        ("carts", "LATE_DATA", 2),
        ("carts", "UNREADABLE", 2),
    ]
    assert result("quality_label_counts") == [*cart_label_counts, ("orders", "", 1)]


def test_resend_at_exactly_five_minutes_is_within_dedup_window(shop, result):
    shop.send(
        CARTS,
        make_cart("a"),
        make_cart("a"),
        make_cart("b"),
        make_cart("once"),
        make_cart(None),
    )
    shop.send(
        CARTS,
        make_cart("a"),
        make_cart("once", total=-1.0),
        make_cart(None),
        arrived=at(5),
    )
    shop.send(CARTS, make_cart("b"), arrived=at(5, seconds=0.5))
    empty_topic_rows = [(topic, 0, 0, 0, 0, 0.0) for topic in ("deliveries", "orders")]
    assert result("resend_delay_profile") == [
        ("carts", 3, 2, 3, 1, 300.5),
        *empty_topic_rows,
    ]


def test_log_compaction_picks_version_by_order_count_then_revenue(shop, result):
    versions = [(9.0, 1), (5.0, 2), (6.0, 2), (5.0, 2)]
    changelog = (
        {"window_start": at(), "total_revenue": r, "total_orders": n}
        for r, n in versions
    )
    shop.store("revenue_window_log", *changelog)
    assert result("revenue_log_compaction") == [(at(), None, 6.0, 2, 4)]


def test_rollup_depth_distinguishes_null_keys_from_subtotals(shop, result):
    shop.store(
        "lake_orders",
        order("a", location=None, items=[item(), item(), None]),
        order("a", at(1)),
    )
    assert result("revenue_rollup") == [
        (0, None, None, None, 20.0, 2, 1),
        (1, MONDAY, None, None, 20.0, 2, 1),
        (2, MONDAY, None, None, 20.0, 2, 1),
        (3, MONDAY, None, None, 0.0, 0, 1),
        (3, MONDAY, None, "Lighting", 20.0, 2, 1),
    ]


def test_schema_drift_counts_top_level_fields_once_per_payload(shop, result):
    shop.send(
        CARTS, b'{"cart_id": null, "cart_id": 5, "device": {"os": 1}}', b'{"cut": 1'
    )
    shop.send(CARTS, {"cart_id": "c1", "order_id": "o1"}, arrived=at(1))
    assert result("schema_drift_report") == [
        ("carts", "cart_id", True, 2, at(0), at(1)),
        ("carts", "device", False, 1, at(0), at(0)),
        ("carts", "order_id", False, 1, at(1), at(1)),
    ]


def test_response_times_use_first_arrival_per_topic(shop, result):
    for topic, seconds in (
        (CARTS, 0),
        (CARTS, 3),
        (ORDERS, 4),
        (ORDERS, 50),
        (DELIVERIES, 10),
    ):
        shop.send(topic, make_delivery(), arrived=at(seconds=seconds))
    shop.send(ORDERS, order(cart_id="unanswered"), order(cart_id=None))
    assert result("service_response_times") == [(at(), 2, 4.0, 4.0, 6.0, 6.0, 1)]


def test_catalog_check_reports_first_violation_per_line_item(shop, result):
    shop.store(
        "product_catalog", {"item_name": "Lamp", "category": "Lighting", "price": 10.0}
    )
    line_items = [
        item(price=10.004),
        None,
        item("lamp"),
        item(category=None, price=1.0),
        item(price=10.006),
    ]
    shop.send(ORDERS, *[order(items=line_items)] * 2)
    assert [row[2:] for row in result("stream_catalog_check")] == [
        (2, None, None, None, "unknown_item"),
        (3, "lamp", 10.0, None, "unknown_item"),
        (4, "Lamp", 1.0, 10.0, "wrong_category"),
        (5, "Lamp", 10.006, 10.0, "wrong_price"),
    ]


def test_progress_metrics_classify_messages_by_first_matching_rule(shop, result):
    initial_carts = [
        make_cart("old", at(0)),
        make_cart("new", at(50)),
        make_cart("undated", None),
    ]
    shop.send(
        CARTS, *initial_carts, initial_carts[0], make_cart("ahead", at(600), -1.0), None
    )
    shop.send(
        CARTS,
        *initial_carts,
        make_cart("on it", at(45)),
        make_cart("past it", at(45, **ONE_MICROSECOND)),
        arrived=at(60),
    )
    shop.send(DELIVERIES, None, None)
    assert result("stream_progress_metrics") == [
        ("carts", at(0), None, 6, 2, 0, 1, 3),
        ("carts", at(60), at(45), 5, 0, 2, 2, 1),
        ("deliveries", at(0), None, 2, 0, 0, 1, 1),
    ]


def test_items_tied_on_rounded_revenue_rank_by_name(shop, result):
    prices = {
        "b": 5.004,
        "a": 5.0,
        "Z": 5.0,
        "top": 9.0,
        "fifth": 2.0,
        "sixth": 1.0,
        None: 99.0,
    }
    shop.store(
        "lake_orders",
        order(items=[item(name, price=price) for name, price in prices.items()]),
    )
    ranked = enumerate(["top", "Z", "a", "b", "fifth"], 1)
    assert result("top_items_by_location") == [
        (MONDAY, "Town", rank, name, 1, prices[name]) for rank, name in ranked
    ]


def test_offset_gaps_are_detected_only_between_messages_in_same_partition(shop, result):
    partition_offsets = [(0, 7), (0, 8), (0, 10), (0, 2**40), (1, 9)]
    messages = (
        {"partition_id": p, "msg_offset": o, "arrived_at": at(-o % 60)}
        for p, o in partition_offsets
    )
    shop.store("cart_messages", *messages)
    assert result("topic_offset_gaps") == [
        ("carts", 0, 9, 9, 1, at(50)),
        ("carts", 0, 11, 2**40 - 1, 2**40 - 11, at(44)),
    ]


def test_partition_load_counts_bytes_and_ignores_null_keys(shop, result):
    messages = [
        (0, b"k", "é".encode()),
        (0, b"k", None),
        (0, b"K", b"x"),
        (1, None, b""),
    ]
    columns = ("partition_id", "msg_key", "msg_value", "msg_offset", "arrived_at")
    shop.store(
        "cart_messages",
        *(
            dict(zip(columns, (*message, offset, at())))
            for offset, message in enumerate(messages)
        ),
    )
    expected = [("carts", 0, at(), 3, 3, 2, 0.75), ("carts", 1, at(), 1, 0, 0, 0.25)]
    assert result("topic_partition_load") == expected


def test_cohort_weeks_start_on_monday_at_midnight(shop, result):
    next_week = at(days=7, hours=-10)
    shop.store(
        "lake_orders",
        order("a", at(), 1.0),
        order("b", next_week, 2.0),
        order("a", at(days=14)),
    )
    shop.store(
        "lake_orders",
        order("c", at(days=7, hours=-10, microseconds=-1), 4.0, user_id="u2"),
    )
    assert result("weekly_cohort_retention") == [
        (MONDAY, 0, 2, 5.0, 1.0),
        (MONDAY, 1, 1, 2.0, 0.5),
    ]
