"""Tests for batch report edge cases and options not covered by the sample and dirty datasets."""

import json
import random
from datetime import timedelta
from itertools import combinations
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of, query_duckdb, values
from tests.shop import at, make_delivery, item, order
from tillflow.definitions import load_sql_definition
from tillflow.operators.graph import connected_components
from tillflow.operators.timeline import join_next_event
from tillflow.plans import baskets, dashboard, deliveries, sales, topic_traffic
from tillflow.sources.topics import ORDERS


def make_sale(item_name, price, order_time=at()):
    return {"item": item_name, "price": price, "order_time": order_time}


def test_dashboard_payload_contains_chart_and_kpis_for_one_window(shop):
    expired_sale = make_sale("Old", 99.0, at(-15))
    shop.store(
        "live_conversions",
        expired_sale,
        make_sale("B", 2.004),
        make_sale("A", 2.0),
        make_sale(None, None),
    )
    shop.store(
        "live_conversions",
        make_sale("Free", 0.0),
        make_sale("A", None),
        make_sale("Undated", 5.0, None),
    )
    [row] = shop.run(dashboard.dashboard_payload)
    payload = json.loads(row.pop("payload"))
    assert [tuple(bar.values()) for bar in payload["chart"]] == [
        ("A", 2, 2.0),
        ("B", 1, 2.004),
        ("Free", 1, 0),
        (None, 1, 0),
    ]
    expected_stats = {"orders": 5, "revenue": 4.004, "avg_order": 4.004 / 3}
    assert payload["stats"] == pytest.approx(expected_stats)
    assert row == {
        "chart_items": ["A", "B", "Free", None],
        "chart_sales": [2, 1, 1, 1],
        "card_orders": 5,
        "card_revenue": 4.0,
        "card_avg_order": 1.33,
    }
    [output_file] = Path(shop.work_dir).glob("live_sales/*.json")
    assert json.loads(output_file.read_text()) == payload


def test_dashboard_payload_reports_zeros_for_empty_window(shop):
    shop.store("live_conversions", make_sale("A", 2.0))
    [row] = shop.run(dashboard.dashboard_payload, as_of=at(15))
    expected_stats = {"orders": 0, "revenue": 0, "avg_order": 0}
    assert json.loads(row["payload"]) == {"chart": [], "stats": expected_stats}
    assert row["chart_items"] == row["chart_sales"] == []


def test_overdue_orders_respects_as_of_time(shop):
    shop.store(
        "lake_orders", *(order(order_id, delivery_speed="Urgent") for order_id in "ab")
    )
    shop.store(
        "lake_deliveries", make_delivery("a", at(130)), make_delivery("b", at(131))
    )
    assert shop.report(deliveries.overdue_orders, as_of=at(120)) == []
    overdue = shop.report(deliveries.overdue_orders, as_of=at(130))
    assert values(overdue, "order_id", "minutes_overdue") == [("b", 10.0)]


def test_revenue_anomalies_skips_long_gaps_but_keeps_gap_boundaries(shop):
    hours = [-24 * 400, 0, *range(20, 60), 61, 85, 110, 111, 137]
    orders = (order(str(hour), at(hours=hour), 100.0 + hour % 3) for hour in hours)
    shop.store("lake_orders", *orders)
    anomalies = shop.report(sales.revenue_anomalies)
    assert_same_rows(
        anomalies, query_duckdb(shop.data_dir, load_sql_definition("revenue_anomalies"))
    )
    assert (at(hours=60), 0.0) in values(anomalies, "window_start", "revenue")


def test_item_pair_affinity_does_not_truncate_large_baskets(shop):
    item_names = [f"{i:03}" for i in range(130)]
    unique_items = [item(f"once {i}") for i in range(3000)]
    shop.store(
        "lake_orders",
        order("a", items=[*map(item, item_names), *unique_items]),
        order("b", items=list(map(item, reversed(item_names)))),
        order("c", items=[item("000"), item("001")]),
    )
    pairs = values(
        shop.report(baskets.item_pair_affinity), "item_a", "item_b", "together"
    )
    assert pairs == [
        (*pair, 3 if pair == ("000", "001") else 2)
        for pair in combinations(item_names, 2)
    ]


def test_min_support_threshold_is_exact_at_boundary(spark):
    basket_expr = "if(id < 7, array('a', 'b'), if(id < 13, array('c'), array('d')))"
    itemsets = rows_of(
        baskets.mine_frequent_itemsets(
            spark.range(14_000).selectExpr(f"{basket_expr} AS basket")
        )
    )
    assert values(itemsets, "item_set") == [["a"], ["a", "b"], ["b"], ["d"]]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(300, leaf) for leaf in range(301, 400)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (5, 4), (400, 400)], "node long, other long"
    )
    components_df = connected_components(spark.range(402).toDF("node"), edges_df)
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    actual = sorted(row[1:] for row in summary_df.collect())
    assert actual == [(0, 299, 300), (300, 399, 100), (400, 400, 1), (401, 401, 1)]


@pytest.mark.parametrize("slice_minutes", [1, 7, 10_000])
def test_join_next_event_is_independent_of_time_bucket_size(spark, slice_minutes):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), at(rng.randrange(300)), row_id) for row_id in range(150)]
    events = [
        (rng.choice("ac"), at(rng.randrange(300)), event_id) for event_id in range(60)
    ]
    max_gap = timedelta(minutes=12)
    joined_df = join_next_event(
        spark.createDataFrame(rows, "who string, asked timestamp, row long"),
        spark.createDataFrame(events, "who string, happened timestamp, event long"),
        ["who"],
        "asked",
        "happened",
        max_gap,
        timedelta(minutes=slice_minutes),
    )

    def find_next_event(key, start):
        candidates = [
            (t, event_id)
            for k, t, event_id in events
            if k == key and start < t <= start + max_gap
        ]
        return min(candidates)[1] if candidates else None

    expected = [(row_id, find_next_event(key, start)) for key, start, row_id in rows]
    assert values(rows_of(joined_df), "row", "event") == expected


def test_batch_limit_backlog_matches_queue_simulation(shop):
    rng, limit = random.Random(5), 7
    arrivals = {second: rng.choice([1, 2, 30]) for second in rng.sample(range(200), 25)}
    for second, count in arrivals.items():
        shop.send(ORDERS, *[None] * count, arrived=at(seconds=second + 0.9))

    def simulate_queue(interval_seconds: int) -> tuple:
        backlog = peak_backlog = peak_arrivals = 0
        for start in range(0, 200, interval_seconds):
            arrival_count = sum(
                arrivals.get(start + offset, 0) for offset in range(interval_seconds)
            )
            backlog = max(backlog + arrival_count - limit, 0)
            peak_backlog = max(peak_backlog, backlog)
            peak_arrivals = max(peak_arrivals, arrival_count)
        return (
            "orders",
            interval_seconds,
            peak_arrivals,
            peak_backlog,
            ceil(peak_backlog / limit) * interval_seconds,
        )

    actual = shop.report(
        topic_traffic.batch_limit_backlog, limit=limit, intervals=[1, 5, 30]
    )
    assert values(actual, *actual[0]) == [
        simulate_queue(seconds) for seconds in (1, 5, 30)
    ]
