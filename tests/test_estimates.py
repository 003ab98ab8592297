"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.comparing import rows_of, query_duckdb, values
from tests.shop import at, make_cart, make_delivery, order
from tillflow.definitions import load_sql_definition
from tillflow.plans.customers import (
    approx_rolling_buyers,
    daily_buyer_sketches,
    count_rolling_buyers,
)
from tillflow.plans.deliveries import approx_delivery_percentiles
from tillflow.plans.topic_traffic import approx_hot_keys, find_hot_keys
from tillflow.sources.topics import CARTS
from tillflow.streaming.shoppers import approx_active_shoppers


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.1")


def assert_counts_close(estimated, exact, key_cols, count_cols):
    assert values(estimated, *key_cols) == values(exact, *key_cols)
    for column in count_cols:
        pairs = zip(
            values(estimated, *key_cols, column), values(exact, *key_cols, column)
        )
        for (*_, estimate), (*_, exact_count) in pairs:
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_active_shoppers(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""SELECT date_trunc('hour', event_time) AS window_start, location,
                count(DISTINCT user_id) AS shoppers
            FROM ({load_sql_definition("decoded_messages")})
            WHERE topic = 'carts' AND valid AND user_id IS NOT NULL AND event_time IS NOT NULL
            GROUP BY ALL""",
    )
    estimated = rows_of(approx_active_shoppers(spark, data_dir))
    assert_counts_close(estimated, exact, ["window_start", "location"], ["shoppers"])


def test_active_shoppers_deduplicate_across_batches_and_count_empty_user_id(shop):
    for user_ids in (["", "a", None], ["a", "b"]):
        shop.send(
            CARTS, *(make_cart(user_id=user_id, location=None) for user_id in user_ids)
        )
        estimates = shop.run(approx_active_shoppers)
    assert values(estimates, "location", "shoppers") == [(None, 3)]


def test_rolling_buyers(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """WITH visits AS (
               SELECT DISTINCT CAST(order_timestamp AS DATE) AS day, location, user_id
               FROM lake_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL
           )
           SELECT d.day AS order_date, d.location,
               count(*) FILTER (v.day = d.day) AS daily_buyers,
               count(DISTINCT user_id) AS weekly_buyers
           FROM (SELECT DISTINCT day, location FROM visits) d JOIN visits v
               ON v.location IS NOT DISTINCT FROM d.location AND d.day - v.day BETWEEN 0 AND 6
           GROUP BY ALL""",
    )
    estimated = rows_of(approx_rolling_buyers(spark, data_dir))
    key_cols = ["order_date", "location"]
    assert_counts_close(estimated, exact, key_cols, ["daily_buyers", "weekly_buyers"])


def test_rolling_window_spans_seven_calendar_days(shop):
    day_by_user = {"a": 0, "b": 6, "c": 7}
    shop.store(
        "lake_orders",
        *(order(u, at(days=day), user_id=u) for u, day in day_by_user.items()),
    )
    assert values(shop.run(approx_rolling_buyers), "order_date", "weekly_buyers") == [
        (at(days=day).date(), buyers) for day, buyers in ((0, 1), (6, 2), (7, 2))
    ]


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    orders_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit(at()).alias("order_timestamp"),
        F.lit("Town").alias("location"),
    )
    sketches_df = daily_buyer_sketches(orders_df)
    assert len(sketches_df.first()["buyers"]) < 40_000
    assert count_rolling_buyers(sketches_df).first()["weekly_buyers"] == pytest.approx(
        1e6, rel=0.03
    )


def test_delivery_percentiles(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT location, delivery_speed,
               list_sort(list((epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60e6))
                   AS durations
           FROM lake_deliveries
           WHERE order_timestamp IS NOT NULL AND delivery_timestamp IS NOT NULL
           GROUP BY ALL""",
    )
    exact = {
        (row["location"], row["delivery_speed"]): row["durations"] for row in groups
    }
    estimated = rows_of(approx_delivery_percentiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        durations = exact[row["location"], row["delivery_speed"]]
        assert row["deliveries"] == len(durations)
        for percentile in (50, 90, 99):
            min_rank = max(floor((percentile - 0.5) / 100 * len(durations)), 1)
            max_rank = ceil((percentile + 0.5) / 100 * len(durations))
            assert row[f"p{percentile}_minutes"] in durations[min_rank - 1 : max_rank]


def test_percentiles_include_negative_durations_duplicate_ids_and_null_groups(shop):
    null_group = {"location": None, "delivery_speed": None}
    deliveries = (
        make_delivery("again", at(minutes), **null_group) for minutes in (-30, 0.5, 90)
    )
    shop.store(
        "lake_deliveries",
        *deliveries,
        make_delivery(None, at(7)),
        make_delivery("undated", None),
    )
    actual = shop.report(approx_delivery_percentiles)
    assert values(actual, *actual[0]) == [
        (None, None, 3, 0.5, 90, 90),
        ("Town", "Standard", 1, 7, 7, 7),
    ]


def assert_hot_keys(estimated: dict, exact: Counter):
    total = exact.total()
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= max(1, 0.0025 * total)


def test_hot_keys(spark, data_dir):
    keys = query_duckdb(
        data_dir, "SELECT decode(msg_key) AS k FROM cart_messages WHERE k IS NOT NULL"
    )
    estimated = dict(approx_hot_keys(spark, data_dir).collect())
    assert_hot_keys(estimated, Counter(values(keys, "k")))


def test_hot_keys_compare_bytes_and_ignore_payloads_and_null_keys(shop):
    for key, count in (
        (b"a", 200),
        (b"A", 96),
        ("é".encode(), 3),
        (b"rare", 1),
        (None, 900),
    ):
        shop.send(CARTS, *[None] * count, key=key)
    actual = values(shop.report(approx_hot_keys), "msg_key", "messages")
    assert actual == [("A", 96), ("a", 200), ("é", 3)]


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    messages_df = spark.range(200_000, numPartitions=5).selectExpr(
        f"binary({key_expr}) AS msg_key"
    )
    assert dict(find_hot_keys(messages_df).collect()) == {
        "": pytest.approx(2000, abs=500)
    }
