"""Tests that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, rows_of, query_duckdb, values
from tests.shop import at, make_cart, make_delivery, item, order
from tillflow.definitions import load_sql_definition
from tillflow.models.delivery_time import delivery_time_model
from tillflow.models.demand import category_demand_forecast
from tillflow.models.evaluation import HOLDOUT_START, MODEL_QUALITY_TABLE
from tillflow.models.propensity import conversion_propensity
from tillflow.models.recommendations import PRIOR_ITEMS, item_recommendations
from tillflow.models.segments import RFM_COLUMNS, Segmentation, customer_segments
from tillflow.sources.topics import CARTS, ORDERS
from tillflow.storage.tables import FolderStore
from tillflow.streaming.fraud import fraud_detection

BEFORE_HOLDOUT = HOLDOUT_START - timedelta(days=1)
HOLDOUT_START_SQL = f"TIMESTAMPTZ '{HOLDOUT_START}'"


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture
def recorded(spark, tmp_path):
    """Return a function that reads the model quality metrics a job wrote under ``tmp_path``."""

    def read_metrics() -> dict:
        table = FolderStore.in_work_dir(spark, str(tmp_path)).table(MODEL_QUALITY_TABLE)
        return dict(values(rows_of(table.read()), "metric", "value"))

    return read_metrics


def make_product(name, category="Tools"):
    return {"item_name": name, "category": category, "price": 1.0, "weight": 1}


def test_propensity_meets_auc_threshold_and_is_calibrated(
    spark, data_dir, tmp_path, recorded
):
    scored = rows_of(conversion_propensity(spark, data_dir, str(tmp_path)))
    expected = query_duckdb(
        data_dir,
        f"""SELECT cart_id, bool_or(ordered) AS converted FROM ({load_sql_definition("flagged_carts")})
            WHERE cart_id IS NOT NULL GROUP BY cart_id HAVING min("timestamp") >= {HOLDOUT_START_SQL}""",
    )
    assert values(scored, "cart_id", "converted") == values(
        expected, "cart_id", "converted"
    )
    pdf = pd.DataFrame(scored)
    positives = pdf.converted.sum()
    rank_sum = pdf.probability.rank()[pdf.converted].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )
    assert auc >= 0.65
    assert pdf.probability.mean() == pytest.approx(pdf.converted.mean(), abs=0.03)
    assert recorded()["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_propensity_does_not_leak_holdout_labels(shop):
    item_payloads = [
        None,
        "junk",
        "[]",
        "[null]",
        '[{"subtotal":-4.0}]',
        '[{"subtotal":9.0}]',
    ]
    for period, timestamp in (("old", BEFORE_HOLDOUT), ("new", HOLDOUT_START)):
        carts = [
            make_cart(f"{period}{n}", timestamp, items=payload)
            for n, payload in enumerate(item_payloads)
        ]
        shop.store(
            "serving_carts",
            *carts,
            make_cart(period, timestamp, items=None, user_id=None),
        )
    shop.store("serving_orders", order(cart_id="old5", items=None))
    before = dict(values(shop.report(conversion_propensity), "cart_id", "probability"))
    shop.store(
        "serving_orders", *(order(cart_id=f"new{n}", items=None) for n in range(6))
    )
    after = dict(values(shop.report(conversion_propensity), "cart_id", "probability"))
    assert len(after) == 7 and all(
        0 < probability < 1 for probability in after.values()
    )
    assert after == pytest.approx(before)


def test_delivery_time_model_beats_per_speed_mean_baseline(
    spark, data_dir, tmp_path, recorded
):
    predictions = pd.DataFrame(
        rows_of(delivery_time_model(spark, data_dir, str(tmp_path)))
    )
    [baseline] = query_duckdb(
        data_dir,
        f"""WITH trips AS (
                SELECT order_timestamp < {HOLDOUT_START_SQL} AS past,
                    if(delivery_speed IN ('Urgent', 'Prime'), delivery_speed, '') AS class,
                    (epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60e6 AS taken
                FROM lake_deliveries WHERE order_id IS NOT NULL AND taken IS NOT NULL
            )
            SELECT count(*) AS trips, avg(abs(taken - usual)) AS error
            FROM (SELECT *, avg(taken) FILTER (past) OVER (PARTITION BY class) AS usual FROM trips)
            WHERE NOT past""",
    )
    mae = (predictions.predicted_minutes - predictions.actual_minutes).abs().mean()
    assert len(predictions) == baseline["trips"]
    assert mae <= 0.9 * baseline["error"]
    assert recorded()["mean_absolute_error"] == pytest.approx(mae)


def test_delivery_time_model_handles_unseen_values_and_negative_durations(shop):
    shop.store(
        "lake_deliveries",
        make_delivery(
            "backwards",
            BEFORE_HOLDOUT - timedelta(hours=1),
            order_timestamp=BEFORE_HOLDOUT,
        ),
        make_delivery("a", at(days=99)),
        make_delivery("b", at(days=99), location=None, delivery_speed="Urgent"),
        make_delivery("c", at(days=99), location="Elsewhere", delivery_speed=None),
    )
    predictions = values(
        shop.report(delivery_time_model), "order_id", "predicted_minutes"
    )
    assert predictions == [("a", 0), ("b", 75), ("c", 0)]


def test_segments_have_low_within_cluster_variance(spark, data_dir, tmp_path):
    segments_df = customer_segments(spark, data_dir, str(tmp_path))
    expected = query_duckdb(
        data_dir,
        f"""SELECT user_id,
                (max(max(epoch_us(order_timestamp))) OVER () - max(epoch_us(order_timestamp)))
                    / 86400e6 AS recency_days,
                count(*) AS total_orders, sum(cart_total) AS total_spent
            FROM ({load_sql_definition("first_orders")})
            WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL AND cart_total >= 0
            GROUP BY user_id""",
    )
    assert_same_rows(rows_of(segments_df.drop("segment")), expected)
    pdf = pd.DataFrame(rows_of(segments_df))
    log_features = np.log1p(pdf[list(RFM_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        sq_distances[pdf.index, pdf.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )

    model_df = (
        FolderStore.in_work_dir(spark, str(tmp_path)).table("segmentation").read()
    )
    reassigned_df = Segmentation.from_table(model_df).assign(
        segments_df.drop("segment")
    )
    assert_same_rows(rows_of(reassigned_df), rows_of(segments_df))


def test_identical_shoppers_share_a_segment(shop):
    shop.store(
        "lake_orders", *(order(user, user_id=user, cart_total=0.1) for user in "abc")
    )
    assert values(shop.report(customer_segments), "segment") == [0, 0, 0]


def test_recommendations_match_brute_force_scoring_and_beat_popularity_baseline(
    spark, data_dir, tmp_path, recorded
):
    category_by_item = dict(
        values(query_duckdb(data_dir, "FROM product_catalog"), "item_name", "category")
    )
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for row in query_duckdb(
        data_dir,
        f"""SELECT user_id, order_timestamp < {HOLDOUT_START_SQL} AS past, unnest(items).item_name AS name
            FROM lake_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL""",
    ):
        if row["name"] in category_by_item:
            (train_items if row["past"] else holdout_items)[row["user_id"]].add(
                row["name"]
            )
    actual = rows_of(item_recommendations(spark, data_dir, str(tmp_path)))
    for user, _, name, score in values(
        actual, "user_id", "item_rank", "item_name", "score"
    ):
        recommendations[user].append((name, score))
    assert recommendations.keys() == train_items.keys()

    buyer_counts = Counter(name for names in train_items.values() for name in names)
    category_totals = Counter(
        category_by_item[name] for name in buyer_counts.elements()
    )
    prior = PRIOR_ITEMS / buyer_counts.total()
    evaluated_users = hits = baseline_hits = 0
    for user, purchased in train_items.items():
        user_category_counts = Counter(category_by_item[name] for name in purchased)
        scores = {
            name: buyer_counts[name]
            * (user_category_counts[category] / category_totals[category] + prior)
            for name, category in category_by_item.items()
            if name not in purchased
        }
        names = [name for name, _ in recommendations[user]]
        assert len(set(names)) == 5
        assert [scores[name] for name in names] == pytest.approx(
            sorted(scores.values())[:-6:-1]
        )
        new_items = holdout_items[user] - purchased
        evaluated_users += bool(new_items)
        hits += bool(new_items & set(names))
        baseline_hits += bool(
            new_items & set(sorted(scores, key=lambda n: (-buyer_counts[n], n))[:5])
        )
    assert hits > baseline_hits
    assert recorded() == pytest.approx(
        {"testable_shoppers": evaluated_users, "hit_rate": hits / evaluated_users}
    )


def test_recommendations_are_limited_to_unpurchased_catalog_items(shop):
    shop.store(
        "product_catalog",
        make_product("A"),
        make_product("B"),
        make_product("Unsold", "Bath"),
    )
    shop.store(
        "lake_orders",
        order(
            "1",
            BEFORE_HOLDOUT,
            user_id="some",
            items=[item("A"), item("A"), None, item("unlisted")],
        ),
        order("2", BEFORE_HOLDOUT, user_id="most", items=[item("A"), item("B")]),
        order("3", HOLDOUT_START, user_id="too new", items=[item("A")]),
    )
    assert values(
        shop.report(item_recommendations), "user_id", "item_rank", "item_name"
    ) == [
        ("most", 1, "Unsold"),
        ("some", 1, "B"),
        ("some", 2, "Unsold"),
    ]


def test_forecast_beats_per_category_mean_baseline(spark, data_dir, tmp_path, recorded):
    forecast = rows_of(category_demand_forecast(spark, data_dir, str(tmp_path)))
    hourly_sales = query_duckdb(
        data_dir,
        f"""SELECT category, date_trunc('hour', order_timestamp) AS hour,
                CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
            FROM ({load_sql_definition("first_order_lines")}) WHERE hour IS NOT NULL GROUP BY ALL""",
    )
    units, baseline = Counter(), Counter()
    for row in hourly_sales:
        units[row["category"], row["hour"]] = row["units"]
        if timedelta(0) < HOLDOUT_START - row["hour"] <= timedelta(hours=504):
            baseline[row["category"]] += row["units"] / 504
    assert (
        len(set(values(forecast, "category", "window_start")))
        == len(forecast)
        == 12 * 144
    )
    for row in forecast:
        assert row["actual_units"] == units[row["category"], row["window_start"]]
    total_abs_error = sum(
        abs(row["forecast_units"] - row["actual_units"]) for row in forecast
    )
    assert total_abs_error <= 0.95 * sum(
        abs(baseline[row["category"]] - row["actual_units"]) for row in forecast
    )
    assert recorded()["mean_absolute_error"] == pytest.approx(
        total_abs_error / len(forecast)
    )


def test_forecast_captures_daily_seasonality_and_ignores_holdout_data(shop):
    shop.store("product_catalog", make_product("A"), make_product("B", "Unsold"))
    noon = timedelta(hours=12)
    for days, quantity in ((-2, 4), (-1, 4), (0, 999)):
        timestamp = HOLDOUT_START + timedelta(days=days) + noon
        shop.store(
            "lake_orders",
            order(str(days), timestamp, items=[item("A", "Tools", 1.0, quantity)]),
        )
    for row in shop.report(category_demand_forecast):
        has_demand = row["category"] == "Tools" and row["window_start"].hour == 12
        assert row["forecast_units"] == pytest.approx(4 if has_demand else 0)


def test_fraud_scores_include_reason_codes(shop):
    history = [
        order(f"h{n}", total=9.0 + n % 3, user_id=f"u{n % 4}") for n in range(40)
    ]
    shop.store("lake_orders", *history)
    anomalous_items = [item("Ring", "Jewels", 500.0, 30)]
    shop.send(
        CARTS,
        make_cart("usual"),
        make_cart("usual"),
        make_cart("stranger", user_id=None),
        make_cart(total=-1.0),
    )
    shop.send(
        ORDERS,
        order("underpaid", items=[item(), item(), None]),
        order(
            "taken over", at(days=-9), 15000.0, location="Far", items=anomalous_items
        ),
        order("bare", None, location=None, items=None),
    )
    scores = shop.run(fraud_detection)
    assert values(scores, "record_id", "reasons", "needs_review") == [
        ("bare", "", False),
        ("stranger", "no_history", False),
        (
            "taken over",
            "unusual_spend,bulk_purchase,unusual_location,unusual_categories",
            True,
        ),
        ("underpaid", "underpaid", True),
        ("usual", "", False),
    ]
    shop.send(CARTS, make_cart("usual"))
    assert_same_rows(shop.run(fraud_detection), scores)


def test_fraud_review_rate_is_low_on_sample_data(spark, data_dir):
    scores = pd.DataFrame(rows_of(fraud_detection(spark, data_dir)))
    purchases_sql = (
        f"FROM ({load_sql_definition('clean_records')}) WHERE topic <> 'deliveries'"
    )
    assert [{"n": len(scores)}] == query_duckdb(
        data_dir, f"SELECT count(*) AS n {purchases_sql}"
    )
    assert all(math.isfinite(score) and 0 <= score <= 1 for score in scores.fraud_score)
    assert 0 < scores.needs_review.mean() < 0.03
