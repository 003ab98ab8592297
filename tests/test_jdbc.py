"""Tests for the JDBC store, using in-memory Derby in Spark's JVM so no server or port is needed."""

from dataclasses import replace

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import assert_same_rows, rows_of, query_duckdb, values
from tests.shop import at, make_cart, make_delivery, order
from tillflow.definitions import load_sql_definition
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS
from tillflow.storage.files import generate_unique_name
from tillflow.storage.jdbc import JdbcStore
from tillflow.storage.tables import BatchId
from tillflow.streaming.processor import (
    TABLES,
    count_output_rows,
    postgres_setup,
    start_processor,
)
from tillflow.streaming.runtime import await_queries

SCHEMA = "day int, place string, total double"


@pytest.fixture
def store(spark):
    url = f"jdbc:derby:memory:{generate_unique_name()};create=true"
    return JdbcStore(spark, url, text_type="VARCHAR(4000)")


def content(table):
    return values(rows_of(table.read()), "day", "place", "total")


def test_writes_are_idempotent_under_batch_replay_and_task_retry(spark, store):
    duplicates_df = spark.createDataFrame([(1, "Town", 1.0)] * 2, SCHEMA)
    for _ in range(2):
        store.table("sales").create(duplicates_df.schema).write(
            duplicates_df, BatchId("it's me", 0)
        )
    assert content(store.table("sales")) == [(1, "Town", 1.0)]


def test_upserts_match_nulls_in_any_key_column(spark, store):
    keys = [(None, None), (None, "Town"), (1, None), (1, "Town")]
    initial_df = spark.createDataFrame(
        [(*key, 1.0) for key in [*keys, (2, "Town")]], SCHEMA
    )
    table = store.table("sales").create(initial_df.schema, key=["day", "place"])
    table.write(initial_df)
    table.write(spark.createDataFrame([(*key, 2.0) for key in keys], SCHEMA))
    assert content(table) == [*((*key, 2.0) for key in keys), (2, "Town", 1.0)]


def test_failed_batch_is_rolled_back(spark, store):
    valid_df = spark.createDataFrame([(1, "Town", 1.0)], SCHEMA)
    table = store.table("sales").create(valid_df.schema, key=["day"])
    store.execute('ALTER TABLE sales ADD CHECK ("total" > 0)')
    table.write(valid_df, BatchId("x", 0))
    with pytest.raises(Py4JJavaError):
        table.write(spark.createDataFrame([(1, "Town", -1.0)], SCHEMA), BatchId("x", 1))
    assert content(table) == [(1, "Town", 1.0)]
    assert not table.holds(BatchId("x", 1))


def test_read_is_partitioned_across_connections(spark, store):
    timestamps = [None, *(at(minute) for minute in range(40))]
    visits_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "`timestamp` timestamp"
    )
    table = store.table("visits").create(visits_df.schema)
    table.write(visits_df)
    assert values(rows_of(table.read()), "timestamp") == timestamps
    assert table.read().rdd.getNumPartitions() == store.max_connections


def test_rejects_sql_injection_in_table_name(store):
    with pytest.raises(ValueError):
        store.table("sales; DROP TABLE sales")


def test_processor_output_matches_between_jdbc_and_folder_stores(shop, store):
    folder_runtime = shop.runtime()
    jdbc_runtime = replace(
        folder_runtime, serving=store, work_dir=f"{shop.work_dir}/second"
    )
    jdbc_runtime = replace(jdbc_runtime, lake_dir=f"{jdbc_runtime.work_dir}/lake")
    for i in range(2):
        shop.send(CARTS, make_cart(f"c{i}"), None)
        shop.send(
            ORDERS, order(f"o{i}", at(microseconds=123456), location=None), order()
        )
        shop.send(DELIVERIES, make_delivery(f"o{i}", at(60)), None)
        for runtime in (folder_runtime, jdbc_runtime):
            await_queries(*start_processor(runtime))
    for name in TABLES:
        assert_same_rows(
            rows_of(jdbc_runtime.read(name)), rows_of(folder_runtime.read(name))
        )
    assert_same_rows(
        rows_of(count_output_rows(jdbc_runtime)),
        rows_of(count_output_rows(folder_runtime)),
    )


def test_database_views_match_report_queries(sample_root):
    """Use DuckDB in place of PostgreSQL, since it follows the PostgreSQL dialect."""
    data_dir = sample_root / "sf0.01"
    sources = [
        "serving_carts",
        "serving_orders",
        "serving_deliveries",
        *["revenue_window_log"] * 2,
    ]
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table, source in zip(TABLES, sources, strict=True):
            conn.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{source}.parquet'")
        for statement in postgres_setup() * 2:
            conn.execute(statement)
        for view, report in [
            ("abandoned_carts", "abandoned_carts"),
            ("live_delivery_performance", "delivery_performance"),
        ]:
            actual = conn.sql(f"FROM {view}").to_arrow_table().to_pylist()
            assert_same_rows(
                actual, query_duckdb(data_dir, load_sql_definition(report))
            )
