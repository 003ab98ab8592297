"""Tests for the stream processor: settings, triggers, failure handling, progress and the CLI."""

import time
from collections import Counter
from dataclasses import replace
from math import ceil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import rows_of, query_duckdb, values
from tests.shop import serialize_payload, at, make_cart, make_delivery, order
from tillflow.cli import main
from tillflow.definitions import load_sql_definition
from tillflow.jobs import discover_jobs, streams
from tillflow.plans.carts import abandoned_carts
from tillflow.schemas import POSITION_COLUMNS
from tillflow.settings import Settings
from tillflow.sources.bus import FileBus, KafkaBus, from_kafka, to_kafka
from tillflow.sources.topics import CARTS, DELIVERIES, ORDERS
from tillflow.streaming import ingest
from tillflow.streaming.catch_up import catch_up_in_limited_batches
from tillflow.streaming.monitoring import STREAM_PROGRESS_TABLE
from tillflow.streaming.processor import run_stream_processor, start_processor
from tillflow.streaming.runtime import (
    TriggerConfig,
    await_queries,
    start_queries,
    stop_queries,
)

ROOT = Path(__file__).parents[1]


def test_processor_rerun_adds_only_new_records(shop):
    def run_and_count_rows():
        return dict(values(shop.run(run_stream_processor), "output_name", "row_count"))

    shop.send(CARTS, make_cart("c1"), make_cart("c2"))
    shop.send(ORDERS, order("o1"))
    shop.send(DELIVERIES, make_delivery("o1", at(60)))
    initial_counts = run_and_count_rows()
    assert initial_counts == dict.fromkeys(initial_counts, 1) | {"raw_carts": 2}
    assert run_and_count_rows() == initial_counts
    shop.send(ORDERS, order("o1"), order("o2", cart_id="c2"))
    assert run_and_count_rows() == initial_counts | {
        "live_orders": 2,
        "orders_lake": 2,
        "abandoned_carts": 0,
    }
    assert (
        shop.spark.table("live_delivery_performance").first()["avg_delivery_minutes"]
        == 60
    )


def test_views_exist_at_startup_and_refresh_after_each_batch(shop):
    runtime = replace(shop.runtime(), pace=TriggerConfig.EAGER)
    queries, row_counts = start_processor(runtime), []
    try:
        for topic, record in (
            (DELIVERIES, None),
            (CARTS, make_cart("c1")),
            (ORDERS, order()),
        ):
            row_counts.append(shop.spark.table("abandoned_carts").count())
            shop.send(topic, record)
            for query in queries:
                query.processAllAvailable()
    finally:
        stop_queries(queries)
    assert [*row_counts, shop.spark.table("abandoned_carts").count()] == [0, 0, 1, 0]


@pytest.mark.parametrize(
    ("limit", "folder"),
    [({"max_files_per_batch": 2}, "."), ({"max_messages_per_batch": 2}, "sliced")],
)
def test_processor_respects_batch_limit(shop, limit, folder):
    for i in range(3):
        shop.send(ORDERS, order(f"o{i}"))
    row_counts = dict(
        values(shop.run(run_stream_processor, **limit), "output_name", "row_count")
    )
    commit_files = list(
        Path(shop.work_dir, folder).glob("checkpoints/live_orders/commits/[0-9]")
    )
    assert (
        row_counts["live_orders"],
        row_counts["orders_lake"],
        len(commit_files),
    ) == (3, 3, 2)


def test_catch_up_respects_batch_limit_and_stores_first_occurrence(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    report = rows_of(catch_up_in_limited_batches(spark, data_dir))
    message_columns = (
        "topic",
        "partition_id",
        "msg_offset",
        "record_id",
        "event_time",
        "valid",
    )
    assert values(report, *message_columns) == values(
        query_duckdb(data_dir, load_sql_definition("decoded_messages")),
        *message_columns,
    )
    for topic in ("carts", "orders", "deliveries"):
        rows = [row for row in report if row["topic"] == topic]
        batch_sizes = Counter(values(rows, "batch_no"))
        assert sorted(batch_sizes) == [1, 2, 3, 4] and max(
            batch_sizes.values()
        ) == ceil(len(rows) / 4)
        batches_by_offset = [
            (partition, batch)
            for partition, _, batch in values(rows, *POSITION_COLUMNS, "batch_no")
        ]
        assert batches_by_offset == sorted(batches_by_offset)
        valid_rows, stored_rows = (
            [row for row in rows if row[flag]] for flag in ("valid", "stored")
        )
        first_by_key = {
            row[:2]: row
            for row in reversed(
                values(valid_rows, "record_id", "event_time", "batch_no")
            )
        }
        assert (
            values(stored_rows, "record_id", "event_time", "batch_no")
            == list(first_by_key.values())[::-1]
        )


@pytest.mark.parametrize("limit", [4, 100])
def test_catch_up_stores_first_valid_record_per_key_including_null_keys(shop, limit):
    keys = [(None, None), (None, at()), ("c1", None), ("c1", at())]
    shop.send(CARTS, make_cart("c1", total=-1.0), None)
    for user_id in ("first", "second"):
        shop.send(CARTS, *(make_cart(*key, user_id=user_id) for key in keys))
    duplicate_position = {"partition_id": 1, "msg_offset": 0, "arrived_at": at(1)}
    shop.store(
        CARTS.archive,
        *[duplicate_position | {"msg_value": serialize_payload(make_cart("c2"))}] * 2,
    )
    report = shop.run(catch_up_in_limited_batches, max_messages_per_batch=limit)
    outcomes = [row[2:] for row in values(report, *POSITION_COLUMNS, "valid", "stored")]
    invalid = (False, False)
    stored = (True, True)
    duplicate = (True, False)
    assert outcomes == [invalid] * 2 + [stored] * 4 + [duplicate] * 4 + [stored] * 2
    carts = rows_of(shop.runtime().within("catch_up").read(ingest.RAW_CARTS_TABLE))
    assert values(carts, *CARTS.key, "user_id") == [
        *((*key, "first") for key in keys),
        ("c2", at(), "u1"),
    ]


def test_query_failure_stops_other_queries_and_propagates_error(shop):
    shop.send(ORDERS, order())
    runtime = replace(shop.runtime(), pace=TriggerConfig.LIVE)
    failing_df = runtime.records(ORDERS).selectExpr(
        "int(raise_error('poisoned ' || order_id)) AS x"
    )
    queries = [
        ingest.start_raw_carts(runtime),
        runtime.serve("poisoned", failing_df, "1 second"),
    ]
    with pytest.raises(StreamingQueryException, match="poisoned o1"):
        await_queries(*queries)
    assert not shop.spark.streams.active


def test_startup_failure_leaves_no_active_queries(shop):
    def fail_to_start(_):
        raise OSError("no store")

    with pytest.raises(OSError):
        start_queries(
            replace(shop.runtime(), pace=TriggerConfig.LIVE),
            [ingest.start_raw_carts, fail_to_start],
        )
    assert not shop.spark.streams.active


def test_live_stream_uses_configured_trigger_interval(shop):
    runtime = replace(
        shop.runtime(),
        pace=TriggerConfig.LIVE,
        intervals={"raw_carts": "100 milliseconds"},
    )
    query = ingest.start_raw_carts(runtime)
    start_time = time.monotonic()
    try:
        for i in range(2):
            shop.send(CARTS, make_cart(f"c{i}"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert runtime.read(ingest.RAW_CARTS_TABLE).count() == 2
    assert time.monotonic() - start_time < 60


def test_file_bus_limits_batch_size(shop):
    for i in range(3):
        shop.send(ORDERS, order(f"o{i}"))
    runtime = replace(shop.runtime(), bus=FileBus(shop.data_dir, max_files_per_batch=1))
    query = ingest.start_live_orders(runtime)
    await_queries(query)
    assert max(progress.numInputRows for progress in query.recentProgress) == 1
    assert runtime.read(ingest.LIVE_ORDERS_TABLE).count() == 3


def test_starting_stream_leaves_session_config_unchanged(shop):
    original_conf = shop.spark.conf.getAll
    shop.run(ingest.orders_to_lake)
    assert shop.spark.conf.getAll == original_conf


def test_kafka_defaults_to_earliest_offsets_limits_batches_and_tolerates_data_loss():
    bus = KafkaBus(
        "broker.example.com:9092", client_options={"security.protocol": "SSL"}
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "kafka.security.protocol": "SSL",
    }
    assert bus.read_options(CARTS) == connection_options | {
        "subscribe": "carts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "15000",
        "failOnDataLoss": "false",
    }
    assert bus.read_options(CARTS, "latest")["startingOffsets"] == "latest"
    assert bus.write_options(ORDERS) == connection_options | {"topic": "orders"}


def test_kafka_schema_round_trip_preserves_key_and_value(shop):
    shop.send(ORDERS, order(), key=b"o1")
    sent_df = shop.table(ORDERS.archive)
    kafka_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(2**40),
        "timestamp": F.lit(at(1)),
    }
    received_df = from_kafka(to_kafka(sent_df).withColumns(kafka_metadata))
    expected_metadata = {"partition_id": 3, "msg_offset": 2**40, "arrived_at": at(1)}
    assert received_df.dtypes == sent_df.dtypes
    assert rows_of(received_df) == [
        message | expected_metadata for message in rows_of(sent_df)
    ]


def test_example_settings_configure_live_deployment(spark, monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "not-a-real-password")
    runtime = Settings.read(ROOT / "settings.example.toml").runtime(spark)
    assert isinstance(runtime.bus, KafkaBus) and runtime.pace is TriggerConfig.LIVE
    assert runtime.clock(DELIVERIES) == "order_timestamp"
    assert runtime.serving.options("t")["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(runtime)


def test_live_services_default_to_latest_offsets_unless_overridden(spark):
    kafka_config = {"servers": "broker.example.com:9092"}
    start_overrides = {"delivery_service": "earliest"}
    runtime = Settings(
        "work", "lake", kafka=kafka_config, start=start_overrides
    ).runtime(spark)
    assert runtime.start_positions == {
        "order_service": "latest",
        "delivery_service": "earliest",
    }


def test_settings_require_exactly_one_bus():
    with pytest.raises(ValueError, match="one bus"):
        Settings(work_dir="work", lake_dir="lake")


@pytest.mark.parametrize("clocks", [{"orders": "timestamp"}, {"deliveries": "status"}])
def test_settings_reject_invalid_event_time_column(clocks):
    with pytest.raises(ValueError, match="clocks"):
        Settings(
            work_dir="work",
            lake_dir="lake",
            folder={"data_dir": "topics"},
            clocks=clocks,
        )


@pytest.fixture
def settings(shop, tmp_path) -> str:
    path = tmp_path / "settings.toml"
    path.write_text(
        f'work_dir = "{shop.work_dir}"\nlake_dir = "{tmp_path}/lake"\n'
        f'[folder]\ndata_dir = "{shop.data_dir}"\n[state]\npartitions = 1\n'
    )
    return str(path)


def test_reports_run_on_exported_serving_tables(shop, settings, tmp_path):
    shop.send(CARTS, make_cart("c1"), make_cart("left"))
    shop.send(ORDERS, order())
    serving_streams = ["raw_carts", "live_orders", "raw_deliveries"]
    main(["stream", *serving_streams, "--settings", settings, "--drain"])
    export_dir = str(tmp_path / "exported")
    main(["export", "--settings", settings, "--data", export_dir])
    assert values(rows_of(abandoned_carts(shop.spark, export_dir)), "cart_id") == [
        "left"
    ]


def test_cli_drains_stream_and_records_progress(shop, settings):
    for minute in (60, 0):
        shop.send(ORDERS, order("a", at(minute)), None)
        main(["stream", "live_orders", "--settings", settings, "--drain"])
    progress = rows_of(shop.runtime().read(STREAM_PROGRESS_TABLE))
    assert values(progress, "stream", "batch_id", "input_rows", "late_rows") == [
        ("live_orders", 0, 2, 0),
        ("live_orders", 1, 2, 1),
    ]


@pytest.mark.parametrize(
    ("options", "cards"),
    [([], (1, 4.0, 4.0)), (["--as-of", "2025-03-03T10:15"], (0, 0, 0))],
)
def test_cli_runs_job(shop, tmp_path, options, cards):
    shop.store("live_conversions", {"item": "Lamp", "price": 4.0, "order_time": at()})
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "dashboard_sales_kpis",
            "--data",
            shop.data_dir,
            "--output",
            output_dir,
            *options,
        ]
    )
    assert tuple(shop.spark.read.parquet(output_dir).first()) == cards


def test_cli_lists_jobs_and_rejects_unknown_names(capsys):
    main(["list"])
    assert "run_stream_processor" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "nothing", "--data", "anywhere"])
    assert "no job 'nothing'" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["stream", "all", "--settings", "anywhere"])
    assert "no stream 'all'" in capsys.readouterr().err


def test_readme_lists_every_job_and_stream():
    readme = (ROOT / "README.md").read_text()
    assert [
        name for name in (*discover_jobs(), *streams()) if f"`{name}`" not in readme
    ] == []
