"""Tests for atomic, idempotent Parquet tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.comparing import rows_of, values
from tests.shop import at
from tillflow.session import session_settings
from tillflow.storage.tables import BatchId, FolderStore, Table


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        structs = (F.struct(F.lit(k).cast("string"), F.lit(v)) for k, v in pairs)
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(F.array(*structs)))
            .toDF("k", "v")
        )

    return make_df


@pytest.fixture
def open_table(spark, tmp_path, rows):
    def get_or_create_table(key=(), combine=None):
        return Table(spark, str(tmp_path / "table"), combine).create(
            rows(("a", 1)).schema, key
        )

    return get_or_create_table


def content(df):
    return values(rows_of(df), "k", "v")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_create_preserves_existing_rows(open_table, rows):
    assert content(open_table().read()) == []
    open_table().write(rows(("a", 1)))
    open_table().write(rows(("a", 1)))
    assert content(open_table().read()) == [("a", 1), ("a", 1)]


def test_batch_writes_are_idempotent_per_writer(open_table, rows):
    for value, batch in enumerate([("x", 0), ("x", 0), ("x", 1), ("x", 0), ("y", 0)]):
        open_table().write(rows(("a", value)), BatchId(*batch))
    assert content(open_table().read()) == [("a", 0), ("a", 2), ("a", 4)]


def test_upserts_replace_rows_and_match_null_keys(open_table, rows):
    table = open_table(key=["k"])
    table.write(rows(("a", 5), (None, 5), ("b", 5)))
    table.write(rows(("a", 1), (None, 2), ("c", 3)))
    expected = [(None, 2), ("a", 1), ("b", 5), ("c", 3)]
    assert content(table.read()) == expected


def test_combine_function_aggregates_rows_by_key(open_table, rows):
    table = open_table(["k"], lambda df: df.groupBy("k").agg(F.max("v").alias("v")))
    for value in (2, 9, 4):
        table.write(rows(("a", value)))
    assert content(table.read()) == [("a", 9)]


def test_readers_have_snapshot_isolation(open_table, rows):
    table = open_table()
    table.write(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(rows(("b", 2)))
    assert content(snapshot_df) == [("a", 1)]
    assert content(table.read()) == [("b", 2)]


def test_overwrite_is_not_committed_when_validation_fails(open_table, rows):
    def fail_validation(staged_df):
        assert content(staged_df) == [("b", 2)]
        raise ValueError("refused")

    table = open_table()
    table.write(rows(("a", 1)))
    with pytest.raises(ValueError, match="refused"):
        table.overwrite(rows(("b", 2)), fail_validation)
    assert content(table.read()) == [("a", 1)]


def test_upsert_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    spark, tmp_path, capsys
):
    def make_sales_df(day: int, total: int):
        return (
            spark.range(1, numPartitions=1)
            .select(F.lit(at(days=day)), F.lit(total))
            .toDF("k", "v")
        )

    table = Table(spark, str(tmp_path)).create(make_sales_df(0, 0).schema, key=["k"])
    for i in range(50):
        files_before = set(table.read().inputFiles())
        table.write(make_sales_df(i % 5, i), BatchId("x", i))
        assert len(set(table.read().inputFiles()) - files_before) == 1
    table.write(make_sales_df(0, -1), BatchId("x", 49))
    stored_df = Table(spark, str(tmp_path)).read()
    assert content(stored_df) == [(at(days=day), 45 + day) for day in range(5)]
    stored_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out and len(stored_df.inputFiles()) == 5
    )
    replaced_dirs = table.replaced_folders()
    assert len(replaced_dirs) == 45 and not any(
        old_dir in file for old_dir in replaced_dirs for file in stored_df.inputFiles()
    )


def test_upsert_splits_skewed_partition_across_tasks(spark, tmp_path):
    def make_sales_df(start: int, total: int):
        day = F.when(F.col("id") % 100 == 0, at(days=1)).otherwise(at(days=2))
        return spark.range(start, start + 20_000, numPartitions=8).select(
            "id", day.alias("sold"), F.lit(total).alias("total")
        )

    table = Table(spark, str(tmp_path)).create(
        make_sales_df(0, 0).schema, key=["id", "sold"]
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for start, total in ((0, 1), (10_000, 2)):
        with session_settings(spark, small_partition_conf):
            table.write(make_sales_df(start, total))
        counts_by_file = values(
            rows_of(table.read().groupBy(F.input_file_name()).count()), "count"
        )
        assert max(counts_by_file) < sum(counts_by_file) / 3
    counts_by_total = rows_of(table.read().groupBy("total").count())
    assert values(counts_by_total, "total", "count") == [(1, 10_000), (2, 20_000)]


@pytest.mark.parametrize("key", [(), ["k"]])
def test_read_around_prunes_unrelated_partitions(spark, tmp_path, key):
    daily_df = spark.createDataFrame(
        [(at(days=1), 1), (at(days=2), 2), (None, 3)], "k timestamp, v int"
    )
    table = Table(spark, str(tmp_path)).create(daily_df.schema, key, split_by="k")
    table.write(daily_df)
    assert values(rows_of(table.read_around(daily_df.filter("v > 1"))), "v") == [2, 3]


def test_publish_allows_schema_evolution_but_append_rejects_it(spark, tmp_path, rows):
    store = FolderStore(spark, str(tmp_path))
    extra_column_df = rows(("a", 1)).withColumn("more", F.lit(2))
    store.publish("table", rows(("a", 1)))
    with pytest.raises(ValueError, match="does not suit"):
        store.table("table").write(extra_column_df)
    assert rows_of(store.publish("table", extra_column_df)) == [
        {"k": "a", "v": 1, "more": 2}
    ]


def test_overwrite_preserves_committed_batch_ids(open_table, rows):
    table = open_table()
    table.write(rows(("a", 1)), BatchId("x", 0))
    table.overwrite(table.read())
    open_table().write(rows(("a", 1)), BatchId("x", 0))
    open_table().write(rows(("b", 2)), BatchId("x", 1))
    assert content(table.read()) == [("a", 1), ("b", 2)]


def test_rejects_store_without_atomic_rename(spark):
    with pytest.raises(ValueError, match="atomically"):
        FolderStore.in_work_dir(spark, "s3a://example-bucket/work")


def test_concurrent_appends_preserve_all_rows(open_table, rows):
    def append_row(value):
        open_table().write(rows(("a", value)))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(append_row, range(40)))
    assert content(open_table().read()) == [("a", value) for value in range(40)]


def test_conflicting_upsert_fails_without_corrupting_table(open_table, rows):
    def combine_with_concurrent_write(df):
        open_table(key=["k"]).write(rows(("a", 2)))
        return df

    open_table(key=["k"]).write(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        open_table(["k"], combine_with_concurrent_write).write(rows(("b", 3)))
    assert content(open_table(key=["k"]).read()) == [("a", 2)]
