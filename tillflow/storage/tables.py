"""Parquet tables with atomic commits and idempotent micro-batch writes.

Spark writes each change to a hidden staging directory, which is committed with an atomic rename.
Each ``edition=`` directory is one version of the table:

    edition=0/batch=<writer>.<number>/    an appended batch
    edition=1/batch=all.0/                the result of a full overwrite
    edition=7/window_start_date=<day>/    a partition of a keyed table, as of its last upsert

The latest version's ``_layout.json`` stores the schema and maps each partition to its version.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillflow.functions.times import utc_date
from tillflow.schemas import TEXT, TIME, record
from tillflow.storage.files import (
    Location,
    require_atomic_renames,
    generate_unique_name,
    resolve_work_dir,
)
from tillflow.storage.scratch import cached

Combiner = Callable[[DataFrame], DataFrame]

# Spark's directory name placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class BatchId(NamedTuple):
    """Identifies a batch. Batch numbers increase monotonically for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableLayout:
    """Metadata for one version of a table."""

    edition: int
    columns: dict
    key: list[str]
    split_by: str | None
    buckets: int
    partitions: dict[str, int] = field(default_factory=dict)
    """For a keyed table, the version that contains each partition's current data."""
    taken: dict[str, int] = field(default_factory=dict)
    """The last committed batch number per writer when this version was created."""

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def has_taken(self, batch: BatchId) -> bool:
        return self.taken.get(batch.writer, -1) >= batch.number

    def partitioning(self) -> dict[str, Column]:
        """Return the partition column, if any: a date, a timestamp's UTC date or a hash bucket."""
        if self.split_by is None:
            return {}
        data_type = self.schema[self.split_by].dataType
        if data_type == DateType():
            return {self.split_by: F.col(self.split_by)}
        if data_type == TIME:
            return {f"{self.split_by}_date": utc_date(self.split_by)}
        return {
            f"{self.split_by}_bucket": F.pmod(
                F.hash(self.split_by), F.lit(self.buckets)
            )
        }


class Table:
    """A Parquet table on shared storage. Reads are plain scans, with no merge on read.

    An unkeyed table supports concurrent appends. A keyed table supports a single writer, which
    upserts by rewriting the affected partitions. Key comparison is null-safe, and an incoming row
    replaces the existing one unless ``combine`` is given to merge the two.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Combiner | None = None):
        self.spark = spark
        self.root = Location(spark, require_atomic_renames(spark, path))
        self._combine = combine
        self._layout: TableLayout | None = None

    def create(
        self, schema: StructType, key: Sequence[str] = (), split_by: str | None = None
    ) -> "Table":
        """Create the table if it does not exist, preserving any existing rows.

        A keyed table is partitioned by its first timestamp key column, or else its first key
        column. The hash bucket count is fixed at creation to ``spark.sql.shuffle.partitions``.
        """
        if key:
            split_by = next(
                (name for name in key if schema[name].dataType == TIME), key[0]
            )
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if not self._folder(0).exists():
            with suppress(FileExistsError), self._folder(0).drafting() as staging_dir:
                _save_layout(
                    TableLayout(
                        0, record(schema).jsonValue(), list(key), split_by, num_buckets
                    ),
                    staging_dir,
                )
        return self

    def layout(self) -> TableLayout:
        """Return the metadata of the latest table version."""
        if self._layout is None or self._folder(self._layout.edition + 1).exists():
            versions = [
                int(name.removeprefix("edition=")) for name in self.root.names()
            ]
            if not versions:
                raise FileNotFoundError(f"there is no table at {self.root.uri}")
            layout_json = (self._folder(max(versions)) / "_layout.json").read_text()
            self._layout = TableLayout(**json.loads(layout_json))
        return self._layout

    def read(self, layout: TableLayout | None = None) -> DataFrame:
        """Read a snapshot, as of now or a just-fetched ``layout``, unaffected by later writes."""
        layout = layout or self.layout()
        if layout.key:
            return self._scan(layout, self._partition_paths(layout, layout.partitions))
        return self._scan(layout, [self._folder(layout.edition).uri])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` would be written to."""
        layout = self.layout()
        if not (layout.partitions or self.batches()):
            return self._scan(layout, []).limit(0)
        affected_partitions = _get_affected_partitions(df, layout)
        if layout.key:
            return self._scan(
                layout, self._partition_paths(layout, affected_partitions)
            )
        [partition_col] = layout.partitioning()
        partition_filter = _partition_dir_name(
            partition_col, F.col(partition_col)
        ).isin(affected_partitions)
        return self._scan(layout, [self._folder(layout.edition).uri], partition_filter)

    def define_view(self, name: str) -> None:
        """Register an unkeyed table as a temp view. Each query sees the batches appended so far."""
        # The view infers its schema from the data files, so write an empty batch to ensure one exists.
        self.write(self._scan(self.layout(), []), BatchId("columns", 0))
        columns = ", ".join(self.layout().schema.names)
        version_dir = self._folder(self.layout().edition)
        query = f"SELECT {columns} FROM parquet.`{version_dir.uri}`"
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")

    def batches(self) -> list[BatchId]:
        """List the appended batches, sorted by writer and batch number."""
        dir_names = self._folder(self.layout().edition).names()
        parts = (name.removeprefix("batch=").rpartition(".") for name in dir_names)
        return sorted(BatchId(writer, int(number)) for writer, _, number in parts)

    def read_batches(self, batches: Iterable[BatchId]) -> DataFrame:
        """Read the given appended batches."""
        return self._scan(
            self.layout(), [self._batch_folder(batch).uri for batch in batches]
        )

    def size_bytes(self) -> int:
        """Return the size in bytes of an unkeyed table."""
        return self._folder(self.layout().edition).usage().bytes

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self.layout().has_taken(batch) or self._batch_folder(batch).exists()

    def write(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append or upsert ``df`` (at most one row per key), unless ``batch`` is already committed."""
        if batch and self.holds(batch):
            return
        layout = self.layout()
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in layout.schema
        }:
            raise ValueError(
                f"{df.schema.simpleString()} does not suit {self.root.uri}"
            )
        if layout.key:
            self._upsert(layout, df, layout.taken | dict([batch] if batch else []))
        else:
            with self._batch_folder(
                batch or BatchId(generate_unique_name(), 0)
            ).drafting() as staging_dir:
                _write_data_files(df, layout, staging_dir)

    def overwrite(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Replace the table's data and schema with ``df``. Not safe with concurrent appends.

        ``validate`` receives the staged data and may raise to abort the commit. Earlier batches
        remain recorded as committed.
        """
        if batch and self.holds(batch):
            return
        layout = self.layout()
        if layout.key:
            raise ValueError(f"{self.root.uri} has a key, so it can only be upserted")
        committed_batches = layout.taken | dict(
            [*self.batches(), *filter(None, [batch])]
        )
        layout = replace(
            layout, columns=record(df.schema).jsonValue(), taken=committed_batches
        )
        with self._next_edition(layout) as staging_dir:
            _write_data_files(df, layout, staging_dir / "batch=all.0")
            if validate:
                validate(self._scan(layout, [f"{staging_dir.uri}/batch=all.0"]))

    def replaced_folders(self) -> list[str]:
        """List superseded directories, which can be deleted once in-flight reads have finished."""
        layout = self.layout()
        active_paths = set(self._partition_paths(layout, layout.partitions))
        old_version_dirs = map(self._folder, range(layout.edition))
        paths = (
            f"{directory.uri}/{name}"
            for directory in old_version_dirs
            for name in directory.names()
        )
        return [path for path in paths if path not in active_paths]

    def _upsert(
        self,
        layout: TableLayout,
        updates_df: DataFrame,
        committed_batches: dict[str, int],
    ) -> None:
        def rewrite_partitions(df: DataFrame) -> None:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            partitioning = layout.partitioning()
            rebalanced_df = df.withColumns(partitioning).hint(
                "rebalance", *partitioning
            )
            with self._next_edition(
                replace(layout, taken=committed_batches)
            ) as staging_dir:
                _write_data_files(rebalanced_df, layout, staging_dir)

        if not layout.partitions:
            return rewrite_partitions(updates_df)
        with cached(updates_df):
            existing_df = self.read_around(updates_df)
            if self._combine:
                return rewrite_partitions(
                    self._combine(existing_df.unionByName(updates_df))
                )
            return rewrite_partitions(_replaced(existing_df, updates_df, layout.key))

    @contextmanager
    def _next_edition(self, layout: TableLayout) -> Iterator[Location]:
        version = layout.edition + 1
        with self._folder(version).drafting() as staging_dir:
            yield staging_dir
            written_partitions = dict.fromkeys(
                staging_dir.names() if layout.key else (), version
            )
            layout = replace(
                layout,
                edition=version,
                partitions=layout.partitions | written_partitions,
            )
            _save_layout(layout, staging_dir)
        self._layout = layout

    def _scan(
        self, layout: TableLayout, paths: list[str], predicate: Column | None = None
    ) -> DataFrame:
        derived_cols = {
            name: TEXT
            for name in layout.partitioning()
            if name not in layout.schema.names
        }
        df = self.spark.read.schema(record(layout.schema, **derived_cols)).parquet(
            *paths
        )
        return (df if predicate is None else df.filter(predicate)).select(
            *layout.schema.names
        )

    def _partition_paths(
        self, layout: TableLayout, partition_names: Iterable[str]
    ) -> list[str]:
        existing_names = (name for name in partition_names if name in layout.partitions)
        return [
            f"{self.root.uri}/edition={layout.partitions[name]}/{name}"
            for name in existing_names
        ]

    def _batch_folder(self, batch: BatchId) -> Location:
        return (
            self._folder(self.layout().edition) / f"batch={batch.writer}.{batch.number}"
        )

    def _folder(self, version: int) -> Location:
        return self.root / f"edition={version}"


@dataclass(frozen=True)
class FolderStore:
    """Named tables under a shared root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def in_work_dir(
        cls, spark: SparkSession, work_dir: str | None = None
    ) -> "FolderStore":
        return cls(spark, f"{resolve_work_dir(spark, work_dir)}/tables")

    def table(self, name: str, combine: Combiner | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", combine)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``df`` and read it back."""
        table = self.table(name).create(df.schema)
        table.overwrite(df)
        return table.read()


def _write_data_files(df: DataFrame, layout: TableLayout, output_dir: Location) -> None:
    partitioning = layout.partitioning()
    output_df = df.select(*layout.schema.names).withColumns(partitioning)
    output_df.write.partitionBy(*partitioning).parquet(output_dir.uri)


def _save_layout(layout: TableLayout, output_dir: Location) -> None:
    (output_dir / "_layout.json").create_text(json.dumps(asdict(layout)))


def _get_affected_partitions(df: DataFrame, layout: TableLayout) -> list[str]:
    """Collect the partition directory names for ``df``: at most one per day or bucket."""
    [(name, value)] = layout.partitioning().items()
    return [
        dir_name
        for (dir_name,) in df.select(_partition_dir_name(name, value))
        .distinct()
        .collect()
    ]


def _partition_dir_name(name: str, value: Column) -> Column:
    return F.concat(
        F.lit(f"{name}="),
        F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION_VALUE)),
    )


def _replaced(
    existing_df: DataFrame, updates_df: DataFrame, key: list[str]
) -> DataFrame:
    union_df = existing_df.withColumn("_new", F.lit(False)).unionByName(
        updates_df.withColumn("_new", F.lit(True))
    )
    values = F.struct(*(name for name in updates_df.columns if name not in key))
    return (
        union_df.groupBy(*key)
        .agg(F.max_by(values, "_new").alias("_row"))
        .select(*key, "_row.*")
    )
