"""JDBC serving tables with exactly-once writes.

Executors load a batch into a staging table in parallel. A single database transaction then merges
it into the target table and records the batch in a ledger, so each batch commits atomically.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.schemas import TEXT, TIME, record
from tillflow.storage.tables import BatchId

LEDGER_TABLE = "written_batches"
_LEDGER_SCHEMA = record(target=TEXT, writer=TEXT, number=LongType())


@dataclass(frozen=True)
class JdbcStore:
    """Named tables in one database. The JDBC driver must be on Spark's classpath."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Connection properties, such as ``user`` and ``password``."""
    rows_per_insert: int = 1000
    max_connections: int = 4
    text_type: str | None = None
    """SQL type for string columns, such as ``VARCHAR(4000)``, if the default is not comparable."""

    def table(self, name: str) -> "JdbcTable":
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"not a plain table name: {name!r}")
        return JdbcTable(self, name)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self.transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            for sql in statements:
                stmt.execute(sql)

    def first_row(self, query: str) -> list[str | None] | None:
        """Return the query's first row as strings, or None if the result is empty."""
        with self.transaction() as connection, closing(
            connection.createStatement()
        ) as stmt:
            result_set = stmt.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return (
                [result_set.getString(i) for i in column_indexes]
                if result_set.next()
                else None
            )

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a connection that commits on success and rolls back if the block raises."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC data source options for ``table``."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "batchsize": str(self.rows_per_insert),
            "numPartitions": str(self.max_connections),
        }


class JdbcTable:
    """A database table that supports one writer at a time.

    Writes append if the table has no key, and otherwise upsert using null-safe key comparison.
    """

    def __init__(self, store: JdbcStore, name: str):
        self.store = store
        self.name = name
        self._staging = f"{name}_incoming"
        self._key: Sequence[str] = ()

    def create(self, schema: StructType, key: Sequence[str] = ()) -> "JdbcTable":
        """Create the table if it does not exist, preserving any existing rows."""
        self._key = key
        self._create(self.name, schema, self.store.text_type)
        self._create(LEDGER_TABLE, _LEDGER_SCHEMA, self.store.text_type)
        self._create(self._staging, schema, text_type=None)
        return self

    def read(self) -> DataFrame:
        """Read the table, range-partitioning the scan on its first timestamp column, if any."""
        reader = self.store.spark.read.format("jdbc").options(
            **self.store.options(self.name)
        )
        df = reader.load()
        ts_col = next(
            (column.name for column in df.schema if column.dataType == TIME), None
        )
        if ts_col is None:
            return df
        min_ts, max_ts = self.store.first_row(
            f'SELECT min("{ts_col}"), max("{ts_col}") FROM {self.name}'
        )
        if min_ts == max_ts:
            return df
        return reader.options(
            partitionColumn=ts_col, lowerBound=min_ts, upperBound=max_ts
        ).load()

    def define_view(self, name: str) -> None:
        """Register the table as a temp view. Each query reads the table's current rows."""
        self.read().createOrReplaceTempView(name)

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        query = f'SELECT 1 FROM {LEDGER_TABLE} WHERE {self._entry(batch)} AND "number" >= {batch.number}'
        return self.store.first_row(query) is not None

    def write(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append or upsert the distinct rows of ``df``, unless ``batch`` is already committed."""
        if batch and self.holds(batch):
            return
        clear_staging_sql = f"DELETE FROM {self._staging}"
        self.store.execute(clear_staging_sql)
        self._writer(df, self._staging).mode("append").save()
        source_exprs = {column.name: self._staged_value(column) for column in df.schema}
        merge_statements = [
            *self._drop_replaced(source_exprs),
            self._insert(source_exprs),
            clear_staging_sql,
        ]
        self.store.execute(*merge_statements, *self._note(batch))

    def _staged_value(self, column: StructField) -> str:
        expr = f'incoming."{column.name}"'
        text_type = self.store.text_type
        return (
            f"CAST({expr} AS {text_type})"
            if text_type and column.dataType == TEXT
            else expr
        )

    def _drop_replaced(self, source_exprs: dict[str, str]) -> list[str]:
        if not self._key:
            return []
        key_pairs = [
            (f'{self.name}."{name}"', source_exprs[name]) for name in self._key
        ]
        equal_conds = [f"{target} = {source}" for target, source in key_pairs]
        null_conds = [
            f"{target} IS NULL AND {source} IS NULL" for target, source in key_pairs
        ]
        other_conds = [
            f"({equal} OR {both_null})"
            for equal, both_null in zip(equal_conds[1:], null_conds[1:])
        ]
        # Split the first key column's equal and null cases so the database can use an equi-join.
        return [
            f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {self._staging} incoming"
            f" WHERE {' AND '.join([first_cond, *other_conds])})"
            for first_cond in (equal_conds[0], null_conds[0])
        ]

    def _insert(self, source_exprs: dict[str, str]) -> str:
        column_list = ", ".join(f'"{name}"' for name in source_exprs)
        # DISTINCT removes duplicates from tasks retried after losing their executor post-write.
        return (
            f"INSERT INTO {self.name} ({column_list})"
            f" SELECT DISTINCT {', '.join(source_exprs.values())} FROM {self._staging} incoming"
        )

    def _note(self, batch: BatchId | None) -> list[str]:
        if not batch:
            return []
        ledger_values = (
            f"'{self.name}', {_quote_sql_literal(batch.writer)}, {batch.number}"
        )
        return [
            f"DELETE FROM {LEDGER_TABLE} WHERE {self._entry(batch)}",
            f"INSERT INTO {LEDGER_TABLE} VALUES ({ledger_values})",
        ]

    def _entry(self, batch: BatchId) -> str:
        return f""""target" = '{self.name}' AND "writer" = {_quote_sql_literal(batch.writer)}"""

    def _create(self, table: str, schema: StructType, text_type: str | None) -> None:
        columns = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        writer = self._writer(self.store.spark.range(0).select(*columns), table)
        type_overrides = [
            f"`{column.name}` {text_type}"
            for column in schema
            if column.dataType == TEXT
        ]
        if text_type and type_overrides:
            writer = writer.option("createTableColumnTypes", ", ".join(type_overrides))
        writer.mode("ignore").save()

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self.store.options(table))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
