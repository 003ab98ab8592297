"""Helpers for materializing and caching intermediate results, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.storage.files import Location, create_scratch_dir

BROADCAST_LIMIT_BYTES = 8 << 20


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back to truncate its lineage."""
    return _write_and_reload(frame)[0]


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small enough."""
    materialized_df, location = _write_and_reload(frame)
    return broadcast_if_small(materialized_df, location.usage().bytes)


def broadcast_if_small(frame: DataFrame, file_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``frame`` if its source files are within the broadcast limit."""
    return F.broadcast(frame) if file_bytes <= BROADCAST_LIMIT_BYTES else frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(frame: DataFrame) -> tuple[DataFrame, Location]:
    spark = frame.sparkSession
    location = create_scratch_dir(spark) / "rows"
    frame.write.parquet(location.uri)
    return spark.read.schema(frame.schema).parquet(location.uri), location
