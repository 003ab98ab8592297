"""Helpers for running Python steps in Spark tasks on size-limited Arrow batches."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import tillflow
from tillflow.storage.files import create_scratch_dir, generate_unique_name

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 2 << 20
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_retained_refs = []


def map_batches(
    df: DataFrame,
    step: Callable[[Batches], Batches],
    schema: str | StructType | pa.Schema,
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow``, making this library available on the executors."""
    prepare_workers(df.sparkSession)
    schema = from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    return df.mapInArrow(partial(_run_frugally, step), schema)


def kept_by_worker(build: Callable) -> Callable:
    """Cache the latest result of ``build`` across tasks until the worker runs a different step."""
    _retained_refs.append(lru_cache(maxsize=1)(build))
    return _retained_refs[-1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless already configured.

    A step needs many times its input size in memory, so Spark's default batch size is too large.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        archive = create_scratch_dir(spark) / f"tillflow-{generate_unique_name()}.zip"
        archive.create(_zip_library())
        spark.sparkContext.addPyFile(archive.full_uri())
        _prepared_contexts.add(spark.sparkContext)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise coalesce into one task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over the rows of ``batches`` as dicts."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group ``rows`` into record batches limited by row count and total size of binary values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffered_bytes >= MAX_BATCH_BYTES or len(buffer) == _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at the element ``offsets`` into an Arrow binary array of their raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _run_frugally(step: Callable[[Batches], Batches], batches: Batches) -> Batches:
    _release_memory_for_step(step.__qualname__)
    yield from step(batches)
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _release_memory_for_step(step_name: str) -> None:
    for cache in _retained_refs:
        cache.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _zip_library() -> bytes:
    package_dir = Path(tillflow.__file__).parent
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.write(path, path.relative_to(package_dir.parent))
    return buffer.getvalue()
