"""SparkSession creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ConfigValue = str | int | bool

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "tillflow", settings: Mapping[str, ConfigValue] | None = None
) -> SparkSession:
    """A session in UTC. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default INT96, this type has min/max statistics, enabling predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.ui.enabled": False,
        # Seven streams generate more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": 2000,
        # Capturing the Python call site of every column makes building each batch's plan much slower.
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, ConfigValue]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
