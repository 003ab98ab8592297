"""A deployment's settings, read from a TOML file like ``settings.example.toml``."""

import os
import tomllib
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillflow.functions.times import MINUTE
from tillflow.operators.cleaning import WATERMARK_DELAY
from tillflow.schemas import TIME
from tillflow.sources.bus import EARLIEST, LATEST, FileBus, KafkaBus
from tillflow.sources.topics import DELIVERIES
from tillflow.storage.jdbc import JdbcStore
from tillflow.storage.tables import FolderStore
from tillflow.streaming.runtime import TriggerConfig, Runtime
from tillflow.streaming.services import LIVE_START_POSITIONS
from tillflow.streaming.sizing import StateStoreConfig


@dataclass(frozen=True)
class Settings:
    work_dir: str
    lake_dir: str
    data_dir: str | None = None
    lake_by_date: bool = False
    watermark_minutes: float = WATERMARK_DELAY / MINUTE
    kafka: dict[str, Any] | None = field(default=None, repr=False)
    folder: dict[str, Any] | None = None
    database: dict[str, Any] | None = field(default=None, repr=False)
    state: dict[str, Any] = field(default_factory=dict)
    clocks: dict[str, str] = field(default_factory=dict)
    intervals: dict[str, str] = field(default_factory=dict)
    start: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.kafka is None) == (self.folder is None):
            raise ValueError("name exactly one bus, in a section [kafka] or [folder]")
        if not set(self.start.values()) <= {EARLIEST, LATEST}:
            raise ValueError(f"[start] can only say {EARLIEST} or {LATEST}")
        # Windows and joins require carts and orders to be watermarked on their own event time.
        time_cols = [
            column.name for column in DELIVERIES.schema if column.dataType == TIME
        ]
        if any(
            name != DELIVERIES.name or time_col not in time_cols
            for name, time_col in self.clocks.items()
        ):
            raise ValueError(
                f"[clocks] can only set deliveries, to one of {', '.join(time_cols)}"
            )

    @classmethod
    def read(cls, path: str) -> "Settings":
        return cls(**tomllib.loads(Path(path).read_text()))

    def runtime(
        self, spark: SparkSession, trigger_config: TriggerConfig = TriggerConfig.LIVE
    ) -> Runtime:
        bus = KafkaBus(**self.kafka) if self.folder is None else FileBus(**self.folder)
        return Runtime(
            spark,
            bus=bus,
            outbox=bus,
            serving=self._serving_store(spark),
            work_dir=self.work_dir,
            lake_dir=self.lake_dir,
            data_dir=self.data_dir or self.lake_dir,
            lake_by_date=self.lake_by_date,
            pace=trigger_config,
            sizing=StateStoreConfig(**self.state),
            watermark_delay=timedelta(minutes=self.watermark_minutes),
            clocks=self.clocks,
            intervals=self.intervals,
            start_positions=LIVE_START_POSITIONS | self.start,
        )

    def _serving_store(self, spark: SparkSession) -> FolderStore | JdbcStore:
        if self.database is None:
            return FolderStore.in_work_dir(spark, self.work_dir)
        options = dict(self.database)
        properties = dict(options.pop("properties", {}))
        # Read the password from an environment variable to keep secrets out of the settings file.
        if password_env_var := options.pop("password_variable", None):
            properties["password"] = os.environ[password_env_var]
        return JdbcStore(spark, properties=properties, **options)
