"""State store configuration for streaming queries. It never depends on the input data."""

from dataclasses import dataclass

from tillflow.session import ConfigValue

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StateStoreConfig:
    """State store settings. ``partitions`` and ``on_disk`` are fixed once a checkpoint exists."""

    partitions: int | None = None
    """Number of state partitions. Defaults to the session's shuffle partitions."""
    on_disk: bool = True
    """Whether to use RocksDB. On-heap state is several times faster but can run out of memory."""
    cache_megabytes: int = 2048
    """Memory limit shared by all RocksDB state stores on one executor."""
    join_salts: int = 4
    """Number of salted state keys that a cart's orders per minute span. Fixed per checkpoint."""

    def settings(self) -> dict[str, ConfigValue]:
        """Return the Spark settings that apply this configuration to a new query."""
        settings: dict[str, ConfigValue] = {}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = self.partitions
        if self.on_disk:
            store_options = {
                "providerClass": _ROCKSDB,
                "rocksdb.changelogCheckpointing.enabled": True,
                "rocksdb.boundedMemoryUsage": True,
                "rocksdb.maxMemoryUsageMB": self.cache_megabytes,
            }
            settings |= {
                f"spark.sql.streaming.stateStore.{name}": store_options[name]
                for name in store_options
            }
        return settings

    def join_settings(self) -> dict[str, ConfigValue]:
        """Return extra settings for stream-stream joins, which use many stores per partition."""
        if not self.on_disk:
            return {}
        return {
            # Otherwise each state store preallocates 4 MB of disk, regardless of its size.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": False,
            # Keep both sides of each join in one state store instead of four.
            "spark.sql.streaming.join.stateFormatVersion": 3,
        }
