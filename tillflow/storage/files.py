"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system.

Nothing in this module deletes or overwrites the output of an earlier run.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Object stores, which rename a directory by copying its files one by one.
_NON_ATOMIC_RENAME_SCHEMES = {
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "obs",
    "swift",
}


class DiskUsage(NamedTuple):
    """Total size in bytes and file count under a path."""

    bytes: int
    files: int


class Location:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def full_uri(self) -> str:
        """Return the fully qualified URI, with scheme and host, for use outside Spark."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return sorted, non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self) -> DiskUsage:
        if not self.exists():
            return DiskUsage(0, 0)
        summary = self._fs.getContentSummary(self._path)
        return DiskUsage(summary.getLength(), summary.getFileCount())

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f".{generate_unique_name()}"
        temp_file.create_text(text)
        temp_file.move_to(self / name)

    @contextmanager
    def drafting(self) -> Iterator["Location"]:
        """Yield a hidden staging directory that is atomically renamed to this path on success."""
        staging_dir = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{generate_unique_name()}"
        )
        yield staging_dir
        staging_dir.move_to(self)
        # Renaming onto an existing directory nests the source inside it, where it stays hidden.
        if (self / staging_dir._path.getName()).exists():
            raise FileExistsError(f"another writer made {self.uri} first")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


def generate_unique_name() -> str:
    """Generate a file or directory name that is unique across runs."""
    return uuid.uuid4().hex


def generate_timestamped_name() -> str:
    """Generate a file or directory name from the current UTC time, so names sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors see and that outlives them: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def require_atomic_renames(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ValueError if its file system lacks atomic renames.

    Without them, tables and checkpoints could be lost or read while partially written.
    """
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    if (
        urlsplit(path).scheme or urlsplit(default_fs).scheme
    ) in _NON_ATOMIC_RENAME_SCHEMES:
        raise ValueError(f"{path} cannot rename atomically; use HDFS or a shared mount")
    return path


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the path for a job's tables and checkpoints: ``work_dir`` or a new shared directory."""
    path = (
        work_dir.rstrip("/")
        if work_dir
        else f"{get_shared_root(spark)}/job-{generate_unique_name()}"
    )
    return require_atomic_renames(spark, path)


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a shared directory for intermediate results, deleted when the application exits."""
    scratch_dir = Location(
        spark, f"{get_shared_root(spark)}/scratch-{generate_unique_name()}"
    )
    scratch_dir.make_folder()
    scratch_dir._fs.deleteOnExit(scratch_dir._path)
    return scratch_dir
