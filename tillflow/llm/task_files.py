"""Read and write custom-format files in a shared folder from Spark tasks.

A task writes to a hidden temporary file and renames it on success. File names are derived from the
partition, so a retry overwrites the previous attempt's file. Readers use a Parquet manifest that
Spark commits last, so they never see files from a failed job.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillflow.storage.files import Location, generate_unique_name


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be missing or empty, and return its full URI for use in tasks."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    return location.full_uri()


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` only if the block succeeds."""
    fs, folder = _resolve_file_system(folder_uri)
    temp_path = f"{folder}/.{generate_unique_name()}"
    with fs.open_output_stream(temp_path, compression=None) as output:
        yield output
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, folder = _resolve_file_system(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
