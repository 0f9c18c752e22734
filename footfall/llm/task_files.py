"""Helpers for reading and writing custom-format files from Spark tasks on a shared file system.

A task writes to a hidden temporary file and renames it once complete. The final name depends only
on the partition and file number, so a retried task overwrites its earlier output without duplicates.
Any file system that PyArrow can open is supported: local or mounted paths, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from footfall.sources.files import HadoopPath, require_path_absent


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output directory, which must not exist yet."""
    require_path_absent(spark, path)
    return HadoopPath(spark, path).address()


def task_file_name(file_number: int, extension: str) -> str:
    """Return a file name for the current task. Names sort by partition, then by file number."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_number:06d}{extension}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file that is renamed to ``name`` only if the ``with`` block succeeds."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
