"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory identified by a plain path or a URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in the directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        self._write(temp_path, text)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"could not create {self._path.toString()}")

    def update_text(self, text: str) -> None:
        """Create or overwrite a small file. Not atomic: readers may find it missing or partial."""
        self._write(self._path, text)

    def _write(self, path: object, text: str) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def delete(self) -> None:
        """Delete the path recursively. Use only on scratch paths."""
        self._files.delete(self._path, True)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any output is computed."""
    if HadoopPath(spark, path).exists():
        raise FileExistsError(f"the output path already exists: {path}")
