"""Base class for streaming jobs, providing a root directory, checkpoints and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.stored import KeyedTable


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is committed, based on the table's recorded ``batch`` property."""
    return table.properties().get("batch", -1) >= batch_id


class StreamJob(ABC):
    """A streaming job that stores all its tables and checkpoints under ``path``.

    Restarting with the same path resumes from the last checkpoint. Spark retries interrupted
    batches, so every batch handler must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    def start(
        self, source: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process the streaming DataFrame ``source`` until the returned queries are stopped."""
        return [
            writer.trigger(processingTime=interval).start()
            for writer in self._writers(source)
        ]

    def catch_up(self, source: DataFrame) -> None:
        """Process all data currently available in ``source``, then stop."""
        queries = [
            writer.trigger(availableNow=True).start()
            for writer in self._writers(source)
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _on_updates(
        self, updates: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a writer that passes each batch's updated rows and batch ID to ``handler``."""
        writer = updates.writeStream.outputMode("update").foreachBatch(handler)
        return writer.option("checkpointLocation", f"{self.path}/checkpoints/updates")

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a writer that appends rows exactly once to the Parquet table ``<path>/<name>``."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
