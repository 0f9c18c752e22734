"""Size-bounded text batching and array utilities for Python tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 1 << 20
# Added to each row's text size so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128


class _PickleByValue:
    """A wrapper that pickles as the wrapped object, including its class definition."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def encode_utf8(column: str = "text") -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``limit``; oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded batch slices, each with the values of its binary ``text`` column.

    Texts are never split, so memory use scales with ``max_bytes`` or the longest text, if larger.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in split_by_size(sizes, max_bytes):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, batch_slice["text"].to_pylist()


def compute_text_metrics(
    df: DataFrame, metrics_fn: Callable[[list[bytes]], Sequence], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, which ``metrics_fn`` returns as arrays."""
    passthrough_schema = df.drop("text").schema
    metrics_schema = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in metrics_schema]
    output_columns = passthrough_schema.names + metrics_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice, texts in slice_batches(batches):
            metrics = [
                pa.array(*column)
                for column in zip(metrics_fn(texts), types, strict=True)
            ]
            yield pa.record_batch(batch_slice.columns[:-1] + metrics, output_columns)

    output_schema = StructType(passthrough_schema.fields + metrics_schema.fields)
    return df.select(*passthrough_schema.names, encode_utf8()).mapInArrow(
        process_batches, output_schema
    )
