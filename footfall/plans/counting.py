"""High-cardinality row counting with bounded task sizes.

Before its shuffle, an aggregation holds every distinct row of an input split in memory. With few
duplicates, that is the whole split, at many times its compressed size.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target average number of rows per task.
TASK_ROWS = 1_000_000
_ROW_TEXT_BYTES = 32


def weighted_row_count(df: DataFrame) -> int:
    """Return a row count for sizing tasks, in which a row with long strings counts as several."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    text_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols), F.lit(0)
    )
    total_bytes = df.agg(F.sum(F.greatest(text_bytes, F.lit(_ROW_TEXT_BYTES)))).first()[
        0
    ]
    return ceil((total_bytes or 0) / _ROW_TEXT_BYTES)


def partial_sums(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Pre-aggregate and repartition about ``row_count`` rows into tasks of bounded size.

    Rows with equal ``partition_cols`` go to the same task. All columns other than ``keys`` must be
    longs. They are first summed per batch, so that a hot key does not overload its task.
    """
    num_tasks = ceil(row_count / TASK_ROWS)
    if num_tasks <= 1:
        return df
    columns = df.columns
    aggregations = [(name, "sum") for name in columns if name not in keys]
    result_cols = [name if name in keys else f"{name}_sum" for name in columns]

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summed = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from summed.select(result_cols).rename_columns(columns).to_batches()

    num_tasks = max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    return df.mapInArrow(sum_batches, df.schema).repartition(num_tasks, *partition_cols)


def count_distinct_row_occurrences(
    df: DataFrame, *partition_cols: str, row_count: int | None = None
) -> DataFrame:
    """Return each distinct row with its ``count``. Without ``row_count``, ``df`` is read twice.

    Rows with equal ``partition_cols`` are counted in the same task.
    """
    row_count = weighted_row_count(df) if row_count is None else row_count
    if row_count <= TASK_ROWS:
        return df.groupBy(*df.columns).count()
    partial_df = partial_sums(
        df.selectExpr("*", "1L AS count"), df.columns, partition_cols, row_count
    )
    return partial_df.groupBy(*df.columns).agg(F.sum("count").alias("count"))
