"""Top-k, running total and lag operations that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.joins import shuffle_partitions
from footfall.plans.scratch import materialize

SLICE_COLUMN = "_slice"
_BLOCK_SIZE = 4096

SortKey = Column | str


def top_rows(df: DataFrame, k: int, *sort_keys: SortKey) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits at most ``k``."""
    top_df = df.orderBy(*sort_keys).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def top_per_group(
    df: DataFrame, k: int, group_col: str, *sort_keys: SortKey
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark plans this filter as a group limit both before and after the shuffle, for ``k`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``. The final task for a large group thus
    receives at most ``k`` of its rows from each upstream task.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_range_slices(df: DataFrame, *sort_keys: SortKey) -> DataFrame:
    """Range-partition ``df`` into evenly sized slices, with the partition ID in ``SLICE_COLUMN``.

    ``sort_keys`` is the group columns followed by the ordering within a group. A hot group spans
    many slices, which the functions below process separately. Range bounds are sampled, so the
    result is materialized to keep them consistent for all readers.
    """
    return materialize(
        df.repartitionByRange(*sort_keys).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _join_carryover(
    sliced_df: DataFrame, group_cols: Sequence[str], carryover_df: DataFrame
) -> DataFrame:
    # Only a slice's first group can start in an earlier slice, so at most one row per slice remains.
    continued_df = carryover_df.filter(F.col("_carried").isNotNull())
    return sliced_df.join(
        F.broadcast(continued_df), [SLICE_COLUMN, *group_cols], "left"
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each of ``amounts``, including the current row."""
    prior_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = F.struct(
        *(F.sum(name).over(prior_slices).alias(name) for name in amounts)
    )
    carryover_df = subtotals_df.select(
        SLICE_COLUMN,
        *group_cols,
        F.when(F.count("*").over(prior_slices) > 0, offsets).alias("_carried")
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *group_cols)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        _join_carryover(sliced_df, group_cols, carryover_df)
        .withColumns(totals)
        .drop("_carried")
    )


def with_previous(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``input_col``, or null in a group's first row.

    ``input_col`` must not contain nulls.
    """
    last_df = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        F.max_by(input_col, F.struct(*sort_keys)).alias("_last")
    )
    window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    carryover_df = last_df.select(
        SLICE_COLUMN, *group_cols, F.lag("_last").over(window).alias("_carried")
    )
    lag_in_slice = F.lag(input_col).over(
        Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*sort_keys)
    )
    previous = F.coalesce(lag_in_slice, F.col("_carried"))
    return (
        _join_carryover(sliced_df, group_cols, carryover_df)
        .withColumn(output_col, previous)
        .drop("_carried")
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[SortKey]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. ``sort_keys`` must not produce ties."""
    sliced_df = with_range_slices(df, *group_cols, *sort_keys)
    return with_running_totals(
        sliced_df, group_cols, sort_keys, position=F.lit(1)
    ).drop(SLICE_COLUMN)


def explode_positions(df: DataFrame, stop: Column) -> DataFrame:
    """Repeat each row for ``position`` 1 through ``stop``, splitting long ranges across tasks."""
    blocks_df = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), stop, F.lit(_BLOCK_SIZE)))
    )
    positions = F.sequence("_start", F.least(F.col("_start") + _BLOCK_SIZE - 1, stop))
    partitioned_df = blocks_df.repartition(
        shuffle_partitions(df.sparkSession), *blocks_df.columns
    )
    return partitioned_df.withColumn("position", F.explode(positions)).drop("_start")
